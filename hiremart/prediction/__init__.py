"""Predictive models for offer propensity, placement fall-off risk and income forecasting."""
