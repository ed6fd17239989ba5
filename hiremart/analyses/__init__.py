"""Analyses of conversion, vacancies, refunds, the workforce and targets."""
