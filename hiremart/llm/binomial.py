"""Exact confidence bounds for a binomial proportion."""

from __future__ import annotations

import math


def clopper_pearson_upper_bound(events: int, trials: int, significance: float) -> float:
    """Return the one-sided Clopper-Pearson bound: the rate at which P(X <= events) equals `significance` (at most 0.5)."""
    if events >= trials:
        return 1.0
    low, high = events / trials, 1.0
    for _ in range(45):
        rate = (low + high) / 2
        low, high = (
            (rate, high)
            if _binomial_cdf(events, trials, rate) > significance
            else (low, rate)
        )
    return high


def _binomial_cdf(events: int, trials: int, rate: float) -> float:
    """Return P(X <= events). For a rate above the observed one the terms only decrease, so the sum can stop early."""
    log_binom_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(events + 1)
        - math.lgamma(trials - events + 1)
    )
    term = total = math.exp(
        log_binom_coeff
        + events * math.log(rate)
        + (trials - events) * math.log1p(-rate)
    )
    for count in range(events, 0, -1):
        term *= count / (trials - count + 1) * (1 - rate) / rate
        if total + term == total:
            break
        total += term
    return total
