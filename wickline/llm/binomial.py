"""Exact confidence bounds for a binomial proportion."""

import numpy as np

_BISECTION_STEPS = 50


def clopper_pearson_upper_bound(events: int, trials: int, error: float) -> float:
    """Return the Clopper-Pearson upper bound: the p at which P(X <= events) = error for X ~ Binomial(trials, p)."""
    if events >= trials:
        return 1.0
    counts = np.arange(events + 1)
    log_binom_coeffs = np.concatenate(
        ([0.0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:])))
    )
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        rate = (low + high) / 2
        log_cdf = np.logaddexp.reduce(
            log_binom_coeffs
            + counts * np.log(rate)
            + (trials - counts) * np.log1p(-rate)
        )
        low, high = (rate, high) if log_cdf > np.log(error) else (low, rate)
    return high
