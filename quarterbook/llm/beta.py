"""Vectorized beta distribution functions for positive shape parameters ``a`` and ``b``."""

import math

import numpy as np

_TOLERANCE, _TINY = 1e-12, 1e-300
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def _replace_zeros(values: np.ndarray) -> np.ndarray:
    return np.where(values == 0, _TINY, values)


def _continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction of the incomplete beta function using Lentz's method.

    Each element stops iterating once it converges.
    """
    c, d = np.ones(len(x)), 1 / _replace_zeros(1 - (a + b) * x / (a + 1))
    fraction, pending, m = d.copy(), np.arange(len(x)), 0
    while len(pending):
        m += 1
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for term in (even, odd):
            c, d = _replace_zeros(1 + term / c), 1 / _replace_zeros(1 + term * d)
            fraction[pending] *= c * d
        unconverged = np.abs(c * d - 1) > _TOLERANCE
        pending, x, a, b, c, d = (
            values[unconverged] for values in (pending, x, a, b, c, d)
        )
    return fraction


def _beta_cdf(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, log_beta: np.ndarray
) -> np.ndarray:
    """Compute the CDF from the tail where the continued fraction converges quickly."""
    scale = np.exp(a * np.log(x) + b * np.log1p(-x) - log_beta)
    use_upper_tail = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(use_upper_tail, [1 - x, b, a], [x, a, b])
    tail = scale * _continued_fraction(x, a, b) / a
    return np.where(use_upper_tail, 1 - tail, tail)


def beta_quantiles(
    probability: float, a: np.ndarray, b: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """Compute the quantiles at ``probability`` by bisection between ``low`` and 1."""
    # A shape parameter can be zero when a mean was rounded to 0 or 1.
    a, b = _replace_zeros(a), _replace_zeros(b)
    log_beta = _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)
    low, high = low.copy(), np.ones(len(low))
    while (active := high - low > _TOLERANCE).any():
        middle = (low[active] + high[active]) / 2
        too_low = (
            _beta_cdf(middle, a[active], b[active], log_beta[active]) <= probability
        )
        low[active], high[active] = np.where(
            too_low, [middle, high[active]], [low[active], middle]
        )
    return low
