"""Tail probabilities of the F and t distributions, for the few statistics that a regression reports."""

import itertools
import math

_EPSILON = 1e-300
_STIRLING_THRESHOLD = 1e4


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < _STIRLING_THRESHOLD:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # With billions of rows, two log-gamma terms nearly cancel, so use Stirling's series for their difference.
    log_gamma_diff = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(large + small) - 1
    )
    return math.lgamma(small) - log_gamma_diff + small / (12 * large * (large + small))


def _regularized_incomplete_beta(a: float, b: float, odds: float) -> float:
    """Evaluate the regularised incomplete beta function at ``x = 1 / (1 + odds)``.

    The continued fraction (DiDonato and Morris, 1992) takes ``x`` and ``1 - x`` separately, which avoids
    catastrophic cancellation however large ``a`` is.
    """
    x = 1 / (1 + odds)
    one_minus_x = 1 / (1 + 1 / odds)
    leading_term = a * one_minus_x - b * x + 1
    fraction = lentz_c = a * leading_term / (a + 1) or _EPSILON
    lentz_d = 0.0
    for m in itertools.count(1):
        ratio = m * (b - m) * x / (a + 2 * m - 1)
        numerator = ratio * (a + m - 1) * (a + b + m - 1) * x / (a + 2 * m - 1)
        denominator = (
            m
            + ratio
            + (a + m) * (leading_term + m * (1 + one_minus_x)) / (a + 2 * m + 1)
        )
        lentz_d = 1 / (denominator + numerator * lentz_d or _EPSILON)
        lentz_c = denominator + numerator / lentz_c or _EPSILON
        fraction *= lentz_c * lentz_d
        if not abs(lentz_c * lentz_d - 1) > 1e-15:
            break
    return (
        math.exp(-a * math.log1p(odds) - b * math.log1p(1 / odds) - _log_beta(a, b))
        / fraction
    )


def f_upper_tail(f: float, numerator_dof: float, denominator_dof: float) -> float:
    """Return the upper-tail probability of ``f`` under the F distribution."""
    if f <= 0:
        return 1.0
    a = denominator_dof / 2
    b = numerator_dof / 2
    odds = f * numerator_dof / denominator_dof
    return (
        _regularized_incomplete_beta(a, b, odds)
        if odds > (b + 1) / (a + 1)
        else 1 - _regularized_incomplete_beta(b, a, 1 / odds)
    )


def t_two_sided(t: float, dof: float) -> float:
    """Return the two-sided p-value of ``t`` under Student's t distribution."""
    return f_upper_tail(t * t, 1, dof)


def t_critical(confidence_level: float, dof: float) -> float:
    """Find the two-sided critical value of Student's t distribution at ``confidence_level`` by bisection."""
    low, high = 0.0, 1.0
    while t_two_sided(high, dof) > 1 - confidence_level:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if t_two_sided(middle, dof) > 1 - confidence_level
            else (low, middle)
        )
    return high
