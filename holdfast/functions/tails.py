"""Tail probabilities not available in Spark SQL. Applied only to test statistics, never to customer rows."""

import math


def chi_square_tail(statistic: float, freedom: int) -> float:
    """Return P(X >= statistic) for a chi-square variable, using the finite series for integer degrees of freedom."""
    if freedom == 0 or statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    powers = (freedom / 2 - k for k in range(1, freedom // 2 + 1))
    series = sum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(half_stat)) if freedom % 2 else 0.0))


def squared_t_tail(statistic: float, freedom: int) -> float:
    """Return P(T^2 >= statistic) for Student's t, which equals the upper tail of F(1, ``freedom``)."""
    if statistic <= 0:
        return 1.0
    if freedom > 100_000:
        # Avoid catastrophic cancellation in the log-gamma terms. This normal approximation is accurate to nine digits.
        return math.erfc(
            math.sqrt((freedom - 0.5) * math.log1p(statistic / freedom) / 2)
        )
    if statistic < 3:
        return 1 - _incomplete_beta(0.5, freedom / 2, statistic / (freedom + statistic))
    return _incomplete_beta(freedom / 2, 0.5, freedom / (freedom + statistic))


def inversions_tail(inversions: int, size: int) -> float:
    """Return the two-sided p-value for the inversion count of a random permutation of ``size`` items."""
    cutoff = min(inversions, size * (size - 1) // 2 - inversions)
    pmf = [1.0] + [0.0] * cutoff
    for n_items in range(2, size + 1):
        pmf = [
            sum(pmf[max(0, count - n_items + 1) : count + 1]) / n_items
            for count in range(cutoff + 1)
        ]
    return min(1.0, 2 * sum(pmf))


def _incomplete_beta(a: float, b: float, x: float, n_terms: int = 400) -> float:
    """Compute the regularised incomplete beta function by backward recurrence on its continued fraction (DLMF 8.17.22)."""
    fraction = 1.0
    for index in range(n_terms, 0, -1):
        m = index // 2
        numerator = -(a + m) * (a + b + m) if index % 2 else m * (b - m)
        fraction = 1 + numerator * x / ((a + index - 1) * (a + index)) / fraction
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / (a * fraction)
