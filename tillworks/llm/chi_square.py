"""The chi-square distribution, for stopping rules and outlier cutoffs."""

from __future__ import annotations

import math


def cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with `dof` degrees of freedom at `value`."""
    if value <= 0:
        return 0.0
    half = value / 2
    base = math.erf(math.sqrt(half)) if dof % 2 else 1.0
    shapes = [step / 2 for step in range(dof % 2, dof, 2)]
    return base - sum(
        math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in shapes
    )


def quantile(probability: float, dof: int) -> float:
    """Compute the inverse CDF at `probability` by bisection."""
    if not 0 < probability < 1:
        raise ValueError("the probability must lie between 0 and 1")
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid, dof) < probability else (low, mid)
    return high
