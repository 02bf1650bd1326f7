"""Quantiles of a mixture of log-normal distributions."""

import math
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

_BISECTION_ITERATIONS = 200


class LogNormal(NamedTuple):
    """A log-normal distribution parameterised by its arithmetic (not log-scale) mean and variance.

    Degenerates to a point mass at the mean if the variance is zero, or at zero if the mean is not positive.
    """

    mean: float
    variance: float

    def chance_of_at_most(self, value: float) -> float:
        sigma = (
            math.sqrt(math.log1p(self.variance / self.mean / self.mean))
            if self.mean > 0
            else 0
        )
        if not sigma or value <= 0:
            return float(value >= self.mean)
        return NormalDist().cdf(math.log(value / self.mean) / sigma + sigma / 2)


def mixture_quantile(components: Sequence[tuple[float, LogNormal]], q: float) -> float:
    """Return the smallest value at which the mixture CDF reaches ``q``, given (weight, distribution) pairs."""

    def is_upper_bound(value: float) -> bool:
        return (
            sum(weight * dist.chance_of_at_most(value) for weight, dist in components)
            >= q
        )

    if is_upper_bound(0.0):
        return 0.0
    # Markov's inequality gives an upper bound for the quantile.
    low = 0.0
    high = max(dist.mean for _, dist in components) / (1 - q)
    for _ in range(_BISECTION_ITERATIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if is_upper_bound(middle) else (middle, high)
    return high
