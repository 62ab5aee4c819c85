"""The Yeo-Johnson power transform as column expressions: values, their inverse, and the lambda that fits a series best."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exponents closer to 0 than this take the logarithm, which is their limit.
_NEAR_ZERO = 1e-12


def _power(log_base: Column, exponent: Column) -> Column:
    """(base^exponent - 1) / exponent for a base given by its logarithm."""
    return F.when(F.abs(exponent) < _NEAR_ZERO, log_base).otherwise(F.expm1(exponent * log_base) / exponent)


def _power_inverse(value: Column, exponent: Column) -> Column:
    """base - 1 for the base whose ``_power`` is ``value``; NULL where there is none."""
    product = exponent * value
    return F.when(F.abs(exponent) < _NEAR_ZERO, F.expm1(value)).when(product > -1, F.expm1(F.log1p(product) / exponent))


def yeo_johnson(x: Column, lam: Column) -> Column:
    return F.when(x >= 0, _power(F.log1p(x), lam)).otherwise(-_power(F.log1p(-x), 2 - lam))


def yeo_johnson_inverse(value: Column, lam: Column) -> Column:
    """The number whose transform is ``value``, or NULL where no number has it."""
    return F.when(value >= 0, _power_inverse(value, lam)).otherwise(-_power_inverse(-value, 2 - lam))


def best_lambda(y: Column, low: float = -5.0, high: float = 5.0) -> Column:
    """The lambda in [low, high] of the highest likelihood for an array of values; NULL if they are all equal.

    A coarse grid finds the peak, and ever finer ones around the best point follow.
    """
    n = F.size(y)
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda acc, x: acc + x)
    logs = total(F.transform(y, lambda x: F.signum(x) * F.log1p(F.abs(x))))

    def likelihood(lam: Column) -> Column:
        # One-element arrays bind a value to a name, so that it is worked out once.
        values = F.array(F.transform(y, lambda x: yeo_johnson(x, lam)))
        centred = F.transform(values, lambda v: F.transform(F.array(total(v) / n), lambda m: total(F.transform(v, lambda x: (x - m) * (x - m))) / n))
        variance = F.flatten(centred)
        found = F.element_at(F.transform(variance, lambda s: F.when((s > 0) & (s < float("inf")), -n / 2 * F.ln(s))), 1)
        return F.coalesce(found + (lam - 1) * logs, F.lit(float("-inf")))

    def best(grid: Column) -> Column:
        return F.array_max(F.transform(grid, lambda lam: F.struct(likelihood(lam).alias("likelihood"), lam.alias("lam"))))["lam"]

    step = (high - low) / 100
    coarse = best(F.transform(F.sequence(F.lit(0), F.lit(100)), lambda k: low + k * step))

    def finer(lam: Column, k: Column) -> Column:
        width = step / F.pow(F.lit(5.0), k)
        return best(F.transform(F.sequence(F.lit(-5), F.lit(5)), lambda i: F.greatest(F.lit(low), F.least(F.lit(high), lam + i * width))))

    return F.when(F.array_min(y) < F.array_max(y), F.aggregate(F.sequence(F.lit(1), F.lit(11)), coarse, finer))
