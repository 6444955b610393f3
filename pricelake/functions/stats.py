"""Aggregate expressions for prices stored as two-place decimals.

Means are taken from the exact decimal sum: the sum of cents is divided by
the count once, in double precision.  Equal means (as fractions) therefore
give identical doubles, so rankings and tie-breaks on means are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents_sum(col: str = "price_avg") -> Column:
    """Exact sum of a two-place decimal column, in cents, as a double."""
    return (F.sum(col) * 100).cast("decimal(38,0)").cast("double")


def mean_of(cents: Column | str, count: Column | str) -> Column:
    """Mean price from a cents sum and a count; NULL when the count is 0."""
    c = F.col(cents) if isinstance(cents, str) else cents
    n = F.col(count) if isinstance(count, str) else count
    return F.try_divide(c, n.cast("double")) / 100.0


def exact_mean(col: str = "price_avg") -> Column:
    """Unweighted mean of the non-NULL values of a two-place decimal column."""
    return mean_of(cents_sum(col), F.count(col))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
