"""Exact, order-independent means.

Floating-point sums depend on the order rows arrive in, and readings with two
decimals often put a mean exactly on a rounding tie. Means are therefore summed as
whole micro-units in 64-bit integers (cheap, partial-aggregation friendly), divided
as decimals, and rounded half to even, so a result never depends on partitioning.
Null and NaN values are skipped; values too large for 64 bits fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def usable(col: Column | str) -> Column:
    """The value, or null when it is not a number."""
    return nan_to_null(col)


def micros(col: Column | str) -> Column:
    """A usable value as a whole number of millionths (values keep 6 decimals)."""
    return F.round(usable(col) * F.lit(1_000_000)).cast("long")


def nan_to_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(~F.isnan(c), c)


def rounded_ratio(total_micros: Column, count: Column, decimals: int = 3) -> Column:
    """total/count (micro-units) rounded half to even to ``decimals``; null when count is 0."""
    scale = 10 ** (6 - decimals)
    q = F.try_divide(total_micros.cast("decimal(20,0)"), (count * F.lit(scale)).cast("decimal(20,0)"))
    return F.bround(q, 0).cast("double") / F.lit(float(10 ** decimals))


def mean3(col: Column | str) -> Column:
    """Aggregate: exact mean of usable values, rounded half to even to 3 decimals."""
    m = micros(col)
    return rounded_ratio(F.sum(m), F.count(m))


def round3(col: Column | str) -> Column:
    """Round a double half to even to 3 decimals (exactly, through decimals)."""
    c = usable(col)
    return F.bround(c.cast("decimal(30,9)"), 3).cast("double")
