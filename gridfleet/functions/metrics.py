"""Reducers for CPU metrics, as aggregate column expressions.

The service reduces a list of samples with one of three metrics: the mean, a
nearest-rank percentile and the lower median. All three are JVM aggregates with
partial (map-side) aggregation, so they never gather a group on one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Reducer = Callable[[str], Column]


def nearest_rank(col: str, p: float) -> Column:
    """The ceil(p*n)-th smallest non-null value (counting from 1), for 0 < p <= 1.

    ``percentile_disc`` returns the smallest value whose cumulative share is at
    least p, which is exactly the nearest-rank definition; unlike ``median`` it
    never interpolates between two values.
    """
    if not 0.0 < p <= 1.0:
        raise ValueError("p must lie in (0, 1]")
    return F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY `{col}`)")


def lower_median(col: str) -> Column:
    """The ceil(n/2)-th smallest value: 10, 20, 70, 80 give 20."""
    return nearest_rank(col, 0.5)


def mean_or_zero(col: str) -> Column:
    """Arithmetic mean, 0.0 for a group without values."""
    return F.coalesce(F.avg(col), F.lit(0.0))


def percentile(p: float) -> Reducer:
    return lambda c: nearest_rank(c, p)
