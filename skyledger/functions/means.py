"""Exact means of decimal measures.

Spark's `avg` rounds a decimal mean to six places. Rounding that again to two can cause
double-rounding errors in large groups, so means are computed from the exact sum and count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from skyledger.schemas import METRIC_TYPE


def exact_ratio(total: Column, count: Column) -> Column:
    """Return `total / count` to 16 decimal places, or null if the count is zero."""
    return try_divide(total.cast("decimal(24,2)"), count)


def rounded_ratio(total: Column, count: Column) -> Column:
    """Return `total / count` rounded to two decimal places, with ties away from zero."""
    return exact_ratio(total, count).cast(METRIC_TYPE)


def rounded_mean(column: Column | str) -> Column:
    """Aggregate non-null values to a mean with two decimal places, rounding ties away from zero."""
    return rounded_ratio(F.sum(column), F.count(column))


def float_mean(column: Column | str) -> Column:
    """Aggregate to an unrounded double-precision mean that is independent of row order."""
    return try_divide(F.sum(column).cast("double"), F.count(column))
