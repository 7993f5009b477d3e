"""Aggregates over non-null pairs. Undefined results are null, never NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from studbook.functions.numbers import finite_or_null


def has_multiple_values(value: Column | str) -> Column:
    """Return whether there are at least two distinct values.

    Floating-point error makes checking for non-zero variance unreliable.
    """
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y), finite_or_null(correlation)
    )


def slope(x: Column | str, y: Column | str) -> Column:
    """Return the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return F.when(
        has_multiple_values(x),
        finite_or_null(F.try_divide(F.covar_pop(x, y), F.var_pop(x))),
    )


def intercept(x: Column | str, y: Column | str) -> Column:
    """Return the y-intercept of the least-squares line."""
    return F.avg(y) - slope(x, y) * F.avg(x)
