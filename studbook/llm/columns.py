"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a top-level column by name, escaping any dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(2**52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    A separate projection is not enough: Spark inlines it into any lambda that references it and
    then re-evaluates it for every element.
    """
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of counts in O(n log n).

    Each pass doubles the stride between the elements it combines. Appending to an array in an
    ``aggregate`` would copy it once per element.
    """

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(items: Column) -> Column:
        max_power = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_power), items, scan_step)

    return let(values, scan)
