"""Hashes of wide values, so that comparisons shuffle 16 bytes instead of the full text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_hash(*columns: Column | str, seed: int = 0) -> Column:
    """Return a null-aware 64-bit hash.

    Unlike plain ``xxhash64``, it distinguishes ``(null, 'a')`` from ``('a', null)``.
    """
    parts = [part for column in columns for part in (F.isnull(column), column)]
    return F.xxhash64(F.lit(seed), *parts)


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash. Collision probability is about 1e-15 for a trillion distinct rows."""
    return F.struct(
        value_hash(*columns, seed=1).alias("high"),
        value_hash(*columns, seed=2).alias("low"),
    )
