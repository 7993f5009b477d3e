"""Ranks and running totals that avoid shuffling an entire group to one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studbook.operators.joins import broadcast_if_small, join_lookup

# Values within about 0.1 percent of each other share a bucket. All doubles fit in 1.5 million
# buckets, and the range from 1 to 1,000 in about 6,000.
BUCKETS_PER_LOG_UNIT = 1024


def _log_bucket(value: Column) -> Column:
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)


def histogram(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Return the row count ``n`` for each group and non-null value."""
    return (
        df.filter(F.isnotnull(value))
        .groupBy(*groups, value)
        .agg(F.count("*").alias("n"))
    )


def add_running_totals(
    counts: DataFrame,
    groups: Sequence[str],
    value: str,
    weights: Sequence[str] = ("n",),
    descending: bool = False,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add ``<weight>_before``, the sum over a group's preceding rows, and ``<weight>_total``.

    ``counts`` has one row per group, numeric value and tie-break. The sum is computed in two
    stages: in parallel within log-scale buckets, then across the bucket totals, whose number is
    bounded for any input. Bucketing needs no sampling, so task retries are deterministic.
    """
    sort_key = -F.col(value) if descending else F.col(value)
    bucketed = counts.withColumn("_band", _log_bucket(sort_key.cast("double")))
    bucket_keys = [*groups, "_band"]
    frame = (Window.unboundedPreceding, Window.currentRow)
    by_group = Window.partitionBy(*groups).orderBy("_band")
    whole_group = by_group.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    by_bucket = (
        Window.partitionBy(*bucket_keys)
        .orderBy(sort_key, *tie_break)
        .rowsBetween(*frame)
    )

    bucket_totals = bucketed.groupBy(*bucket_keys).agg(
        *(F.sum(w).alias(w) for w in weights)
    )
    offsets = bucket_totals.select(
        *bucket_keys,
        *(
            (F.sum(w).over(by_group.rowsBetween(*frame)) - F.col(w)).alias(f"_{w}")
            for w in weights
        ),
        *(F.sum(w).over(whole_group).alias(f"{w}_total") for w in weights),
    )
    local_sums = bucketed.withColumns(
        {f"{w}_before": F.sum(w).over(by_bucket) - F.col(w) for w in weights}
    )
    return (
        join_lookup(local_sums, offsets, bucket_keys)
        .withColumns(
            {f"{w}_before": F.col(f"{w}_before") + F.col(f"_{w}") for w in weights}
        )
        .drop("_band", *(f"_{w}" for w in weights))
    )


def rank_by(
    df: DataFrame,
    value: str,
    rank_col: str,
    groups: Sequence[str] = (),
    top: int | None = None,
) -> DataFrame:
    """Add ``rank_col``, the descending rank within each group, with gaps after ties (1, 1, 3).

    Ranks are computed once per distinct value and joined back. A null value gets a null rank.
    If ``top`` is given, only rows up to that rank are kept, including all ties.
    """
    totals = add_running_totals(
        histogram(df, groups, value), groups, value, descending=True
    )
    ranks = totals.select(*groups, value, (F.col("n_before") + 1).alias(rank_col))
    if top is None:
        return join_lookup(df, broadcast_if_small(ranks), [*groups, value], "left")
    return join_lookup(
        df, broadcast_if_small(ranks.filter(F.col(rank_col) <= top)), [*groups, value]
    )


def top_n_per_group(
    df: DataFrame, n: int, groups: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the 1-based row number in ``place``.

    Spark applies the limit within each partition before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def filter_max_rows(df: DataFrame, value: str) -> DataFrame:
    """Return all rows with the maximum value, without ranking or shuffling the rows."""
    return df.filter(F.col(value) == df.select(F.max(value)).scalar())
