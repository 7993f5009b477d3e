"""Approximate aggregations using fixed-size sketches.

Each task builds a sketch of its own rows. Merging a group in one step could send a million tasks'
sketches to a single reducer, so they are merged in two stages: first per salt bucket (``lane``),
then across buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

LANES = 256

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
REGISTERS_LOG2 = 14

# A KLL sketch of this size has a rank error below 0.1 percent with 99 percent confidence.
QUANTILE_SKETCH_SIZE = 4096


def _group_with_salt(rows: DataFrame, group_cols: Sequence[str]) -> GroupedData:
    return rows.withColumn("lane", F.spark_partition_id() % LANES).groupBy(
        *group_cols, "lane"
    )


def build_hll_sketches(
    rows: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's row count ``n`` and a HyperLogLog sketch in place of each column."""
    partial_sketches = _group_with_salt(rows, group_cols).agg(
        F.count("*").alias("n"),
        *(F.hll_sketch_agg(c, REGISTERS_LOG2).alias(c) for c in columns),
    )
    return partial_sketches.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), *(F.hll_union_agg(c).alias(c) for c in columns)
    )


def approximate_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Return each group's exact non-null count ``n`` and approximate ``quantiles``.

    ``value`` must name a double column. Quantiles are observed values, not interpolated ones.
    """
    partial_sketches = _group_with_salt(
        rows.filter(F.isnotnull(value)), group_cols
    ).agg(F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE).alias("sketch"))
    merged = partial_sketches.groupBy(*group_cols).agg(
        F.kll_merge_agg_double("sketch").alias("sketch")
    )
    return merged.select(
        *group_cols,
        F.kll_sketch_get_n_double("sketch").alias("n"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(list(probabilities))).alias(
            "quantiles"
        ),
    )


def find_heavy_hitters(rows: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return each ``item`` in at least ``min_share`` of the ``total`` rows, with its ``count``.

    Counts are estimates, with an error below a tenth of ``min_share``. The threshold is lowered by
    that margin to avoid false negatives, so the result may include false positives with a share as
    low as 0.8 times ``min_share``.
    """
    max_error = min_share / 10
    max_tracked = F.lit(math.ceil(4 / max_error))
    k = F.lit(math.ceil(1 / (min_share - 2 * max_error)))
    partial_sketches = _group_with_salt(rows, []).agg(
        F.call_function("approx_top_k_accumulate", F.col(column), max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("total"),
    )
    # Use one group for all buckets: a global aggregate fails in Spark 4.1 if a task has no sketch.
    merged = partial_sketches.groupBy(F.col("lane") >= 0).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    is_heavy_hitter = F.col("count") >= (min_share - max_error) * F.col("total")
    return merged.select(F.inline(top_items), "total").filter(is_heavy_hitter)
