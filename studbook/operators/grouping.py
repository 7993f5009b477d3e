"""Aggregation over high-cardinality keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000


def aggregate_in_partitions(
    df: DataFrame, n_rows: int, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate ``df`` by ``keys``, limiting each task to roughly ``ROWS_PER_TASK`` groups.

    Spark sizes partitions by compressed bytes, but narrow rows take dozens of times more space in
    a hash table, so the partition count is derived from ``n_rows`` instead. Rows are pre-aggregated
    per input partition to keep hot keys distributed. ``aggs`` must therefore also be valid when
    applied to their own partial results.
    """
    if n_rows <= ROWS_PER_TASK:
        return df.groupBy(*keys).agg(*aggs)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, math.ceil(n_rows / ROWS_PER_TASK))
    df = df.withColumn("_lane", F.spark_partition_id())
    for stage_keys in ([*keys, "_lane"], keys):
        df = df.repartition(n_partitions, *stage_keys).groupBy(*stage_keys).agg(*aggs)
    return df
