"""Consecutive row numbering within a small number of groups that may be heavily skewed."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studbook.functions.evaluation import collection_literal
from studbook.llm.columns import named, uniform, unique_column_name
from studbook.session import scratch_table

# Broadcast tables have at most this many rows, plus one for each group and shuffle partition.
MAX_CELLS = 200_000
MIN_CELL_ROWS = 64

# A cell this many times over its target size indicates a hot key rather than random variation.
_SKEW_FACTOR = 4


def count_group_rows(df: DataFrame, group_col: str, n_groups: int) -> list[int]:
    """Count the rows in groups 0 to ``n_groups - 1``. Raise ValueError for any other group."""
    valid_group = F.when(named(group_col).between(0, n_groups - 1), named(group_col))
    sizes = dict(df.groupBy(valid_group).count().collect())
    if None in sizes:
        raise ValueError(
            f"{sizes[None]} rows have no {group_col} from 0 to {n_groups - 1}."
        )
    return [sizes.get(group_id, 0) for group_id in range(n_groups)]


def add_group_row_numbers(
    df: DataFrame,
    group_col: str,
    sizes: Sequence[int],
    keys: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, a zero-based row number within each group, ordered by a hash of ``keys``.

    ``sizes`` comes from ``count_group_rows``. Each group's hash range is split into cells in
    proportion to its size. Rows are numbered within their cell, then offset by the sizes of the
    preceding cells. Cells skewed by a hot key are split further into stripes. Ties are broken by
    the other columns, so the numbering is deterministic across task retries.
    """
    df = df.drop(output_col)
    tie_breakers = [
        named(c) for c, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    base_names = "lot", "cell", "stripe", "before"
    hash_col, cell_col, stripe_col, offset_col = (
        unique_column_name(df, name) for name in base_names
    )
    sort_keys = [F.col(hash_col), F.xxhash64(*tie_breakers)]
    partition_cols = [group_col, cell_col, stripe_col]
    rows_per_cell = max(MIN_CELL_ROWS, math.ceil(sum(sizes) / MAX_CELLS))
    n_cells = collection_literal(
        [math.ceil(size / rows_per_cell) for size in sizes], "array<int>"
    )
    bucketed = df.withColumn(hash_col, uniform(F.lit(output_col), *keys)).withColumns(
        {
            cell_col: F.floor(
                F.col(hash_col) * F.get(n_cells, named(group_col).cast("int"))
            ),
            stripe_col: F.lit(0),
        }
    )

    def count_stripe_rows(stripes_df: DataFrame) -> DataFrame:
        return stripes_df.groupBy(*partition_cols).agg(F.count("*").alias(offset_col))

    counts = scratch_table(count_stripe_rows(bucketed))
    is_skewed = F.col(offset_col) > _SKEW_FACTOR * rows_per_cell
    if not counts.filter(is_skewed).isEmpty():
        skewed_cells = F.broadcast(counts.filter(is_skewed))
        rebalanced = _assign_balanced_ranges(
            bucketed.join(skewed_cells, partition_cols, "left_semi"),
            [named(group_col), *sort_keys],
            stripe_col,
        )
        bucketed = bucketed.join(skewed_cells, partition_cols, "left_anti").unionByName(
            rebalanced
        )
        counts = counts.filter(~is_skewed).unionByName(count_stripe_rows(rebalanced))

    group_window = Window.partitionBy(group_col).orderBy(cell_col, stripe_col)
    offsets = counts.withColumn(
        offset_col, F.sum(offset_col).over(group_window) - F.col(offset_col)
    )
    stripe_row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*sort_keys, *tie_breakers)
    )
    return bucketed.join(F.broadcast(offsets), partition_cols).select(
        *map(named, df.columns),
        (F.col(offset_col) + stripe_row_number - 1).alias(output_col),
    )


def _assign_balanced_ranges(
    df: DataFrame, sort_keys: Sequence[Column], output_col: str
) -> DataFrame:
    """Range-partition evenly by ``sort_keys`` and store the partition id in ``output_col``.

    A unique row id lets identical rows span partitions. It is materialised before the shuffle,
    because a retried task could otherwise send its rows to different partitions.
    """
    with_row_ids = scratch_table(
        df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partitioned = with_row_ids.repartitionByRange(*sort_keys, output_col)
    return scratch_table(partitioned.withColumn(output_col, F.spark_partition_id()))
