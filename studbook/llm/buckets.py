"""Split hash buckets of similar items into bounded-size tiles for pairwise comparison.

Pairs are never materialised as rows. Each bucket is hash-partitioned into stripes, and a tile holds
two stripes, so even a skewed bucket with a third of all items becomes many small units of work.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.llm.batches import Batches, release_unused_memory, mark_run_starts
from studbook.operators.joins import join_lookup
from studbook.session import scratch_table

Columns = Mapping[str, np.ndarray]

_OUTPUT_BATCH_ROWS = 10_000


def find_shared_buckets(entries: DataFrame, having: Column | None = None) -> DataFrame:
    """Return the ``(bucket, node, ...)`` entries of multi-entry buckets that satisfy ``having``.

    Buckets with identical entries are deduplicated to the smallest bucket id, and ``weight`` is
    the number of buckets it represents. ``size`` is its entry count and ``leader`` its smallest
    node id.

    Most buckets are singletons, and aggregating them would only cause spill. They are first
    filtered out of a sorted stream, range-partitioned so that a hot bucket can span partitions.
    """
    sorted_entries = entries.repartitionByRange("bucket", "node").sortWithinPartitions(
        "bucket"
    )
    candidates = scratch_table(
        sorted_entries.mapInArrow(_drop_singleton_buckets, entries.schema)
    )
    entry_cols = [name for name in entries.columns if name != "bucket"]
    bucket_stats = candidates.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("node").alias("leader"),
        F.bit_xor(F.xxhash64(*entry_cols)).alias("contents"),
        (F.lit(True) if having is None else having).alias("is_wanted"),
    )
    distinct_buckets = (
        bucket_stats.filter((F.col("size") > 1) & F.col("is_wanted"))
        .groupBy("contents", "size", "leader")
        .agg(F.min("bucket").alias("bucket"), F.count("*").alias("weight"))
    )
    return scratch_table(
        join_lookup(candidates, distinct_buckets.drop("contents"), ["bucket"])
    )


def _drop_singleton_buckets(batches: Batches) -> Batches:
    for batch in batches:
        is_run_start = mark_run_starts(batch["bucket"].to_numpy())
        keep_mask = np.ones(len(batch), bool)
        keep_mask[1:-1] = ~(is_run_start[1:-1] & is_run_start[2:])
        yield batch.filter(keep_mask)


def count_stripes(size: Column, stripe_size: int) -> Column:
    """Return the number of stripes needed to split ``size`` into about ``stripe_size`` each."""
    return F.greatest(F.ceil(size / stripe_size), F.lit(1)).cast("int")


def assign_stripe(item: Column, n_stripes: Column) -> Column:
    """Hash an item to a stripe index."""
    return F.pmod(F.xxhash64(F.lit("stripe"), item), n_stripes).cast("int")


def explode_stripes(n_stripes: Column) -> Column:
    """Generate one row per stripe index."""
    return F.explode(F.sequence(F.lit(0), n_stripes - 1))


def get_tile_id(group: Column, left_stripe: Column, right_stripe: Column) -> Column:
    """Return the tile id for two stripes of a group, regardless of their order."""
    return F.struct(
        group.alias("group"),
        F.least(left_stripe, right_stripe).alias("low"),
        F.greatest(left_stripe, right_stripe).alias("high"),
    )


def map_tiles(
    df: DataFrame,
    compare: Callable[[pa.RecordBatch], Columns | None],
    schema: str,
    prepare: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Apply ``compare`` to the rows of each ``tile`` and return the combined results.

    Unlike ``applyInArrow``, this passes many small tiles to Python in one batch, and ``prepare``
    can preprocess whole batches before they are split into tiles.
    """

    def compare_tiles(batches: Batches) -> Batches:
        results, n_rows = [], 0
        for result in filter(None, map(compare, _iter_tiles(prepare(batches)))):
            results.append(result)
            n_rows += len(next(iter(result.values()))) + 1
            if n_rows >= _OUTPUT_BATCH_ROWS:
                yield _to_record_batch(results)
                results, n_rows = [], 0
        if results:
            yield _to_record_batch(results)
        release_unused_memory()

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_tiles, schema)
    )


def _to_record_batch(results: list[Columns]) -> pa.RecordBatch:
    columns = {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }
    return pa.record_batch(columns)


def _get_leaf_arrays(values: pa.Array) -> list[np.ndarray]:
    if pa.types.is_struct(values.type):
        return [leaf for field in values.flatten() for leaf in _get_leaf_arrays(field)]
    return [values.to_numpy()]


def _iter_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    parts, current_tile = [], None
    for batch in batches:
        keys = _get_leaf_arrays(batch["tile"])
        starts = np.flatnonzero(mark_run_starts(*keys))
        tiles = zip(*(key[starts].tolist() for key in keys))
        for tile, start, stop in zip(
            tiles, starts.tolist(), [*starts[1:].tolist(), len(batch)]
        ):
            if parts and tile != current_tile:
                yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)
                parts = []
            parts.append(batch[start:stop])
            current_tile = tile
    if parts:
        yield pa.concat_batches(parts)


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an array of lists, the inverse of ``lists_to_matrix``."""
    rows = pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
    return rows.cast(pa.list_(rows.type.value_type))


def find_local_components(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of a tile with the smallest node id in its connected component.

    ``src`` and ``dst`` hold the edge endpoints as indices into ``nodes``.
    """
    sorted_nodes, ranks = np.unique(nodes, return_inverse=True)
    src = ranks[src]
    dst = ranks[dst]
    root = np.arange(len(sorted_nodes))
    while (is_unmerged := root[src] != root[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        edge_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root != root[root]).any():
            root = root[root]
    return sorted_nodes[root[ranks]]
