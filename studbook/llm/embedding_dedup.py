"""Find near-duplicate embeddings with cross-polytope LSH and exact cosine verification.

Identical vectors are deduplicated first. Tasks then verify the buckets tile by tile and return link
counts and a spanning forest instead of the pairs. A pair that collides in several buckets is
counted only in the one with the smallest id.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studbook.functions.hashing import fingerprint
from studbook.llm.batches import iter_bounded_slices
from studbook.llm.buckets import (
    Columns,
    count_stripes,
    explode_stripes,
    find_local_components,
    matrix_to_lists,
    map_tiles,
    lists_to_matrix,
    find_shared_buckets,
    assign_stripe,
    get_tile_id,
)
from studbook.llm.cross_polytope import (
    N_PROBES,
    TABLE_SHIFT,
    CrossPolytopeHasher,
    probes_collide,
    normalise_rows,
)
from studbook.llm.vectors import most_common_dimension, is_valid_vector
from studbook.operators.components import connected_components
from studbook.operators.joins import join_lookup
from studbook.session import scratch_table

MIN_COSINE = 0.93
MISS_RATE = 1e-5
STRIPE_ROWS = 512

_COMPONENTS_PER_ROTATION = 2**16


def find_embedding_duplicates(
    df: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = None,
    miss_rate: float = MISS_RATE,
    stripe_rows: int = STRIPE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine`` and,
    when ``within`` names a column, they have the same non-null value in it. Pairs below the
    threshold are never linked. Pairs at the threshold are missed at ``miss_rate``, and more similar
    pairs far less often. ``component_id`` is the smallest id in the row's connected component.

    Null, zero and non-finite vectors are never linked, nor are vectors of different dimensions.
    Duplicate rows link to each other and get the same result. A row with a null ``vec_id`` links
    normally but is kept only if every id in its component is null. Other columns are ignored.
    Empty input produces empty output.
    """
    group = F.lit(0) if within is None else F.col(within)
    is_valid = is_valid_vector(F.col("embedding")) & group.isNotNull()
    keyed = df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(is_valid, fingerprint(group, "embedding")).alias("key"),
        F.xxhash64(group, F.size("embedding")).alias("salt"),
        "embedding",
    )
    vectors = _add_lsh_buckets(_deduplicate_vectors(keyed), min_cosine, miss_rate)
    verified = scratch_table(
        map_tiles(
            _assign_tiles(vectors, stripe_rows),
            partial(_verify_tile, min_cosine),
            "node long, n_links long, root long",
        )
    )

    labels = connected_components(verified.select("root", "node").toDF("a", "b"))
    link_counts = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_vectors = scratch_table(
        vectors.join(link_counts.join(labels, "node"), "node", "left").select(
            "key",
            "least_id",
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("label", "node").alias("label"),
        )
    ).filter(F.col("n_links") > 0)
    min_ids = linked_vectors.groupBy("label").agg(
        F.min("least_id").alias("component_id")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return keyed.join(
        join_lookup(linked_vectors, min_ids, ["label"]), "key", "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _deduplicate_vectors(keyed: DataFrame) -> DataFrame:
    """Assign one ``node`` id per distinct vector in a group, materialised to keep ids stable."""
    vectors = (
        keyed.filter(F.isnotnull("key"))
        .groupBy("key", "salt", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
    )
    return scratch_table(vectors.withColumn("node", F.monotonically_increasing_id()))


def _add_lsh_buckets(
    vectors: DataFrame, min_cosine: float, miss_rate: float
) -> DataFrame:
    """Add ``buckets``: for each table, the vector's home bucket followed by its other probes."""
    hasher = CrossPolytopeHasher.tuned(
        *most_common_dimension(vectors), min_cosine, miss_rate
    )

    @F.arrow_udf("array<long>")
    def compute_buckets(embeddings: pa.Array, salts: pa.Array) -> pa.Array:
        bucket_ids = np.empty((len(salts), hasher.n_tables, N_PROBES), np.int64)
        dims = embeddings.value_lengths().to_numpy()
        for dim in np.unique(dims):
            idx = np.flatnonzero(dims == dim)
            for chunk in iter_bounded_slices(dims[idx], _COMPONENTS_PER_ROTATION):
                unit_vectors = normalise_rows(
                    lists_to_matrix(embeddings.take(idx[chunk]))
                )
                bucket_ids[idx[chunk]] = hasher.buckets(
                    unit_vectors, salts.to_numpy()[idx[chunk]]
                )
        return matrix_to_lists(bucket_ids.reshape(len(bucket_ids), -1))

    return scratch_table(
        vectors.withColumn("buckets", compute_buckets("embedding", "salt"))
    )


def _assign_tiles(vectors: DataFrame, stripe_rows: int) -> DataFrame:
    """Replicate each vector to the tiles in which it is compared.

    Only vectors that share a bucket which is some member's home bucket are shuffled to tiles.
    """
    probes = vectors.select("node", F.posexplode("buckets").alias("nth", "bucket"))
    entries = probes.select(
        "bucket", "node", (F.col("nth") % N_PROBES == 0).alias("is_home")
    )
    members = find_shared_buckets(entries, having=F.bool_or("is_home"))
    n_stripes = count_stripes(F.col("size"), stripe_rows)
    replicated = members.join(vectors, "node").withColumns(
        {
            "stripe": assign_stripe(F.col("node"), n_stripes),
            "other": explode_stripes(n_stripes),
        }
    )
    tile = get_tile_id(
        F.struct("bucket", "salt"), F.col("stripe"), F.col("other")
    ).alias("tile")
    return replicated.select(
        tile, "stripe", "node", "is_home", "copies", "embedding", "buckets"
    )


def _verify_tile(min_cosine: float, tile: pa.RecordBatch) -> Columns | None:
    """Verify the candidate pairs assigned to this tile.

    Return each linked vector's link count and the smallest node id in its local component.
    """
    unit_vectors = normalise_rows(lists_to_matrix(tile["embedding"]))
    is_similar = np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
    if not is_similar.any():
        return None
    tile_id = tile["tile"][0].as_py()
    stripes = tile["stripe"].to_numpy()
    is_home = tile["is_home"].to_numpy(zero_copy_only=False)
    belongs_to_tile = (stripes[:, None] != stripes) | (
        tile_id["low"] == tile_id["high"]
    )
    src, dst = np.nonzero(is_similar & belongs_to_tile & (is_home[:, None] | is_home))

    bucket = tile_id["group"]["bucket"]
    probes = lists_to_matrix(tile["buckets"]).reshape(len(tile), -1, N_PROBES)
    for table in range((bucket >> TABLE_SHIFT) + 1):
        is_new = ~probes_collide(probes[src, table], probes[dst, table], below=bucket)
        src, dst = src[is_new], dst[is_new]
        if not len(src):
            return None

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    has_links = n_links > 0
    roots = find_local_components(nodes, src, dst)
    return {
        "node": nodes[has_links],
        "n_links": n_links[has_links],
        "root": roots[has_links],
    }
