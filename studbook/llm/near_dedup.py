"""Near-duplicate detection using a multi-index Hamming join of MinHash signatures.

Texts with identical shingle sets are collapsed into one node. Nodes that share a bucket of the
pigeonhole index (see ``minhash``) are candidates, verified on their full sets in two passes:

1. Each node is assigned to a block anchored on its most frequent bucket leader, and every block is
   verified independently. This connects most of a large duplicate cluster with linear work.
2. Buckets that still span several components are joined on their signatures, and cross-component
   candidates are verified, so no edge that could change a component is lost.

A text is shuffled once per block it is compared with, and pairs are never materialised as rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.llm.batches import (
    Batches,
    sizes_to_offsets,
    map_chunks,
    concat_ranges,
    iter_chunk_slices,
)
from studbook.llm.buckets import (
    Columns,
    count_stripes,
    explode_stripes,
    map_tiles,
    lists_to_matrix,
    find_shared_buckets,
    assign_stripe,
    get_tile_id,
)
from studbook.llm.columns import text_or_empty, unique_column_name
from studbook.llm.minhash import (
    N_CHUNKS,
    SKETCH_SCHEMA,
    find_candidate_pairs,
    build_index_entries,
    max_signature_distance,
    compute_shingle_sets,
    sketch_texts,
)
from studbook.operators.components import connected_components
from studbook.operators.joins import broadcast_if_small, join_lookup
from studbook.session import scratch_table

# When sizing blocks, a text with more shingles than this counts as proportionally more rows.
_SHINGLES_PER_ROW = 2048

# Comparing this many times more signatures is cheaper than shuffling them once per bucket.
_MAX_EXTRA_PAIRS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets, at ``shingle_words`` words per
    shingle, is at least ``min_percent`` percent.

    All pairs with a signature distance below ``16 * (chunk_errors + 1)`` are checked, as are most
    beyond it. With ``chunk_errors=1``, the false negative rate is 1 in 70,000 at exactly 80 percent
    similarity and 1 in 25 million at 85 percent. Use ``chunk_errors=2`` for thresholds down to 70
    percent. ``block_rows`` sets the size of each unit of work and never affects the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    chunk_errors: int = 1
    block_rows: int = 256

    @property
    def max_distance(self) -> int:
        """The maximum signature distance at which a pair is worth verifying on its shingle sets."""
        guaranteed_distance = N_CHUNKS * (self.chunk_errors + 1) - 1
        return max(guaranteed_distance, max_signature_distance(self.min_percent / 100))


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component.

    Full texts are compared. A text that is null or has no words matches nothing. Identical rows get
    the same result, and different texts with the same ID are evaluated separately. A row with a
    null ``doc_id`` is matched like any other but is kept only if its component has no non-null ID.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return _label_duplicate_rows(docs, similarity).select(
        "row.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest ID.

    All columns are preserved. Rows with no words belong to no cluster and are always kept.
    """
    clustered = scratch_table(
        _label_duplicate_rows(docs, similarity).filter(F.isnotnull("label"))
    )
    kept_counts = (
        clustered.filter("kept").groupBy("label").agg(F.count("*").alias("n_kept"))
    )
    decision_col_name = unique_column_name(docs, "verdict")
    decision = F.col(decision_col_name)
    decisions = broadcast_if_small(
        join_lookup(clustered, kept_counts, ["label"])
        .filter(~F.col("kept") | (F.col("n_kept") > 1))
        .select(F.struct("row", "label", "kept").alias(decision_col_name))
        .distinct()
    )
    unique_docs = docs.join(decisions, _row_key() == decision.row, "left_anti")
    if (ties := decisions.filter(decision.kept)).isEmpty():
        return unique_docs
    tied_docs = docs.join(ties, _row_key() == decision.row).withColumn(
        decision_col_name, decision.label
    )
    return unique_docs.union(
        tied_docs.dropDuplicates([decision_col_name]).drop(decision_col_name)
    )


def _row_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    )


def _label_duplicate_rows(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return results keyed by ``row``, with a ``label`` for each cluster of more than one row."""
    sketch = map_chunks(
        lambda texts: sketch_texts(texts, similarity.shingle_words),
        text_or_empty(),
        SKETCH_SCHEMA,
    )
    sketches = scratch_table(
        docs.select(_row_key().alias("row"), sketch.alias("sketch")).select(
            "row", "sketch.*"
        )
    )
    nodes = scratch_table(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "signature")
        .agg(
            F.min("row").alias("row"),
            F.min("row.doc_id").alias("least_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    label = F.coalesce("label", F.when(F.col("copies") > 1, F.col("node"))).alias(
        "label"
    )
    clustered = scratch_table(
        nodes.join(_label_nodes(docs, nodes, similarity), "node", "left")
        .select("digest", "least_id", label)
        .filter(F.isnotnull("label"))
    )
    component_ids = clustered.groupBy("label").agg(
        F.min("least_id").alias("component_id")
    )
    component_id = F.coalesce("component_id", "row.doc_id")
    return sketches.join(
        join_lookup(clustered, component_ids, ["label"]), "digest", "left"
    ).select(
        "row",
        "n_shingles",
        "label",
        component_id.alias("component_id"),
        F.col("row.doc_id").eqNullSafe(component_id).alias("kept"),
    )


def _label_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` that has a candidate match."""
    bucket_members = find_shared_buckets(
        build_index_entries(nodes, similarity.chunk_errors)
    )
    initial_nodes = nodes.select(
        "node", "row", "n_shingles", "signature", F.col("node").alias("label")
    )
    node_blocks = _assign_blocks(
        initial_nodes, _select_anchors(bucket_members), similarity.block_rows
    )
    texts = scratch_table(
        docs.select(_row_key().alias("row"), "text")
        .join(broadcast_if_small(node_blocks.select("row", "node")), "row")
        .select("node", "text")
        .dropDuplicates(["node"])
        .join(node_blocks.select("node", "signature"), "node")
    )
    comparer = _Comparer(similarity, similarity.max_distance)

    def merge_components(labelled: DataFrame, tile_assignments: DataFrame) -> DataFrame:
        tiles = tile_assignments.join(texts, "node")
        edges = map_tiles(
            tiles, comparer.confirm_links, "a long, b long", comparer.with_sets
        )
        label_mapping = connected_components(edges).toDF("label", "merged")
        relabelled = join_lookup(labelled, label_mapping, ["label"], "left")
        return relabelled.withColumn("label", F.coalesce("merged", "label")).drop(
            "merged"
        )

    anchors = node_blocks.select("block.anchor", "block.anchor", "block").distinct()
    block_tiles = node_blocks.select(
        "node", "label", F.col("block").alias("tile")
    ).union(anchors)
    labelled = scratch_table(
        merge_components(node_blocks.drop("row", "block"), block_tiles)
    )
    return merge_components(
        labelled, _find_unresolved_block_pairs(bucket_members, labelled, comparer)
    ).select("node", "label")


def _select_anchors(bucket_members: DataFrame) -> DataFrame:
    """Select each node's ``anchor``: its highest-weighted bucket leader, preferring other nodes."""
    votes = bucket_members.groupBy("node", "leader").agg(F.sum("weight").alias("votes"))
    priority = F.struct(F.col("leader") != F.col("node"), "votes", -F.col("leader"))
    return votes.groupBy("node").agg(F.max_by("leader", priority).alias("anchor"))


def _assign_blocks(nodes: DataFrame, anchors: DataFrame, block_rows: int) -> DataFrame:
    """Return the nodes that have an anchor, each assigned to a ``block`` of nodes that share it."""
    anchored_nodes = nodes.join(scratch_table(anchors), "node")
    weighted_rows = F.sum(F.greatest(F.col("n_shingles") / _SHINGLES_PER_ROW, F.lit(1)))
    stripe_counts = anchored_nodes.groupBy("anchor").agg(
        count_stripes(weighted_rows, block_rows).alias("n_stripes")
    )
    block = F.struct(
        "anchor", assign_stripe(F.col("node"), F.col("n_stripes")).alias("stripe")
    )
    with_stripe_counts = join_lookup(anchored_nodes, stripe_counts, ["anchor"])
    return scratch_table(
        with_stripe_counts.select(*nodes.columns, block.alias("block"))
    )


def _find_unresolved_groups(
    bucket_members: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Assign the nodes of buckets that span several components to a comparison ``group``.

    A bucket's ``home`` is its dominant component: the largest one with a node in the bucket. That
    component's nodes are counted in ``n_hosts``; the rest are flagged ``is_guest`` and counted in
    ``n_guests``. A large cluster fills many buckets with mostly the same nodes, so a dominant
    component and all other nodes in its buckets form a single group. If that would produce far more
    pairs than the individual buckets, each bucket forms its own group instead.
    """
    component_sizes = labelled.groupBy("label").count()
    components = join_lookup(labelled, component_sizes, ["label"]).select(
        "node", F.struct("count", "label").alias("component")
    )
    entries = scratch_table(
        bucket_members.select("bucket", "node", "size").join(components, "node")
    )
    mixed_buckets = scratch_table(
        entries.groupBy("bucket", "size", "component")
        .count()
        .groupBy("bucket", "size")
        .agg(
            F.max("component").alias("home"),
            F.max_by("count", "component").alias("n_hosts"),
        )
        .select(
            "bucket",
            "home",
            (F.col("size") - F.col("n_hosts")).alias("n_guests"),
            "n_hosts",
        )
        .filter(F.col("n_guests") > 0)
    )
    is_non_dominant = (F.col("component") != F.col("home")).alias("is_guest")
    non_dominant_nodes = scratch_table(
        join_lookup(entries, mixed_buckets, ["bucket"])
        .filter(is_non_dominant)
        .groupBy("home", "node", "component")
        .agg(F.sum("size").alias("n_pairs"))
    )
    dense_groups = (
        non_dominant_nodes.groupBy("home")
        .agg(F.count("*").alias("n_guests"), F.avg("n_pairs").alias("n_pairs"))
        .withColumn("n_hosts", F.col("home.count"))
        .filter(
            F.col("n_guests") + F.col("n_hosts") <= _MAX_EXTRA_PAIRS * F.col("n_pairs")
        )
    )

    def assign_group(df: DataFrame, bucket: Column) -> DataFrame:
        group = F.struct("home", bucket.alias("bucket")).alias("group")
        return df.select(group, "node", is_non_dominant, "n_guests", "n_hosts")

    component_nodes = components.withColumn("home", F.col("component"))
    by_component = join_lookup(
        component_nodes.unionByName(non_dominant_nodes.drop("n_pairs")),
        dense_groups,
        ["home"],
    )
    by_bucket = join_lookup(
        entries,
        join_lookup(mixed_buckets, dense_groups, ["home"], "left_anti"),
        ["bucket"],
    )
    return assign_group(by_component, F.lit(0).cast("long")).union(
        assign_group(by_bucket, F.col("bucket"))
    )


def _find_unresolved_block_pairs(
    bucket_members: DataFrame, labelled: DataFrame, comparer: "_Comparer"
) -> DataFrame:
    """Return the nodes to verify for each pair of blocks with cross-component candidates.

    Blocks are reassigned with the dominant components as anchors. In each group, the dominant
    component's nodes take the last stripes, which are not compared with each other.
    """
    block_rows = comparer.similarity.block_rows
    groups = scratch_table(_find_unresolved_groups(bucket_members, labelled))
    anchors = groups.groupBy("node").agg(F.max("group.home")["label"].alias("anchor"))
    node_blocks = _assign_blocks(labelled, anchors, block_rows)

    block = F.col("block")
    is_non_dominant = F.col("is_guest")
    n_leading, n_trailing = (
        count_stripes(F.col(name), 2 * block_rows) for name in ("n_guests", "n_hosts")
    )
    leading_stripe = assign_stripe(block, n_leading)
    trailing_stripe = n_leading + assign_stripe(block, n_trailing)
    tile = get_tile_id(F.col("group"), F.col("stripe"), F.col("other")).alias("tile")
    tiles = (
        groups.join(node_blocks, "node")
        .withColumn(
            "stripe", F.when(is_non_dominant, leading_stripe).otherwise(trailing_stripe)
        )
        .withColumn(
            "other",
            explode_stripes(
                F.when(is_non_dominant, n_leading + n_trailing).otherwise(n_leading)
            ),
        )
        .select(tile, "stripe", "node", "label", "block", "signature")
    )
    candidate_blocks = map_tiles(
        tiles, comparer.blocks_to_meet, "node long, anchor long, stripe int"
    )
    blocks = block, F.struct("anchor", "stripe")
    block_pair = F.struct(
        F.least(*blocks).alias("low"), F.greatest(*blocks).alias("high")
    )
    return (
        candidate_blocks.distinct()
        .join(node_blocks, "node")
        .select("node", "label", block_pair.alias("tile"))
    )


@dataclass(frozen=True)
class _Comparer:
    """Executor-side candidate generation and verification for the tiles of both passes."""

    similarity: SimilarityConfig
    max_distance: int

    def _candidates(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        signatures = lists_to_matrix(left["signature"]), lists_to_matrix(
            right["signature"]
        )
        is_candidate = find_candidate_pairs(
            *signatures, self.similarity.chunk_errors, self.max_distance
        )
        return is_candidate & (
            left["label"].to_numpy()[:, None] != right["label"].to_numpy()
        )

    def blocks_to_meet(self, tile: pa.RecordBatch) -> Columns | None:
        """Pair each node in a bucket's tile with the distinct blocks that contain its candidates."""
        stripes = tile["stripe"].to_numpy()
        if (is_left := stripes == stripes[0]).all():
            src, dst = self._candidates(tile, tile).nonzero()
        else:
            left = np.flatnonzero(is_left)
            right = np.flatnonzero(~is_left)
            i, j = self._candidates(tile.take(left), tile.take(right)).nonzero()
            src = np.concatenate([left[i], right[j]])
            dst = np.concatenate([right[j], left[i]])
        if not len(src):
            return None
        anchors, block_stripes = (field.to_numpy() for field in tile["block"].flatten())
        block_keys = np.unique(anchors, return_inverse=True)[1] << 32 | block_stripes
        _, first_rows, block_indices = np.unique(
            block_keys, return_index=True, return_inverse=True
        )
        pair_keys = np.unique(src * len(tile) + first_rows[block_indices[dst]])
        node_rows, block_first_rows = np.divmod(pair_keys, len(tile))
        nodes = tile["node"].to_numpy()
        return {
            "node": nodes[node_rows],
            "anchor": anchors[block_first_rows],
            "stripe": block_stripes[block_first_rows],
        }

    def with_sets(self, batches: Batches) -> Batches:
        """Replace the ``text`` column with a ``shingles`` column of shingle sets."""
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                shingle_sets = compute_shingle_sets(
                    batch["text"][chunk_slice], self.similarity.shingle_words
                )
                offsets = sizes_to_offsets([len(shingles) for shingles in shingle_sets])
                shingle_lists = pa.LargeListArray.from_arrays(
                    offsets, np.concatenate(shingle_sets)
                )
                yield batch[chunk_slice].drop_columns("text").append_column(
                    "shingles", shingle_lists
                )

    def confirm_links(self, tile: pa.RecordBatch) -> Columns | None:
        """Return Jaccard-verified edges between a tile's labels, skipping pairs already connected."""
        is_candidate = np.triu(self._candidates(tile, tile))
        if not is_candidate.any():
            return None
        labels = tile["label"].to_numpy().copy()
        unique_shingles, shingle_ids = np.unique(
            tile["shingles"].flatten().to_numpy(), return_inverse=True
        )
        last_seen_row = np.full(len(unique_shingles), -1, np.int32)
        sizes = np.diff(tile["shingles"].offsets.to_numpy())
        offsets = sizes_to_offsets(sizes)
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            candidates = np.flatnonzero(is_candidate[row] & (labels != labels[row]))
            if len(candidates):
                last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
                is_shared = (
                    last_seen_row[
                        shingle_ids[
                            concat_ranges(offsets[candidates], sizes[candidates])
                        ]
                    ]
                    == row
                )
                intersection = np.add.reduceat(
                    is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
                )
                union = sizes[row] + sizes[candidates] - intersection
                matches = candidates[
                    100 * intersection >= self.similarity.min_percent * union
                ]
                labels_to_merge = labels[np.append(matches, row)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        is_relabelled = labels != tile["label"].to_numpy()
        return {
            "a": labels[is_relabelled],
            "b": tile["label"].to_numpy()[is_relabelled],
        }
