"""Nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Vectors are encoded as 64-bit codes with a learned rotation (iterative quantisation; Gong and
Lazebnik, CVPR 2011), and each of a code's four substrings is indexed. Two codes within a Hamming
radius differ by at most about a quarter of that radius in at least one substring, so probing to
that distance finds every match. Candidates are then reranked by exact distance.

Each index is partitioned into cells by substring prefix, and a query searches only the cells its
probes fall in. Closer true neighbours allow a smaller radius, so fewer cells are searched.
Unstructured vectors require a radius that covers all cells.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.functions.evaluation import collection_literal
from studbook.llm.batches import Batches, sizes_to_offsets, concat_ranges
from studbook.llm.buckets import (
    Columns,
    count_stripes,
    explode_stripes,
    map_tiles,
    lists_to_matrix,
    assign_stripe,
)
from studbook.llm.sampling import sample_distinct
from studbook.llm.vectors import most_common_dimension, is_valid_vector
from studbook.operators.ranking import top_n_per_group
from studbook.operators.rows import create_local_df
from studbook.session import scratch_table

CODE_BITS = 64
SUBSTRING_BITS = 16
N_SUBSTRINGS = CODE_BITS // SUBSTRING_BITS

SAMPLE_ROWS = 4096
PILOT_QUERIES = 200
TARGET_RECALL = 0.99
TILE_ROWS = 4096

_ROTATION_STEPS = 30
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def find_nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and Euclidean ``score`` for each query's top ``k``.

    The rotation is fitted on at most ``sample_rows`` rows, every row is indexed, and the radius is
    calibrated to ``target_recall``. Queries with fewer than ``k`` results are retried with no
    radius limit. Ties are broken by the smaller id, and a query never matches its own id.

    Rows and queries are skipped if the id is null, or if the vector is null, zero, non-finite or
    has a different dimension from most rows. Rows with duplicate ids are separate candidates,
    while queries are deduplicated by id, keeping the minimum vector. Other columns are ignored.
    The result is empty if either input is empty.
    """
    index = build_index(df, sample_rows, tile_rows)
    if index is None:
        return create_local_df(df.sparkSession, [], _RESULT_SCHEMA)
    encoded_queries = index.encode_queries(queries)
    results = scratch_table(
        index.search(encoded_queries, k, index.radius_for(target_recall, k))
    )
    complete_ids = results.filter(F.col("rank") == k).select("query_id")
    retry_queries = scratch_table(
        encoded_queries.join(
            complete_ids, F.col("vec_id") == F.col("query_id"), "left_anti"
        )
    )
    if retry_queries.isEmpty():
        return results
    return results.join(complete_ids, "query_id", "left_semi").union(
        index.search(retry_queries, k, CODE_BITS)
    )


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes mean-centred vectors as one sign bit per column of ``projection``."""

    mean: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_steps: int = _ROTATION_STEPS) -> "BinaryCoder":
        """Fit a rotation of the principal axes that minimises the sample's quantisation error."""
        mean = sample.mean(axis=0)
        axes = np.linalg.svd(sample - mean, full_matrices=False).Vh[:CODE_BITS].T
        reduced = (sample - mean) @ axes
        random_matrix = np.random.default_rng(0).standard_normal((CODE_BITS, CODE_BITS))
        rotation = np.linalg.qr(random_matrix).Q[: axes.shape[1]]
        for _ in range(n_steps):
            svd = np.linalg.svd(
                reduced.T @ np.sign(reduced @ rotation), full_matrices=False
            )
            rotation = svd.U @ svd.Vh
        return cls(mean, axes @ rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary code for each row of ``vectors``."""
        return (
            np.packbits((vectors - self.mean) @ self.projection > 0, axis=1)
            .view("<i8")
            .ravel()
        )

    def with_codes(self, vectors: DataFrame) -> DataFrame:
        """Add a ``code`` column with the binary code of each ``embedding``."""

        @F.arrow_udf("long")
        def encode(embeddings: pa.Array) -> pa.Array:
            return pa.array(self.codes(lists_to_matrix(embeddings)))

        return vectors.withColumn("code", encode("embedding"))


@dataclass(frozen=True)
class HammingIndex:
    """Search index holding the ``vec_id``, ``embedding`` and ``code`` of every valid row."""

    coder: BinaryCoder
    coded: DataFrame
    n_rows: int
    tile_rows: int

    def encode_queries(self, queries: DataFrame) -> DataFrame:
        """Drop invalid queries, deduplicate by id and add binary codes."""
        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("embedding") == len(self.coder.mean)
        )
        deduplicated = valid_queries.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")
        )
        return scratch_table(self.coder.with_codes(deduplicated))

    def radius_for(self, recall: float, k: int, n_pilots: int = PILOT_QUERIES) -> int:
        """Return the smallest Hamming radius that achieves ``recall`` on sampled pilot queries.

        The true neighbours are found by brute force, in one pass over all rows.
        """
        pilot_queries = pa.concat_batches(
            sample_distinct(self.coded, n_pilots).toArrow().to_batches()
        )
        candidates = self.coded.mapInArrow(
            lambda batches: _brute_force_search(pilot_queries, k, batches),
            "pilot long, gap double, bits long",
        )
        hamming_dists = (
            top_n_per_group(candidates, k, ["pilot"], "gap", "bits")
            .toArrow()["bits"]
            .to_numpy()
        )
        return (
            int(np.quantile(hamming_dists, recall, method="higher"))
            if len(hamming_dists)
            else CODE_BITS
        )

    def search(self, queries: DataFrame, k: int, radius: int) -> DataFrame:
        """Return each encoded query's ``k`` nearest neighbours within the Hamming ``radius``."""
        prefix_bits = ((self.n_rows - 1) // self.tile_rows).bit_length()
        prober = _Prober(k, radius, min(prefix_bits, SUBSTRING_BITS))
        postings = self.coded.withColumn(
            "cell", F.explode(_get_probe_cells(prober, [0] * N_SUBSTRINGS))
        )
        probes = queries.withColumn(
            "cell", F.explode(_get_probe_cells(prober, prober.reach))
        )

        def count_cell_stripes(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                count_stripes(F.count("*"), self.tile_rows).alias(output_col)
            )

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            tile = F.struct("cell", "rows", "queries").alias("tile")
            return (
                df.join(F.broadcast(cells), "cell")
                .withColumn(
                    side, assign_stripe(F.struct("vec_id", "code"), F.col(side))
                )
                .withColumn(other_side, explode_stripes(F.col(other_side)))
                .select(
                    tile,
                    F.lit(side == "queries").alias("is_query"),
                    *self.coded.columns
                )
            )

        # There are at most N_SUBSTRINGS * 2 ** SUBSTRING_BITS cells.
        cells = scratch_table(
            count_cell_stripes(postings, "rows").join(
                count_cell_stripes(probes, "queries"), "cell"
            )
        )
        tiles = assign_tiles(postings, "rows", "queries").union(
            assign_tiles(probes, "queries", "rows")
        )
        candidates = map_tiles(
            tiles, prober.search_tile, "query_id long, vec_id long, score double"
        )
        nearest = top_n_per_group(candidates, k, ["query_id"], "score", "vec_id")
        return nearest.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )


def build_index(
    df: DataFrame, sample_rows: int = SAMPLE_ROWS, tile_rows: int = TILE_ROWS
) -> HammingIndex | None:
    """Fit on at most ``sample_rows`` rows and index all valid rows. Return None if none exist."""
    dimension, n_rows = most_common_dimension(_filter_valid_vectors(df))
    if not n_rows:
        return None
    vectors = _filter_valid_vectors(df).filter(F.size("embedding") == dimension)
    sample = (
        sample_distinct(vectors, sample_rows).toArrow().sort_by("place")["embedding"]
    )
    coder = BinaryCoder.fit(lists_to_matrix(sample.combine_chunks()).astype(np.float64))
    return HammingIndex(
        coder, scratch_table(coder.with_codes(vectors)), n_rows, tile_rows
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return vectors.filter(F.isnotnull("vec_id") & is_valid_vector(F.col("embedding")))


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64)).astype(np.int64)


def _brute_force_search(
    pilot_queries: pa.RecordBatch, k: int, batches: Batches
) -> Batches:
    """Yield vector and Hamming distances from each query to a partition's ``k`` nearest rows."""
    query_vectors = lists_to_matrix(pilot_queries["embedding"]).astype(np.float64)
    dists = np.empty((len(pilot_queries), 0))
    hamming_dists = np.empty((len(pilot_queries), 0), np.int64)
    for batch in batches:
        vectors = lists_to_matrix(batch["embedding"]).astype(np.float64)
        # Squared distance minus the query's squared norm, which does not affect the ranking.
        batch_dists = np.square(vectors).sum(axis=1) - 2 * query_vectors @ vectors.T
        batch_dists[
            pilot_queries["vec_id"].to_numpy()[:, None] == batch["vec_id"].to_numpy()
        ] = np.inf
        batch_hamming_dists = _popcount(
            pilot_queries["code"].to_numpy()[:, None] ^ batch["code"].to_numpy()
        )
        dists = np.hstack([dists, batch_dists])
        hamming_dists = np.hstack([hamming_dists, batch_hamming_dists])
        top_k = np.argpartition(dists, min(k, dists.shape[1]) - 1, axis=1)[:, :k]
        dists = np.take_along_axis(dists, top_k, 1)
        hamming_dists = np.take_along_axis(hamming_dists, top_k, 1)
    is_valid = np.isfinite(dists)
    yield pa.record_batch(
        {
            "pilot": is_valid.nonzero()[0],
            "gap": dists[is_valid],
            "bits": hamming_dists[is_valid],
        }
    )


def _build_flip_masks(n_bits: int, max_flipped: int) -> np.ndarray:
    """Return all masks of width ``n_bits`` with at most ``max_flipped`` bits set."""
    masks = np.arange(2**n_bits)
    return masks[_popcount(masks) <= max_flipped]


@dataclass(frozen=True)
class _Prober:
    """Multi-index prober. A cell id is a substring's index followed by its top ``prefix_bits``."""

    k: int
    radius: int
    prefix_bits: int

    @property
    def suffix_bits(self) -> int:
        return SUBSTRING_BITS - self.prefix_bits

    @cached_property
    def reach(self) -> list[int]:
        """Pigeonhole bound on bit errors per substring. One more in each exceeds the radius."""
        return [(self.radius - i) // N_SUBSTRINGS for i in range(N_SUBSTRINGS)]

    @cached_property
    def _suffix_flips(self) -> list[np.ndarray]:
        return [
            _build_flip_masks(self.suffix_bits, max_errors)
            for max_errors in range(self.reach[0] + 1)
        ]

    def search_tile(self, tile: pa.RecordBatch) -> Columns | None:
        """Return each query's nearest rows in the tile, skipping matches of earlier substrings."""
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        if is_query.all() or not is_query.any():
            return None
        substring_idx = tile["tile"][0]["cell"].as_py() >> self.prefix_bits
        ids = tile["vec_id"].to_numpy()
        codes = tile["code"].to_numpy()
        vectors = lists_to_matrix(tile["embedding"]).astype(np.float64)
        substrings = codes.view("<u2").reshape(-1, N_SUBSTRINGS).T.astype(np.int64)
        prefixes, suffixes = np.divmod(substrings[substring_idx], 2**self.suffix_bits)

        postings = np.flatnonzero(~is_query)
        postings = postings[np.argsort(suffixes[postings])]
        sizes = np.bincount(suffixes[postings], minlength=2**self.suffix_bits)
        starts = sizes_to_offsets(sizes)
        remaining_errors = self.reach[substring_idx] - _popcount(
            prefixes ^ prefixes[postings[0]]
        )

        results = []
        for query in np.flatnonzero(is_query):
            probes = suffixes[query] ^ self._suffix_flips[remaining_errors[query]]
            hits = postings[concat_ranges(starts[probes], sizes[probes])]
            hits = hits[_popcount(codes[hits] ^ codes[query]) <= self.radius]
            for prev_substring, max_errors in zip(
                substrings[:substring_idx], self.reach
            ):
                hits = hits[
                    _popcount(prev_substring[hits] ^ prev_substring[query]) > max_errors
                ]
            hits = hits[ids[hits] != ids[query]]
            scores = np.sqrt(np.square(vectors[hits] - vectors[query]).sum(axis=1))
            top_k = np.lexsort((ids[hits], scores))[: self.k]
            results.append(
                (np.full(len(top_k), ids[query]), ids[hits[top_k]], scores[top_k])
            )
        return dict(
            zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
        )


def _get_probe_cells(prober: _Prober, max_errors: list[int]) -> Column:
    """Return the cells within ``max_errors`` bits of each substring prefix of ``code``."""

    def get_substring_cells(substring_idx: int) -> Column:
        shifted = F.shiftrightunsigned(
            "code", substring_idx * SUBSTRING_BITS + prober.suffix_bits
        )
        base_cell = shifted.bitwiseAND(2**prober.prefix_bits - 1) + (
            substring_idx << prober.prefix_bits
        )
        masks = collection_literal(
            _build_flip_masks(prober.prefix_bits, max_errors[substring_idx]).tolist(),
            "array<long>",
        )
        return F.transform(masks, lambda mask: base_cell.bitwiseXOR(mask))

    return F.concat(*map(get_substring_cells, range(N_SUBSTRINGS)))
