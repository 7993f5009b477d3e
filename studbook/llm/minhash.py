"""Word shingling, b-bit MinHash signatures, and a pigeonhole index for candidate generation.

A signature is 128 symbols of 8 bits (Li and König, WWW 2010), stored as 16 chunks of one long each.
Signatures are compared by Hamming distance over symbols. At a distance below ``16 * (e + 1)``, some
chunk has at most e mismatches, and masking those positions makes the chunks equal.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from studbook.functions.evaluation import collection_literal
from studbook.llm.batches import sizes_to_offsets, mark_run_starts
from studbook.llm.buckets import matrix_to_lists

N_CHUNKS = 16
CHUNK_SYMBOLS = 8
N_SYMBOLS = N_CHUNKS * CHUNK_SYMBOLS

SKETCH_SCHEMA = "n_shingles long, digest binary, signature array<long>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = np.uint32(
    [[xxh3_64_intdigest(bytes([n])) >> 32 | 1] for n in range(N_SYMBOLS)]
)
_SHINGLES_PER_STEP = 1024
_PAIRS_PER_STEP = 8192


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ values >> np.uint64(32)) * _HASH_MULTIPLIER


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``n_words`` words.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``n_words`` words
    produces one shingle, and a text with no words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
    words = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))

    # Zero-pad each text so that shingles never span two texts and a short text still fills one.
    padded = np.insert(
        hashes[words.indices.to_numpy()[is_word]], np.repeat(offsets[1:], n_words), 0
    )
    shingles = padded
    for shift in range(1, n_words):
        shingles = _mix(shingles[:-1]) + padded[shift:]
    starts = offsets[:-1] + n_words * np.arange(len(texts))
    counts = np.maximum(np.diff(offsets) - n_words + 1, np.diff(offsets) > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count]) for start, count in zip(starts, counts)
    )
    return [values[mark_run_starts(values)] for values in sorted_shingles]


def sketch_texts(texts: pa.Array, n_words: int) -> pa.StructArray:
    """Return each text's shingle set size, 128-bit set digest and signature as ``SKETCH_SCHEMA``."""
    shingle_sets = compute_shingle_sets(texts, n_words)
    min_hashes = np.full((len(shingle_sets), N_SYMBOLS), 2**32 - 1, np.uint32)
    for row_min_hashes, shingles in zip(min_hashes, shingle_sets):
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(high_bits), _SHINGLES_PER_STEP):
            permuted = _PERMUTATIONS * high_bits[start : start + _SHINGLES_PER_STEP]
            np.minimum(row_min_hashes, permuted.min(axis=1), out=row_min_hashes)
    symbols = (_mix(min_hashes.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
    columns = {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
        "signature": matrix_to_lists(symbols.view("<i8")),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def build_index_entries(signatures: DataFrame, chunk_errors: int) -> DataFrame:
    """Return ``(bucket, node)`` for each ``signature`` chunk and mask of ``chunk_errors`` symbols."""
    masks = np.full(
        (math.comb(CHUNK_SYMBOLS, chunk_errors), CHUNK_SYMBOLS), 0xFF, np.uint8
    )
    for mask, masked_positions in zip(
        masks, combinations(range(CHUNK_SYMBOLS), chunk_errors)
    ):
        mask[list(masked_positions)] = 0
    return (
        signatures.select("node", F.posexplode("signature").alias("nth", "chunk"))
        .withColumn(
            "mask",
            F.explode(
                collection_literal(masks.view("<i8").ravel().tolist(), "array<long>")
            ),
        )
        .withColumn(
            "bucket",
            F.xxhash64("nth", "mask", F.col("chunk").bitwiseAND(F.col("mask"))),
        )
        .select("bucket", "node")
    )


def max_signature_distance(similarity: float, miss_rate: float = 1e-7) -> int:
    """Return the Hamming distance exceeded with probability below ``miss_rate`` at ``similarity``."""
    tail_prob = 0.0
    for distance in range(N_SYMBOLS, 0, -1):
        outcome_prob = (1 - similarity) ** distance * similarity ** (
            N_SYMBOLS - distance
        )
        if (
            tail_prob := tail_prob + math.comb(N_SYMBOLS, distance) * outcome_prob
        ) >= miss_rate:
            return distance
    return 0


def find_candidate_pairs(
    left_signatures: np.ndarray,
    right_signatures: np.ndarray,
    chunk_errors: int,
    max_distance: int,
) -> np.ndarray:
    """Return a boolean matrix of the pairs that share a bucket and are within ``max_distance``."""
    left = left_signatures.view(np.uint8)
    right = right_signatures.view(np.uint8)
    is_candidate = np.empty((len(left), len(right)), bool)
    step = 1 + _PAIRS_PER_STEP // (1 + len(right))
    for start in range(0, len(left), step):
        mismatches = np.bitwise_count(
            (left[start : start + step, None] != right).view(np.uint64)
        )
        mismatches_by_chunk = np.ascontiguousarray(mismatches.transpose(2, 0, 1))
        is_within_distance = (
            mismatches_by_chunk.sum(axis=0, dtype=np.uint8) <= max_distance
        )
        is_candidate[start : start + step] = is_within_distance & (
            mismatches_by_chunk.min(axis=0) <= chunk_errors
        )
    return is_candidate
