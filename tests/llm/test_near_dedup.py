import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from studbook.llm.minhash import N_CHUNKS, N_SYMBOLS, build_index_entries, sketch_texts
from studbook.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from studbook.llm.queries import duplicate_documents, read_documents
from studbook.operators.rows import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    min_component_ids,
    random_words,
    with_clashing_columns,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_near_dedup(rows: list[tuple], width: int) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [set(map(hash, shingles(text, width))) for _, text in rows]

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        passes_size_filter = 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) > 0
        return passes_size_filter and 9 * len(a & b) >= 4 * (len(a) + len(b))

    pairs = itertools.combinations(range(len(rows)), 2)
    components = min_component_ids(
        ids,
        (
            (a, b)
            for a, b in pairs
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
        ),
    )
    return sorted(
        (i, len(s), c, i == c) for i, s, c in zip(ids, shingle_sets, components)
    )


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    edit_positions = rng.sample(range(len(words)), n_edits)
    return [
        random_words(rng, 1)[0] if i in edit_positions else word
        for i, word in enumerate(words)
    ]


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_below_distance_threshold_always_share_a_bucket(spark, chunk_errors):
    rng = np.random.default_rng(chunk_errors)
    error_mask = rng.random((100, N_CHUNKS, 8)).argsort(axis=2) <= chunk_errors
    at_threshold = error_mask.reshape(100, N_SYMBOLS).astype(np.uint8)
    below_threshold = at_threshold.copy()
    for errors in below_threshold:
        errors[rng.choice(errors.nonzero()[0])] = 0
    signatures = np.vstack(
        [np.zeros(N_SYMBOLS, np.uint8), below_threshold, at_threshold]
    ).view("<i8")
    rows = list(enumerate(signatures.tolist()))
    signatures_df = create_local_df(spark, rows, "node long, signature array<long>")
    entries = build_index_entries(signatures_df, chunk_errors)
    candidates = (
        entries.join(entries.filter("node = 0"), "bucket", "left_semi")
        .select("node")
        .distinct()
    )
    assert collect_sorted_rows(candidates) == [(node,) for node in range(101)]


def test_signature_agreement_estimates_jaccard_similarity():
    rng = random.Random(0)
    texts = [random_words(rng, 100) for _ in range(300)]
    overlapping_texts = [
        " ".join(excerpt) for words in texts for excerpt in (words[:90], words[10:])
    ]
    signatures = (
        sketch_texts(pa.array(overlapping_texts), 1)
        .field("signature")
        .flatten()
        .to_numpy()
    )
    first, second = (
        signatures.view(np.uint8).reshape(300, 2, N_SYMBOLS).transpose(1, 0, 2)
    )
    distances = (first != second).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * N_SYMBOLS, abs=1)
    assert distances.std() == pytest.approx(np.sqrt(0.16 * N_SYMBOLS), abs=0.6)


def test_components_match_brute_force_for_clusters_chains_and_borderline_pairs(
    spark, in_small_pieces
):
    rng = random.Random(2)
    tight_cluster_base, loose_cluster_base, passage = (
        random_words(rng, 100) for _ in range(3)
    )
    texts = [
        replace_random_words(rng, tight_cluster_base, rng.randrange(2))
        for _ in range(100)
    ]
    texts += [
        replace_random_words(rng, loose_cluster_base, rng.randint(1, 3))
        for _ in range(60)
    ]
    texts += [passage + random_words(rng, rng.randint(10, 60)) for _ in range(30)]
    texts += itertools.accumulate(
        [2] * 15,
        lambda acc, n_edits: replace_random_words(rng, acc, n_edits),
        initial=passage[::-1],
    )
    for words in (random_words(rng, 53) for _ in range(30)):
        texts += [words, words[: rng.choice([42, 43])]]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    actual = find_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(shingle_words=4, block_rows=6)
    )
    assert collect_sorted_rows(actual) == brute_force_near_dedup(rows, 4)


LONG_TEXT = " ".join(random_words(random.Random(3), 200_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (3, " \n"),
    (4, "A  b"),
    (4, "A  b"),
    (5, "\ta\x0bB\r"),
]
EDGE_CASE_ROWS += [
    (5, "é"),
    (6, "É"),
    (7, "a\xa0b"),
    (8, LONG_TEXT),
    (9, LONG_TEXT + " more"),
]


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (None, "a b"), (None, "c")])
    )
    null_id_rows = [(None, 1, 4, False), (None, 1, None, True)]
    assert (
        collect_sorted_rows(find_near_duplicates(docs))
        == brute_force_near_dedup(EDGE_CASE_ROWS, 5) + null_id_rows
    )
    assert find_near_duplicates(docs.limit(0)).isEmpty()


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    deduplicated = drop_near_duplicates(
        with_clashing_columns(make_documents(spark, [*EDGE_CASE_ROWS, (None, "a b")]))
    )
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        *EDGE_CASE_ROWS[:5],
        *EDGE_CASE_ROWS[7:11],
    ]
    assert_extra_columns_preserved(deduplicated)


def test_duplicate_documents_query_matches_brute_force(spark, corpus_dir):
    rows = collect_sorted_rows(read_documents(spark, corpus_dir), "doc_id", "text")
    assert collect_sorted_rows(
        duplicate_documents(spark, corpus_dir)
    ) == brute_force_near_dedup(rows, 4)
