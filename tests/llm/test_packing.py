import random
import zlib
from collections import Counter
from struct import pack

import pytest
from tokenizers import Tokenizer

from studbook.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_slots,
)
from studbook.llm.queries import packed_pieces, read_documents
from studbook.operators.rows import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import assert_extra_columns_preserved, with_clashing_columns


def encode_token_ids(*ids: int) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def sequence_lengths(pieces) -> list[int]:
    """Return the sorted sequence lengths, asserting that IDs and offsets are contiguous."""
    loads = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.mark.parametrize("seed", range(30))
def test_histogram_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(
        rng.sample(range(1, 41), rng.randint(1, 25)), k=rng.randrange(300)
    )
    loads = Counter()
    for run in plan_slots([lengths.count(length) for length in range(41)]):
        for slot_index in range(run.n_slots):
            loads[run.first_sequence + slot_index // run.per_sequence] += run.length
    assert sorted(loads.values()) == reference_best_fit(lengths, 40)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    counts = [0] + [rng.randrange(10**11 // length) for length in range(1, 4097)]
    runs = plan_slots(counts)
    assert sum(run.n_slots for run in runs) == sum(counts) and len(runs) < 50_000


def test_packing_matches_best_fit_with_skewed_lengths(spark, in_small_pieces):
    lengths = [7] * 600 + random.Random(1).choices(range(1, 33), k=900)
    rows = [(i % 1000, 0, length) for i, length in enumerate(lengths)]
    pieces = pack_pieces(
        create_local_df(spark, rows, "doc_id long, piece int, length long"), 32
    )
    assert sequence_lengths(pieces) == reference_best_fit(lengths, 32)


def test_splits_only_long_documents_and_packs_edge_case_rows(spark):
    rows = [
        (1, encode_token_ids(5, 6, 7)),
        (2, encode_token_ids(*range(10, 19))),
        (3, None),
        (None, b""),
        (None, b""),
    ]
    encoded = create_local_df(spark, rows, "doc_id long, ids binary")
    pieces = split_into_pieces(with_clashing_columns(encoded), end_id=1, capacity=4)
    assert collect_sorted_rows(pieces) == [
        (1, 0, 0, 4, encode_token_ids(5, 6, 7, 1)),
        (2, 0, 0, 4, encode_token_ids(10, 11, 12, 13)),
        (2, 1, 4, 4, encode_token_ids(14, 15, 16, 17)),
        (2, 2, 8, 2, encode_token_ids(18, 1)),
        (3, 0, 0, 1, encode_token_ids(1)),
        *[(None, 0, 0, 1, encode_token_ids(1))] * 2,
    ]
    packed = pack_pieces(with_clashing_columns(pieces), capacity=4)
    assert sequence_lengths(packed) == [1, 4, 4, 4, 4]
    assert_extra_columns_preserved(packed, "ids", "sequence_id", "offset")
    assert (encode_token_ids(18, 1, 1, 1), [0, 2, 3]) in collect_sorted_rows(
        assemble_sequences(packed), "ids", "offsets"
    )
    assert pack_pieces(pieces.limit(0)).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 5])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            create_local_df(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            4,
        )


def test_packed_pieces_query_on_corpus(spark, corpus_dir, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_documents(spark, corpus_dir), "doc_id", "text"
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(encode_token_ids(*piece_tokens)),
                )
            )
    actual = packed_pieces(spark, corpus_dir)
    assert collect_sorted_rows(actual.drop("sequence_id", "offset")) == expected
    assert sequence_lengths(actual) == reference_best_fit(
        [row[3] for row in expected], 4096
    )
