"""Tests for the BPE encoder against the ``tokenizers`` library. The fuzzed texts are synthetic."""

import itertools
import json
import random
from hashlib import sha256
from pathlib import Path
from struct import pack

import pytest
from tokenizers import Tokenizer, models

from studbook.llm.bpe import (
    decode_ids,
    encode_texts,
    round_trip,
    resolve_tokenizer_path,
)
from studbook.llm.merges import MergeTable, build_trie
from studbook.llm.queries import read_documents, token_round_trip
from studbook.operators.rows import create_local_df
from tests.comparing import executed_plan, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_numbered_documents,
    with_clashing_columns,
)

FRAGMENTS = [*"aaabehtsS'.,;:!?\")|<>1٣éÉßÿ×İΣǰJ中😀"]
FRAGMENTS += [*" \n\t\r\x00\x1c\x85\xa0\u2003\u3000\u0301\u030c"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", " the", "'re", "  "]


def packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_texts_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    path = resolve_tokenizer_path(name)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)]
    texts += [None, "", " " * 999, "ab" * 100_000, "!" * 777, "word " * 300_000]
    texts += [" ".join(map(chr, range(1, 0x3000)))]
    tokenizer = Tokenizer.from_file(path)
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], False, False
        )
    ]
    decoded = tokenizer.decode_batch(ids, skip_special_tokens=False)

    result = decode_ids(
        encode_texts(make_numbered_documents(spark, texts).coalesce(2), path), path
    )
    expected = list(zip(itertools.count(), map(packed, ids), map(len, ids), decoded))
    assert (
        collect_sorted_rows(result, "doc_id", "ids", "n_tokens", "decoded") == expected
    )
    assert (
        collect_sorted_rows(
            round_trip(make_numbered_documents(spark, texts).coalesce(2), path).drop(
                "text"
            )
        )
        == expected
    )
    assert name.startswith("word") or decoded == [text or "" for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoding_matches_pairwise_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        if "".join(pair := tuple(rng.choices(tokens[:9], k=2))) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    words = [
        "".join(word)
        for n in range(1, 10)
        for word in itertools.product("ab", repeat=n)
    ]
    reference_model = models.BPE(vocabulary, merges)
    expected = {
        word: packed([token.id for token in reference_model.tokenize(word)])
        for word in words
    }
    assert MergeTable(vocabulary, merges).encode(words) == expected


def test_trie_compresses_shared_prefix_into_one_edge():
    ((label, children),) = build_trie(["interest", "internal", "interned"]).values()
    assert label == "inter" and len(children) == 2


def test_worker_cache_eviction_does_not_change_ids(
    spark, tokenizer_path, monkeypatch, in_small_pieces
):
    monkeypatch.setattr("studbook.llm.bpe.MEMORY_BYTES", 100)
    texts = [f"again and again word{n % 9} other{n}" for n in range(60)]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded_rows = encode_texts(
        make_numbered_documents(spark, texts).coalesce(1), tokenizer_path
    ).collect()
    assert [row.ids for row in encoded_rows] == [
        packed(tokenizer.encode(text).ids) for text in texts
    ]


def test_encode_and_decode_handle_edge_cases(spark, tokenizer_path):
    docs_df = with_clashing_columns(
        make_documents(spark, [(None, "A dog")] * 2).coalesce(1)
    )
    result = decode_ids(encode_texts(docs_df, tokenizer_path), tokenizer_path)
    assert (
        collect_sorted_rows(result, "doc_id", "n_tokens", "decoded")
        == [(None, 2, "a</w> dog</w>")] * 2
    )
    assert_extra_columns_preserved(result, "ids", "n_tokens", "decoded")
    assert "Exchange" not in executed_plan(result)
    assert encode_texts(make_documents(spark, []), tokenizer_path).isEmpty()

    ids_df = create_local_df(
        spark, [(None,), (packed([0, 99_999, 1]),)], "ids binary"
    ).coalesce(1)
    assert collect_sorted_rows(decode_ids(ids_df, tokenizer_path), "decoded") == [
        ("",),
        ('! "',),
    ]


def test_rejects_tokenizer_with_unsupported_normalizer(spark, tokenizer_path, tmp_path):
    config = json.loads(Path(tokenizer_path).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    (path := tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer"):
        encode_texts(make_documents(spark, []), str(path))


def test_token_round_trip_matches_reference_tokenizer_on_corpus(
    spark, corpus_dir, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_documents(spark, corpus_dir), "doc_id", "text"
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            packed(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert collect_sorted_rows(token_round_trip(spark, corpus_dir)) == expected
