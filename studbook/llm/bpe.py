"""Byte-pair encoding and decoding with a ``tokenizers`` JSON file, without a shuffle.

Texts are split into phrases, usually a word with its leading space. Each worker caches encoded
phrases and, on a cache miss, encodes their distinct words with a trie (see ``merges``). The file's
own normaliser and pre-tokenizer are used, so the ids match the library's for any Unicode text.

Token ids are packed as little-endian unsigned 32-bit integers, the format training loaders read.
"""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from studbook.llm.batches import (
    broadcast_model,
    map_chunks,
    pack_bytes,
    iter_chunk_slices,
    unpack_bytes,
)
from studbook.llm.columns import text_or_empty, unique_column_name
from studbook.llm.merges import MergeTable

ID_BYTES = 4

# When a worker's phrase cache exceeds this size, the newer half of its entries is evicted.
MEMORY_BYTES = 40 * 1024**2

_ENCODE_CHUNK_BYTES = 4 * 1024**2
_TRIE_BYTES = 128 * 1024

# With this pre-tokenizer pattern or ByteLevel's built-in one, no word crosses a phrase boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PHRASE_STARTS = ' \n\r\t.,;:!?")'
_LOCAL_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# In every supported config, a run of these letters after a space is a single word and is
# normalised character by character.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_PHRASE = re.compile(f" [{_PLAIN_LETTERS}]+")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize the full ``text`` and add ``ids`` and ``n_tokens`` columns.

    No special tokens are inserted, and there is no padding or truncation. A special token that
    appears literally in a text is encoded as its id. Null or empty text produces no ids. Rows are
    encoded independently, including duplicates. Other columns are preserved unless they share a
    name with an output column. Empty input produces empty output.
    """
    encoder = broadcast_model(
        docs.sparkSession, _Encoder(_read_definition(tokenizer_path))
    )
    ids = map_chunks(
        lambda texts: encoder.value.encode(texts),
        text_or_empty(),
        "binary",
        _ENCODE_CHUNK_BYTES,
    )
    return docs.withColumn("ids", ids).withColumn("n_tokens", count_ids(F.col("ids")))


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, keeping special tokens.

    As in the library, tokens are joined with spaces if the file defines no decoder, and
    out-of-vocabulary ids are skipped. Null or empty ids decode to an empty string.
    """
    decoder = broadcast_model(
        df.sparkSession, _Decoder(_read_definition(tokenizer_path))
    )
    decoded = map_chunks(lambda ids: decoder.value.decode(ids), F.col("ids"), "string")
    return df.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_ids`` to use one Python worker per task instead of two."""
    definition = _read_definition(tokenizer_path)
    codec = broadcast_model(
        docs.sparkSession, (_Encoder(definition), _Decoder(definition))
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec.value
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    temp_col = unique_column_name(docs, "coded")
    schema = "ids binary, decoded string"
    result = map_chunks(encode_and_decode, text_or_empty(), schema, _ENCODE_CHUNK_BYTES)
    ids = F.col(temp_col).ids
    output_cols = {
        "ids": ids,
        "n_tokens": count_ids(ids),
        "decoded": F.col(temp_col).decoded,
    }
    return docs.withColumn(temp_col, result).withColumns(output_cols).drop(temp_col)


def count_ids(ids: Column) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (F.length(ids) / ID_BYTES).cast("long")


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _with_defaults(definition: dict) -> dict:
    """Fill in the library's default settings without loading the large vocab and merge tables."""
    model = definition["model"]
    empty_tables = {"vocab": {}, "merges": []} if "merges" in model else {}
    tokenizer = Tokenizer.from_str(
        json.dumps(definition | {"model": model | empty_tables})
    )
    resolved = json.loads(tokenizer.to_str())
    resolved["model"] |= {name: model[name] for name in empty_tables}
    return resolved | {"added_tokens": definition.get("added_tokens", [])}


def _read_definition(path: str) -> dict:
    """Load a tokenizer definition and validate that phrase-by-phrase encoding is exact for it."""
    definition = _with_defaults(json.loads(Path(path).read_bytes()))
    model = definition["model"]
    pre_tokenizers = [
        (step["type"], step.get("use_regex") or step.get("pattern", {}).get("Regex"))
        for step in _get_component_steps(definition["pre_tokenizer"], "pretokenizers")
        if not step.get("add_prefix_space")
    ]
    supported = {
        "model": model["type"] == "BPE"
        and not any(
            model[key]
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet()),
        "normalizer": all(
            step in _LOCAL_NORMALISERS
            for step in _get_component_steps(definition["normalizer"], "normalizers")
        ),
        "pre_tokenizer": pre_tokenizers
        in ([("ByteLevel", True)], [("Split", _WORD_PATTERN), ("ByteLevel", None)]),
        "added_tokens": not any(
            set(token["content"]) & set(_PHRASE_STARTS)
            or any(token[key] for key in ("single_word", "lstrip", "rstrip"))
            or (token["normalized"] and definition["normalizer"])
            for token in definition["added_tokens"]
        ),
        "decoder": not definition["decoder"]
        or definition["decoder"]["type"] == "ByteLevel",
    }
    if unsupported := [
        part for part, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(
            f"{path} has unsupported settings in: {', '.join(unsupported)}."
        )
    return definition


def _find_phrase_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of phrase boundaries.

    Texts split between an ASCII letter and punctuation, and between a visible character and
    whitespace.
    """
    is_start = np.isin(np.arange(256), list(_PHRASE_STARTS.encode()))
    idx = np.flatnonzero(is_start[data[2:]]) + 2
    previous = data[idx - 1]
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    after_space = (previous <= 0x20) | (previous >= 0x80) & np.isin(
        data[idx - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[idx] = after_letter | (data[idx] <= 0x20) & ~after_space
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _Encoder:
    """BPE encoder that caches token ids by phrase."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        self._model_json = json.dumps(model)
        self._added = {
            token["content"]: token["id"].to_bytes(ID_BYTES, "little")
            for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        without_model = definition | {"model": model | {"vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(json.dumps(without_model | {"added_tokens": []}))
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        plain_chars = re.findall(
            f"[ {_PLAIN_LETTERS}]", bytes(range(256)).decode("latin-1")
        )
        self._plain_symbols = {
            ord(char): "".join(self._words(char)) for char in plain_chars
        }
        self._phrases = self._ids = pa.array([], pa.binary())

    @cached_property
    def _table(self) -> MergeTable:
        """The merge table, built lazily on the worker because it is much larger than its JSON."""
        model = json.loads(self._model_json)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return MergeTable(model["vocab"], merges, model["end_of_word_suffix"] or "")

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = unpack_bytes(texts)
        phrase_offsets = _find_phrase_offsets(data, text_offsets)
        phrases = pack_bytes(data, phrase_offsets).dictionary_encode()
        ids, id_offsets = unpack_bytes(
            self._recall(phrases.dictionary).take(phrases.indices)
        )
        return pack_bytes(
            ids, id_offsets[np.searchsorted(phrase_offsets, text_offsets)]
        )

    def _recall(self, phrases: pa.Array) -> pa.Array:
        """Look up the token ids of distinct phrases, encoding and caching any misses."""
        if self._phrases.nbytes + self._ids.nbytes > MEMORY_BYTES:
            half = len(self._phrases) // 2
            self._phrases, self._ids = self._phrases[:half], self._ids[:half]
        input_indices = pc.index_in(self._phrases, phrases).fill_null(-1).to_numpy()
        cache_indices = np.full(len(phrases), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        # Sort the cache misses so that phrases with a common prefix share the same small trie.
        miss_indices = np.flatnonzero(cache_indices < 0)
        miss_indices = miss_indices[
            pc.sort_indices(phrases.take(miss_indices)).to_numpy()
        ]
        misses = phrases.take(miss_indices)
        cache_indices[miss_indices] = len(self._phrases) + np.arange(len(misses))
        new_ids = [
            self._encode_phrases(misses[chunk])
            for chunk in iter_chunk_slices(misses, _TRIE_BYTES)
        ]
        self._phrases = pa.concat_arrays([self._phrases, misses])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _encode_phrases(self, phrases: pa.Array) -> pa.Array:
        phrase_bytes = phrases.to_numpy(zero_copy_only=False)
        split_phrases = [
            self._words(phrase.decode(errors="replace")) for phrase in phrase_bytes
        ]
        words = {
            word for phrase in split_phrases for word in phrase
        } - self._added.keys()
        ids = self._table.encode(words) | self._added
        return pa.array(
            [b"".join([ids[word] for word in phrase]) for phrase in split_phrases],
            pa.binary(),
        )

    def _words(self, phrase: str) -> list[str]:
        """Pre-tokenize a phrase into added tokens and words in the byte-level alphabet."""
        if _PLAIN_PHRASE.fullmatch(phrase):
            return [phrase.translate(self._plain_symbols)]
        words = []
        for part in self._added_pattern.split(phrase):
            if part in self._added:
                words.append(part)
            else:
                normalised = (
                    self._normaliser.normalize_str(part) if self._normaliser else part
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalised)
                ]
        return words


class _Decoder:
    """BPE decoder that looks up the bytes of each token id and joins them into text."""

    def __init__(self, definition: dict) -> None:
        added = {token["content"]: token["id"] for token in definition["added_tokens"]}
        self._tokens = {
            token_id: token
            for token, token_id in (definition["model"]["vocab"] | added).items()
        }
        self._byte_level = definition["decoder"] is not None

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing null entry for out-of-vocabulary ids."""
        # Visible Latin-1 bytes map to themselves. The rest map to code points from U+0100, in order.
        symbols = sorted(map(ord, ByteLevel.alphabet()))
        non_printable = [byte for byte in range(256) if byte not in symbols]
        symbol_to_byte = dict(zip(symbols[-len(non_printable) :], non_printable))

        def token_to_bytes(token: str) -> bytes:
            if (
                self._byte_level
                and max(translated := token.translate(symbol_to_byte)) <= "\xff"
            ):
                return translated.encode("latin-1")
            return token.encode()

        tokens = map(self._tokens.get, range(max(self._tokens) + 2))
        return pa.array(
            [token and token_to_bytes(token) for token in tokens], pa.binary()
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, byte_offsets = unpack_bytes(packed_ids)
        tokens = self._spellings.take(
            np.minimum(data.view("<u4"), len(self._spellings) - 1)
        )
        unknown_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        token_offsets = byte_offsets // ID_BYTES
        token_lists = pa.LargeListArray.from_arrays(
            token_offsets - np.searchsorted(unknown_indices, token_offsets),
            tokens.drop_null(),
        )
        joined = pc.binary_join(token_lists, b"" if self._byte_level else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
