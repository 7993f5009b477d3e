"""Cross-document line deduplication using line hashes and per-document keep bitmaps.

Each sufficiently long line is reduced to a 128-bit hash with its document and position. These
records are range-partitioned and sorted, so a line's first occurrence is in the document that keeps
it, and a hot key, such as a line in a third of all documents, is spread over many tasks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from studbook.llm.batches import Batches, mark_run_starts, iter_chunk_slices
from studbook.llm.columns import text_or_empty, unique_column_name
from studbook.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from studbook.session import scratch_table

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_OCCURRENCE_SCHEMA = "high long, low long, document long, text_hash long, position long"
_WORD_BITS = 64
_ALL_KEPT = -1


def _row_key() -> list[Column]:
    """Return a composite document key that also distinguishes different texts with the same ID."""
    document = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return [document.alias("document"), F.xxhash64("text").alias("text_hash")]


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

    Text is split on line feeds. A line's deduplication key is the line with ASCII whitespace
    trimmed and A-Z lowercased. If a key has at least ``min_chars`` code points and appears in at
    least ``min_documents`` documents, the document with the largest ``doc_id`` keeps all of its
    occurrences and the line is removed from the others.

    Every row is returned. Null or empty text counts as one empty line and is left unchanged. Rows
    with the same ``doc_id`` count as one document, and a null ID sorts lowest. Other columns are
    preserved unless they share a name with an output column. Empty input returns an empty
    DataFrame.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_documents))


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``document``, ``text_hash``, ``keep`` and ``n_dropped`` for texts with lines to drop.

    Line n is kept if bit ``n % 64`` of ``keep[n // 64]`` is set. Bitmap words with all bits set are
    omitted.
    """
    texts = docs.select(*_row_key(), text_or_empty().alias("text"))
    occurrences = scratch_table(
        texts.mapInArrow(partial(_hash_lines, min_chars), _OCCURRENCE_SCHEMA)
    )
    sort_keys = ["high", "low", F.desc("document"), "position", "text_hash"]
    candidates = scratch_table(
        occurrences.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_scan_duplicate_lines, min_documents),
            f"{_OCCURRENCE_SCHEMA}, decided boolean",
        )
    )
    dropped_lines = candidates.filter("decided").unionByName(
        _resolve_batch_boundaries(candidates.filter(~F.col("decided")), min_documents)
    )

    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("position") % _WORD_BITS
    )
    word_idx = F.floor(F.col("position") / _WORD_BITS).alias("word")
    drop_masks = dropped_lines.groupBy("document", "text_hash", word_idx).agg(
        F.bit_or(bit_mask).alias("dropped")
    )
    keep_entry = F.struct("word", F.bitwise_not("dropped"))
    return drop_masks.groupBy("document", "text_hash").agg(
        F.map_from_entries(F.collect_list(keep_entry)).alias("keep"),
        F.sum(F.bit_count("dropped")).alias("n_dropped"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply ``build_keep_bitmaps`` output to its source ``docs``; see ``dedup_lines`` for details."""
    bitmaps = scratch_table(bitmaps)
    n_words = bitmaps.agg(F.sum(F.size("keep"))).first()[0] or 0
    bitmap_col_name = unique_column_name(docs, "bitmap")
    lookup = bitmaps.select(F.struct("*").alias(bitmap_col_name))
    bitmap = F.col(bitmap_col_name)
    if n_words <= MAX_BROADCAST_ROWS:
        lookup = F.broadcast(lookup)

    def is_kept(_: Column, position: Column) -> Column:
        word = F.try_element_at(bitmap.keep, F.floor(position / _WORD_BITS))
        return F.bit_get(F.coalesce(word, F.lit(_ALL_KEPT)), position % _WORD_BITS) == 1

    document, text_hash = _row_key()
    text = text_or_empty()
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    deduped_text = F.array_join(F.filter(F.split(text, "\n"), is_kept), "\n")
    output_columns = {
        "text": F.when(bitmap.isNull(), F.col("text")).otherwise(deduped_text),
        "n_lines": (n_newlines + 1).cast("long"),
        "n_dropped": F.coalesce(bitmap.n_dropped, F.lit(0)),
    }
    join_condition = [document == bitmap.document, text_hash == bitmap.text_hash]
    return (
        docs.join(lookup, join_condition, "left")
        .withColumns(output_columns)
        .drop(bitmap_col_name)
    )


def _hash_lines(min_chars: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            docs = batch[chunk_slice]
            lines = pc.split_pattern(pc.ascii_lower(docs["text"]), "\n")
            keys = pc.ascii_trim_whitespace(lines.flatten())
            eligible_indices = np.flatnonzero(
                pc.utf8_length(keys).to_numpy() >= min_chars
            )
            eligible_keys = (
                keys.take(eligible_indices)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            hashes = np.frombuffer(b"".join(map(xxh3_128_digest, eligible_keys)), "<i8")
            doc_indices = lines.value_parent_indices().to_numpy()[eligible_indices]
            yield pa.record_batch(
                {
                    "high": hashes[0::2],
                    "low": hashes[1::2],
                    "document": docs["document"].take(doc_indices),
                    "text_hash": docs["text_hash"].take(doc_indices),
                    "position": eligible_indices
                    - lines.offsets.to_numpy()[doc_indices],
                }
            )


def _scan_duplicate_lines(min_documents: int, batches: Batches) -> Batches:
    """Yield a sorted partition's occurrences to drop, and those a single batch cannot resolve.

    The first and last key of a batch may continue in an adjacent batch. Only their first
    ``min_documents`` documents are ambiguous. These are emitted with ``decided`` set to false, so
    nothing is buffered between batches.
    """

    def with_decided_flag(rows: pa.RecordBatch, decided: bool) -> pa.RecordBatch:
        return rows.append_column("decided", pa.repeat(decided, len(rows)))

    for batch in batches:
        is_new_key = mark_run_starts(batch["high"].to_numpy(), batch["low"].to_numpy())
        key_ids = np.cumsum(is_new_key) - 1
        key_starts = np.flatnonzero(is_new_key)
        running_doc_count = np.cumsum(
            is_new_key | mark_run_starts(batch["document"].to_numpy())
        )
        doc_rank = running_doc_count - running_doc_count[key_starts][key_ids]
        is_frequent = (
            np.maximum.reduceat(doc_rank, key_starts)[key_ids] + 1 >= min_documents
        )

        is_undecided = (doc_rank < min_documents) & (
            (key_ids == 0) | (key_ids == key_ids[-1])
        )
        yield with_decided_flag(
            batch.filter(is_frequent & (doc_rank > 0) & ~is_undecided), True
        )
        yield with_decided_flag(batch.filter(is_undecided), False)


def _resolve_batch_boundaries(undecided: DataFrame, min_documents: int) -> DataFrame:
    """Return the undecided occurrences to drop. Each batch adds only a few documents per key."""
    frequent_keys = (
        undecided.groupBy("high", "low")
        .agg(
            F.count_distinct("document").alias("n_documents"),
            F.max("document").alias("keeper"),
        )
        .filter(F.col("n_documents") >= min_documents)
    )
    duplicates = join_lookup(undecided, frequent_keys, ["high", "low"])
    return duplicates.filter(F.col("document") != F.col("keeper")).select(
        *undecided.columns
    )
