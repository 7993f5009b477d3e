"""Best-fit packing of tokenised documents into training sequences, using a length histogram.

Best-fit decreasing treats pieces of equal length as interchangeable, so it can run on their counts
(Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021). The plan's size
depends on the sequence length, not the corpus. Pieces are assigned to slots by rank within length.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studbook.llm.bpe import ID_BYTES, count_ids
from studbook.llm.columns import named, unique_column_name
from studbook.llm.numbering import count_group_rows, add_group_row_numbers
from studbook.session import scratch_table

SEQUENCE_LENGTH = 4096


class SlotRun(NamedTuple):
    """Slots for equal-length pieces across consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(counts: Sequence[int]) -> list[SlotRun]:
    """Plan a best-fit decreasing packing from a histogram of piece lengths.

    ``counts[n]`` is the number of pieces of length n, and the last index is the capacity.
    Sequences with the same layout are handled as one batch. The plan is bounded because each length
    adds at most two batches and a sequence has fewer than ``sqrt(2 * capacity)`` distinct lengths.
    """
    capacity = len(counts) - 1
    runs = []
    # Each batch is (free space, first sequence, sequence count). The last holds unused sequences.
    batches = [(capacity, 0, sum(counts))]
    for length in range(capacity, 0, -1):
        rank = 0
        while remaining := counts[length] - rank:
            free_space, first_sequence, n_sequences = batches.pop(
                bisect_left(batches, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            n_slots = n_filled * per_sequence
            runs.append(
                SlotRun(
                    length,
                    rank,
                    n_slots,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            insort(
                batches, (free_space - per_sequence * length, first_sequence, n_filled)
            )
            if n_filled < n_sequences:
                insort(
                    batches,
                    (free_space, first_sequence + n_filled, n_sequences - n_filled),
                )
            rank += n_slots
    return runs


def split_into_pieces(
    encoded: DataFrame, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Split documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document's ``ids``, so null or empty ids give length 1. Only
    documents longer than ``capacity`` are split, into full-length pieces and a remainder.
    """
    end_token = F.lit(end_id.to_bytes(ID_BYTES, "little"))
    docs = encoded.select(
        "doc_id", F.concat(F.coalesce("ids", F.lit(b"")), end_token).alias("ids")
    )
    starts = F.sequence(F.lit(0), count_ids(F.col("ids")) - 1, F.lit(capacity))
    ids = F.substring(
        "ids", (F.col("start") * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
    )
    return docs.select("*", F.posexplode(starts).alias("piece", "start")).select(
        "doc_id", "piece", "start", count_ids(ids).alias("length"), ids.alias("ids")
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add gapless, zero-based ``sequence_id`` and ``offset`` to ``split_into_pieces`` output.

    Every row gets its own slot, including duplicates and rows with a null ``doc_id``. Pieces of
    equal length are assigned in hash order. A ``length`` that is null or outside 1 to ``capacity``
    cannot be packed and raises ValueError. Other columns are preserved unless they share a name
    with an output column. Empty input returns an empty result.
    """
    pieces = scratch_table(pieces.drop("sequence_id", "offset"))
    counts = count_group_rows(pieces, "length", capacity + 1)
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have length 0.")
    rank_col = unique_column_name(pieces, "rank")
    run_col = unique_column_name(pieces, "run")
    ranked = add_group_row_numbers(
        pieces, "length", counts, [F.col("doc_id"), F.col("piece")], rank_col
    )

    schema = pa.schema([(field, pa.int64()) for field in SlotRun._fields])
    plan = pa.Table.from_pylist([run._asdict() for run in plan_slots(counts)], schema)
    runs = pieces.sparkSession.createDataFrame(plan).select(
        F.struct("*").alias(run_col)
    )
    run = F.col(run_col)
    slot_idx = F.col(rank_col) - run.first_rank
    sequence_idx = F.call_function("div", slot_idx, run.per_sequence)
    join_condition = (
        (F.col("length") == run.length) & (slot_idx >= 0) & (slot_idx < run.n_slots)
    )
    return ranked.join(F.broadcast(runs), join_condition).select(
        *map(named, pieces.columns),
        (run.first_sequence + sequence_idx).alias("sequence_id"),
        (run.first_offset + slot_idx % run.per_sequence * run.length).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    The offsets mark the boundaries that attention must not cross.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
