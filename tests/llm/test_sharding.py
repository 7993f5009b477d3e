import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from studbook.llm.numbering import count_group_rows, add_group_row_numbers
from studbook.llm.queries import document_shards, read_documents
from studbook.llm.sharding import (
    assign_shards,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    with_clashing_columns,
)


@pytest.fixture
def keys(spark):
    return spark.range(20_000).toDF("doc_id")


def assert_contiguous_positions(assignments: list[tuple[int, int]]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, n) for shard in sorted(shard_sizes) for n in range(shard_sizes[shard])
    ]


def test_shard_sizes_follow_weights_and_slots_are_contiguous(keys):
    assignments = collect_sorted_rows(
        assign_shards(keys, [1, 0, 6, 3]), "shard", "slot"
    )
    assert_contiguous_positions(assignments)
    shard_fractions = {
        shard: n / len(assignments)
        for shard, n in Counter(s for s, _ in assignments).items()
    }
    assert shard_fractions == pytest.approx({0: 0.1, 2: 0.6, 3: 0.3}, abs=0.012)


def test_resharding_minimises_row_movement(keys):
    moved_rows = find_moved_rows(keys, 9, 10).toPandas()
    assert set(moved_rows.to_shard) == {9} and len(moved_rows) == pytest.approx(
        2000, rel=0.1
    )
    assert set(find_moved_rows(keys, 4, [1, 0, 1, 1]).toPandas().from_shard) == {1}
    assert set(find_moved_rows(keys, 4, [1, 1, 2, 1]).toPandas().to_shard) == {2}


def test_assignment_is_independent_of_partitioning_and_integer_key_width(keys):
    int_keys = keys.select(F.col("doc_id").cast("int")).repartition(13)
    assert collect_sorted_rows(assign_shards(int_keys, 5)) == collect_sorted_rows(
        assign_shards(keys, 5)
    )


def test_skewed_group_is_numbered_across_partitions(keys, in_small_pieces):
    df = keys.withColumn("group", (F.col("doc_id") < 0).cast("int"))
    ranked = add_group_row_numbers(
        df, "group", count_group_rows(df, "group", 1), [F.col("doc_id")], "n"
    )
    actual = ranked.select("n", F.spark_partition_id()).collect()
    assert sorted(n for n, _ in actual) == list(range(20_000))
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 6000


def test_skewed_key_is_numbered_across_partitions(keys, in_small_pieces):
    doc_id = F.col("doc_id")
    skewed_text = F.greatest(doc_id % 100, F.lit(95)).cast("string").alias("text")
    df = with_clashing_columns(
        keys.select(F.when(doc_id % 2 == 0, doc_id), skewed_text)
    )
    df = df.toDF("doc_id", *df.columns[1:])
    assigned = assign_shards(df, 3)
    actual = sorted(
        assigned.select("shard", "slot", "doc_id", F.spark_partition_id()).collect()
    )
    assert_contiguous_positions([(shard, slot) for shard, slot, _, _ in actual])
    slots, partition_ids = zip(
        *((slot, partition_id) for _, slot, key, partition_id in actual if key is None)
    )
    assert slots == tuple(range(slots[0], slots[0] + 10_000))
    assert max(Counter(partition_ids).values()) < 7000
    assert_extra_columns_preserved(assigned, "shard", "slot")

    columns = "shard", "slot", "doc_id", "text"
    assert collect_sorted_rows(
        assign_shards(df.repartition(3), 3), *columns
    ) == collect_sorted_rows(assigned, *columns)


def test_handles_edge_case_rows(spark):
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (1, "x" * 1_000_000), (2, "b")]
    assigned = assign_shards(with_clashing_columns(make_documents(spark, rows)), 3)
    assert_contiguous_positions(collect_sorted_rows(assigned, "shard", "slot"))
    assert len(
        set(collect_sorted_rows(assigned, "doc_id", "shard"))
    ) == 3 and assigned.count() == len(rows)
    assert_extra_columns_preserved(assigned, "shard", "slot")
    assert assign_shards(make_documents(spark, []), 3).isEmpty()


@pytest.mark.parametrize("shards", [0, [], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_shard_weights(spark, shards):
    with pytest.raises(ValueError):
        shard_for_key(F.col("doc_id"), shards)


def test_each_output_file_contains_consecutive_slots(keys, tmp_path):
    write_shards(assign_shards(keys, 3), str(tmp_path / "shards"))
    files = [
        pq.ParquetFile(path).read()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, files)) == 20_000
    for slots in (file["slot"].to_pylist() for file in files):
        assert slots == list(range(slots[0], slots[-1] + 1))


def test_document_shards_query_on_corpus(spark, corpus_dir):
    actual = document_shards(spark, corpus_dir).collect()
    texts = dict(
        collect_sorted_rows(read_documents(spark, corpus_dir), "doc_id", "text")
    )
    assert_contiguous_positions([(row.shard, row.slot) for row in actual])
    assert all(
        row.grown_shard in (row.shard, 40) and 0 <= row.shard < 40 for row in actual
    )
    assert {row.doc_id: (row.size, row.text_crc32) for row in actual} == {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
