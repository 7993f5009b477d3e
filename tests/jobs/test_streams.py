"""Streaming results must match batch results regardless of micro-batch boundaries and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from studbook.operators.rows import create_local_df
from studbook.queries import streams
from studbook.sources.inputs import API_RESPONSES, BREED_RECORDS, RAW_FILES
from studbook.streaming import files, records, sinks
from tests.comparing import assert_matches_definition, collect_sorted_rows
from tests.samples import (
    add_rows,
    breed,
    make_landing_records,
    snapshot_file_path,
    write_raw_files,
    raw_file,
)

SOURCES = {
    "stream_ingest_snapshots": API_RESPONSES,
    "stream_fetch_health": API_RESPONSES,
    "stream_stage_new_files": RAW_FILES,
    "stream_breed_dimension": BREED_RECORDS,
    "stream_weight_distribution": BREED_RECORDS,
    "stream_quality_counters": BREED_RECORDS,
}


def delete_batch_commit(warehouse, batch_id: int) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits = list(Path(warehouse.path("checkpoints")).glob(f"*/commits/*{batch_id}*"))
    assert commits
    for commit in commits:
        commit.unlink()


@pytest.mark.parametrize("name", SOURCES)
def test_result_is_independent_of_order_batching_file_age_and_replay(
    spark, odd_data, warehouse, tmp_path, name
):
    table = SOURCES[name]
    input_dir = tmp_path / "arrived"
    rows = pq.read_table(odd_data / f"{table.name}.parquet").to_pylist()
    random.Random(7).shuffle(rows)
    for batch_id in range(3):
        add_rows(input_dir, table, rows[batch_id::3], days_old=400 * batch_id)
        result = getattr(streams, name)(spark, str(input_dir), warehouse=warehouse)
        if batch_id == 1:
            delete_batch_commit(warehouse, batch_id)
    assert_matches_definition(result, name, odd_data)


def test_batch_of_duplicate_responses_adds_no_rows(
    spark, odd_data, warehouse, tmp_path
):
    rows = pq.read_table(odd_data / f"{API_RESPONSES.name}.parquet").to_pylist()
    for _ in range(2):
        add_rows(tmp_path, API_RESPONSES, rows)
        result = streams.stream_fetch_health(spark, str(tmp_path), warehouse)
    assert_matches_definition(result, "stream_fetch_health", odd_data)
    assert warehouse.read("live_fetch_health").filter("batch_id > 0").isEmpty()


def test_newer_day_replaces_mart_even_without_classified_weights(
    spark, warehouse, tmp_path
):
    add_rows(tmp_path, BREED_RECORDS, make_landing_records("1", breed(1)))
    assert (
        streams.stream_weight_distribution(spark, str(tmp_path), warehouse).count() == 1
    )
    add_rows(
        tmp_path,
        BREED_RECORDS,
        make_landing_records("2", breed(1, kg=None))
        + make_landing_records("1", breed(2)),
    )
    assert streams.stream_weight_distribution(spark, str(tmp_path), warehouse).isEmpty()


def test_staging_stream_handles_corrupt_empty_and_restored_files(
    raw, raw_dir, warehouse
):
    write_raw_files(
        raw_dir, raw_file("2", [breed(1)]), raw_file("3", "{}"), raw_file("4", "")
    )
    files.start_staging(raw.stream(maxFilesPerTrigger=1), warehouse).awaitTermination()
    write_raw_files(raw_dir, raw_file("1", [breed(2)]), raw_file("5", []))
    os.utime(raw_dir / "shard=a/run_date=1/breeds.json", (86_400, 86_400))
    files.start_staging(raw.stream(), warehouse).awaitTermination()
    assert collect_sorted_rows(
        files.staged_history(warehouse), "breed_id", "run_date"
    ) == [(1, "2"), (2, "1")]
    assert collect_sorted_rows(files.corrupt_files(warehouse)) == [
        (snapshot_file_path("3"),),
        (snapshot_file_path("4"),),
    ]


def test_compaction_does_not_rewrite_unaffected_days(spark, warehouse, monkeypatch):
    monkeypatch.setattr(sinks, "FOLD_AFTER_BATCHES", 2)
    log = sinks.BatchLog.upserting(warehouse, "live_attempts", ["run_date"])
    unaffected_dirs = set()
    for batch_id, day in enumerate("12222"):
        log.add(
            create_local_df(spark, [(day, batch_id)], "run_date string, n long"),
            batch_id,
        )
        unaffected_dirs.add(warehouse.published("live_attempts").folders["0_1"])
    assert collect_sorted_rows(log.read()) == [("1", 0), ("2", 4)]
    assert (
        len(unaffected_dirs) == 1
        and len(warehouse.published("live_attempts").folders) == 3
    )


def test_compaction_preserves_totals_when_batches_are_replayed(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sinks, "FOLD_AFTER_BATCHES", 3)
    log = sinks.BatchLog(
        warehouse, "live_id_tallies", lambda df: df.selectExpr("sum(n) n")
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        log.add(create_local_df(spark, [(10**batch_id,)], "n long"), batch_id)
    assert collect_sorted_rows(log.read()) == [(11111,)]
    assert len(warehouse.published("live_id_tallies").folders) <= 3


def test_running_stream_ingests_new_files(spark, warehouse, tmp_path):
    add_rows(tmp_path, BREED_RECORDS, make_landing_records("2", breed(1, "New")))
    stream_df = BREED_RECORDS.stream(spark, str(tmp_path))
    query = records.start_breed_dimension(
        stream_df, warehouse, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        add_rows(tmp_path, BREED_RECORDS, make_landing_records("1", breed(1, "Old")))
        # Wait twice: the first call may return after a trigger whose listing missed the new file.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    dimension_df = records.breed_dimension(warehouse).read()
    assert collect_sorted_rows(
        dimension_df, "breed_name", "first_seen", "n_records"
    ) == [("New", "1", 2)]
