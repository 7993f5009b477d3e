import os
from datetime import datetime

import pyarrow as pa
import pyarrow.fs
import pytest
from pyspark.sql import functions as F
from studbook.sources.inputs import RAW_FILES
from tests.comparing import executed_plan, collect_sorted_rows
from tests.samples import frame, snapshot_file_path, write_raw_files, raw_file


def test_payloads_round_trip_byte_for_byte(spark, raw, raw_dir):
    files = [raw_file("1", '\ufeff[ "é🐕\\n" ]\r\n'), raw_file("2", "", shard="B2")]
    raw.write(frame(spark, RAW_FILES, files))
    expected = sorted((file["file_path"], file["payload"]) for file in files)
    assert collect_sorted_rows(raw.read(), "file_path", "payload") == expected
    assert (raw_dir / "shard=a/run_date=1/breeds.json").read_bytes() == files[0][
        "payload"
    ].encode()
    assert not list(raw_dir.rglob("*.tmp"))


def test_write_reports_outcome_per_file(spark, raw, raw_dir):
    write_raw_files(raw_dir, raw_file("1", "[1]"), raw_file("2", "[2]"))
    files = [raw_file("1", "[1]"), raw_file("2", "[9]"), raw_file("3", "[3]")]
    write_results = collect_sorted_rows(
        raw.write(frame(spark, RAW_FILES, files)), "file_path", "outcome"
    )
    assert [outcome for _, outcome in write_results] == [
        "unchanged",
        "replaced",
        "added",
    ]


def test_write_prevents_path_traversal(spark, raw, tmp_path):
    assert raw.write(
        frame(spark, RAW_FILES, [raw_file("1", "[]", shard="a/../..")])
    ).isEmpty()
    assert not list(tmp_path.rglob("*.json"))
    assert raw.read().isEmpty()


def test_read_ignores_non_snapshot_files(raw, raw_dir):
    ignored_paths = [
        f"{snapshot_file_path('2')}.tmp",
        "raw/notes.txt",
        "raw/old/shard=a/run_date=3/breeds.json",
    ]
    write_raw_files(
        raw_dir,
        raw_file("1", "[]"),
        *({"file_path": p, "payload": "[]"} for p in ignored_paths),
    )
    os.utime(raw_dir / "shard=a/run_date=1/breeds.json", (86400, 86400))
    assert collect_sorted_rows(raw.read()) == [
        (snapshot_file_path("1"), datetime(1970, 1, 2), "[]")
    ]


def test_filtered_out_files_are_not_opened(raw, raw_dir):
    write_raw_files(raw_dir, raw_file("1", "[1]"), raw_file("2", "[2]"))
    listing_df = raw.listing()
    (raw_dir / "shard=a/run_date=2/breeds.json").unlink()
    assert listing_df.count() == 2
    filtered_df = listing_df.filter(F.col("file_path") == snapshot_file_path("1"))
    assert collect_sorted_rows(raw.with_payloads(filtered_df), "payload") == [("[1]",)]


def test_large_folder_is_read_in_batches_with_binary_file_source(
    raw, raw_dir, monkeypatch
):
    monkeypatch.setattr("studbook.sources.raw_folder.SHARDS_PER_SCAN", 2)
    monkeypatch.setattr("studbook.sources.raw_folder.FILES_PER_SCAN", 4)
    files = [
        raw_file(day, shard * int(day), shard) for shard in "abcde" for day in "01"
    ]
    write_raw_files(raw_dir, *files)
    expected = [(file["file_path"], file["payload"]) for file in files]
    for result_df in (raw.read(), raw.with_payloads(raw.listing())):
        assert collect_sorted_rows(result_df, "file_path", "payload") == expected
        assert (
            "binaryFile" in (plan := executed_plan(result_df)) and "Arrow" not in plan
        )


def test_file_lookup_does_not_launch_one_task_per_file(spark, raw, raw_dir):
    sc = spark.sparkContext
    n_files = 40 + 4 * spark.sparkContext.defaultParallelism
    write_raw_files(raw_dir, *(raw_file(str(day), "[]") for day in range(n_files)))
    listing_df = raw.listing()
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "lookup")
    try:
        files_df = raw.with_payloads(listing_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert files_df.count() == n_files
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("lookup"))
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        < n_files / 2
    )
