"""Tests for incremental jobs. The malformed payloads are synthetic."""

import json

import pytest
from studbook.jobs.staging import (
    merge_dimension,
    publish_last_good_day,
    replace_history,
    replace_staging,
)
from studbook.queries.history import upsert_breed_dimension
from studbook.sources.inputs import API_RESPONSES, BREED_RECORDS, RAW_FILES
from tests.comparing import collect_sorted_rows
from tests.samples import breed, frame, make_landing_records, raw_file


@pytest.fixture
def archived(spark):
    records = (
        make_landing_records("1", breed(1))
        + make_landing_records("2", breed(2))
        + make_landing_records("2", breed(3), shard="b")
    )
    return frame(spark, BREED_RECORDS, records + make_landing_records("3", breed(4)))


FILES = [raw_file("1", "[{"), raw_file("2", [breed(5), breed(5)]), raw_file("3", [])]
FILES += [raw_file("0", [breed(6)])]
MERGED_IDS = [("1",), ("3",), ("5",), ("5",), ("6",)]


def test_unparseable_integer_blocks_staging_write(spark, warehouse):
    replace_staging(
        frame(spark, BREED_RECORDS, make_landing_records("1", breed(1))), warehouse
    )
    rejected_df = replace_staging(
        frame(spark, BREED_RECORDS, make_landing_records("2", breed("n/a"))), warehouse
    )
    assert collect_sorted_rows(rejected_df, "breed_id") == [(None,)]
    assert collect_sorted_rows(warehouse.read("stage_breeds"), "breed_id") == [(1,)]


def test_overwrites_history_and_exposes_latest_day_as_view(spark, warehouse, archived):
    replace_history(archived, warehouse)
    assert replace_history(archived, warehouse).count() == 4
    assert collect_sorted_rows(spark.table("current_breeds"), "breed_id") == [(4,)]


def test_latest_valid_day_stays_published(spark, warehouse):
    invalid_records = make_landing_records("3", breed(3, name=" "))
    for records in (
        make_landing_records("1", breed(1))
        + make_landing_records("2", breed(2))
        + invalid_records,
        invalid_records,
    ):
        publish_last_good_day(frame(spark, BREED_RECORDS, records), warehouse)
        assert collect_sorted_rows(
            warehouse.read("stage_breeds"), "breed_id", "run_date"
        ) == [(2, "2")]


def test_dimension_merge_is_idempotent_and_order_independent(
    spark, warehouse, stopped_before
):
    rows = make_landing_records("1", breed(1, "Old"), breed(2)) + make_landing_records(
        "2", breed(2), breed(2)
    )
    records_df = frame(
        spark,
        BREED_RECORDS,
        rows + make_landing_records("3", breed(1, None), breed(None)),
    )
    merge_dimension(records_df, warehouse, ["2"])
    with stopped_before("breed_dimension"):
        merge_dimension(records_df, warehouse, ["3"])
    for days in (["3"], ["3"], ["1", "2"]):
        dimension_df = merge_dimension(records_df, warehouse, days)
    columns = [
        "breed_id",
        "breed_name",
        "first_seen",
        "last_seen",
        "days_seen",
        "is_active",
    ]
    assert collect_sorted_rows(dimension_df, *columns) == [
        (1, None, "1", "3", 2, True),
        (2, "Alder", "1", "2", 2, False),
    ]


def test_dimension_upsert_handles_late_arriving_and_rewritten_files(spark, warehouse):
    def upsert(rows: list[dict]) -> list[tuple]:
        inputs = {"breed_records": frame(spark, BREED_RECORDS, rows)}
        dimension_df = upsert_breed_dimension(spark, inputs, warehouse)
        return collect_sorted_rows(
            dimension_df,
            "breed_id",
            "first_seen",
            "last_seen",
            "days_seen",
            "is_active",
        )

    upsert(
        make_landing_records("1", breed(1), breed(2), breed(9))
        + make_landing_records("2", breed(1))
    )
    updated_rows = make_landing_records(
        "1", breed(1), breed(2), breed(4)
    ) + make_landing_records("2", breed(1))
    updated_rows += make_landing_records(
        "2", breed(1), breed(2), breed(3), shard="late"
    )
    expected = [(1, "1", "2", 2, True), (2, "1", "2", 2, True), (3, "2", "2", 1, True)]
    assert upsert(updated_rows) == [*expected, (4, "1", "1", 1, False)]
    version = warehouse.published("breed_dimension").number
    upsert(updated_rows)
    assert warehouse.published("breed_dimension").number == version
