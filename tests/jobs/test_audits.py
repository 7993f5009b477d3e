"""Tests for quarantine, the layer drift audit and unsharded folder imports, on synthetic records."""

import pytest
from studbook.jobs.quarantine import build_with_quarantine, get_lenient_warehouse
from studbook.plans.layer_drift import layer_drift
from studbook.plans.quality import validate_records
from studbook.queries.ingestion import audit_layer_drift
from studbook.sources.inputs import API_RESPONSES, BREED_RECORDS, RAW_FILES
from studbook.sources.schemas import LANDING
from tests.comparing import collect_sorted_rows, shuffled_rows, with_read_count
from tests.samples import (
    breed,
    frame,
    make_landing_records,
    snapshot_file_path,
    raw_file,
    response,
    valid_breeds,
)


def test_quarantines_invalid_records_and_builds_from_valid_ones(spark, warehouse):
    valid_records = valid_breeds()
    invalid_records = [
        breed("n/a"),
        breed(None),
        breed(1, " "),
        breed(4, life_span="12-9"),
    ]
    invalid_records += [breed(5), breed(5, origin="X")]
    rows = make_landing_records(
        "2", *valid_records, *invalid_records
    ) + make_landing_records("2", valid_records[1] | {"id": "02"}, shard="b")
    records_df = frame(
        spark, BREED_RECORDS, rows + make_landing_records("1", breed(5)) * 2
    )
    build_with_quarantine(records_df, warehouse)
    assert build_with_quarantine(records_df, warehouse).count() == records_df.count()

    target = get_lenient_warehouse(warehouse)
    assert collect_sorted_rows(target.read("quarantined_records"), "verdict", "id") == [
        *[("conflict", "5")] * 2,
        ("copy", "02"),
        ("copy", "5"),
        ("inverted_range", "4"),
        ("missing_id", None),
        ("missing_name", "1"),
        ("unreadable", "n/a"),
    ]
    history = collect_sorted_rows(target.read("stage_history"), "run_date", "breed_id")
    assert history == [("1", 5), ("2", 1), ("2", 2), ("2", 3)]
    assert (
        collect_sorted_rows(target.read("table_results"), "status") == [("built",)] * 7
    )
    assert warehouse.table_names() == []


def test_validation_does_not_shuffle_unique_records(spark, large_lookups):
    rows = make_landing_records(
        "1", *(breed(n) for n in range(200)), breed(1), breed(2, "Other")
    )
    validated_df = validate_records(frame(spark, BREED_RECORDS, rows))
    assert shuffled_rows(validated_df, "history") <= 4
    verdict_counts = dict(collect_sorted_rows(validated_df.groupBy("verdict").count()))
    assert verdict_counts == {"accepted": 199, "conflict": 2, "copy": 1}


def test_lenient_build_scans_records_at_most_four_times(spark, warehouse):
    rows = make_landing_records("1", *valid_breeds(), breed(1)) + make_landing_records(
        "2", *valid_breeds(), *[breed(4)] * 2
    )
    records_df, rows_read = with_read_count(frame(spark, BREED_RECORDS, rows))
    build_with_quarantine(records_df, warehouse)
    assert rows_read.value <= 4 * len(rows)

    target = get_lenient_warehouse(warehouse)
    assert collect_sorted_rows(target.read("load_landing"), "run_date", "id") == [
        ("2", n) for n in "1234"
    ]
    assert target.read("load_landing").columns == [*LANDING.names, "run_date"]
    assert target.read("quarantined_records").columns == [
        *LANDING.names,
        "verdict",
        "run_date",
    ]


@pytest.mark.parametrize(
    "files, verdicts, n_landed",
    [
        ([], [], 0),
        ([None], ["accepted", "missing_id"], 0),
        (["loose", "loose"], ["accepted", "copy", "missing_id", "missing_id"], 1),
        (
            [None, snapshot_file_path("1")],
            ["accepted", "accepted", "missing_id", "missing_id"],
            1,
        ),
    ],
)
def test_validates_records_without_run_date(
    spark, warehouse, files, verdicts, n_landed
):
    rows = [breed(n) | {"source_file": file} for file in files for n in (1, None)]
    validated_df = build_with_quarantine(frame(spark, BREED_RECORDS, rows), warehouse)
    assert [
        verdict for (verdict,) in collect_sorted_rows(validated_df, "verdict")
    ] == verdicts
    assert get_lenient_warehouse(warehouse).read("load_landing").count() == n_landed


def test_does_not_fall_back_when_latest_day_has_no_valid_records(spark, warehouse):
    rows = make_landing_records("1", *valid_breeds()) + make_landing_records(
        "2", breed(None)
    )
    build_with_quarantine(frame(spark, BREED_RECORDS, rows), warehouse)
    assert get_lenient_warehouse(warehouse).read("load_landing").isEmpty()


def test_audit_reconciles_each_snapshot_across_layers(spark, warehouse):
    breeds = [breed(n) for n in range(500)]
    day = "2024-01-02"
    modified_breeds = [*breeds[:-1], breed(499, " Alder"), breeds[0]]
    responses = [response(n, breeds, shard=shard) for n, shard in enumerate("abc")]
    files = [raw_file(day, breeds), raw_file(day, modified_breeds, "b")]
    files += [raw_file("1", "[{"), raw_file("2", [])]
    records = make_landing_records(
        day, *(record | {"image": {}} for record in breeds)
    ) + make_landing_records("1", breed(1))
    inputs = {
        "api_responses": frame(spark, API_RESPONSES, responses * 2),
        "raw_files": frame(spark, RAW_FILES, files),
        "breed_records": frame(
            spark,
            BREED_RECORDS,
            records + make_landing_records(day, *breeds, shard="b"),
        ),
    }
    assert collect_sorted_rows(audit_layer_drift(spark, inputs, warehouse)) == [
        (snapshot_file_path("1"), None, "broken", 1, None, None, None),
        (snapshot_file_path("2"), None, "unlogged", 0, 0, 0, 0),
        (snapshot_file_path(day), 0, "current", 500, 500, 0, 0),
        (snapshot_file_path(day, "b"), 1, "different", 500, 501, 2, 1),
        (snapshot_file_path(day, "c"), 2, "missing", 0, None, None, None),
    ]
    assert collect_sorted_rows(
        warehouse.read("drifted_records"), "side", "id", "name", "n_rows"
    ) == [
        ("landing", "499", "Alder", 1),
        ("raw", "0", "Alder", 1),
        ("raw", "499", " Alder", 1),
    ]


def test_drifted_records_without_duplicates_are_not_shuffled(
    spark, large_lookups, monkeypatch
):
    monkeypatch.setattr("studbook.plans.layer_drift.scratch_table", lambda df: df)
    files_df = frame(
        spark, RAW_FILES, [raw_file("1", [*map(breed, range(200)), breed(7)])]
    )
    landing_df = frame(
        spark, BREED_RECORDS, make_landing_records("1", breed(0), breed(200))
    )
    drifted_df = layer_drift(
        frame(spark, API_RESPONSES, []), files_df, landing_df
    ).records
    assert shuffled_rows(drifted_df, "history") <= 4
    expected = [("landing", 1, 1), ("raw", 1, 198), ("raw", 2, 1)]
    assert collect_sorted_rows(drifted_df.groupBy("side", "n_rows").count()) == expected


def test_audit_scans_payloads_once_and_landing_table_twice(spark, warehouse):
    breeds = [breed(n) for n in range(500)]
    day = "2024-01-02"
    layers = [
        (API_RESPONSES, [response(1, breeds)], 1),
        (RAW_FILES, [raw_file(day, breeds)], 1),
        (
            BREED_RECORDS,
            make_landing_records(day, *breeds[1:], breeds[1], breed(500)),
            2,
        ),
    ]
    inputs, rows_read = {}, {}
    for table, rows, _ in layers:
        inputs[table.name], rows_read[table.name] = with_read_count(
            frame(spark, table, rows)
        )
    report_df = audit_layer_drift(spark, inputs, warehouse)
    assert collect_sorted_rows(report_df) == [
        (snapshot_file_path(day), 1, "current", 501, 500, 1, 2)
    ]
    for table, rows, max_scans in layers:
        assert rows_read[table.name].value <= max_scans * len(rows)


@pytest.mark.parametrize("is_large", [False, True])
def test_rows_from_missing_or_corrupt_files_are_counted_but_not_compared(
    spark, warehouse, request, is_large
):
    if is_large:
        request.getfixturevalue("large_lookups")
    files = [raw_file("1", [{}, breed(1), breed(2)]), raw_file("1", [breed(1)])]
    files += [
        raw_file("2", "") | {"payload": None},
        raw_file("4", []) | {"file_path": None},
    ]
    records = make_landing_records(
        "1", {}, {}, {}, breed(1), breed(2), breed(None), *[breed(3)] * 2
    )
    records += make_landing_records("2", breed(1)) + make_landing_records(
        "3", breed(1), breed(1), breed(2)
    )
    records += [breed(1) | {"source_file": file} for file in (None, "loose")]
    responses = [response(1, None), response(2, [{}] * 500) | {"response_id": None}]
    inputs = {
        "api_responses": frame(spark, API_RESPONSES, responses),
        "raw_files": frame(spark, RAW_FILES, files),
        "breed_records": frame(spark, BREED_RECORDS, records),
    }
    assert collect_sorted_rows(audit_layer_drift(spark, inputs, warehouse)) == [
        *[(snapshot_file_path("1"), None, "unlogged", 8, 4, 1, 5)] * 2,
        (snapshot_file_path("2"), None, "broken", 1, None, None, None),
        (snapshot_file_path("3"), None, "missing", 3, None, None, None),
    ]
    assert collect_sorted_rows(
        warehouse.read("drifted_records"), "side", "id", "name", "n_rows"
    ) == [
        ("landing", "3", "Alder", 2),
        ("landing", None, "Alder", 1),
        ("landing", None, None, 2),
        ("raw", "1", "Alder", 1),
    ]
