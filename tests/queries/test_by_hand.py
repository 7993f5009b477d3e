"""Small query tests with hand-computed expected results. All records and payloads are synthetic."""

import math
from datetime import datetime

import pytest

from studbook.queries.registry import QUERIES
from studbook.sources.inputs import (
    ALLOWED_VALUES,
    API_RESPONSES,
    BREED_RECORDS,
    RAW_FILES,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import (
    add_rows,
    breed,
    frame,
    make_landing_records,
    snapshot_file_path,
    raw_file,
    response,
)

SECOND = 1_000_000
PROSE = "a temperament that is written as prose"


@pytest.fixture
def answer(spark):
    def run_query(
        name: str, records=(), files=(), responses=(), allowed=()
    ) -> list[tuple]:
        tables = (BREED_RECORDS, RAW_FILES, API_RESPONSES, ALLOWED_VALUES)
        table_rows = zip(tables, (records, files, responses, allowed))
        input_dfs = {
            table.name: frame(spark, table, list(rows))
            for table, rows in table_rows
            if rows
        }
        return collect_sorted_rows(QUERIES[name](spark, input_dfs))

    return run_query


def breed_with_temperament(id, temperament: str | None, **fields) -> dict:
    return breed(id, temperament=temperament, **fields)


def test_fetch_run_outcomes(answer):
    responses = [
        *[response(1, None, run_id=1, http_status=503)] * 2,
        response(2, [0] * 500, run_id=1, attempt_no=2),
        *(
            response(2 + n, None, run_id=2, attempt_no=n, http_status=None)
            for n in (1, 2, 3)
        ),
        response(6, [0] * 500, run_id=2, attempt_no=3),
        response(7, None, run_id=3, http_status=429, started_at=datetime(2024, 1, 3)),
        response(8, [0] * 500, run_id=4, http_status=404),
        response(9, "{}", run_id=5),
        response(10, [0] * 500, run_id=5, attempt_no=2),
    ]
    assert answer("fetch_run_outcomes", responses=responses) == [
        (1, "a", "2024-01-02", "ok", 2, 200, 2 * SECOND),
        (2, "a", "2024-01-02", "gave_up", 3, None, 5 * SECOND),
        (3, "a", "2024-01-03", "unfinished", 1, 429, (7 - 12 * 3600) * SECOND),
        (4, "a", "2024-01-02", "fatal_http", 1, 404, 8 * SECOND),
        (5, "a", "2024-01-02", "not_array", 1, 200, 9 * SECOND),
    ]


def test_detect_changed_snapshots(answer):
    files = [
        raw_file("1", "[e]"),
        raw_file("3", "[e]"),
        raw_file("4", "[E]"),
        raw_file("5", "[é]"),
    ]
    files += [
        raw_file("2", "", "b"),
        raw_file("2", "[]") | {"file_path": snapshot_file_path("2") + ".tmp"},
    ]
    assert answer("detect_changed_snapshots", files=files) == [
        ("a", "1", None, "first", None),
        ("a", "3", "1", "unchanged", 0),
        ("a", "4", "3", "changed", 0),
        ("a", "5", "4", "changed", 1),
        ("b", "2", None, "first", None),
    ]


def test_schema_drift_report(answer):
    drifted_payload = [
        {"id": "1", "ID": None},
        {"id": 2, "image": {"width": True, "dpi": {"x": 1}}},
    ]
    files = [
        raw_file("1", [{"id": "1"}] * 2),
        raw_file("2", drifted_payload),
        raw_file("0", '[{"id": 1},]'),
    ]
    assert answer("schema_drift_report", files=files) == [
        ("1", "id", "string", 2, True, "1"),
        ("2", "ID", "null", 1, False, "2"),
        ("2", "id", "number", 1, True, "2"),
        ("2", "id", "string", 1, True, "1"),
        ("2", "image", "object", 1, True, "2"),
        ("2", "image.dpi", "object", 1, False, "2"),
        ("2", "image.width", "boolean", 1, True, "2"),
    ]


def test_sex_specific_ranges(answer):
    sex_specific_breed = breed(1, kg="FEMALE: 26-32; 99; Male: 36-30", cm="40-50")
    records = make_landing_records("1", breed(9))
    records += make_landing_records(
        "2", sex_specific_breed, breed(2, kg="Male: 7"), breed(None, cm="?")
    )
    assert answer("sex_specific_ranges", records) == [
        (1, "female", None, None, 26, 32, None, None, 40, 50),
        (1, "male", None, None, 30, 36, None, None, 40, 50),
        (2, "female", None, None, None, None, None, None, 40, 40),
        (2, "male", None, None, 7, 7, None, None, 40, 40),
        (None, "unisex", None, None, 10, 10, None, None, None, None),
    ]


def test_missing_required_fields(answer):
    records = (
        make_landing_records("1", breed("n/a", "\xa0"), breed(2, "\t"))
        + make_landing_records("2", breed(3, None)) * 2
    )
    assert answer("missing_required_fields", records) == [
        ("1", snapshot_file_path("1"), "breed_id", None, None),
        ("1", snapshot_file_path("1"), "breed_name", None, None),
        *[("2", snapshot_file_path("2"), "breed_name", 3, None)] * 2,
    ]


def test_duplicate_breed_ids(answer):
    records = make_landing_records(
        "1", breed(7), breed(8), breed(8), breed(8, origin="X"), *[breed(None)] * 2
    )
    records += make_landing_records(
        "1", breed("007", " Alder "), shard="b"
    ) + make_landing_records("2", breed(7))
    assert answer("duplicate_breed_ids", records) == [
        ("1", 7, 2, 2, 1),
        ("1", 8, 3, 1, 2),
    ]


def test_unaccepted_values(answer):
    groups = [" Spitz", "spitz", "spitz ", "", None]
    records = make_landing_records(
        "1", *(breed(1, breed_group=group) for group in groups)
    )
    records += make_landing_records("3", breed(1, breed_group="spitz"))
    rules = [("breed_group", "Spitz")] * 2 + [
        ("weight.metric", "1"),
        ("source_file", "x"),
    ]
    allowed = [{"field_name": field, "allowed_value": value} for field, value in rules]
    expected = [("breed_group", "spitz", 3, "1", "3")]
    assert answer("unaccepted_values", records, allowed=allowed) == expected


def test_orphan_trait_rows(answer):
    records = make_landing_records(
        "1",
        breed_with_temperament(1, "Calm, shy"),
        breed_with_temperament(2, "bold"),
        breed_with_temperament(None, "keen"),
    )
    records += make_landing_records(
        "2", breed_with_temperament(1, "calm")
    ) * 2 + make_landing_records("3", breed(2), breed(None))
    assert answer("orphan_trait_rows", records) == [(1, "calm", "2"), (1, "shy", "1")]


def test_unit_mismatches(answer):
    weight_in_pounds = breed(1, weight={"imperial": "90-110", "metric": "110 - 90.0"})
    height_mismatch = breed(None, height={"imperial": "10", "metric": "34"})
    within_tolerance = breed(3, height={"imperial": "10", "metric": "33"})
    expected = [("1", 1, "weight", 100.0, 45.359237, True)] * 2
    expected += [("1", None, "height", 34.0, 25.4, False)]
    records = make_landing_records(
        "1", weight_in_pounds, weight_in_pounds, height_mismatch, within_tolerance
    )
    assert_same_rows(answer("unit_mismatches", records), expected)


def test_landing_column_profile(answer):
    names = ["Elm", "Elm", "\xa0Elm ", "elm", "\t", "  ", None]
    profile = answer(
        "landing_column_profile",
        make_landing_records("1", *(breed("🐕", name) for name in names)),
    )
    stats_by_field = {field: tuple(counts) for _, field, *counts in profile}
    assert len(profile) == 24
    assert stats_by_field["name"] == (7, 1, 1, 1, 3, 5)
    assert stats_by_field["id"] == (7, 0, 0, 0, 1, 1)
    assert stats_by_field["image.url"] == (7, 7, 0, 0, 0, None)


def test_dropped_field_audit(answer):
    redundant_record = breed(
        1, species_id=" 2", country_code="XA", country_codes="XA ", bred_for=" "
    )
    informative_record = breed(
        2, country_code="XA", country_codes="xa", reference_image_id="p", bred_for="x"
    )
    records = make_landing_records("1", redundant_record) + make_landing_records(
        "2", redundant_record, informative_record, informative_record
    )
    assert answer("dropped_field_audit", records) == [
        ("1", 1, 0, 0, 0, 0, 0, True),
        ("2", 3, 2, 2, 2, 2, 0, False),
    ]


def test_rejected_trait_tokens(answer):
    records = (
        make_landing_records(
            "1", breed_with_temperament(1, f"{PROSE.upper()}, {PROSE} ,{'x' * 30}")
        )
        * 2
    )
    records += make_landing_records("2", breed_with_temperament(None, f"calm,{PROSE}"))
    assert answer("rejected_trait_tokens", records) == [(PROSE, 38, 3, 1, "1", "2")]


def test_missing_snapshot_days(answer):
    days = ["2024-02-27", "2024-03-02", "2024-03-02", "2024-02-30"]
    records = [record for day in days for record in make_landing_records(day, breed(1))]
    assert answer(
        "missing_snapshot_days",
        records + make_landing_records("2024-02-28", {}, shard="b"),
    ) == [
        ("a", "2024-02-28", "2024-03-01", 3),
        ("b", "2024-02-27", "2024-02-27", 1),
        ("b", "2024-02-29", "2024-03-02", 3),
    ]


def test_adaptive_size_floor(answer):
    records = make_landing_records("3", breed(1), shard="b")
    for day, size in {"1": 20, "2": 19, "4": 18}.items():
        records += make_landing_records(day, *map(breed, [*range(size), 0, None]))
    assert answer("adaptive_size_floor", records) == [
        ("a", "1", 20, None, False),
        ("a", "2", 19, 20, False),
        ("a", "4", 18, 19.5, True),
        ("b", "3", 1, None, False),
    ]


def test_weight_distribution_by_day(answer):
    toy = breed(1, kg="2-3")
    medium = breed(2, life_span=None)
    records = (
        make_landing_records("1", toy, toy, medium)
        + make_landing_records("2", toy)
        + make_landing_records("3", breed(3, kg=None))
    )
    assert answer(
        "weight_distribution_by_day", records + make_landing_records("4", toy)
    ) == [
        ("1", "Medium", 3, 1, 33.3, 10, 10, 10, 0, None, None, None, None),
        ("1", "Toy", 1, 2, 66.7, 2.5, 2, 3, 2, 11, 10, 12, None),
        ("2", "Toy", 1, 1, 100, 2.5, 2, 3, 1, 11, 10, 12, -1),
        ("4", "Toy", 1, 1, 100, 2.5, 2, 3, 1, 11, 10, 12, 1),
    ]


def test_weight_class_transitions(answer):
    before = make_landing_records("1", *map(breed, [1, 2, 3, 4, 5, None]))
    after = [
        breed(1),
        breed(1),
        breed(2),
        breed(3, kg=None),
        breed(4),
        breed(4, kg="50"),
        breed(6),
    ]
    assert answer(
        "weight_class_transitions",
        before + make_landing_records("3", *after, breed(None)),
    ) == [
        ("3", "Medium", "Giant", 1, 0.25),
        ("3", "Medium", "Medium", 2, 0.5),
        ("3", "Medium", "Unclassified", 1, 0.25),
    ]


def breed_with_life_span(id, years: int | None, **fields) -> dict:
    return breed(id, life_span=years and f"{years}-{years}", **fields)


def test_life_span_rank_changes(answer):
    records = make_landing_records(
        "1",
        breed_with_life_span(1, 10),
        breed_with_life_span(None, 12),
        breed_with_life_span(None, 12),
        breed_with_life_span(2, 12),
        breed_with_life_span(2, 5),
    )
    records += make_landing_records(
        "2", breed_with_life_span(1, 10), breed_with_life_span(2, None)
    ) + make_landing_records(
        "3", breed_with_life_span(1, 10), breed_with_life_span(3, 11)
    )
    assert answer("life_span_rank_moves", records) == [
        (1, 3, 4, 2, 1, 4, 2),
        (2, 1, 1, 1, 1, 1, 0),
        (3, 1, 1, 1, 1, 1, 0),
    ]


def test_trend_by_day_and_group(answer):
    points = [("A", 10, 14), ("A", 20, 10), ("A", 30, 12), ("A", 40, None)]
    points += [("a", 10, 9), ("a", 20, 9), (None, 10, 8), (None, 10, 9)]
    records = make_landing_records(
        "1",
        *(
            breed_with_life_span(1, years, cm=str(cm), breed_group=g)
            for g, cm, years in points
        ),
    )
    expected = [("1", "A", 3, -0.5, -0.1, 14.0), ("1", "a", 2, None, 0.0, 9.0)]
    expected += [("1", None, 2, None, None, None)]
    assert_same_rows(answer("trend_by_day_and_group", records), expected)


def test_trait_summary(answer):
    rows = [
        breed_with_temperament(1, "Calm, calm, shy"),
        breed_with_temperament(1, "calm", kg="20"),
        breed_with_temperament(2, PROSE),
    ]
    rows += [
        breed_with_temperament(None, "shy", kg=None),
        breed_with_temperament(3, "bold", life_span=None),
    ]
    assert answer(
        "trait_summary",
        make_landing_records("1", breed_with_temperament(9, "old"))
        + make_landing_records("2", *rows),
    ) == [
        ("bold", 1, 0.25, 3, 10, 40, None),
        ("calm", 2, 0.5, 1, 15, 40, 11),
        ("shy", 2, 0.5, 1, 10, 40, 11),
    ]


def test_top_traits_by_weight_class(answer):
    medium_breeds = [
        breed_with_temperament(1, "a,b,c,d,e,f"),
        breed_with_temperament(1, "a,b,c,d,e,f,g"),
        breed_with_temperament(2, None),
    ]
    other_breeds = [
        breed_with_temperament(3, "a", kg="1"),
        breed_with_temperament(4, "g", kg="1"),
        breed_with_temperament(5, "a", kg=None),
    ]
    expected = [("Medium", "a", 2, 1, 1.0, 4 / 3), ("Toy", "a", 1, 1, 0.5, 2 / 3)]
    expected += [
        ("Toy", "g", 1, 1, 0.5, 1.0),
        *(("Medium", t, 2, 1, 1.0, 2.0) for t in "bcdef"),
    ]
    assert_same_rows(
        answer(
            "top_traits_by_weight_class",
            make_landing_records("1", *medium_breeds, *other_breeds),
        ),
        expected,
    )


def test_breeds_matching_traits(answer):
    matching_fields = {"temperament": "Friendly, LOYAL"}
    rows = [breed_with_life_span(1, 12, **matching_fields)] * 2 + [
        breed_with_life_span(None, 9, **matching_fields),
        breed_with_life_span(2, None, **matching_fields),
    ]
    rows += [
        breed_with_life_span(3, 5, kg=None, **matching_fields),
        breed_with_temperament(4, "loyal"),
        breed_with_temperament(4, "friendly"),
    ]
    rows += [
        breed_with_temperament(5, "very loyal, friendly"),
        breed_with_temperament(6, "loyal, friendly, aloof"),
    ]
    assert answer("breeds_matching_traits", make_landing_records("1", *rows)) == [
        *[(1, "Alder", "Medium", 12, 1)] * 2,
        (2, "Alder", "Medium", None, None),
        (3, "Alder", None, 5, 1),
        (None, "Alder", "Medium", 9, 3),
    ]


def test_group_class_crosstab(answer):
    group_weights = [
        ("Spitz", "45"),
        ("Spitz", "5"),
        ("Spitz", None),
        ("Spitz", None),
        ("spitz", "25"),
    ]
    records = make_landing_records(
        "1",
        *(breed(1, breed_group=g, kg=kg) for g, kg in [*group_weights, (" ", None)]),
    )
    assert answer("group_class_crosstab", records) == [
        ("Spitz", 0, 1, 0, 0, 1, 2, 4, "Small"),
        ("spitz", 0, 0, 0, 1, 0, 0, 1, "Large"),
        (None, 0, 0, 0, 0, 0, 1, 1, None),
    ]


def test_country_group_rollup(answer):
    spitz = {"country_code": "XA", "breed_group": "Spitz"}
    rows = [
        breed_with_life_span(1, 10, **spitz),
        breed_with_life_span(1, 13, kg="20", **spitz),
        breed_with_life_span(None, None, kg=None),
    ]
    records = make_landing_records(
        "1", *rows, breed_with_life_span(2, 20, kg="60", country_code="XA")
    )
    assert answer("country_group_rollup", records) == [
        ("country", "XA", None, 3, 2, 30, 13),
        ("country", None, None, 1, 0, None, None),
        ("country_group", "XA", "Spitz", 2, 1, 15, 11.5),
        ("country_group", "XA", None, 1, 1, 60, 20),
        ("country_group", None, None, 1, 0, None, None),
        ("total", None, None, 4, 2, 30, 13),
    ]


def test_longest_lived_per_country(answer):
    life_spans = [(1, 15), (None, 14), (3, 12), (3, 12), (4, 7), (5, None)]
    rows = [
        breed_with_life_span(*id_and_years, country_code="XA")
        for id_and_years in life_spans
    ]
    records = make_landing_records(
        "1",
        *rows,
        breed_with_life_span(6, 9, country_code="xa"),
        breed_with_life_span(7, 30),
    )
    assert answer("longest_lived_per_country", records) == [
        ("XA", 1, "Alder", 15, 1, 3),
        *[("XA", 3, "Alder", 12, 3, 0)] * 2,
        ("XA", None, "Alder", 14, 2, 2),
        ("xa", 6, "Alder", 9, 1, 0),
    ]


def test_life_span_outliers(answer):
    # Residuals of +5 and -5 years leave the fit unchanged. Over 20 rows, their stddev is sqrt(2.5).
    inliers = [
        breed_with_life_span(1, 14, cm="20"),
        breed_with_life_span(2, 10, cm="60"),
    ] * 9
    records = make_landing_records(
        "1", *inliers, breed_with_life_span(3, 17), breed_with_life_span(None, 7)
    )
    expected = [
        (3, "Alder", 40, 17, 12, math.sqrt(10)),
        (None, "Alder", 40, 7, 12, -math.sqrt(10)),
    ]
    assert_same_rows(answer("life_span_outliers", records), expected)
    assert answer("life_span_outliers", make_landing_records("1", *inliers)) == []


def test_stream_quality_counters(spark, warehouse, tmp_path):
    first_batch = make_landing_records(
        "2", breed(1), breed(2), breed(2), breed(None), breed("n/a", " ")
    )
    late_batch = make_landing_records(
        "2", breed("01", life_span="15-12"), breed(2)
    ) + make_landing_records("1", breed(1))
    for records in (first_batch, late_batch):
        add_rows(tmp_path, BREED_RECORDS, records)
        report_df = QUERIES["stream_quality_counters"](spark, str(tmp_path), warehouse)
    failures = dict(
        inverted_range=1, null_id=2, null_name=1, repeated_id=2, unreadable_integer=1
    )
    assert collect_sorted_rows(report_df) == [
        *(("1", check, 1, 0, "pass") for check in failures),
        *(("2", check, 7, n, "fail") for check, n in failures.items()),
    ]
