import itertools
import random
import re

import pytest

from studbook.operators.changes import (
    DAYS_PER_BLOCK,
    build_change_feed,
    get_daily_states,
    distinct_over_days,
    build_scd2_history,
)
from studbook.operators.rows import create_local_df
from studbook.operators.snapshots import Calendar
from tests.comparing import assert_same_rows, executed_plan, collect_sorted_rows

SCHEMA = "key int, run_date string, a string, b int"


def test_scd2_version_closes_when_key_changes_or_is_missing(spark):
    rows = [
        (1, "01", None, 1),
        (1, "02", None, 1),
        (1, "04", "x", 1),
        (1, "04", None, 9),
    ]
    rows += [(1, "06", "x", 1), (None, "05", "x", 1)]
    states = get_daily_states(create_local_df(spark, rows, SCHEMA), "key", ["a", "b"])
    history = build_scd2_history(
        states, Calendar(spark, ["01", "02", "04", "05", "06"]), "key"
    )
    assert collect_sorted_rows(history) == [
        (1, 1, "01", "04", False, None, 1),
        (1, 2, "04", "05", False, "x", 1),
        (1, 3, "06", None, True, "x", 1),
    ]


@pytest.mark.parametrize("n_days", [1, DAYS_PER_BLOCK, 2 * DAYS_PER_BLOCK + 1])
def test_change_feed_matches_daily_snapshot_diff(spark, n_days):
    rng = random.Random(n_days)
    days = [f"{day:03d}" for day in range(n_days)]
    records_by_key_day = {
        (key, day): [
            (rng.choice([None, "x", "x"]), rng.choice([1, 1, 2]))
            for _ in range(n_records)
        ]
        for key, day in itertools.product(range(12), days)
        if (n_records := rng.randrange(4))
    }
    expected = []
    for key, (previous_day, current_day) in itertools.product(
        range(12), itertools.pairwise(days)
    ):
        old, new = records_by_key_day.get((key, previous_day)), records_by_key_day.get(
            (key, current_day)
        )
        if old and new:
            changed_columns = [
                c for c, x, y in zip("ab", zip(*old), zip(*new)) if set(x) != set(y)
            ]
            expected += (
                [(current_day, key, "changed", ",".join(changed_columns))]
                if changed_columns
                else []
            )
        elif old or new:
            expected.append((current_day, key, "added" if new else "removed", None))

    rows = [
        (*key_day, *record)
        for key_day, records in records_by_key_day.items()
        for record in records
    ]
    calendar = Calendar(spark, days)
    variants = distinct_over_days(create_local_df(spark, rows, SCHEMA), calendar)
    feed = build_change_feed(variants, calendar, "key", ["b", "a"])
    assert_same_rows(collect_sorted_rows(feed), expected)


def test_change_feed_scales_partition_count_with_value_count(spark, monkeypatch):
    monkeypatch.setattr("studbook.operators.grouping.ROWS_PER_TASK", 100)
    rows = [(key, day, "x", 1) for key in range(1000) for day in "12"] + [
        (5, "2", "x", 2)
    ]
    calendar = Calendar(spark, ["1", "2"])
    variants = distinct_over_days(create_local_df(spark, rows, SCHEMA), calendar)
    feed = build_change_feed(variants, calendar, "key", ["a", "b"])
    partition_counts = re.findall(
        r"hashpartitioning\([^)]*\bhash#[^)]*, (\d+)\)", executed_plan(feed)
    )
    assert min(map(int, partition_counts)) >= 30
    assert collect_sorted_rows(feed) == [("2", 5, "changed", "b")]
