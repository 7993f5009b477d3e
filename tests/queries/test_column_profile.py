from studbook.plans.profiling import column_profile
from studbook.sources.inputs import BREED_RECORDS
from tests.comparing import collect_sorted_rows, shuffled_rows
from tests.samples import breed, frame, make_landing_records


def test_recurring_values_are_not_shuffled_once_per_day(spark):
    daily_counts = {f"{day:03d}": 200 + day % 7 for day in range(130)}
    rows = [
        row
        for day, count in daily_counts.items()
        for row in make_landing_records(day, *map(breed, range(count)))
    ]
    profile_df = column_profile(
        frame(spark, BREED_RECORDS, rows).coalesce(2).localCheckpoint()
    )
    assert shuffled_rows(profile_df) < len(rows) / 2
    for field, expected in (
        ("id", daily_counts),
        ("origin", dict.fromkeys(daily_counts, 0)),
    ):
        field_df = profile_df.filter(profile_df["field_name"] == field)
        assert dict(collect_sorted_rows(field_df, "run_date", "n_distinct")) == expected
