"""Breed history and change tracking. ``history`` holds the staged rows for all run dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studbook.functions.hashing import value_hash
from studbook.functions.paths import run_date_of
from studbook.functions.statistics import intercept, pearson, slope
from studbook.operators.changes import (
    build_change_feed,
    get_daily_states,
    distinct_over_days,
    build_scd2_history,
)
from studbook.operators.ranking import rank_by
from studbook.operators.rows import drop_null_rows
from studbook.operators.snapshots import Calendar
from studbook.plans.marts import (
    HEIGHT,
    LIFE_SPAN,
    WEIGHT,
    weight_class_totals,
    with_class_shares,
)
from studbook.plans.staging import (
    NUMERIC_TEXT_COLUMNS,
    STAGED_COLUMNS,
    TEXT_SOURCES,
    WEIGHT_CLASSES,
    with_clean_text_columns,
    with_numeric_columns,
)
from studbook.session import scratch_table

# Breed attributes tracked in versions and dimensions. Conflicts resolve to the greatest tuple.
STATE = ["breed_name", "breed_group", LIFE_SPAN, WEIGHT, HEIGHT]


def build_version_history(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Build an SCD Type 2 history with one validity period per breed version."""
    return build_scd2_history(
        get_daily_states(history, "breed_id", STATE), calendar, "breed_id"
    )


def detect_breed_changes(records: DataFrame) -> DataFrame:
    """Return the breeds added, removed or changed each day, comparing all staged attributes.

    Few landing records change between days, so they are deduplicated before numeric columns are
    parsed. Text columns are replaced with their hashes before deduplication.
    """
    calendar = Calendar.of(records)
    text_hashes = (value_hash(column).alias(column) for column in TEXT_SOURCES)
    hashed = with_clean_text_columns(records).select(
        "run_date", *NUMERIC_TEXT_COLUMNS, *text_hashes
    )
    distinct_records = with_numeric_columns(distinct_over_days(hashed, calendar))
    tracked_cols = [
        c for c in STAGED_COLUMNS if c not in ("breed_id", "run_date", "source_file")
    ]
    return build_change_feed(distinct_records, calendar, "breed_id", tracked_cols)


def _get_latest_states(
    df: DataFrame,
    first_seen_col: str,
    last_seen_col: str,
    count_col: str,
    count_expr: Column,
) -> DataFrame:
    latest = F.max(F.struct(F.col(last_seen_col).alias("last_seen"), *STATE))
    return df.groupBy("breed_id").agg(
        *(latest[column].alias(column) for column in STATE),
        F.min(first_seen_col).alias("first_seen"),
        latest["last_seen"].alias("last_seen"),
        count_expr.alias(count_col),
    )


def latest_known_states(history: DataFrame) -> DataFrame:
    """Return each breed's latest state and total record count. Also supports streaming input."""
    valid_records = drop_null_rows(history, "breed_id")
    return _get_latest_states(
        valid_records, "run_date", "run_date", "n_records", F.count("*")
    )


def daily_checksums(records: DataFrame) -> dict[str, str]:
    """Return a checksum per run date that detects inserts, deletes and ID or ``STATE`` updates."""
    fields = [
        "id",
        "name",
        "breed_group",
        "life_span",
        "weight.metric",
        "height.metric",
    ]
    checksum = F.sum(value_hash(*fields).cast("decimal(28,0)")).cast("string")
    return dict(records.groupBy(run_date_of("source_file")).agg(checksum).collect())


def merge_breed_dimension(
    existing: DataFrame | None, states: DataFrame, latest_run_date: str | None
) -> DataFrame:
    """Merge ``states``, the output of ``get_daily_states``, into the ``existing`` dimension.

    ``states`` must only cover dates that have not been merged yet. Every column is a min, max or
    sum, so dates may arrive in any order. A breed is active if last seen on ``latest_run_date``.
    """
    observations = states.select(
        "breed_id",
        "state.*",
        F.col("run_date").alias("first_seen"),
        F.col("run_date").alias("last_seen"),
        F.lit(1).cast("long").alias("days_seen"),
    )
    if existing is not None:
        observations = observations.unionByName(existing.drop("is_active"))
    merged = _get_latest_states(
        observations, "first_seen", "last_seen", "days_seen", F.sum("days_seen")
    )
    return merged.withColumn("is_active", F.col("last_seen") == F.lit(latest_run_date))


def weight_distribution_by_day(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Build the daily weight-class mart, with count changes since the previous snapshot."""
    daily_totals = with_class_shares(weight_class_totals(history))
    class_window = Window.partitionBy("weight_class").orderBy("day_no")
    in_previous_snapshot = F.lag("day_no").over(class_window) == F.col("day_no") - 1
    previous_count = (
        F.when(F.col("day_no") == 0, None)
        .when(in_previous_snapshot, F.lag("breed_count").over(class_window))
        .otherwise(0)
    )
    count_change = (F.col("breed_count") - previous_count).alias("count_change")
    return calendar.attach(daily_totals).select(*daily_totals.columns, count_change)


def weight_class_transitions(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Count breeds for each weight-class transition between consecutive snapshots."""
    weight_class = WEIGHT_CLASSES.label_of(F.col("state")[WEIGHT])
    breed_window = Window.partitionBy("breed_id").orderBy("day_no")
    transitions = (
        calendar.attach(get_daily_states(history, "breed_id", STATE))
        .withColumn("to_class", F.coalesce(weight_class, F.lit("Unclassified")))
        .withColumn("from_class", F.lag("to_class").over(breed_window))
        .withColumn("days_apart", F.col("day_no") - F.lag("day_no").over(breed_window))
        .filter(F.col("days_apart") == 1)
    )
    from_class_total = F.sum("n_breeds").over(
        Window.partitionBy("run_date", "from_class")
    )
    return (
        transitions.groupBy("run_date", "from_class", "to_class")
        .agg(F.count("*").alias("n_breeds"))
        .withColumn("share_of_from_class", F.col("n_breeds") / from_class_total)
    )


def life_span_rank_moves(history: DataFrame) -> DataFrame:
    """Return each breed's first, last, best and worst daily rank by life span."""
    life_spans = drop_null_rows(
        history.select("breed_id", "run_date", LIFE_SPAN), LIFE_SPAN
    )
    life_spans = scratch_table(life_spans)
    daily_ranks = (
        drop_null_rows(rank_by(life_spans, LIFE_SPAN, "rank", ["run_date"]), "breed_id")
        .groupBy("breed_id", "run_date")
        .agg(F.min("rank").alias("rank"))
    )
    rank_summary = daily_ranks.groupBy("breed_id").agg(
        F.count("*").alias("days_ranked"),
        F.min_by("rank", "run_date").alias("first_rank"),
        F.max_by("rank", "run_date").alias("last_rank"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
    )
    return rank_summary.withColumn(
        "places_gained", F.col("first_rank") - F.col("last_rank")
    )


def trend_by_day_and_group(history: DataFrame) -> DataFrame:
    """Compute the correlation and least-squares fit of life span on height per day and group."""
    return (
        drop_null_rows(history, HEIGHT, LIFE_SPAN)
        .groupBy("run_date", "breed_group")
        .agg(
            F.count("*").alias("n_breeds"),
            pearson(HEIGHT, LIFE_SPAN).alias("pearson_r"),
            slope(HEIGHT, LIFE_SPAN).alias("slope"),
            intercept(HEIGHT, LIFE_SPAN).alias("intercept"),
        )
    )
