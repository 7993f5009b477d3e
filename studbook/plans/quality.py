"""Data quality reports that trace failed checks to days, files and values.

``records`` holds landing rows and ``history`` holds staged rows. Both may span multiple days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studbook.functions.hashing import fingerprint
from studbook.functions.paths import run_date_of
from studbook.functions.statistics import has_multiple_values
from studbook.functions.text import blank_to_null
from studbook.operators.checks import any_inverted, pass_or_fail
from studbook.operators.grouping import aggregate_in_partitions
from studbook.operators.joins import (
    BloomKeyFilter,
    broadcast_if_small,
    join_lookup,
    find_unmatched_keys,
)
from studbook.operators.rows import drop_null_rows, repeat_rows, stack_columns
from studbook.operators.snapshots import Calendar
from studbook.plans.staging import (
    RANGE_COLUMNS,
    STAGED_COLUMNS,
    is_unparseable,
    range_midpoint,
    stage_records,
    trait_mentions,
    unparseable_field_flags,
)
from studbook.session import scratch_table
from studbook.sources.schemas import LANDING, TEXT_FIELDS

# Conversion factors: kilograms per pound and centimetres per inch.
METRIC_PER_IMPERIAL = {"weight": 0.45359237, "height": 2.54}

# Maps each staging check to the ``daily_violation_counts`` column that counts its failures.
QUALITY_CHECKS = {
    "null_id": "null_ids",
    "null_name": "null_names",
    "repeated_id": "repeated_ids",
    "inverted_range": "inverted_rows",
    "unreadable_integer": "unreadable_rows",
}

_VIOLATION_COUNT_COLUMNS = ["null_names", "inverted_rows", "unreadable_rows"]
COUNT_COLUMNS = ["n_rows", *_VIOLATION_COUNT_COLUMNS]

ACCEPTED = "accepted"


def _is_inverted() -> Column:
    """Check for an inverted life span. Other ranges are staged as min and max, so cannot invert."""
    return any_inverted([RANGE_COLUMNS["life_span"]])


def unparseable_integers(records: DataFrame) -> DataFrame:
    """Count the values that staging cannot parse as integers, per file and field."""
    values = {
        field: F.when(is_invalid, F.col(field))
        for field, is_invalid in unparseable_field_flags().items()
    }
    return (
        records.select("source_file", stack_columns(values, "field_name", "raw_value"))
        .filter(F.isnotnull("raw_value"))
        .groupBy("source_file", "field_name", "raw_value")
        .agg(F.count("*").alias("n_records"))
    )


def missing_required_fields(history: DataFrame) -> DataFrame:
    """Return one row for each missing id and each missing name."""
    required = ["breed_id", "breed_name"]
    null_flags = stack_columns(
        {column: F.isnull(column) for column in required}, "column_name", "is_missing"
    )
    rows = history.select("run_date", "source_file", null_flags, *required)
    return rows.filter("is_missing").drop("is_missing")


def inverted_ranges(history: DataFrame) -> DataFrame:
    """Return the rows whose minimum life span exceeds their maximum."""
    return history.filter(_is_inverted()).select(
        "run_date", "source_file", "breed_id", "breed_name", *RANGE_COLUMNS["life_span"]
    )


def _variant_key() -> Column:
    """Hash all staged columns except ``source_file``."""
    return fingerprint(*(name for name in STAGED_COLUMNS if name != "source_file"))


def duplicate_ids(records: DataFrame) -> DataFrame:
    """Return the ids duplicated within a day, with their record, file and variant counts."""
    keys = ["run_date", "breed_id"]
    staged = stage_records(records).select(
        *keys, "source_file", _variant_key().alias("variant")
    )
    return (
        drop_null_rows(staged, "breed_id")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("source_file").alias("n_files"),
            F.count_distinct("variant.high", "variant.low").alias("n_variants"),
        )
        .filter(F.col("n_records") > 1)
    )


def validate_records(
    records: DataFrame, n_records: int | None = None, kept_day: str | None = None
) -> DataFrame:
    """Add a ``verdict`` to each landing record: ``accepted`` or the rejection reason.

    Row-level checks run first: ``unreadable``, ``missing_id``, ``missing_name`` and
    ``inverted_range``. Records that pass are deduplicated by day and id. If duplicates differ, all
    are marked ``conflict``. Otherwise, one from the first file in sort order is accepted and the
    rest are marked ``copy``.

    Most records are valid and unique by day and id, which an aggregation over a few narrow columns
    establishes. Only the remaining records are shuffled and compared in full.

    The scan that selects those records also selects all of ``kept_day``. Both sets are materialized
    and marked ``is_kept``, so reading only those rows does not rescan ``records``. Pass
    ``n_records`` to avoid a count.
    """
    keys = ["run_date", "breed_id"]
    id_counts = id_tallies(
        violation_flags(records), records.count() if n_records is None else n_records
    )
    has_violation = F.isnull("breed_id") | (F.greatest(*_VIOLATION_COUNT_COLUMNS) > 0)
    suspect_filter = BloomKeyFilter(
        id_counts.filter(has_violation | (F.col("n_rows") > 1)), keys
    )
    packed = records.withColumn("record", F.struct(*LANDING.names))
    keyed = stage_records(packed, keep=["record"]).select("record.*", *keys)
    is_kept_day = F.col("run_date").eqNullSafe(kept_day)
    accepted = suspect_filter.excluded(keyed.filter(~is_kept_day)).drop(*keys)
    accepted = accepted.withColumns(
        {"verdict": F.lit(ACCEPTED), "is_kept": F.lit(False)}
    )
    candidates = suspect_filter.possible(keyed, also=is_kept_day).drop(*keys)
    materialized = scratch_table(
        _validate_full_records(candidates, is_doubtful=F.col("is_possible"))
    )
    return accepted.unionByName(materialized.withColumn("is_kept", F.lit(True)))


def _validate_full_records(records: DataFrame, is_doubtful: Column) -> DataFrame:
    """Compute the ``validate_records`` verdicts using all fields.

    ``is_doubtful`` must be true for all records that share a day and id.
    """
    keys = ["run_date", "breed_id"]
    passthrough_columns = {
        "record": F.struct(*LANDING.names),
        "is_unreadable": is_unparseable(),
        "is_doubtful": is_doubtful,
    }
    violation = (
        F.when(F.col("is_unreadable"), "unreadable")
        .when(F.isnull("breed_id"), "missing_id")
        .when(F.isnull("breed_name"), "missing_name")
        .when(_is_inverted(), "inverted_range")
    )
    # The generated ids break ties between exact duplicates and are stable once materialized.
    tiebreaker = F.struct(
        "source_file", F.monotonically_increasing_id().alias("number")
    )
    checked = scratch_table(
        stage_records(
            records.withColumns(passthrough_columns), keep=list(passthrough_columns)
        ).select(
            "record",
            *keys,
            "is_doubtful",
            violation.alias("fault"),
            _variant_key().alias("variant"),
            tiebreaker.alias("place"),
        )
    )
    duplicates = (
        checked.filter(F.col("is_doubtful") & F.isnull("fault"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            has_multiple_values(F.col("variant")).alias("in_conflict"),
            F.min("place").alias("first_place"),
        )
        .filter(F.col("n") > 1)
    )
    dedup_verdict = (
        F.when(F.col("in_conflict"), "conflict")
        .when(F.col("place") != F.col("first_place"), "copy")
        .otherwise(ACCEPTED)
    )
    return join_lookup(checked, broadcast_if_small(duplicates), keys, "left").select(
        "record.*", F.coalesce("fault", dedup_verdict).alias("verdict")
    )


def unaccepted_values(records: DataFrame, allowed: DataFrame) -> DataFrame:
    """Return cleaned values not in ``allowed`` for their field. Only listed fields are read."""
    rules = allowed.filter(F.col("field_name").isin(TEXT_FIELDS))
    fields = sorted(
        row.field_name for row in rules.select("field_name").distinct().collect()
    )
    values = {field: blank_to_null(field) for field in fields} or {
        "": F.lit(None).cast("string")
    }
    keys = ["field_name", "found_value"]
    daily_counts = (
        records.withColumn("run_date", run_date_of("source_file"))
        .select("run_date", stack_columns(values, *keys))
        .filter(F.isnotnull("found_value"))
        .groupBy(*keys, "run_date")
        .count()
    )
    return (
        daily_counts.join(
            rules.withColumnRenamed("allowed_value", "found_value"), keys, "left_anti"
        )
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_records"),
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
        )
    )


def orphan_traits(history: DataFrame, current: DataFrame) -> DataFrame:
    """Return historical traits of ids missing from ``current``, tokenizing only those ids' rows."""
    temperaments = (
        drop_null_rows(history, "breed_id", "temperament")
        .groupBy("breed_id", "temperament")
        .agg(F.max("run_date").alias("run_date"))
    )
    orphans = join_lookup(
        temperaments, current.select("breed_id").distinct(), ["breed_id"], "left_anti"
    )
    return (
        trait_mentions(orphans, "breed_id", "run_date")
        .groupBy("breed_id", "trait_key")
        .agg(F.max("run_date").alias("last_seen"))
    )


def reconcile_keys_with_previous_day(
    history: DataFrame, calendar: Calendar
) -> DataFrame:
    """Reconcile each day's ids with the previous snapshot, at row level and in both directions."""

    def tag_side(run_date: Column, is_landing: bool) -> Column:
        return F.struct(run_date.alias("run_date"), F.lit(is_landing).alias("is_left"))

    landing_side = tag_side(
        F.when(F.isnotnull("previous_run_date"), F.col("run_date")), True
    )
    staging_side = tag_side(F.col("next_run_date"), False)
    sides = calendar.attach(history).select(
        "breed_id", F.inline(F.array(landing_side, staging_side))
    )
    unmatched = find_unmatched_keys(
        drop_null_rows(sides, "run_date"), "breed_id", ["run_date"]
    )
    issue = F.when(F.col("is_left"), "dropped_from_staging").otherwise(
        "extra_in_staging"
    )
    return repeat_rows(unmatched.withColumn("issue", issue).drop("is_left"), "n_rows")


def unit_mismatches(history: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Find metric and converted imperial values differing by over ``tolerance`` times the larger."""

    def compare_units(measure: str, factor: float) -> Column:
        metric = f"{measure}.metric"
        imperial = f"{measure}.imperial"
        return F.struct(
            F.lit(measure).alias("measure_name"),
            range_midpoint(metric).alias("metric_value"),
            (range_midpoint(imperial) * factor).alias("converted_value"),
            (
                F.array(*RANGE_COLUMNS[metric]) == F.array(*RANGE_COLUMNS[imperial])
            ).alias("looks_unconverted"),
        )

    comparisons = F.array(
        *(compare_units(*item) for item in METRIC_PER_IMPERIAL.items())
    )
    metric_value = F.col("metric_value")
    converted_value = F.col("converted_value")
    return history.select("run_date", "breed_id", F.inline(comparisons)).filter(
        F.abs(metric_value - converted_value)
        > tolerance * F.greatest(metric_value, converted_value)
    )


def violation_flags(records: DataFrame) -> DataFrame:
    """Return each record's day, id and ``COUNT_COLUMNS`` as 0/1 flags. Supports streaming input."""
    staged = stage_records(
        records.withColumn("is_unreadable", is_unparseable()), ["is_unreadable"]
    )
    return staged.select(
        "run_date",
        "breed_id",
        F.lit(1).alias("n_rows"),
        F.isnull("breed_name").cast("int").alias("null_names"),
        _is_inverted().cast("int").alias("inverted_rows"),
        F.col("is_unreadable").cast("int").alias("unreadable_rows"),
    )


def id_tallies(flags: DataFrame, n_flags: int = 0) -> DataFrame:
    """Sum ``violation_flags`` rows, or previously aggregated counts, per day and id.

    Pass the input row count as ``n_flags`` to keep per-task memory bounded.
    """
    sums = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return aggregate_in_partitions(flags, n_flags, ["run_date", "breed_id"], *sums)


def daily_violation_counts(
    id_counts: DataFrame, prior_row_count: Column | int = 0
) -> DataFrame:
    """Return ``n_rows`` and the failure count for each of the ``QUALITY_CHECKS`` per day.

    ``prior_row_count`` is the number of rows already seen for the day and id. When given, the
    result is the increment that ``id_counts`` adds to the existing counts.
    """
    has_id = F.isnotnull("breed_id")
    n_prior = F.lit(prior_row_count)
    is_new_duplicate = has_id & (n_prior <= 1) & (n_prior + F.col("n_rows") > 1)
    daily_counts = id_counts.groupBy("run_date").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.sum(F.when(has_id, 0).otherwise(F.col("n_rows"))).alias("null_ids"),
        F.count_if(is_new_duplicate).alias("repeated_ids"),
    )
    return daily_counts.select("run_date", "n_rows", *QUALITY_CHECKS.values())


def violation_report(daily_counts: DataFrame) -> DataFrame:
    """Unpivot ``daily_violation_counts`` to one row per day and check."""
    counts = {check: F.col(column) for check, column in QUALITY_CHECKS.items()}
    return (
        daily_counts.select(
            "run_date", "n_rows", stack_columns(counts, "check_name", "failures")
        )
        .select("run_date", "check_name", "n_rows", "failures")
        .withColumn("status", pass_or_fail(F.col("failures")))
    )


def summed_reports(reports: DataFrame) -> DataFrame:
    """Merge incremental per-batch reports into a single ``violation_report``."""
    return (
        reports.groupBy("run_date", "check_name")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("failures").alias("failures"))
        .withColumn("status", pass_or_fail(F.col("failures")))
    )


def publish_decisions(daily_counts: DataFrame) -> DataFrame:
    """Add a ``published`` flag and the latest published day so far to ``daily_violation_counts``.

    The unpartitioned window processes only one row per day.
    """
    running_window = Window.orderBy("run_date")
    published_snapshot = F.when(F.col("published"), F.struct("run_date", "n_rows"))
    serving = F.max(published_snapshot).over(running_window)
    return daily_counts.withColumn(
        "published", F.greatest(*QUALITY_CHECKS.values()) == 0
    ).withColumns(
        {"serving_date": serving["run_date"], "serving_rows": serving["n_rows"]}
    )
