"""Source data profiling: value formats, blanks, date gaps, row counts and daily distributions.

``records`` holds landing rows and ``history`` holds staged rows. Both may span multiple days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studbook.functions.hashing import fingerprint
from studbook.functions.numbers import (
    array_bounds,
    extract_numbers,
    parse_integer_range,
    midpoint,
)
from studbook.functions.paths import is_snapshot, run_date_of, extract_shard
from studbook.functions.text import blank_to_null, comma_tokens, trim_spaces
from studbook.operators.distributions import ks_distance
from studbook.operators.joins import broadcast_if_small, join_lookup
from studbook.operators.ranking import histogram
from studbook.operators.rows import drop_null_rows, stack_columns
from studbook.operators.sketches import approximate_quantiles, build_hll_sketches
from studbook.operators.snapshots import Calendar
from studbook.plans.staging import (
    MAX_TRAIT_LENGTH,
    MIDPOINT_SOURCES,
    RANGE_COLUMNS,
    range_midpoint,
)
from studbook.sources.schemas import LEAF_FIELDS, MEASURE_FIELDS

DOG_SPECIES_ID = "2"

# Sets of days are stored as bitmaps, with one long for each block of this many days.
_DAYS_PER_LONG = 64


def _spellings(
    records: DataFrame, fields: Sequence[str], output_column: str
) -> DataFrame:
    """Count records per field and cleaned value. Pre-aggregates so each value is cleaned once."""
    values = stack_columns(
        {field: F.col(field) for field in fields}, "field_name", "value"
    )
    raw_counts = records.select(values).groupBy("field_name", "value").count()
    grouped = raw_counts.groupBy(
        "field_name", blank_to_null("value").alias(output_column)
    )
    return drop_null_rows(grouped.agg(F.sum("count").alias("n_records")), output_column)


def life_span_formats(records: DataFrame) -> DataFrame:
    """Return each distinct life-span string with the bounds that staging parses from it."""
    bounds = dict(
        zip(RANGE_COLUMNS["life_span"], parse_integer_range(F.col("life_span")))
    )
    return (
        _spellings(records, ["life_span"], "life_span")
        .withColumns(bounds)
        .withColumn("life_span_avg_years", range_midpoint("life_span"))
        .withColumn("readable", F.isnotnull("life_span_avg_years"))
        .select("life_span", *bounds, "life_span_avg_years", "readable", "n_records")
    )


def measure_formats(records: DataFrame) -> DataFrame:
    """Return each distinct weight and height string with the range that staging parses from it."""
    lower, upper = array_bounds("numbers")
    return (
        _spellings(records, MEASURE_FIELDS, "measure_text")
        .withColumn("numbers", extract_numbers("measure_text"))
        .select(
            "field_name",
            "measure_text",
            F.array_size("numbers").alias("n_numbers"),
            lower.alias("min_value"),
            upper.alias("max_value"),
            midpoint(lower, upper).alias("mid_value"),
            "n_records",
        )
    )


def column_profile(records: DataFrame) -> DataFrame:
    """Return null, blank, padded and distinct counts and the maximum length per day and field."""
    value, cleaned = F.col("value"), F.col("cleaned")
    counters = {
        "n_records": F.count("*"),
        "n_null": F.count_if(value.isNull()),
        "n_blank": F.count_if(cleaned == ""),
        "n_padded": F.count_if((cleaned != "") & (cleaned != value)),
    }
    dated_records = records.withColumn("run_date", run_date_of("source_file"))
    day_no = F.row_number().over(Window.orderBy("run_date")) - 1
    day_lookup = broadcast_if_small(
        dated_records.select("run_date").distinct().withColumn("day_no", day_no)
    )
    values = (
        dated_records.join(day_lookup, "run_date")
        .select(
            "day_no", F.posexplode(F.array(*LEAF_FIELDS)).alias("field_no", "value")
        )
        .withColumn("cleaned", trim_spaces("value"))
    )
    keys = ["day_no", "field_no"]
    totals = values.groupBy(*keys).agg(
        *(c.alias(n) for n, c in counters.items()),
        F.max(F.length(value)).alias("max_length"),
    )
    # Shuffle only the hashes of distinct values; the counters pre-aggregate within each task.
    hashes = values.select(
        *keys, F.when(cleaned != "", fingerprint(cleaned)).alias("key")
    )
    n_distinct = F.zeroifnull("n_distinct").alias("n_distinct")
    field_name = F.get(F.lit(LEAF_FIELDS), "field_no").alias("field_name")
    return (
        totals.join(_count_distinct_keys(hashes), keys, "left")
        .join(day_lookup, "day_no")
        .select("run_date", field_name, *counters, n_distinct, "max_length")
    )


def _count_distinct_keys(hashes: DataFrame) -> DataFrame:
    """Count distinct non-null ``key`` values per ``day_no`` and ``field_no`` as ``n_distinct``.

    Each value is shuffled once with a bitmap of its days, instead of once per day.
    """
    day_no = F.col("day_no")
    day_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), day_no % _DAYS_PER_LONG
    )
    block = F.floor(day_no / _DAYS_PER_LONG).alias("block")
    return (
        hashes.groupBy("field_no", block, "key.high", "key.low")
        .agg(F.bit_or(day_mask).alias("days"))
        .groupBy("field_no", "block", "days")
        .agg(F.count("high").alias("n_values"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_LONG - 1))))
        .filter(F.getbit("days", "bit") == 1)
        .groupBy(
            (F.col("block") * _DAYS_PER_LONG + F.col("bit")).alias("day_no"), "field_no"
        )
        .agg(F.sum("n_values").alias("n_distinct"))
    )


def dropped_field_audit(records: DataFrame) -> DataFrame:
    """Count records per day in which a field dropped by staging holds non-redundant data."""

    def differs(field: str, expected: Column) -> Column:
        return ~blank_to_null(field).eqNullSafe(expected)

    checks = {
        "other_species": differs("species_id", F.lit(DOG_SPECIES_ID)),
        "country_codes_differ": differs("country_codes", blank_to_null("country_code")),
        "image_id_differs": differs("image.id", blank_to_null("reference_image_id")),
        "bred_for_filled": blank_to_null("bred_for").isNotNull(),
        "perfect_for_filled": blank_to_null("perfect_for").isNotNull(),
    }
    counts = [F.count_if(condition).alias(name) for name, condition in checks.items()]
    return (
        records.groupBy(run_date_of("source_file").alias("run_date"))
        .agg(F.count("*").alias("n_records"), *counts)
        .withColumn("safe_to_drop", F.greatest(*checks) == 0)
    )


def rejected_trait_tokens(history: DataFrame) -> DataFrame:
    """Return temperament tokens too long to be traits, with counts and first and last seen dates."""
    has_long_token = F.lower("temperament").rlike(
        rf"(?:\A|,)[^,]{{{MAX_TRAIT_LENGTH + 1}}}"
    )
    return (
        history.filter(has_long_token)
        .select(
            "breed_id",
            "run_date",
            F.explode(comma_tokens("temperament")).alias("token"),
        )
        .withColumn("token_length", F.length("token"))
        .filter(F.col("token_length") > MAX_TRAIT_LENGTH)
        .groupBy("token", "token_length")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("breed_id").alias("n_breeds"),
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
        )
    )


def missing_days(records: DataFrame) -> DataFrame:
    """Find gaps in each shard's snapshot dates, within the overall date range across shards."""
    date_str = run_date_of("source_file")
    date = F.when(
        date_str.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), date_str.try_cast("date")
    )
    files = records.select("source_file").distinct().filter(is_snapshot("source_file"))
    snapshots = drop_null_rows(
        files.select(extract_shard("source_file").alias("shard"), date.alias("day")),
        "day",
    )
    date_range = snapshots.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )

    window = Window.partitionBy("shard").orderBy("day")
    day = F.col("day")
    adjacent_days = {
        "previous": F.lag(day).over(window),
        "next": F.lead(day).over(window),
    }
    gap_before = F.when(F.isnull("previous"), F.col("first_day")), day - 1
    gap_after = day + 1, F.coalesce(F.col("next") - 1, "last_day")
    return (
        join_lookup(snapshots.withColumns(adjacent_days), date_range, keys=[])
        .select(
            "shard", F.stack(F.lit(2), *gap_before, *gap_after).alias("start", "end")
        )
        .filter(F.col("start") <= F.col("end"))
        .select(
            "shard",
            F.col("start").cast("string").alias("gap_start"),
            F.col("end").cast("string").alias("gap_end"),
            (F.datediff("end", "start") + 1).alias("n_days"),
        )
    )


def row_count_anomalies(
    history: DataFrame, lookback: int = 7, min_percent: int = 95
) -> DataFrame:
    """Compare each file's breed count with the median of its shard's previous ``lookback`` files."""
    breed_counts = (
        history.groupBy("source_file")
        .agg(F.count_distinct("breed_id").alias("n_breeds"))
        .withColumns(
            {
                "shard": extract_shard("source_file"),
                "run_date": run_date_of("source_file"),
            }
        )
        .filter(is_snapshot("source_file"))
    )
    lookback_window = (
        Window.partitionBy("shard").orderBy("run_date").rowsBetween(-lookback, -1)
    )
    n_recent = F.array_size("recent")
    middle_values = (
        F.get("recent", F.shiftright(end, 1)) for end in (n_recent - 1, n_recent)
    )
    is_below_threshold = F.col("n_breeds") * 100 < F.col("usual_breeds") * min_percent
    return (
        breed_counts.withColumn(
            "recent", F.sort_array(F.collect_list("n_breeds").over(lookback_window))
        )
        .select(
            "shard",
            "run_date",
            "n_breeds",
            midpoint(*middle_values).alias("usual_breeds"),
        )
        .withColumn("is_suspect", is_below_threshold.eqNullSafe(True))
    )


def _unpivot_measures(history: DataFrame) -> DataFrame:
    measures = stack_columns(
        {name: F.col(name) for name in MIDPOINT_SOURCES}, "measure_name", "value"
    )
    return drop_null_rows(history.select("run_date", measures), "value")


def measure_drift(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute each measure's Kolmogorov-Smirnov distance between consecutive snapshot days."""
    keys = ["run_date", "measure_name"]
    count_columns = ["n_values", "n_previous"]
    zero = F.lit(0).cast("long")
    stacked_counts = F.stack(
        F.lit(2), "run_date", "n", zero, "next_run_date", zero, "n"
    )
    paired_histograms = (
        calendar.attach(histogram(_unpivot_measures(history), keys, "value"))
        .select(
            "measure_name", "value", stacked_counts.alias("run_date", *count_columns)
        )
        .groupBy(*keys, "value")
        .agg(*(F.sum(column).alias(column) for column in count_columns))
    )
    expected = drop_null_rows(calendar.frame(), "previous_run_date").select(
        "run_date",
        F.explode(F.lit(list(MIDPOINT_SOURCES))).alias("measure_name"),
        "previous_run_date",
    )
    distances = ks_distance(paired_histograms, keys, "value", *count_columns)
    return expected.join(distances, keys, "left").fillna(0, count_columns)


def measure_quantiles(
    history: DataFrame, percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of each measure per day."""
    keys = ["run_date", "measure_name"]
    probabilities = [percent / 100 for percent in percents]
    quantile_rows = F.inline(F.arrays_zip(F.lit(list(percents)), "quantiles")).alias(
        "pct", "quantile_value"
    )
    return (
        approximate_quantiles(_unpivot_measures(history), keys, "value", probabilities)
        .select(*keys, F.col("n").alias("n_values"), quantile_rows)
        .select(*keys, "pct", "n_values", "quantile_value")
    )


def distinct_breed_estimates(history: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of ids and names with HyperLogLog.

    The unpartitioned window processes only one row of sketches per day.
    """
    columns = {"ids": "breed_id", "names": "breed_name"}
    running_window = Window.orderBy("run_date")
    sketches = {f"{name}_on_day": F.col(column) for name, column in columns.items()}
    sketches |= {
        f"{n}_to_date": F.hll_union_agg(c).over(running_window)
        for n, c in columns.items()
    }
    return build_hll_sketches(history, ["run_date"], list(columns.values())).select(
        "run_date",
        F.col("n").alias("n_records"),
        *(
            F.hll_sketch_estimate(sketch).alias(name)
            for name, sketch in sketches.items()
        ),
    )
