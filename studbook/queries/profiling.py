"""Profile the source data for issues that no declared quality check would catch."""

from pyspark.sql import DataFrame, SparkSession

from studbook.plans import profiling
from studbook.queries.shared import breed_history, history_and_calendar
from studbook.sources.inputs import BREED_RECORDS, Data


def parse_life_spans(spark: SparkSession, data: Data) -> DataFrame:
    """Return each distinct life span string with its parsed bounds and frequency."""
    return profiling.life_span_formats(BREED_RECORDS.read(spark, data))


def parse_measure_ranges(spark: SparkSession, data: Data) -> DataFrame:
    """Return each distinct weight or height string with its parsed range and frequency."""
    return profiling.measure_formats(BREED_RECORDS.read(spark, data))


def landing_column_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Profile nulls, blanks, padding, distinct values and maximum length per field and day."""
    return profiling.column_profile(BREED_RECORDS.read(spark, data))


def dropped_field_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Check per day that the five fields staging drops are still constant, empty or redundant."""
    return profiling.dropped_field_audit(BREED_RECORDS.read(spark, data))


def rejected_trait_tokens(spark: SparkSession, data: Data) -> DataFrame:
    """Return the temperament tokens excluded from the bridge as free text."""
    return profiling.rejected_trait_tokens(breed_history(spark, data))


def missing_snapshot_days(spark: SparkSession, data: Data) -> DataFrame:
    """Find the date ranges in which a shard's snapshots are missing from the landing table."""
    return profiling.missing_days(BREED_RECORDS.read(spark, data))


def adaptive_size_floor(spark: SparkSession, data: Data) -> DataFrame:
    """Detect partial snapshots by comparing each row count with the shard's recent counts."""
    return profiling.row_count_anomalies(breed_history(spark, data))


def measure_drift_by_day(spark: SparkSession, data: Data) -> DataFrame:
    """Measure day-over-day drift in the distributions of weight, height and life span."""
    return profiling.measure_drift(*history_and_calendar(spark, data))


def approx_measure_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate seven daily percentiles of weight, height and life span (about 0.1% rank error)."""
    return profiling.measure_quantiles(breed_history(spark, data))


def approx_distinct_breeds(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the daily and cumulative distinct counts of ids and names."""
    return profiling.distinct_breed_estimates(breed_history(spark, data))
