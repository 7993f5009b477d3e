"""Queries that return the rows failing data quality checks across all snapshots."""

from pyspark.sql import DataFrame, SparkSession

from studbook.plans import quality
from studbook.queries.shared import breed_history, current_breeds, history_and_calendar
from studbook.sources.inputs import ALLOWED_VALUES, BREED_RECORDS, Data


def unreadable_integers(spark: SparkSession, data: Data) -> DataFrame:
    """Find unparseable ids, life spans and image sizes that would fail a build, and their files."""
    return quality.unparseable_integers(BREED_RECORDS.read(spark, data))


def missing_required_fields(spark: SparkSession, data: Data) -> DataFrame:
    """Find records that are missing an id or a name, with their source files."""
    return quality.missing_required_fields(breed_history(spark, data))


def duplicate_breed_ids(spark: SparkSession, data: Data) -> DataFrame:
    """Find duplicate ids per day; one variant means exact duplicates, more mean a conflict."""
    return quality.duplicate_ids(BREED_RECORDS.read(spark, data))


def unaccepted_values(spark: SparkSession, data: Data) -> DataFrame:
    """Find values not listed for their field in ``allowed_values``, and when they were seen."""
    records = BREED_RECORDS.read(spark, data)
    allowed = ALLOWED_VALUES.read(spark, data)
    return quality.unaccepted_values(records, allowed)


def orphan_trait_rows(spark: SparkSession, data: Data) -> DataFrame:
    """Find trait rows for breeds that are no longer in the catalogue."""
    return quality.orphan_traits(
        breed_history(spark, data), current_breeds(spark, data)
    )


def inverted_ranges(spark: SparkSession, data: Data) -> DataFrame:
    """Find records where a range's minimum exceeds its maximum, e.g. a life span of ``15-12``."""
    return quality.inverted_ranges(breed_history(spark, data))


def reconcile_breed_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Find, per day, the ids that would be missing or extra if staging lagged by one snapshot."""
    return quality.reconcile_keys_with_previous_day(*history_and_calendar(spark, data))


def unit_mismatches(spark: SparkSession, data: Data) -> DataFrame:
    """Find weights and heights whose metric and imperial values are inconsistent."""
    return quality.unit_mismatches(breed_history(spark, data))
