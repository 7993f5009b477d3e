"""Queries that track catalogue changes across snapshots."""

from pyspark.sql import DataFrame, SparkSession

from studbook.jobs.staging import merge_dimension
from studbook.operators.snapshots import Calendar
from studbook.plans import history
from studbook.queries.shared import (
    breed_history,
    history_and_calendar,
    warehouse_or_scratch,
)
from studbook.sources.inputs import BREED_RECORDS, Data
from studbook.sources.warehouse import Warehouse


def breed_version_history(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the SCD Type 2 history: every version of every breed, with its validity dates."""
    versions = history.build_version_history(*history_and_calendar(spark, data))
    return warehouse_or_scratch(warehouse, spark).replace(
        "breed_version_history", versions
    )


def upsert_breed_dimension(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert one row for every breed ever listed; withdrawn breeds are soft-deleted.

    New or changed earlier days are backfilled first, then the latest day is merged.
    """
    warehouse = warehouse_or_scratch(warehouse, spark)
    records = BREED_RECORDS.read(spark, data)
    days = Calendar.of(records).days
    merge_dimension(records, warehouse, days[:-1])
    return merge_dimension(records, warehouse, days[-1:])


def snapshot_change_feed(spark: SparkSession, data: Data) -> DataFrame:
    """Return the breeds added, removed or changed each day, and the columns that changed."""
    return history.detect_breed_changes(BREED_RECORDS.read(spark, data))


def weight_distribution_by_day(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the weight-class mart for every snapshot day, with each class's change in count."""
    mart = history.weight_distribution_by_day(*history_and_calendar(spark, data))
    return warehouse_or_scratch(warehouse, spark).replace(
        "weight_distribution_by_day", mart
    )


def weight_class_transitions(spark: SparkSession, data: Data) -> DataFrame:
    """Count the breeds that kept or changed their weight class between consecutive snapshots."""
    return history.weight_class_transitions(*history_and_calendar(spark, data))


def life_span_rank_moves(spark: SparkSession, data: Data) -> DataFrame:
    """Return each breed's first, latest, best and worst life-span rank."""
    return history.life_span_rank_moves(breed_history(spark, data))


def trend_by_day_and_group(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the trend of life span against height for each day and breed group."""
    return history.trend_by_day_and_group(breed_history(spark, data))
