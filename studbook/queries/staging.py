"""Build the typed staging tables that feed all analyses."""

from pyspark.sql import DataFrame, SparkSession

from studbook.jobs import staging as staging_jobs
from studbook.plans import staging
from studbook.queries.shared import current_breeds, latest_records, warehouse_or_scratch
from studbook.sources.inputs import BREED_RECORDS, Data
from studbook.sources.warehouse import Warehouse


def stage_breeds(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the latest snapshot with cleaned text, numeric ranges, midpoints and weight classes.

    The staging table is overwritten unless the snapshot contains an unparseable integer.
    """
    records = latest_records(spark, data)
    return staging_jobs.replace_staging(records, warehouse_or_scratch(warehouse, spark))


def stage_breed_traits(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the bridge table, one row per breed and trait, so traits can be joined and counted."""
    bridge = staging.trait_bridge(current_breeds(spark, data))
    return warehouse_or_scratch(warehouse, spark).replace("stage_breed_traits", bridge)


def stage_history(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage all snapshots, partitioned by day, with the latest as the view ``current_breeds``."""
    records = BREED_RECORDS.read(spark, data)
    return staging_jobs.replace_history(records, warehouse_or_scratch(warehouse, spark))


def sex_specific_ranges(spark: SparkSession, data: Data) -> DataFrame:
    """Return the male and female weights and heights, which staging merges into one range."""
    return staging.ranges_by_sex(latest_records(spark, data))


def guarded_publish(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the latest day that passes the staging checks and report why others were rejected."""
    records = BREED_RECORDS.read(spark, data)
    return staging_jobs.publish_last_good_day(
        records, warehouse_or_scratch(warehouse, spark)
    )
