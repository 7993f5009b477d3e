"""Input and warehouse helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from studbook.jobs.landing import import_landing
from studbook.operators.snapshots import Calendar, get_latest_snapshot
from studbook.plans.staging import stage_records
from studbook.sources.inputs import BREED_RECORDS, RAW_FILES, Data
from studbook.sources.raw_folder import RawFolder
from studbook.sources.warehouse import Warehouse


def latest_records(spark: SparkSession, data: Data) -> DataFrame:
    """Return the landing records of the latest snapshot."""
    return get_latest_snapshot(BREED_RECORDS.read(spark, data))


def current_breeds(spark: SparkSession, data: Data) -> DataFrame:
    """Return the staged rows of the latest snapshot."""
    return stage_records(latest_records(spark, data))


def breed_history(spark: SparkSession, data: Data) -> DataFrame:
    """Return the staged rows of all snapshots."""
    return stage_records(BREED_RECORDS.read(spark, data))


def history_and_calendar(spark: SparkSession, data: Data) -> tuple[DataFrame, Calendar]:
    """Return the staged rows of all snapshots and the calendar of snapshot dates."""
    records = BREED_RECORDS.read(spark, data)
    return stage_records(records), Calendar.of(records)


def unpack_raw_files(spark: SparkSession, data: Data) -> RawFolder:
    """Unpack the snapshots in ``raw_files`` into a scratch folder, for jobs that modify them."""
    raw = RawFolder.scratch(spark)
    raw.write(RAW_FILES.read(spark, data).select("file_path", "payload"))
    return raw


def ensure_landing_table(
    spark: SparkSession, data: Data, warehouse: Warehouse | None
) -> Warehouse:
    """Return the warehouse, creating its landing table from ``breed_records`` if it is missing."""
    warehouse = warehouse_or_scratch(warehouse, spark)
    if warehouse.table("load_landing").current() is None:
        import_landing(BREED_RECORDS.read(spark, data), warehouse)
    return warehouse


def warehouse_or_scratch(warehouse: Warehouse | None, spark: SparkSession) -> Warehouse:
    """Return the given warehouse, or a new scratch warehouse if none is given."""
    return warehouse or Warehouse.scratch(spark)
