"""Streaming job that stages raw files as typed history rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studbook.functions.paths import is_snapshot
from studbook.operators.rows import create_local_df
from studbook.plans.landing import broken_files_in, records_in, snapshot_entries
from studbook.plans.staging import stage_records
from studbook.sources import schemas
from studbook.sources.folders import Folder
from studbook.sources.raw_folder import sharded_path
from studbook.sources.warehouse import Warehouse
from studbook.streaming.sinks import stream_writer

_STREAM_NAME = "staging"
_HISTORY_TABLE = ("live", "live_history")


def _staged_entries(files: DataFrame) -> DataFrame:
    return stage_records(snapshot_entries(files), keep=["entry"])


def start_staging(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append the staged rows of each snapshot file to a history table, exactly once.

    Spark's file sink commits each micro-batch atomically. Corrupt files are recorded in a separate
    partition in the same commit and do not fail the stream.
    """
    writer = stream_writer(
        _staged_entries(files), warehouse, _STREAM_NAME, every
    ).format("parquet")
    return writer.partitionBy("entry", "run_date").start(
        warehouse.path(*_HISTORY_TABLE)
    )


def has_history(warehouse: Warehouse) -> bool:
    """Return whether ``start_staging`` has ever run in the target."""
    return Folder(warehouse.spark, warehouse.path(*_HISTORY_TABLE)).exists()


def staged_history(warehouse: Warehouse) -> DataFrame:
    """Return the records appended by ``start_staging``."""
    return records_in(_stored_entries(warehouse))


def corrupt_files(warehouse: Warehouse) -> DataFrame:
    """Return the ``source_file`` of each file that ``start_staging`` could not parse.

    A file that was empty when the stream discovered it produces no row. It is detected because the
    checkpoint lists it as processed but the history table has no entry for it.
    """
    processed_files = _processed_files(warehouse)
    entries = _stored_entries(warehouse)
    files_with_entries = entries.select("source_file").distinct()
    empty_files = processed_files.join(files_with_entries, "source_file", "left_anti")
    return broken_files_in(entries).union(empty_files)


def _processed_files(warehouse: Warehouse) -> DataFrame:
    checkpoint = Folder(warehouse.spark, warehouse.path("checkpoints", _STREAM_NAME))
    batch_ids = [int(name) for name in checkpoint.names("commits") if name.isdigit()]
    if not batch_ids:
        return create_local_df(warehouse.spark, [], "source_file string")
    source_log = warehouse.spark.read.json(
        f"{checkpoint.uri}/sources/0", "path string, batchId long"
    )
    files = source_log.filter(F.col("batchId") <= max(batch_ids)).select(
        sharded_path("path")
    )
    return files.toDF("source_file").filter(is_snapshot("source_file")).distinct()


def _stored_entries(warehouse: Warehouse) -> DataFrame:
    schema = _staged_entries(
        create_local_df(warehouse.spark, [], schemas.RAW_FILES)
    ).schema
    entries = warehouse.spark.read.schema(schema).parquet(
        warehouse.path(*_HISTORY_TABLE)
    )
    return entries.select(*schema.names)
