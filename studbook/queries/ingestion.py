"""Ingest API responses into the raw folder and load raw files into the landing table."""

from pyspark.sql import DataFrame, SparkSession

from studbook.jobs import landing as landing_jobs
from studbook.jobs.ingest import ingest_responses
from studbook.operators.rows import flatten_structs
from studbook.plans import fetching, landing
from studbook.plans.layer_drift import layer_drift
from studbook.queries.shared import (
    warehouse_or_scratch,
    unpack_raw_files,
    ensure_landing_table,
)
from studbook.sources.inputs import API_RESPONSES, BREED_RECORDS, RAW_FILES, Data
from studbook.sources.raw_folder import PackedFolder, RawFolder
from studbook.sources.warehouse import Warehouse


def validate_payloads(
    spark: SparkSession, data: Data, min_records: int = fetching.MIN_RECORDS
) -> DataFrame:
    """Classify each HTTP 200 response body as malformed, not an array, too short, or ok."""
    return fetching.payload_statuses(API_RESPONSES.read(spark, data), min_records)


def fetch_run_outcomes(spark: SparkSession, data: Data) -> DataFrame:
    """Return the outcome, attempt count and duration of each fetch run."""
    return fetching.run_outcomes(API_RESPONSES.read(spark, data))


def ingest_daily_snapshots(
    spark: SparkSession,
    data: Data,
    raw: RawFolder | None = None,
    warehouse: Warehouse | None = None,
    min_records: int = fetching.MIN_RECORDS,
) -> DataFrame:
    """Write each day's accepted payloads, then list the raw folder's snapshot files.

    Sizes and digests are read back from the files. ``response_id`` is null for a file that was not
    refetched. Without ``raw``, the job runs on an unpacked copy of ``raw_files``.
    """
    raw = raw or unpack_raw_files(spark, data)
    responses = API_RESPONSES.read(spark, data)
    stored = ingest_responses(
        responses, raw, warehouse_or_scratch(warehouse, spark), min_records
    )
    files = landing.file_digests(raw.read()).join(stored, "file_path", "left")
    return files.select("file_path", "response_id", "n_bytes", "sha256")


def detect_changed_snapshots(spark: SparkSession, data: Data) -> DataFrame:
    """Report whether each snapshot differs from its shard's previous one, and by how many bytes."""
    return landing.changed_snapshots(RAW_FILES.read(spark, data))


def schema_drift_report(spark: SparkSession, data: Data) -> DataFrame:
    """Report each day's JSON keys and types, which loading everything as strings would hide."""
    return landing.schema_drift(RAW_FILES.read(spark, data))


def load_landing(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the landing table from all snapshot files and return its flattened rows.

    If a file is corrupt the table is not replaced, but the other files' rows are still returned.
    """
    load = landing_jobs.load_landing(
        RAW_FILES.read(spark, data), warehouse_or_scratch(warehouse, spark)
    )
    return flatten_structs(load.records())


def incremental_landing(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge new and modified files into the landing table and return each file's load status.

    If the warehouse has no landing table yet, it is initialised from ``breed_records``.
    """
    warehouse = ensure_landing_table(spark, data, warehouse)
    raw = PackedFolder(RAW_FILES.read(spark, data))
    return landing_jobs.merge_landing(raw, warehouse).by_file()


def audit_layer_drift(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile each snapshot across the API response, the raw file and the landing table.

    The report is written to ``layer_drift`` and the mismatched records to ``drifted_records``.
    """
    warehouse = warehouse_or_scratch(warehouse, spark)
    layers = (
        table.read(spark, data) for table in (API_RESPONSES, RAW_FILES, BREED_RECORDS)
    )
    drift = layer_drift(*layers)
    warehouse.replace("drifted_records", drift.records)
    return warehouse.replace("layer_drift", drift.report)
