"""Run each streaming query over all available data and return its output table.

When rerun with the same ``warehouse``, a stream processes only the files added since the last run.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from studbook.plans.fetching import latest_accepted
from studbook.plans.history import STATE
from studbook.plans.landing import file_digests
from studbook.queries.shared import warehouse_or_scratch
from studbook.sources.inputs import API_RESPONSES, BREED_RECORDS, RAW_FILES, Data
from studbook.sources.raw_folder import RawFolder
from studbook.sources.warehouse import Warehouse
from studbook.streaming import files, records, responses

log = logging.getLogger(__name__)


def stream_ingest_snapshots(
    spark: SparkSession,
    data: Data,
    raw: RawFolder | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stream accepted payloads to files; return validation results and the file per shard and day.

    Without ``raw``, the payloads are written to the ``raw`` folder of the warehouse's target.
    """
    warehouse = warehouse_or_scratch(warehouse, spark)
    raw = raw or RawFolder(spark, warehouse.path("raw"))
    responses.start_ingest(
        API_RESPONSES.stream(spark, data), raw, warehouse
    ).awaitTermination()
    latest = latest_accepted(responses.verdict_log(warehouse).read())
    return latest.join(file_digests(raw.read()), "file_path", "left").drop(
        "file_path", "n_bytes"
    )


def stream_fetch_health(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate the source's successes, retries, failures and maximum latency per hour."""
    warehouse = warehouse_or_scratch(warehouse, spark)
    stream = API_RESPONSES.stream(spark, data)
    responses.start_fetch_health(stream, warehouse).awaitTermination()
    return responses.fetch_health(warehouse).read()


def stream_stage_new_files(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage each snapshot file as it arrives and return the main columns of the history."""
    warehouse = warehouse_or_scratch(warehouse, spark)
    files.start_staging(RAW_FILES.stream(spark, data), warehouse).awaitTermination()
    if n_corrupt := files.corrupt_files(warehouse).count():
        log.warning(
            "%d broken files gave no rows; see the view live_broken_files.", n_corrupt
        )
    history = files.staged_history(warehouse)
    return history.select("run_date", "source_file", "breed_id", *STATE, "weight_class")


def stream_breed_dimension(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain each breed's latest known state, even when records arrive out of order."""
    warehouse = warehouse_or_scratch(warehouse, spark)
    stream = BREED_RECORDS.stream(spark, data)
    records.start_breed_dimension(stream, warehouse).awaitTermination()
    return records.breed_dimension(warehouse).read()


def stream_weight_distribution(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the weight-class mart for the latest day for which any record has arrived."""
    warehouse = warehouse_or_scratch(warehouse, spark)
    stream = BREED_RECORDS.stream(spark, data)
    records.start_weight_distribution(stream, warehouse).awaitTermination()
    return warehouse.read("live_weight_distribution").orderBy("weight_rank")


def stream_quality_counters(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the staging checks for each day to detect a bad snapshot before a build reads it."""
    warehouse = warehouse_or_scratch(warehouse, spark)
    stream = BREED_RECORDS.stream(spark, data)
    records.start_quality_counters(stream, warehouse).awaitTermination()
    return records.quality_counters(warehouse).read()
