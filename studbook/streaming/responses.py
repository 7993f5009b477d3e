"""Streaming jobs over the fetcher's API response log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studbook.operators.joins import broadcast_if_small
from studbook.operators.snapshots import list_run_dates
from studbook.plans import fetching
from studbook.sources.raw_folder import RawFolder
from studbook.sources.warehouse import Warehouse
from studbook.streaming.sinks import BatchLog, stream_writer


def verdict_log(warehouse: Warehouse) -> BatchLog:
    """Return the log of responses seen by ``start_ingest``, with ``ok`` or a rejection reason."""
    return BatchLog.upserting(warehouse, "live_responses", ["response_id"])


def start_ingest(
    responses: DataFrame,
    raw_folder: RawFolder,
    warehouse: Warehouse,
    every: str | None = None,
    min_records: int = fetching.MIN_RECORDS,
) -> StreamingQuery:
    """Write the latest accepted payload for each shard and day to the raw folder.

    A payload is written only if it ranks first among all responses logged for its shard and day, so
    a late response never overwrites a newer one. Payloads are never held in streaming state.
    """
    verdicts = verdict_log(warehouse)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_verdicts = verdicts.add(
            fetching.response_verdicts(batch_df, min_records), batch_id
        )
        if run_dates := list_run_dates(batch_verdicts.filter(F.col("verdict") == "ok")):
            raw_folder.write(
                fetching.files_to_store(batch_df, verdicts.read(run_dates))
            )

    return (
        stream_writer(responses, warehouse, "ingest", every)
        .foreachBatch(ingest_batch)
        .start()
    )


def attempt_log(warehouse: Warehouse) -> BatchLog:
    """Return the deduplicated attempts used to compute ``fetch_health``."""
    return BatchLog.upserting(warehouse, "live_attempts", ["response_id"])


def fetch_health(warehouse: Warehouse) -> BatchLog:
    """Return the hourly metrics table maintained by ``start_fetch_health``."""
    return BatchLog(warehouse, "live_fetch_health", fetching.summed_health)


def start_fetch_health(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the hourly counts of successes, retries and failures.

    Responses are deduplicated however late they are redelivered, so no watermark could bound the
    state. Attempts are stored in a table instead. Each micro-batch looks up only its own ids and
    writes the hourly deltas for its new attempts.
    """
    attempts = attempt_log(warehouse)
    hourly_metrics = fetch_health(warehouse)

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        join_key = "response_id"
        batch_attempts = attempts.add(batch_df.distinct(), batch_id)
        previous_attempts = attempts.stored_before(
            batch_id, list_run_dates(batch_attempts)
        )
        duplicates = previous_attempts.join(
            broadcast_if_small(batch_attempts.select(join_key)), join_key, "left_semi"
        )
        hourly_metrics.add(
            fetching.hourly_health(
                batch_attempts.join(duplicates, join_key, "left_anti")
            ),
            batch_id,
        )

    writer = stream_writer(
        fetching.timed_attempts(responses), warehouse, "fetch_health", every
    )
    return writer.foreachBatch(update_metrics).start()
