"""Streaming jobs over landing records, which may arrive out of order and in arbitrary batches."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studbook.operators.joins import broadcast_if_small
from studbook.operators.ranking import filter_max_rows
from studbook.operators.snapshots import list_run_dates
from studbook.plans import quality
from studbook.plans.history import latest_known_states
from studbook.plans.marts import weight_class_totals, with_class_shares
from studbook.plans.staging import stage_records
from studbook.session import checkpointed
from studbook.sources.warehouse import Warehouse
from studbook.streaming.sinks import BatchLog, stream_writer


def breed_dimension(warehouse: Warehouse) -> BatchLog:
    """Return the breed dimension table maintained by ``start_breed_dimension``."""
    return BatchLog.upserting(warehouse, "live_breed_dimension", ["breed_id"])


def start_breed_dimension(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest known state of each breed. A micro-batch writes only affected breeds."""
    states = latest_known_states(stage_records(records))
    writer = stream_writer(states, warehouse, "breed_dimension", every)
    return (
        writer.outputMode("update").foreachBatch(breed_dimension(warehouse).add).start()
    )


def start_weight_distribution(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_weight_distribution`` for the latest run date. State is six rows per day."""

    def refresh_distribution(totals: DataFrame, _batch_id: int) -> None:
        latest_totals = filter_max_rows(checkpointed(totals), "run_date")
        warehouse.replace("live_weight_distribution", with_class_shares(latest_totals))

    totals = weight_class_totals(stage_records(records))
    writer = stream_writer(totals, warehouse, "weight_distribution", every)
    return writer.outputMode("complete").foreachBatch(refresh_distribution).start()


def id_tallies(warehouse: Warehouse) -> BatchLog:
    """Return the counts per run date and breed id used to compute ``quality_counters``."""
    return BatchLog(warehouse, "live_id_tallies", quality.id_tallies)


def quality_counters(warehouse: Warehouse) -> BatchLog:
    """Return the data quality report maintained by ``start_quality_counters``."""
    return BatchLog(warehouse, "live_quality_counters", quality.summed_reports)


def start_quality_counters(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the staging check results for each run date.

    Detecting duplicate ids across micro-batches requires counts per run date and id, retained
    indefinitely because any date may receive late data. The counts are stored in a table rather
    than in streaming state. Each micro-batch looks up only its own ids and writes counter deltas.
    """
    id_counts = id_tallies(warehouse)
    report = quality_counters(warehouse)

    def update_counters(batch_df: DataFrame, batch_id: int) -> None:
        join_keys = ["run_date", "breed_id"]
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            batch_counts = id_counts.add(
                quality.id_tallies(batch_df, batch_df.count()), batch_id
            )
        finally:
            batch_df.unpersist()
        previous_counts = (
            id_counts.stored_before(batch_id, list_run_dates(batch_counts))
            .join(
                broadcast_if_small(batch_counts.select(*join_keys)),
                join_keys,
                "left_semi",
            )
            .groupBy(*join_keys)
            .agg(F.sum("n_rows").alias("earlier_rows"))
        )
        deltas = quality.daily_violation_counts(
            batch_counts.join(previous_counts, join_keys, "left"),
            F.zeroifnull("earlier_rows"),
        )
        report.add(quality.violation_report(deltas), batch_id)

    writer = stream_writer(
        quality.violation_flags(records), warehouse, "quality_counters", every
    )
    return writer.foreachBatch(update_counters).start()
