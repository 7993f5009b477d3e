"""Stream writer setup and idempotent micro-batch storage."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from studbook.sources.warehouse import Warehouse

# When a day has more partitions than this, its earlier partitions are compacted into one.
FOLD_AFTER_BATCHES = 32

_COMPACTED_BATCH_ID = -1


def stream_writer(
    rows: DataFrame, warehouse: Warehouse, name: str, every: str | None
) -> DataStreamWriter:
    """Return a stream writer that checkpoints in the warehouse, alongside its target table.

    If ``every`` is a trigger interval, such as ``"5 minutes"``, the stream runs until it is stopped.
    Otherwise it processes the available data and terminates. In both cases a restart resumes from
    the checkpoint.
    """
    writer = rows.writeStream.option(
        "checkpointLocation", warehouse.path("checkpoints", name)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def _with_partition_columns(rows: DataFrame, batch_id: int) -> DataFrame:
    day = F.col("run_date") if "run_date" in rows.columns else F.lit("")
    partition_key = F.concat_ws("_", F.lit(batch_id), F.coalesce(day, F.lit("")))
    return rows.withColumns(
        {"batch_id": F.lit(batch_id).cast("long"), "part": partition_key}
    )


def _parse_partition_batch_id(part: str) -> int:
    return int(part.partition("_")[0])


def _parse_partition_day(part: str) -> str:
    return part.partition("_")[2]


class BatchLog:
    """A merge-on-read table with one partition per batch and ``run_date``.

    Adding a batch writes its own rows without rewriting the files of unaffected days. Spark replays
    only the last batch after a restart, and the replay overwrites that batch's partitions.
    ``merge_fn`` takes rows from several batches, including ``batch_id``, and reduces them to
    equivalent rows without that column.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._fold = merge_fn

    @classmethod
    def upserting(
        cls, warehouse: Warehouse, name: str, keys: Sequence[str]
    ) -> "BatchLog":
        """Create a log that upserts on ``keys``, keeping the row from the latest batch."""

        def get_latest_records(rows: DataFrame) -> DataFrame:
            row = F.struct(*rows.drop("batch_id").columns)
            return (
                rows.groupBy(*keys)
                .agg(F.max_by(row, "batch_id").alias("row"))
                .select("row.*")
            )

        return cls(warehouse, name, get_latest_records)

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its stored rows. Rows must already be merged within the batch."""
        table = self._warehouse.table(self._name)
        current = table.current()
        batch_df = _with_partition_columns(rows, batch_id)
        draft = current.revised(batch_df) if current else table.draft(batch_df)
        batch_parts = {
            part
            for part in draft.folders
            if _parse_partition_batch_id(part) == batch_id
        }

        parts_per_day = Counter(map(_parse_partition_day, draft.folders))
        earlier_parts = draft.folders.keys() - batch_parts
        if parts_to_compact := [
            part
            for part in earlier_parts
            if parts_per_day[_parse_partition_day(part)] > FOLD_AFTER_BATCHES
        ]:
            compacted_df = _with_partition_columns(
                self._fold(draft.read(parts_to_compact).drop("part")),
                _COMPACTED_BATCH_ID,
            )
            draft = replace(
                draft.revised(compacted_df, parts_to_compact), number=draft.number
            )
        return draft.publish().read(batch_parts).drop("batch_id", "part")

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Return the merged rows, optionally filtered to the ``run_date`` values in ``days``."""
        version = self._warehouse.published(self._name)
        parts = [
            part
            for part in version.folders
            if days is None or _parse_partition_day(part) in days
        ]
        df = version.read(parts).drop("part")
        return (
            self._fold(df)
            if len(set(map(_parse_partition_batch_id, parts))) > 1
            else df.drop("batch_id")
        )

    def stored_before(self, batch_id: int, days: Sequence[str]) -> DataFrame:
        """Return the rows stored for ``days`` by batches before ``batch_id``, without merging."""
        version = self._warehouse.published(self._name)
        parts = [
            p
            for p in version.folders
            if _parse_partition_batch_id(p) < batch_id
            and _parse_partition_day(p) in days
        ]
        return version.read(parts).drop("batch_id", "part")
