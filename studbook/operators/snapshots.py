"""Snapshot selection by run date, and a calendar that links consecutive snapshots.

A record's run date is parsed from its ``source_file``. Date-partitioned tables also have a
``run_date`` column, which is used instead to enable partition pruning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studbook.functions.paths import run_date_of
from studbook.operators.rows import create_local_df

# 100 years. More distinct run dates than this means the paths do not contain real dates.
MAX_DAYS = 36_525


def _run_date_column(df: DataFrame) -> Column:
    return F.col("run_date") if "run_date" in df.columns else run_date_of("source_file")


def list_run_dates(df: DataFrame) -> list[str]:
    """Return the distinct ``run_date`` values in ascending order."""
    date_rows = df.select("run_date").distinct().orderBy("run_date").take(MAX_DAYS + 1)
    if len(date_rows) > MAX_DAYS:
        raise ValueError(f"The data names more than {MAX_DAYS} different days.")
    return [row.run_date for row in date_rows]


def get_latest_run_date(df: DataFrame) -> str | None:
    """Return the latest run date, scanning at most one column."""
    return df.agg(F.max(_run_date_column(df))).first()[0]


def filter_by_run_date(df: DataFrame, run_date: str | None) -> DataFrame:
    """Return the records for ``run_date``, or an empty DataFrame if it is ``None``."""
    # The regex cannot be pushed down to Parquet, but this weaker filter enables row group skipping.
    path_contains_date = F.col("source_file").contains(
        f"run_date={run_date}" if run_date else ""
    )
    return df.filter(path_contains_date & (_run_date_column(df) == F.lit(run_date)))


def filter_by_run_dates(df: DataFrame, run_dates: list[str]) -> DataFrame:
    """Return the records for any of ``run_dates``."""
    if len(run_dates) == 1:
        return filter_by_run_date(df, run_dates[0])
    return df.filter(_run_date_column(df).isin(run_dates))


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the records for the latest run date. Keys absent on that date count as deleted."""
    return filter_by_run_date(df, get_latest_run_date(df))


@dataclass(frozen=True)
class Calendar:
    """Snapshot dates in ascending order. Dates without a snapshot are skipped."""

    spark: SparkSession
    days: list[str]

    @classmethod
    def of(cls, df: DataFrame) -> "Calendar":
        """Build a calendar from the run dates present in ``df``."""
        run_dates = df.select(_run_date_column(df).alias("run_date"))
        return cls(df.sparkSession, list_run_dates(run_dates))

    def frame(self) -> DataFrame:
        """Return ``run_date``, 0-based ``day_no``, ``previous_run_date`` and ``next_run_date``."""
        run_dates = self.days
        rows = list(
            zip(
                run_dates,
                range(len(run_dates)),
                [None, *run_dates],
                [*run_dates[1:], None],
            )
        )
        schema = "run_date string, day_no int, previous_run_date string, next_run_date string"
        return create_local_df(self.spark, rows, schema)

    def attach(self, df: DataFrame, on: str = "run_date") -> DataFrame:
        """Join ``df`` to the calendar, which ``MAX_DAYS`` keeps small enough to broadcast."""
        return df.join(F.broadcast(self.frame()), on)
