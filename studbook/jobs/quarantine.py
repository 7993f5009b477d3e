"""A build that quarantines invalid records, so that a few of them do not block a whole day."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from studbook.functions.paths import run_date_of
from studbook.jobs.build import build_on
from studbook.jobs.landing import import_landing
from studbook.operators.snapshots import get_latest_run_date, filter_by_run_date
from studbook.plans.quality import ACCEPTED, validate_records
from studbook.plans.staging import stage_records
from studbook.session import run_concurrently
from studbook.sources.warehouse import Warehouse


def get_lenient_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the target for tables that exclude invalid records, separate from the strict build."""
    return warehouse.with_target(f"{warehouse.target}_lenient")


def build_with_quarantine(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build the lenient target from valid landing records; return all staged rows with verdicts.

    Across all run dates, accepted records are written to ``stage_history`` and rejected records to
    ``quarantined_records``. The latest run date's accepted records become the target's landing
    table, from which staging and the marts are built and validated as in any build.
    """
    target = get_lenient_warehouse(warehouse)
    observation = Observation()
    latest_date = get_latest_run_date(
        records.observe(observation, F.count("*").alias("n_records"))
    )
    validated = validate_records(
        records, observation.get["n_records"], kept_day=latest_date
    )
    accepted = validated.filter(F.col("verdict") == ACCEPTED).drop("verdict")
    rejected = validated.filter(F.col("verdict") != ACCEPTED).drop("is_kept")
    rejected = rejected.withColumn("run_date", run_date_of("source_file"))
    latest_records = filter_by_run_date(
        accepted.filter("is_kept").drop("is_kept"), latest_date
    )
    steps = [
        lambda: target.replace("stage_history", stage_records(accepted)),
        lambda: target.replace("quarantined_records", rejected),
        lambda: build_on(import_landing(latest_records, target), target),
    ]
    history, quarantined, _ = run_concurrently(warehouse.spark, steps)
    staged_rejects = stage_records(quarantined, keep=["verdict"])
    return history.withColumn("verdict", F.lit(ACCEPTED)).unionByName(staged_rejects)
