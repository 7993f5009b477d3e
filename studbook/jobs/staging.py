"""Jobs that write the staging tables outside a full build."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from studbook.operators.changes import get_daily_states
from studbook.operators.snapshots import filter_by_run_date, filter_by_run_dates
from studbook.plans import quality
from studbook.plans.history import STATE, daily_checksums, merge_breed_dimension
from studbook.plans.staging import is_unparseable, stage_records
from studbook.sources.warehouse import Warehouse


def replace_staging(latest_records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage the latest run date's landing records and return the staged rows.

    They replace ``stage_breeds`` unless they contain an unparseable integer. In that case the audit
    table ``unreadable_integers`` lists the invalid values and their source files.
    """
    observation = Observation()
    observed = latest_records.observe(
        observation, F.count_if(is_unparseable()).alias("n_unreadable")
    )
    draft = warehouse.table("stage_breeds").draft(stage_records(observed))
    # Rescan the records only if the write observed an unparseable value.
    records_to_audit = (
        latest_records
        if observation.get.get("n_unreadable")
        else latest_records.limit(0)
    )
    if not warehouse.report(
        "unreadable_integers", quality.unparseable_integers(records_to_audit)
    ):
        draft.publish()
    return draft.read()


def replace_history(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage all run dates into ``stage_history``; expose the latest as view ``current_breeds``."""
    history = warehouse.table("stage_history").draft(stage_records(records)).publish()
    history.read_last_partition().createOrReplaceTempView("current_breeds")
    return history.read()


def publish_last_good_day(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the latest valid run date as ``stage_breeds`` and return the decision for each date.

    All dates are validated in one pass. Only the latest passing date is written, since it would
    immediately overwrite the earlier ones. If none passes, the table is left unchanged.
    """
    violations = quality.daily_violation_counts(
        quality.id_tallies(quality.violation_flags(records))
    )
    decisions = warehouse.replace(
        "publish_decisions", quality.publish_decisions(violations)
    )
    serving_date = decisions.agg(F.max("serving_date")).first()[0]
    if serving_date is not None:
        warehouse.replace(
            "stage_breeds", stage_records(filter_by_run_date(records, serving_date))
        )
    return decisions


def merge_dimension(
    records: DataFrame, warehouse: Warehouse, run_dates: list[str]
) -> DataFrame:
    """Upsert complete ``run_dates`` of ``records`` into ``breed_dimension`` and mark withdrawals.

    A checksum of each merged date is published together with the rows, and dates whose checksum is
    unchanged are skipped. This makes the merge idempotent across replays and interrupted runs.
    Each breed's daily state is stored in ``breed_sightings``. If a late or modified file changes an
    already merged date, that date's sightings are replaced and the dimension is fully recomputed.
    """
    dim_table = warehouse.table("breed_dimension")
    sightings_table = warehouse.table("breed_sightings")
    current_dim = dim_table.current()
    sightings = sightings_table.current()
    stored_checksums = current_dim.notes.get("digests", {}) if current_dim else {}
    incoming_checksums = daily_checksums(filter_by_run_dates(records, run_dates))
    changed_dates = sorted(
        day
        for day, checksum in incoming_checksums.items()
        if checksum != stored_checksums.get(day)
    )
    if current_dim and not changed_dates:
        return current_dim.read()

    states = get_daily_states(
        stage_records(filter_by_run_dates(records, changed_dates)), "breed_id", STATE
    )
    sightings = (
        sightings.revised(states, changed_dates)
        if sightings
        else sightings_table.draft(states)
    ).publish()
    checksums = stored_checksums | incoming_checksums
    latest_date = max(checksums, default=None)
    if stored_checksums and stored_checksums.keys().isdisjoint(changed_dates):
        dimension = merge_breed_dimension(
            current_dim.read(), sightings.read(changed_dates), latest_date
        )
    else:
        dimension = merge_breed_dimension(None, sightings.read(checksums), latest_date)
    return dim_table.draft(dimension, digests=checksums).publish().read()
