"""Per-key daily states, SCD Type 2 history and change feeds from full daily snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studbook.functions.hashing import value_hash
from studbook.operators.grouping import aggregate_in_partitions
from studbook.operators.rows import drop_null_rows
from studbook.operators.snapshots import Calendar
from studbook.session import checkpointed

# Days are stored as a bitmap in a long, with one bit per day of a block. Bit 0 repeats the last
# day of the previous block, so every day can be compared with its predecessor in the same bitmap.
DAYS_PER_BLOCK = 62


def get_daily_states(history: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Deduplicate to one ``state`` struct per non-null key and ``run_date``.

    The maximum struct is kept, with nulls sorting lowest. Each key then has at most one row per
    day, so windows partitioned by key are safe even if the input is skewed.
    """
    return (
        drop_null_rows(history, key)
        .groupBy(key, "run_date")
        .agg(F.max(F.struct(*columns)).alias("state"))
    )


def build_scd2_history(states: DataFrame, calendar: Calendar, key: str) -> DataFrame:
    """Build SCD Type 2 history from the output of ``get_daily_states``.

    Each version covers consecutive snapshot days with the same state. ``valid_to`` is the first
    snapshot day after the version ends, or null for the current version.
    """
    key_window = Window.partitionBy(key).orderBy("day_no")
    is_same_version = (F.lag("day_no").over(key_window) == F.col("day_no") - 1) & (
        F.lag("state").over(key_window) == F.col("state")
    )
    return (
        calendar.attach(states)
        .withColumn("starts", ~is_same_version.eqNullSafe(True))
        .withColumn("version_no", F.count_if("starts").over(key_window).cast("int"))
        .groupBy(key, "version_no")
        .agg(
            F.min("run_date").alias("valid_from"),
            F.max_by("next_run_date", "day_no").alias("valid_to"),
            F.any_value("state").alias("state"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
        .select(key, "version_no", "valid_from", "valid_to", "is_current", "state.*")
    )


def distinct_over_days(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Deduplicate rows within each ``block``, replacing ``run_date`` with a ``days`` bitmap."""
    with_bitmap = _add_day_bitmap(history, calendar)
    grouped = with_bitmap.groupBy(*history.drop("run_date").columns, "block")
    return grouped.agg(F.bit_or("days").alias("days"))


def build_change_feed(
    distinct_df: DataFrame, calendar: Calendar, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` since the previous snapshot day.

    ``distinct_df`` comes from ``distinct_over_days``. A key may have any number of rows per day; a
    column has changed if its set of values has. To avoid joining snapshots or collecting sets,
    each value of each key gets a bitmap of the days on which it occurs. A change is a day on which
    any value appears or disappears.
    """
    # Append a constant sentinel to track the presence of the key itself.
    hashes = F.array(*map(value_hash, tracked_cols), F.lit(0).cast("long"))
    hashed = checkpointed(
        drop_null_rows(distinct_df, key).select(
            key, "block", "days", hashes.alias("hashes")
        )
    )
    value_bitmaps = aggregate_in_partitions(
        hashed.select(
            key, "block", "days", F.posexplode("hashes").alias("column_no", "hash")
        ),
        hashed.count() * (len(tracked_cols) + 1),
        [key, "block", "column_no", "hash"],
        F.bit_or("days").alias("days"),
    )
    column_no = F.col("column_no")
    changes = (
        _find_presence_changes(value_bitmaps, len(calendar.days))
        .groupBy("day_no", key)
        .agg(
            F.max(F.when(column_no == len(tracked_cols), F.col("arrives"))).alias(
                "key_arrives"
            ),
            *(
                F.bool_or(column_no == i).alias(name)
                for i, name in enumerate(tracked_cols)
            ),
        )
    )
    is_update = F.isnull("key_arrives")
    kind = (
        F.when(is_update, "changed")
        .when(F.col("key_arrives"), "added")
        .otherwise("removed")
    )
    changed_cols = F.concat_ws(
        ",", *(F.when(F.col(name), name) for name in sorted(tracked_cols))
    )
    return calendar.attach(changes, on="day_no").select(
        "run_date",
        key,
        kind.alias("change_kind"),
        F.when(is_update, changed_cols).alias("changed_columns"),
    )


def _add_day_bitmap(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``block`` and a ``days`` bitmap with only the row's day set.

    A row on the last day of a block is also emitted as bit 0 of the next block.
    """
    day_no = F.col("day_no")
    blocks = F.sequence(
        F.floor(day_no / DAYS_PER_BLOCK), F.floor((day_no + 1) / DAYS_PER_BLOCK)
    )
    bit = (day_no + 1 - F.col("block") * DAYS_PER_BLOCK).cast("int")
    return (
        calendar.attach(df)
        .withColumn("block", F.explode(blocks))
        .withColumn("days", F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    )


def _find_presence_changes(value_bitmaps: DataFrame, n_days: int) -> DataFrame:
    """Return a row for each ``day_no`` after the first on which a value appears or disappears.

    ``arrives`` is true if the value appears and false if it disappears.
    """
    block_start = F.col("block") * DAYS_PER_BLOCK
    first_bit = F.when(F.col("block") == 0, 2).otherwise(1)
    last_bit = F.least(F.lit(DAYS_PER_BLOCK), n_days - block_start).cast("int")
    # Most values have no transitions between adjacent bits, so filter them out before exploding.
    transitions = F.col("days").bitwiseXOR(F.shiftleft("days", 1))
    start_mask = F.call_function("shiftleft", F.lit(-1).cast("long"), first_bit)
    end_mask = F.call_function(
        "shiftrightunsigned", F.lit(-1).cast("long"), 63 - last_bit
    )
    return (
        value_bitmaps.filter(
            transitions.bitwiseAND(start_mask).bitwiseAND(end_mask) != 0
        )
        .withColumn("bit", F.explode(F.sequence(first_bit, last_bit)))
        .filter(F.getbit(transitions, "bit") == 1)
        .withColumn("day_no", block_start + F.col("bit") - 1)
        .withColumn("arrives", F.getbit("days", "bit") == 1)
    )
