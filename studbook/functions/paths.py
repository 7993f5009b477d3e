"""Path conventions for snapshot files."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_PREFIX = "raw/"
SNAPSHOT_NAME = "breeds.json"

SHARD_NAME_PATTERN = r"\A[A-Za-z0-9]+\z"

# Captures the run date from any path, including non-snapshot paths.
RUN_DATE_PATTERN = r"run_date=([0-9-]+)"


class PathLayout(Enum):
    """Snapshot path regexes, each capturing the shard name."""

    SHARDED = r"\Araw/shard=([A-Za-z0-9]+)/run_date=[0-9-]+/breeds\.json\z"
    UNSHARDED = r"\A([A-Za-z0-9]+)/raw/run_date=[0-9-]+/breeds\.json\z"


def snapshot_path(shard: Column | str, run_date: Column | str) -> Column:
    """Build the snapshot path for a shard and run date."""
    return F.format_string(
        f"{RAW_PREFIX}shard=%s/run_date=%s/{SNAPSHOT_NAME}", shard, run_date
    )


def is_snapshot(path: Column | str, layout: PathLayout = PathLayout.SHARDED) -> Column:
    """Return whether ``path`` is a snapshot, as opposed to a temporary file, note or other file."""
    return F.rlike(path, F.lit(layout.value))


def extract_shard(
    path: Column | str, layout: PathLayout = PathLayout.SHARDED
) -> Column:
    """Extract the shard name from a snapshot path."""
    return F.regexp_extract(path, layout.value, 1)


def run_date_of(path: Column | str) -> Column:
    """Extract the run date from a path, or an empty string if it has none.

    Run dates are stored and compared as strings.
    """
    return F.regexp_extract(path, RUN_DATE_PATTERN, 1)
