"""Warehouse tables, stored at ``<root>/<target>/<layer>/<name>``."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from studbook.session import scratch_folder
from studbook.sources.tables import Table, Version

log = logging.getLogger(__name__)

DEFAULT_TARGET = "dev"

# Tables by layer, mapped to their partition column. Each table is named after its job.
LAYERS = {
    "landing": {
        "load_landing": "run_date",
        "loaded_files": None,
    },
    "staging": {
        "stage_breeds": None,
        "stage_breed_traits": None,
        "stage_history": "run_date",
        "breed_version_history": None,
        "breed_dimension": None,
        "breed_sightings": "run_date",
    },
    "marts": {
        "weight_distribution": None,
        "longest_lived_ranking": None,
        "height_lifespan_pairs": None,
        "height_lifespan_correlation": None,
        "weight_distribution_by_day": None,
    },
    "live": {
        "live_responses": "part",
        "live_attempts": "part",
        "live_fetch_health": "part",
        "live_breed_dimension": "part",
        "live_weight_distribution": None,
        "live_id_tallies": "part",
        "live_quality_counters": "part",
    },
    "audit": {
        "response_verdicts": None,
        "stored_snapshots": None,
        "broken_files": None,
        "unreadable_integers": None,
        "table_results": None,
        "check_results": None,
        "publish_decisions": None,
        "quarantined_records": "run_date",
        "layer_drift": None,
        "drifted_records": None,
        "life_span_model_score": None,
        "breed_group_model_score": None,
    },
}

LAYER_OF = {name: layer for layer, tables in LAYERS.items() for name in tables}


class NotBuiltError(LookupError):
    """Raised when reading a table that has never been published in the target."""


class Warehouse:
    """An isolated warehouse target (environment), such as ``dev`` or ``prod``."""

    def __init__(
        self, spark: SparkSession, root: str, target: str = DEFAULT_TARGET
    ) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", target):
            raise ValueError(
                f"A target is named with letters, digits, _ and -, not {target!r}."
            )
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.target = target

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the session's shared folder."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def with_target(self, target: str) -> "Warehouse":
        """Return a warehouse with the same root and the given target."""
        return Warehouse(self.spark, self.root, target)

    def path(self, *segments: str) -> str:
        """Build a path within the target."""
        return "/".join([self.root, self.target, *segments])

    def table(self, name: str) -> Table:
        """Return a table declared in ``LAYERS``, whether or not it has been built."""
        layer = LAYER_OF[name]
        return Table(self.spark, self.path(layer, name), LAYERS[layer][name])

    def published(self, name: str) -> Version:
        """Return a table's current version. Raise ``NotBuiltError`` if it has not been built."""
        version = self.table(name).current()
        if version is None:
            raise NotBuiltError(
                f"Target {self.target!r} has no table {name!r}. Build the target first: python -m "
                f"studbook build --raw <raw folder> --warehouse {self.root} --target {self.target}"
            )
        return version

    def read(self, name: str) -> DataFrame:
        """Read a table. Raise ``NotBuiltError`` if it has not been built."""
        return self.published(name).read()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df`` and read back the published rows."""
        return self.table(name).draft(df).publish().read()

    def report(self, name: str, findings: DataFrame) -> int:
        """Count ``findings`` and overwrite the audit table if there are any or the table exists."""
        n_findings = findings.count()
        if n_findings or self.table(name).current():
            self.replace(name, findings)
        if n_findings:
            log.warning(
                "Target %s has %d findings in %s.", self.target, n_findings, name
            )
        return n_findings

    def table_names(self) -> list[str]:
        """Return the names of all published tables."""
        return [name for name in LAYER_OF if self.table(name).current()]
