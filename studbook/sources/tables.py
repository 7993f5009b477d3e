"""Versioned Parquet tables that follow the write-audit-publish pattern.

A plain overwrite deletes the old rows before the new ones exist, so a crash or a failed check
would leave readers with no data. Instead, each draft is written to a separate folder, and
publishing adds a small numbered manifest that lists the folders now making up the table::

    <table>/write=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/_published/0000000007.json

Nothing is ever deleted; ``Table.unused_folders`` lists the folders that can be expired.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from studbook.operators.rows import create_local_df
from studbook.session import TUNING_CONF, default_settings
from studbook.sources.folders import Folder

# Spark's folder name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PARTITIONED_WRITE_CONF = {
    # By default Spark sorts each task's rows by partition, spilling several times their stored
    # size to disk. With one writer per partition, it sorts only once this many are open.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Every task writes to every partition, so small input files should share a task.
    "spark.sql.files.openCostInBytes": TUNING_CONF["spark.sql.files.openCostInBytes"],
    # Strings rarely repeat within a day, so the codec determines the size of a history table.
    "spark.sql.parquet.compression.codec": "zstd",
}

# Each open writer buffers a row group, plus a page and a dictionary per column, in task memory.
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 4 * 1024**2,
    "parquet.page.size": 64 * 1024,
    "parquet.dictionary.page.size": 64 * 1024,
}


@dataclass(frozen=True)
class Version:
    """A table version. Its files are immutable, so it stays readable after it is superseded."""

    table: "Table"
    schema: StructType
    folders: dict[str, str]
    """Folders by partition value. An unpartitioned table has one, keyed by the empty string."""
    number: int
    """The version number, starting at 1. Only one draft with a given number can be published."""
    origin: str
    """The id of the last write that replaced the whole table."""
    notes: dict = field(default_factory=dict)
    """Job metadata that is published atomically with the data."""

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in any others."""
        spark = self.table.spark
        root = self.table.folder.uri
        selected = (
            self.folders.keys()
            if partitions is None
            else self.folders.keys() & partitions
        )
        if not selected:
            return create_local_df(spark, [], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", root)
        df = reader.parquet(
            *(f"{root}/{self.folders[value]}" for value in sorted(selected))
        )
        if self.table.partition_by and "" in selected:
            df = df.fillna("", [self.table.partition_by])
        return df.select(*self.schema.names)

    def read_last_partition(self) -> DataFrame:
        """Read the partition with the lexicographically greatest value."""
        return self.read(sorted(self.folders)[-1:])

    def revised(self, df: DataFrame, emptied: Iterable[str] = ()) -> "Version":
        """Draft a version that drops ``emptied`` partitions and overwrites only those in ``df``."""
        retained = {
            value: self.folders[value] for value in self.folders.keys() - set(emptied)
        }
        return replace(
            self,
            folders=retained | self.table.draft(df).folders,
            number=self.number + 1,
        )

    def publish(self) -> "Version":
        """Commit this as the current version. Fails if a concurrent writer has published first."""
        manifest = {
            "schema": self.schema.jsonValue(),
            "folders": self.folders,
            "origin": self.origin,
            "notes": self.notes,
        }
        self.table.folder.create_text(_pointer_name(self.number), json.dumps(manifest))
        return self


class Table:
    """A versioned table, optionally partitioned by a single date or batch number column."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by

    def current(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        number = self._last_number()
        if not number:
            return None
        manifest = json.loads(self.folder.read_text(_pointer_name(number)))
        schema = StructType.fromJson(manifest.pop("schema"))
        return Version(self, schema, number=number, **manifest)

    def draft(self, df: DataFrame, **notes) -> Version:
        """Write ``df`` as a draft version that is invisible to readers until it is published."""
        number = self._last_number() + 1
        write_id = f"write=w{uuid.uuid4().hex}"
        self._write(df, f"{self.folder.uri}/{write_id}")
        return Version(
            self, df.schema, self._folders_of(write_id), number, write_id, notes
        )

    def unused_folders(self) -> list[str]:
        """List folders of old versions and rejected drafts, safe to expire while no job runs."""
        current = self.current()
        referenced = set(current.folders.values()) if current else set()
        write_ids = [name for name in self.folder.names() if name.startswith("write=")]
        folders = [
            folder
            for write_id in write_ids
            for folder in self._folders_of(write_id).values()
        ]
        return [
            f"{self.folder.uri}/{folder}"
            for folder in folders
            if folder not in referenced
        ]

    def _write(self, df: DataFrame, path: str) -> None:
        if self.partition_by:
            with default_settings(df.sparkSession, _PARTITIONED_WRITE_CONF):
                df.write.options(**_SMALL_BUFFER_OPTIONS).parquet(
                    path, partitionBy=self.partition_by
                )
        else:
            df.write.parquet(path)

    def _last_number(self) -> int:
        """Find the latest version number by binary search; streams publish too many to list."""

        def is_unpublished(number: int) -> bool:
            return not self.folder.exists(_pointer_name(number))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unpublished)

    def _folders_of(self, write_id: str) -> dict[str, str]:
        if not self.partition_by:
            return {"": write_id}
        prefix = f"{self.partition_by}="
        return {
            name.removeprefix(prefix).replace(
                _HIVE_DEFAULT_PARTITION, ""
            ): f"{write_id}/{name}"
            for name in self.folder.names(write_id)
            if name.startswith(prefix)
        }


def _pointer_name(number: int) -> str:
    return f"_published/{number:010d}.json"
