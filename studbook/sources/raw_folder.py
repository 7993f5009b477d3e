"""Raw folders, which hold one unmodified JSON file per shard and day.

Files are exposed as rows of ``(file_path, written_at, payload)``. ``file_path`` is relative, so
moving the folder does not change any table.

Spark's file source keeps the file index of a scan on the driver, so a large folder is scanned in
batches, and every batch except the last is materialized as Parquet.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studbook.functions.paths import RAW_PREFIX, SNAPSHOT_NAME, PathLayout, is_snapshot
from studbook.operators.joins import broadcast_if_small
from studbook.operators.rows import create_local_df, union_all
from studbook.session import default_settings, scratch_folder, scratch_table
from studbook.sources import schemas
from studbook.sources.file_writer import write_files
from studbook.sources.folders import Folder
from studbook.sources.inputs import UNLIMITED_FILE_AGE

# Batch sizes for one scan: shards (each with one file per day) or explicit file paths.
SHARDS_PER_SCAN = 2000
FILES_PER_SCAN = 200_000

# By default Spark launches one listing task per input path, up to 10,000 tasks.
LISTING_TASKS_PER_CORE = 2
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_SCHEME_AND_HOST_PATTERN = r"\A[^/]*(?://[^/]*)?+"
_LISTING_COLUMNS = ["file_path", "written_at"]


def _escape_glob(uri: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[*?{}\[\]\\]", r"\\\g<0>", uri)


def sharded_path(uri: Column | str) -> Column:
    """Return the ``file_path`` of a file two folders below the root of a raw folder."""
    return F.concat(F.lit(RAW_PREFIX), F.substring_index(uri, "/", -3))


class SnapshotFiles(ABC):
    """Base class for reading snapshot files in place. Empty files have a null ``written_at``."""

    spark: SparkSession
    layout: PathLayout

    @abstractmethod
    def _shard_folders(self) -> Iterable[str]:
        """Return the root folder of each shard."""

    @abstractmethod
    def _named(self, files: DataFrame) -> DataFrame:
        """Derive ``file_path`` from the URI in ``path`` for the files that map to one."""

    @abstractmethod
    def _locate(self, file_path: str) -> str:
        """Resolve a ``file_path`` to its full URI."""

    def listing(self) -> DataFrame:
        """Return ``file_path`` and ``written_at`` of the snapshot files that currently exist."""
        return scratch_table(
            self._scan_all(self._shard_folders(), SHARDS_PER_SCAN, _LISTING_COLUMNS)
        )

    def read(self) -> DataFrame:
        """Read all snapshot files."""
        return self._scan_all(self._shard_folders(), SHARDS_PER_SCAN, ["*"])

    def with_payloads(self, listing: DataFrame) -> DataFrame:
        """Read the listed files with their ``payload``. No other file is opened."""
        path_rows = listing.select("file_path").toLocalIterator()
        uris = (_escape_glob(self._locate(row.file_path)) for row in path_rows)
        return self._scan_all(uris, FILES_PER_SCAN, ["*"])

    def _scan_all(
        self, paths: Iterable[str], batch_size: int, columns: list[str]
    ) -> DataFrame:
        paths, scans = iter(paths), []
        while batch := list(islice(paths, batch_size)):
            scans[-1:] = map(scratch_table, scans[-1:])
            scans.append(self._scan(batch).select(*columns))
        return union_all(
            scans
            or [create_local_df(self.spark, [], schemas.RAW_FILES).select(*columns)]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=SNAPSHOT_NAME
        )
        n_tasks = LISTING_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        with default_settings(self.spark, {_LISTING_PARALLELISM_KEY: str(n_tasks)}):
            scan = reader.format("binaryFile").load(paths)
        micros = F.unix_micros("_metadata.file_modification_time")
        written_at = F.timestamp_add(
            "MICROSECOND", micros, F.to_timestamp_ntz(F.lit("1970-01-01"))
        )
        scanned_files = self._named(scan.withColumn("written_at", written_at))
        non_empty_files = scanned_files.select(
            *_LISTING_COLUMNS, F.col("content").cast("string")
        )

        # The scan skips empty files, which must be reported as corrupt. Get them from its index.
        indexed_files = create_local_df(
            self.spark, [(uri,) for uri in scan.inputFiles()], "path string"
        )
        empty_files = self._named(indexed_files).join(
            scanned_files.select("file_path"), "file_path", "left_anti"
        )
        all_files = non_empty_files.union(
            empty_files.select("file_path", F.lit(None), F.lit(""))
        )
        return all_files.toDF(*_LISTING_COLUMNS, "payload").filter(
            is_snapshot("file_path", self.layout)
        )


class RawFolder(SnapshotFiles):
    """A folder of ``shard=S/run_date=D/breeds.json`` files, whose paths start with ``raw/``."""

    layout = PathLayout.SHARDED

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "RawFolder":
        """Return a new, empty raw folder in the session's shared folder."""
        return cls(spark, scratch_folder(spark, "raw"))

    def stream(self, **options: str | int) -> DataFrame:
        """Stream ``file_path`` and ``payload`` of each non-empty snapshot file when first seen."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        pattern = f"{_escape_glob(self._folder.uri)}/shard=*/run_date=*/{SNAPSHOT_NAME}"
        reader = reader.options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE, **options
        )
        files = reader.load(pattern).select(
            sharded_path("path"), F.col("content").cast("string")
        )
        return files.toDF("file_path", "payload").filter(is_snapshot("file_path"))

    def write(self, files: DataFrame) -> DataFrame:
        """Write each ``payload`` whose ``file_path`` is a snapshot path; see ``write_files``."""
        relative_path = F.substr("file_path", F.lit(len(RAW_PREFIX) + 1))
        return write_files(
            files.filter(is_snapshot("file_path")), self._folder, relative_path
        )

    def _shard_folders(self) -> Iterator[str]:
        shards = (
            name for name in self._folder.each_name() if name.startswith("shard=")
        )
        return (_escape_glob(f"{self._folder.uri}/{shard}") for shard in shards)

    def _named(self, files: DataFrame) -> DataFrame:
        root_pattern = f"{_SCHEME_AND_HOST_PATTERN}(?:/[^/]+){{{self._folder.depth}}}/"
        return files.withColumn(
            "file_path", F.regexp_replace("path", root_pattern, RAW_PREFIX)
        )

    def _locate(self, file_path: str) -> str:
        return f"{self._folder.uri}/{file_path.removeprefix(RAW_PREFIX)}"


class UnshardedFolders(SnapshotFiles):
    """Folders that each keep one file a day, as ``S/raw/run_date=D/breeds.json``.

    Each counts as the shard ``S``, the folder's own name.
    """

    layout = PathLayout.UNSHARDED

    def __init__(self, spark: SparkSession, paths: Sequence[str]) -> None:
        self.spark = spark
        folders = [Folder(spark, path) for path in paths]
        self._folders = {folder.uri.rpartition("/")[2]: folder for folder in folders}
        if sum(name.isascii() and name.isalnum() for name in self._folders) < len(
            folders
        ):
            raise ValueError(
                "Unsharded folders need different names of ASCII letters and digits."
            )
        depths = [(name, folder.depth) for name, folder in self._folders.items()]
        self._depths = create_local_df(spark, depths, "shard string, depth int")

    def _shard_folders(self) -> Iterator[str]:
        folders_with_raw = (
            folder for folder in self._folders.values() if folder.exists("raw")
        )
        return (_escape_glob(f"{folder.uri}/raw") for folder in folders_with_raw)

    def _named(self, files: DataFrame) -> DataFrame:
        segments = F.split(
            F.regexp_replace("path", _SCHEME_AND_HOST_PATTERN + "/", ""), "/"
        )
        join_keys = {
            "shard": F.try_element_at(segments, F.lit(-4)),
            "depth": F.size(segments) - 3,
        }
        matched_files = files.withColumns(join_keys).join(
            F.broadcast(self._depths), list(join_keys), "left_semi"
        )
        return matched_files.drop(*join_keys).withColumn(
            "file_path", F.substring_index("path", "/", -4)
        )

    def _locate(self, file_path: str) -> str:
        shard, _, relative_path = file_path.partition("/")
        return f"{self._folders[shard].uri}/{relative_path}"


class PackedFolder:
    """A raw folder stored as a table of ``(file_path, written_at, payload)``."""

    layout = PathLayout.SHARDED

    def __init__(self, files: DataFrame) -> None:
        self._files = files.filter(is_snapshot("file_path"))

    def listing(self) -> DataFrame:
        """Return ``file_path`` and ``written_at`` of the snapshot files."""
        return self._files.select(*_LISTING_COLUMNS)

    def with_payloads(self, listing: DataFrame) -> DataFrame:
        """Read the listed files with their ``payload``, pruning by the minimum ``written_at``."""
        min_written_at = listing.agg(F.min("written_at").cast("string")).first()[0]
        recent_files = self._files.filter(F.col("written_at") >= F.lit(min_written_at))
        return recent_files.join(broadcast_if_small(listing), "file_path", "left_semi")


RawSource = SnapshotFiles | PackedFolder
