"""Spark session configuration, shared scratch storage and checkpointing."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from studbook.sources.folders import Folder

_APP_FOLDER_NAME = f"studbook-{uuid.uuid4().hex}"

# Reference counts of active ``default_settings`` contexts, per session and config key.
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_lock = threading.Lock()

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Tuning for large JSON payloads and wide records. Also useful for externally created sessions.
TUNING_CONF = {
    # Snapshots are 0.5 MB each and compress 30x. Spark's default open cost of 4 MB per file
    # would assign 120 MB of JSON to one task and leave other cores idle.
    "spark.sql.files.openCostInBytes": "131072",
    # A row can hold a whole snapshot, so the default batch of 4,096 rows would take 2 GB.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # The JVM does not JIT-compile larger methods, such as the one that fingerprints a full record.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def session_builder(app_name: str = "studbook") -> SparkSession.Builder:
    """Return a session builder with the config the jobs are tuned for, leaving the master unset."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=TUNING_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
        .config("spark.sql.parquet.compression.codec", "zstd")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def default_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``values`` to the config keys that the session has not set.

    Contexts may overlap across threads. A key stays set until the last context using it exits.
    """
    with _default_lock:
        acquired_keys = [
            k
            for k in values
            if _default_ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in acquired_keys:
            spark.conf.set(key, values[key])
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _default_lock:
            for key in acquired_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder that lasts as long as the process.
    A cluster has no such fallback, because a machine's own disk is lost with the machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="studbook-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted on application exit."""
    app_folder = Folder(spark, f"{shared_folder(spark)}/{_APP_FOLDER_NAME}")
    app_folder.create_until_exit()
    return f"{app_folder.uri}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize like ``checkpointed``, but as Parquet for column pruning and size statistics."""
    path = scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
