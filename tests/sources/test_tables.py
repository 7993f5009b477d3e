import time
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from studbook.jobs.views import register_views
from studbook.operators.rows import create_local_df
from studbook.queries.ingestion import schema_drift_report
from studbook.session import default_settings, shared_folder
from studbook.sources.tables import Table
from studbook.sources.warehouse import NotBuiltError
from tests.comparing import collect_sorted_rows


def days(spark, *rows):
    return create_local_df(spark, list(rows), "run_date string, n int")


def test_draft_is_not_visible_until_published(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert table.current() is None
    first_version = table.draft(spark.range(1)).publish()
    draft = table.draft(spark.range(2))
    assert table.current().read().count() == 1
    draft.publish()
    assert table.current().read().count() == 2
    assert first_version.read().count() == 1


def test_current_returns_latest_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    draft = table.draft(spark.range(1))
    for version_number in range(1, 20):
        replace(draft, number=version_number).publish()
        assert table.current().number == version_number


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.draft(spark.range(1)).publish()
    with pytest.raises(Exception, match="made to fail"):
        table.draft(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('made to fail')) id")
        )
    assert collect_sorted_rows(table.current().read()) == [(0,)]


def test_conflicting_publish_is_rejected(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    conflicting_draft = table.draft(spark.range(1))
    draft = table.draft(spark.range(2))
    draft.publish()
    with pytest.raises(FileExistsError):
        conflicting_draft.publish()
    assert table.current().read().count() == 2


def test_partition_values_are_preserved_as_strings(spark, tmp_path):
    rows = [("", 1), ("007", 2), ("2024-1-2", 3)]
    version = Table(spark, str(tmp_path), "run_date").draft(days(spark, *rows))
    assert collect_sorted_rows(version.read()) == rows
    assert collect_sorted_rows(version.read_last_partition()) == rows[-1:]


def test_partition_overwrite_reuses_unchanged_partition_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), "run_date")
    old_version = table.draft(days(spark, ("1", 1), ("2", 2), ("3", 3))).publish()
    new_version = old_version.revised(
        days(spark, ("2", 20), ("4", 40)), emptied=["3"]
    ).publish()
    assert collect_sorted_rows(table.current().read()) == [
        ("1", 1),
        ("2", 20),
        ("4", 40),
    ]
    assert new_version.folders["1"] == old_version.folders["1"]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "run_date=2",
        "run_date=3",
    ]


def test_warehouse_targets_are_isolated(spark, warehouse):
    warehouse.replace("stage_breeds", spark.range(3))
    assert register_views(warehouse) == ["stage_breeds"]
    assert spark.table("stage_breeds").count() == 3
    with pytest.raises(NotBuiltError, match="studbook build .* --target prod"):
        warehouse.with_target("prod").read("stage_breeds")
    with pytest.raises(ValueError):
        warehouse.with_target("../prod")


def fake_cluster_session(conf: dict):
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(fake_cluster_session({"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_cluster_session({}))


def test_query_leaves_session_conf_unchanged(spark, odd_data):
    original_conf = spark.conf.getAll
    schema_drift_report(spark, str(odd_data))
    assert spark.conf.getAll == original_conf


def test_partitions_are_written_concurrently_without_sorting(spark, tmp_path):
    def generate_interleaved_dates(_batches):
        for _ in range(4):
            yield pa.record_batch({"run_date": ["1", "2"] * 50_000, "n": [0] * 100_000})
        deadline = time.monotonic() + 20
        while (
            len(list(tmp_path.rglob("*.parquet"))) < 2 and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        yield pa.record_batch(
            {"run_date": ["3"], "n": [len(list(tmp_path.rglob("*.parquet")))]}
        )

    original_conf = spark.conf.getAll
    df = spark.range(1, numPartitions=1).mapInArrow(
        generate_interleaved_dates, "run_date string, n long"
    )
    version = Table(spark, str(tmp_path), "run_date").draft(df)
    assert collect_sorted_rows(version.read_last_partition()) == [("3", 2)]
    assert spark.conf.getAll == original_conf


def test_default_settings_respect_session_conf_and_apply_until_last_exit(
    spark, configured
):
    defaults = {"studbook.open": "default", "studbook.chosen": "default"}
    first_context = default_settings(spark, defaults)
    with configured({"studbook.chosen": "own"}):
        first_context.__enter__()
        with default_settings(spark, defaults):
            first_context.__exit__(None, None, None)
            assert [spark.conf.get(key) for key in defaults] == ["default", "own"]
        assert [spark.conf.get(key, None) for key in defaults] == [None, "own"]


def test_partitioned_table_uses_zstd_unless_codec_is_configured(
    spark, tmp_path, configured
):
    def write_and_get_codec(table_dir: Path) -> str:
        Table(spark, str(table_dir), "run_date").draft(days(spark, ("1", 1)))
        return (
            pq.read_metadata(next(table_dir.rglob("*.parquet")))
            .row_group(0)
            .column(0)
            .compression
        )

    with configured({"spark.sql.parquet.compression.codec": "gzip"}):
        assert write_and_get_codec(tmp_path / "chosen") == "GZIP"
        spark.conf.unset("spark.sql.parquet.compression.codec")
        assert write_and_get_codec(tmp_path / "open") == "ZSTD"
