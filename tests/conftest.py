import os
from functools import partial
from pathlib import Path

import pytest

from studbook.session import session_builder, settings
from studbook.sources.raw_folder import RawFolder
from studbook.sources.warehouse import Warehouse
from tests.samples import write_empty_data, write_edge_case_data


@pytest.fixture(scope="session")
def spark():
    """Yield a session with cross joins disabled, in a time zone with a DST change in the test data."""
    session = (
        session_builder("studbook-tests")
        .master("local[*]")
        .config("spark.driver.memory", "2g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Return a context manager factory that temporarily overrides the session config."""
    return partial(settings, spark)


@pytest.fixture
def large_lookups(configured, monkeypatch):
    """Treat every size-checked lookup table as too large to broadcast."""
    monkeypatch.setattr(
        "studbook.operators.joins.broadcast_if_small.__defaults__", (0,)
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> Path:
    write_edge_case_data(data_dir := tmp_path_factory.mktemp("odd"))
    return data_dir


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> Path:
    write_empty_data(data_dir := tmp_path_factory.mktemp("empty"))
    return data_dir


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def raw_dir(tmp_path) -> Path:
    return tmp_path / "raw files"


@pytest.fixture
def raw(spark, raw_dir) -> RawFolder:
    return RawFolder(spark, str(raw_dir))
