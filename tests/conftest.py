import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.made_up import generate_edge_case_tables, write_tables
from tillstar.session import build_session
from tillstar.sources.warehouse import Transaction, Warehouse
from tillstar.streaming.drills import InjectedFailure


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of jobs too short to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    }
    session = build_session("tillstar-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-data code paths on small inputs: no partition coalescing or auto-broadcast."""
    monkeypatch.setattr("tillstar.sources.warehouse.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("tillstar.sources.warehouse.SCAN_BYTES_PER_KEY", 0)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def odd() -> dict[str, list[dict]]:
    """Return the rows of small edge-case input tables, keyed by table name."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def crash_after_next_commit(monkeypatch):
    """Return a context manager that fails a stream between a batch commit and its checkpoint."""
    original_commit = Transaction.commit

    def commit_and_crash(transaction: Transaction) -> None:
        original_commit(transaction)
        raise InjectedFailure

    @contextmanager
    def inject_failure():
        with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
            patch.setattr(Transaction, "commit", commit_and_crash)
            yield

    return inject_failure
