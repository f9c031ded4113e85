import os
from pathlib import Path

import pytest

from shedflow.session import build_session
from shedflow.sources.store import Store
from tests.building import write_tables
from tests.model.values import Tables
from tests.odd_shop import write_edge_case_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many tiny jobs, which are fastest with only the JVM's C1 JIT compiler enabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample shop dataset at its three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_edge_case_shop(tmp_path_factory.mktemp("odd_shop"), seed=1)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable automatic broadcast joins and partition coalescing so small inputs execute like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def store_of(spark, tmp_path):
    """Return a factory that writes rows to a plain store and opens it with a per-test output directory."""

    def build_store(**tables: list[dict]) -> Store:
        return Store.open(
            spark,
            write_tables(tmp_path / "live", **tables),
            str(tmp_path / "published"),
        )

    return build_store


@pytest.fixture
def odd_store(spark, odd_shop, tmp_path) -> Store:
    return Store.open(spark, odd_shop, str(tmp_path / "published"))


@pytest.fixture(scope="session")
def odd_tables(odd_shop) -> Tables:
    return Tables(odd_shop)
