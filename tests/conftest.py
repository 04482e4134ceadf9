"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from procurelens.session import get_session
from procurelens.sources.store import TableStore
from tests.awkward_books import write_edge_case_exports
from tests.builders import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # With hundreds of short queries, a large code cache and fast JIT compilation matter more than a large heap.
    java_options = "-Xmx4g -Xmn512m -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
    os.environ.setdefault("_JAVA_OPTIONS", java_options)
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        # Some tests simulate losing the only worker many times within one stage.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> Callable[[str], str]:
    """Return a function that resolves the sample export folder for a scale factor such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_edge_case_exports(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def exports(tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes a folder of exports from lists of rows; omitted tables are empty."""
    return lambda **tables: write_exports(tmp_path_factory.mktemp("exports"), **tables)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "processed"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Disable automatic broadcast joins and partition coalescing so that small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def plan_of(capsys) -> Callable[[DataFrame], str]:
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain
