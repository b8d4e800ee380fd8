import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from swipewatch.operators import blocks
from swipewatch.schema import TOPIC_RECORD
from swipewatch.session import build_session
from swipewatch.sinks.lake import Lake
from swipewatch.streaming.service import StreamService
from tests.building import FileStreamSource

pytest.register_assert_rewrite("tests.comparing")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", default="sf0.01", help="folder of tables within TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a small local SparkSession in a non-UTC time zone to catch time zone dependencies."""
    session = build_session(
        "swipewatch-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.codegen.fallback": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture
def tiny_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the minimum block size so running aggregates split small keys as they do hot keys."""
    monkeypatch.setattr(blocks, "MIN_BLOCK_ROWS", 16)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides Spark configuration until the end of the test."""
    original_conf = {}

    def set_conf(overrides: Mapping[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def topic(spark: SparkSession, tmp_path: Path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "topic", TOPIC_RECORD)


@pytest.fixture
def service(spark: SparkSession, tmp_path: Path) -> StreamService:
    return StreamService(spark, str(tmp_path / "checkpoints"), until_caught_up=True)
