import os
import time
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from millrace.plans.sql import expand_includes
from millrace.session import build_session
from tests.building import InputLog, make_df
from tests.comparing import connect_duckdb
from tests.odd_rows import copy_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a Spark session in a non-UTC time zone to expose time-zone-dependent results."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("millrace-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory) -> str:
    """Return a directory with the smallest sample tables plus edge-case rows."""
    return copy_with_edge_cases(samples / "sf0.001", tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def sql(data_dir) -> Callable[[str], list[tuple]]:
    """Return a function that runs SQL against ``data_dir``, expanding library includes."""
    return (
        lambda statement: connect_duckdb(data_dir)
        .sql(expand_includes(statement))
        .fetchall()
    )


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, *rows: make_df(spark, schema, rows)


@pytest.fixture
def inbox(spark, tmp_path) -> InputLog:
    return InputLog(spark, tmp_path)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "written")
