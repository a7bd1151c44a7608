"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revmart.marts.build import build_marts
from revmart.marts.star import StarSchema
from revmart.session import build_session
from tests.data import messy_company, small_company
from tests.data.files import write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", conf)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that creates a DataFrame from a DDL schema and row tuples."""

    def create_df(ddl: str, rows: list[tuple]) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample exports at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(spark, tmp_path_factory) -> str:
    """Build a warehouse from the six-account dataset, whose expected results were calculated by hand."""
    data_dir = write_tables(tmp_path_factory.mktemp("small"), small_company.TABLES)
    build_marts(spark, data_dir, data_dir)
    return data_dir


@pytest.fixture(scope="session")
def small(spark, small_dir) -> StarSchema:
    return StarSchema(spark, small_dir)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write raw exports that violate as many data quality expectations as possible. No marts are built."""
    return write_tables(tmp_path_factory.mktemp("messy"), messy_company.tables(seed=1))


@pytest.fixture(scope="session")
def messy(spark, messy_dir) -> StarSchema:
    return StarSchema(spark, messy_dir)
