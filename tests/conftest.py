"""Shared fixtures: the Spark session, sample data paths and DataFrame factories."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.operators import skew
from curbside.operators.frames import create_literal_df
from curbside.session import build_session
from curbside.sources.catalog import source_path
from curbside.sources.schemas import SCHEMAS
from curbside.sources.tables import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def all_samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(all_samples) -> str:
    return str(all_samples / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(all_samples) -> str:
    return str(all_samples / "sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Build a DataFrame from a schema and rows. Single-column rows may be passed as scalars."""

    def build(schema: str, *rows) -> DataFrame:
        return create_literal_df(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return build


@pytest.fixture(scope="session")
def source(spark) -> Callable[..., DataFrame]:
    """Build a source table DataFrame from a subset of its columns; the rest are null."""

    def build(name: str, columns: str, *rows: tuple) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[name])
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        return create_literal_df(
            spark, [tuple(map(row.get, schema.names)) for row in records], schema
        )

    return build


@pytest.fixture
def sources(source, tmp_path) -> Callable[..., str]:
    """Like `source`, but write the table as Parquet and return the source directory."""

    def write(name: str, columns: str, *rows: tuple) -> str:
        source_dir = str(tmp_path / "sources")
        source(name, columns, *rows).write.parquet(
            source_path(source_dir, name), mode="overwrite"
        )
        return source_dir

    return write


@pytest.fixture
def tiny_slices(monkeypatch) -> None:
    """Lower the skew threshold so that a key with only a few rows can count as hot."""
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 1)
