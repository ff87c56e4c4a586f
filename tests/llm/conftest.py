"""Fixtures for document DataFrames, the sample corpus and reduced size limits."""

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from curbside.llm import blocks
from curbside.llm.tasks import arrow_schema
from tests.llm.corpora import SCHEMA


@pytest.fixture(scope="session")
def documents(spark) -> Callable[..., DataFrame]:
    """Build a DataFrame from a list of rows. The schema defaults to (doc_id, text)."""

    def build(rows: list[tuple], schema: str = SCHEMA) -> DataFrame:
        pa_schema = arrow_schema(schema)
        records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema)).coalesce(
            3
        )

    return build


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> Callable[..., list[tuple]]:
    """Read selected columns of a sample table, by default the document ids and texts."""

    def read(table: str = "documents", columns: str = "doc_id text") -> list[tuple]:
        arrow_table = pq.read_table(
            Path(sample_dir, f"{table}.parquet"), columns=columns.split()
        )
        return [tuple(row.values()) for row in arrow_table.to_pylist()]

    return read


@pytest.fixture
def small_blocks(monkeypatch) -> None:
    """Lower the size limits so that a small corpus spans many blocks and key-count buckets."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100_000)
    monkeypatch.setattr(blocks, "BUCKET_KEYS", 20_000)
