"""Helpers for building small DataFrames and for checking results with DuckDB."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freightstar import plain_sql
from freightstar.catalog import Query
from freightstar.sources.literal import create_literal_df

DATASETS = ("sf0.01", "awkward", "empty")
STORED_STAR_DATASET = "star of awkward"


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows and a StructType or DDL schema."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return create_literal_df(spark, rows, schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or selected columns of a small DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Map each Parquet file under a local directory to its modification time."""
    root = Path(directory.removeprefix("file:"))
    files = root.rglob("*.parquet")
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


def parametrize_queries(*queries: Query, datasets: Sequence[str] = DATASETS):
    """Run a test once per query and dataset, with the ``outcome`` fixture holding the result."""
    cases = [(query, dataset) for dataset in datasets for query in queries]
    ids = [f"{query.__name__}-{dataset}" for query, dataset in cases]
    return pytest.mark.parametrize("outcome", cases, ids=ids, indirect=True)


@dataclass(frozen=True)
class QueryOutcome:
    """The result of running a query on a dataset."""

    name: str
    dataset: str
    folder: str
    result: pa.Table

    def sql(self, query: str, uses: str = "") -> list[tuple]:
        """Run SQL over ``result``, the raw tables and the statements named in ``uses``."""
        query = (
            plain_sql.inline_dependencies(f"-- uses: {uses}\n{query}")
            if uses
            else query
        )
        return self._connect().sql(query).fetchall()

    def value(self, query: str, uses: str = ""):
        """Run a SQL query and return its scalar result."""
        [(value,)] = self.sql(query, uses)
        return value

    def assert_equals(
        self,
        reference: str | pa.Table,
        *,
        exclude: Iterable[str] = (),
        tolerance: float = 1e-9,
    ) -> None:
        """Compare schema and rows with a SQL query or table, ignoring the ``exclude`` columns."""
        connection = self._connect()
        read = connection.sql if isinstance(reference, str) else connection.from_arrow
        read(reference).create("expected")
        expected = connection.table("expected")
        actual = connection.from_arrow(self.result.drop_columns(list(exclude)))
        assert (actual.columns, actual.types) == (expected.columns, expected.types)

        float_cols = {
            name
            for name, dtype in zip(expected.columns, expected.types)
            if dtype == "DOUBLE"
        }
        order_by = ", ".join(sorted(expected.columns, key=float_cols.__contains__))
        actual_rows, expected_rows = (
            rel.order(order_by).fetchall() for rel in (actual, expected)
        )
        assert len(actual_rows) == len(expected_rows)
        assert actual_rows or self.dataset == "empty"
        for actual_row, expected_row in zip(actual_rows, expected_rows):
            if actual_row != expected_row:
                assert actual_row == tuple(
                    _approx_if_float(value, tolerance) for value in expected_row
                )

    def _connect(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for path in Path(self.folder).glob("raw_*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        connection.register("result", self.result)
        return connection


def _approx_if_float(value, tolerance):
    return (
        pytest.approx(value, rel=tolerance, abs=tolerance)
        if isinstance(value, float)
        else value
    )
