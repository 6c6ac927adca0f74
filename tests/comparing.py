"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from bunkflow.sources.schemas import OPERATIONAL_SPECS, REQUEST_LOG


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the source tables registered as views."""
    with duckdb.connect() as connection:
        for name in (*OPERATIONAL_SPECS, REQUEST_LOG.name):
            path = Path(source_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def read_source_rows(source_dir: str, table: str) -> list[dict]:
    """Read a source table as a list of dicts without using Spark."""
    return pq.read_table(Path(source_dir, f"{table}.parquet")).to_pylist()


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as hashable tuples, preserving order."""
    return [_to_hashable(record) for record in to_records(data)]


def to_multiset(data: DataFrame | pa.Table | list) -> Counter:
    """Return the rows as a multiset, ignoring order but counting duplicates."""
    return Counter(
        map(_to_hashable, data) if isinstance(data, list) else to_tuples(data)
    )


def assert_matches_sql(actual_df: DataFrame, source_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(source_dir, query)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    actual_rows = to_multiset(actual_df)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def drop_surrogate_keys(df: DataFrame) -> DataFrame:
    """Drop the warehouse surrogate key columns, whose values the reference SQL does not define."""
    return df.drop(
        *(
            column
            for column in df.columns
            if column.endswith("_key") and "date" not in column
        )
    )


def job_name(parameter) -> str:
    """Return the job's name as the pytest ID, or an empty string for other parameters."""
    return getattr(parameter, "__name__", "")


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return value
