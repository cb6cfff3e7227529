"""Helpers for comparing Spark results with DuckDB and inspecting query plans and data files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.sources.schemas import SCHEMAS

FACT_LINES_SQL = """
    SELECT * FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
    WHERE year(order_date) BETWEEN 2011 AND 2017 AND order_date = order_date::DATE
"""


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')"
        )
    return connection


def query_duckdb(source_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(source_dir) as connection:
        return connection.sql(sql).fetchall()


def expected_table(source_dir: str, sql: str) -> pa.Table:
    with connect_duckdb(source_dir) as connection:
        return pa.table(connection.sql(sql))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(directory: str | Path) -> set[str]:
    """Return the relative paths of Parquet files under a directory. Spark uses new file names on every write."""
    root = Path(str(directory).removeprefix("file:"))
    return {
        str(path.relative_to(root))
        for path in root.rglob("*.parquet")
        if path.is_file()
    }
