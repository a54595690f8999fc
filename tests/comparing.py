"""Helpers for comparing DataFrames with SQL results, ignoring row order."""

import datetime
import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        if Path(path := table_path(data_dir, name)).exists():
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, column order and rows as the SQL result."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names, actual.column_names
    assert_same_rows(actual, expected)


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
):
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    left, right = (
        sorted(_normalize_rows(table), key=_sort_key) for table in (actual, expected)
    )
    mismatches = [
        (a, b) for a, b in zip(left, right) if a != b and not _rows_approx_equal(a, b)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(left)} rows differ, first {mismatches[0]}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    plan_trees, *nodes = buffer.getvalue().split("\n\n")
    final_tree = plan_trees.partition("== Initial Plan ==")[0]
    executed_nodes = [
        node for node in nodes if node.strip() and node.split()[0] in final_tree
    ]
    return "\n\n".join([final_tree, *executed_nodes])


def _normalize_rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])
    return [tuple(map(_normalize_value, row)) for row in table]


def _normalize_value(value: object) -> object:
    return value.isoformat() if isinstance(value, datetime.datetime) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder the rows."""
    floats = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    return [repr(value) for value in row if not isinstance(value, float)], floats


def _rows_approx_equal(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(map(_approx_equal, a, b))


def _approx_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
