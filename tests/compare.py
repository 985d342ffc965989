"""Helpers for comparing Spark results with DuckDB results and with each other."""

import io
import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from retailmart.sources.schemas import EXPORTED_TABLES

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the directory of generated tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with each exported table in ``data_dir`` registered as a view of the same name."""
    connection = duckdb.connect()
    for spec in EXPORTED_TABLES:
        connection.execute(
            f"CREATE VIEW {spec.name} AS SELECT * FROM '{data_dir}/{spec.name}.parquet'"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _DUCKDB_TYPES.get(duckdb_type, duckdb_type.lower())


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as plain tuples, sorted with nulls first."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-12,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, column types and rows as a DuckDB query result."""
    expected_dtypes = [
        (name, _to_spark_type(data_type))
        for name, data_type, *_ in fetch_sql_rows(data_dir, f"DESCRIBE ({sql})")
    ]
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} is not {expected_dtypes}"
    assert_same_rows(actual, fetch_sql_rows(data_dir, sql))
