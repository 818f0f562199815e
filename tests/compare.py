"""Compare a Spark result with DuckDB SQL on column names, types and rows, ignoring row order."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    extra, missing = Counter(actual) - Counter(expected), Counter(expected) - Counter(
        actual
    )

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    extra, missing = (
        sorted(rows.elements(), key=non_float_key) for rows in (extra, missing)
    )
    message = f"{len(extra)} unexpected rows such as {extra[:3]}; {len(missing)} missing such as {missing[:3]}"
    assert len(extra) == len(missing), message
    for actual_row, expected_row in zip(extra, missing, strict=True):
        for a, b in zip(actual_row, expected_row, strict=True):
            are_doubles = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if are_doubles
                else a == b
            ), (actual_row, expected_row)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    sql_schema = run_sql(data_dir, f"DESCRIBE ({sql})")
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    assert_same_rows(collect_rows(df), run_sql(data_dir, sql))
