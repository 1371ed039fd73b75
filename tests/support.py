"""Helpers for comparing Spark results with DuckDB and pure Python reference results."""

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.tables import SCHEMAS, table_path
from shelfrank.storage.scratch import materialize


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def select(data_dir: str, sql: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(sql).df()


def write_tables(spark: SparkSession, data_dir: Path, **tables: list[tuple]) -> str:
    """Write rows to the named shop tables as Parquet and return the data directory."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_row_sort_key)


def record_written_plans(monkeypatch, *modules) -> list[str]:
    """Patch ``materialize`` in the given modules and return a list that captures each call's physical plan."""
    plans = []

    def record_and_materialize(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    for module in modules:
        monkeypatch.setattr(module, "materialize", record_and_materialize)
    return plans


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(rows_of(df), expected.fetchall())


def _row_sort_key(row: tuple) -> tuple:
    def null_safe_key(value) -> tuple:
        is_missing = value is None or value != value
        return (value is None, is_missing, 0 if is_missing else value)

    non_float_keys = [
        null_safe_key(value) for value in row if not isinstance(value, float)
    ]
    return (
        [type(value).__name__ for value in row],
        non_float_keys,
        [null_safe_key(value) for value in row],
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
