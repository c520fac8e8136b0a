"""Helpers for comparing Spark results with expected tables."""

import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoreloom.sources.tables import SCHEMAS, table_path

# Disable partition coalescing and automatic broadcast joins so small tables are planned like large ones.
LARGE_DATA_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_data_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error from summation order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema} differs from {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
