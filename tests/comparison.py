"""Helpers for comparing job output with independently computed reference results."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from salescast.sources.schemas import SHOP_COLUMNS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in (*SHOP_COLUMNS, "order_updates", "csv_files"):
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with connect(data_dir) as connection:
        return pa.table(connection.sql(query))


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, including duplicates and ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _layout(actual) == _layout(expected)
    assert_same_rows(actual, expected, tolerance)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | pd.DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order. Float tolerance is relative, or absolute below 1."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert actual.num_rows == expected.num_rows
    if actual.num_rows == 0:
        return
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for row_idx, (actual_val, expected_val) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            if actual_val != expected_val:
                both_floats = name in float_columns and None not in (
                    actual_val,
                    expected_val,
                )
                assert both_floats and math.isclose(
                    actual_val, expected_val, rel_tol=tolerance, abs_tol=tolerance
                ), f"{name} is {actual_val!r}, not {expected_val!r}, in {actual.slice(row_idx, 1).to_pylist()}"


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]
