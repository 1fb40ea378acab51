"""Test helpers for inspecting DataFrames, running DuckDB queries and comparing results."""

import inspect
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa

from tickerlex.sources.tables import SCHEMAS


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_multiset(df) -> Counter:
    return Counter(collect_rows(df))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_public_functions(module) -> list:
    return [
        function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, with a 1e-9 relative tolerance for floats."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    non_float_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    if not ordered:
        sort_keys = [(name, "ascending") for name in non_float_cols]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name not in non_float_cols:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next((a, b) for a, b in row_pairs if a[name] != b[name])
            )
