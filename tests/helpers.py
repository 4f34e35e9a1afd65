"""Test helpers for loading tables and comparing query results."""

import json
import math
import os

import duckdb
from pyspark.sql import DataFrame

from wearily.sources.tables import SCHEMAS, table_path

# JSON string columns, compared after parsing because whitespace and key order are unspecified.
JSON_COLUMNS = ("json_value",)


def open_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def collect_dicts(result) -> list[dict]:
    """Collect the rows of a Spark DataFrame, DuckDB relation or list as dictionaries."""
    if isinstance(result, DataFrame):
        return result.toArrow().to_pylist()
    if isinstance(result, duckdb.DuckDBPyRelation):
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
    return list(result)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in collect_dicts(selected_df.sort(selected_df.columns))
    ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert equal columns and rows in any order; floats may differ by ``tolerance``."""
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\ngot    {actual_row}\nwanted {expected_row}"


def assert_is_quantile(value, values, quantile, rank_error):
    """Assert that ``value`` is one of ``values`` and within ``rank_error`` of the quantile."""
    n_equal = sum(math.isclose(other, value, rel_tol=1e-9) for other in values)
    n_below = sum(
        other < value and not math.isclose(other, value, rel_tol=1e-9)
        for other in values
    )
    assert n_equal > 0
    assert n_below <= (quantile + rank_error) * len(values)
    assert n_below + n_equal >= (quantile - rank_error) * len(values)


def _normalize_rows(result) -> list[dict]:
    rows = [
        {
            k: json.loads(v) if k in JSON_COLUMNS and v else v
            for k, v in sorted(row.items())
        }
        for row in collect_dicts(result)
    ]

    def sort_key(row):
        exact = [
            repr(v)
            for v in row.values()
            if not isinstance(v, (float, list, type(None)))
        ]
        return exact, [round(v, 3) for v in row.values() if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def _is_close(a, b, tolerance) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_is_close(a[k], b[k], tolerance) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    return type(a) is type(b) and a == b
