"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter

import duckdb

from wattshed import crosscheck
from wattshed.sources.schemas import COLUMNS


def rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(tuples):
    return sorted(tuples, key=_key)


def format_rows(df):
    """Format a DataFrame's rows as space-separated strings, such as ``2022-07-01 West 10.000 1``."""
    return [" ".join(map(str, row)) for row in rows(df)]


def connect_duckdb(source_dir):
    """Open a DuckDB connection with a view for each table in the source directory."""
    connection = duckdb.connect()
    for table in COLUMNS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{source_dir}/{table}.parquet'"
        )
    return connection


def fetch_sql_rows(source_dir, query_name):
    """Run one of the library's SQL queries in DuckDB and return its rows."""
    with connect_duckdb(source_dir) as connection:
        return connection.sql(crosscheck.build_standalone_sql(query_name)).fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order. Doubles are compared with a tolerance, and NaN equals NaN."""
    actual, expected = sort_rows(actual), sort_rows(expected)
    if len(actual) == len(expected) and all(
        _rows_match(a, b) for a, b in zip(actual, expected)
    ):
        return
    actual_counts = Counter(map(_key, actual))
    expected_counts = Counter(map(_key, expected))
    unexpected = [
        row for row in actual if actual_counts[_key(row)] > expected_counts[_key(row)]
    ]
    missing = [
        row for row in expected if actual_counts[_key(row)] < expected_counts[_key(row)]
    ]
    raise AssertionError(
        f"{len(actual)} rows for {len(expected)}; surplus {unexpected[:3]}; missing {missing[:3]}"
    )


def _rows_match(row, other):
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
            or (math.isnan(a) and math.isnan(b))
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(row, other, strict=True)
    )


def _key(row):
    def to_sort_key(value):
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (2, float(f"{value:.8e}"))
        return (0, 0) if value is None else (2, value)

    return tuple(to_sort_key(value) for value in row)
