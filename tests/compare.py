"""Helpers for comparing DataFrames with each other and with their reference SQL."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def collect_multiset(df):
    """Collect rows into a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, df.collect()))


def collect_as_text(df):
    """Collect each row as a space-separated string, which preserves decimal scale."""
    return [" ".join(map(str, row)) for row in df.collect()]


def collect_by_key(df, *key_cols):
    """Collect rows into a dict keyed by one or more columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[name] for name in key_cols) if key_cols[1:] else row[key_cols[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _sort_rows(rows):
    def non_float_sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=non_float_sort_key)


def assert_matches_sql(result_df, statement, data_dir):
    """Assert that column names, types and rows match DuckDB's result, and return the row count."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        relation = conn.sql(statement)
        types = [str(data_type).lower() for data_type in relation.types]
        expected_dtypes = list(
            zip(
                relation.columns,
                (_SPARK_TYPES.get(data_type, data_type) for data_type in types),
            )
        )
        expected_rows = relation.fetchall()

    assert result_df.dtypes == expected_dtypes
    if "double" in types:
        actual = _sort_rows(result_df.collect())
        assert len(actual) == len(expected_rows)
        for row, expected in zip(actual, _sort_rows(expected_rows)):
            assert list(row) == [
                (
                    pytest.approx(value, rel=1e-14, abs=1e-4)
                    if isinstance(value, float)
                    else value
                )
                for value in expected
            ]
    else:
        actual, expected = collect_multiset(result_df), Counter(expected_rows)
        extra_rows = list(actual - expected)[:3]
        missing_rows = list(expected - actual)[:3]
        assert (
            not extra_rows and not missing_rows
        ), f"surplus rows {extra_rows}, lacking rows {missing_rows}"
    return len(expected_rows)
