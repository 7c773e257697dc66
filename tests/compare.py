"""Comparing results with expected rows and with DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    return _to_tuples(run_sql(data_dir, sql))


def collect_sorted_rows(frame):
    """A DataFrame's rows as tuples, in ascending order with nulls last."""
    return sort_rows(_to_tuples(frame.toArrow()))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(frame, data_dir, sql):
    """The same columns, types and rows, in any order. Floating-point values may differ in their last digits."""
    actual = frame.toArrow()
    expected = run_sql(data_dir, sql)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    for field in actual.schema:
        assert _normalize_type_name(field.type) == _normalize_type_name(
            expected.schema.field(field.name).type
        ), field.name
    inexact = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact = [name for name in actual.column_names if name not in inexact]
    actual_rows, expected_rows = (
        sort_rows(_to_tuples(table.select(exact + inexact)))
        for table in (actual, expected)
    )
    found, wanted = (
        Counter(repr(row[: len(exact)]) for row in rows)
        for rows in (actual_rows, expected_rows)
    )
    assert (list(found - wanted)[:5], list(wanted - found)[:5]) == ([], [])
    for column in range(len(exact), actual.num_columns):
        assert [row[column] for row in actual_rows] == pytest.approx(
            [row[column] for row in expected_rows], rel=1e-9
        )


def _normalize_type_name(data_type):
    """The engines name the element field of a list differently, which is no difference in type."""
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))
