"""Helpers for comparing results regardless of row order."""

import math

from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) as sorted tuples, or as plain values if one column is given."""
    rows = _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a float tolerance for differences in summation order."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows):
    def sort_key(row):
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (value is not None, type(value).__name__, value) for value in floats_last
        ]

    return sorted(rows, key=sort_key)


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
