"""Test helpers for building small DataFrames and comparing results."""

import math
from contextlib import contextmanager
from numbers import Real
from unittest.mock import patch

import numpy as np
from pyspark.sql import DataFrame

from tallyard.runtime import create_local_dataframe
from tallyard.sources.commits import CommitLog


def frame(spark, schema, rows, partitions=3):
    """Create a DataFrame with multiple partitions to exercise merging of partial results."""
    return create_local_dataframe(spark, rows, schema).repartition(partitions)


def make_records_df(spark, schema, defaults, *overrides):
    """Create a DataFrame with one row per dict of overrides applied to `defaults`.

    `row_no` and `reading_id` default to the 1-based row number.
    """
    rows = [
        {"row_no": row_number, "reading_id": row_number, **defaults, **override}
        for row_number, override in enumerate(overrides, 1)
    ]
    return frame(
        spark, schema, [[row.get(name) for name in schema.names] for row in rows]
    )


def write_parquet_input(df, path):
    """Append a DataFrame to a Parquet input directory and return its path."""
    df.write.parquet(str(path), mode="append")
    return str(path)


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame's rows as plain tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True), key=_order
    )


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert rows match in any order, comparing floats with an absolute or relative tolerance."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_order)
    )
    expected = sorted(map(tuple, expected), key=_order)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, duckdb_conn, sql):
    """Assert that the DataFrame has the same columns and rows as a DuckDB query result."""
    result = duckdb_conn.sql(sql)
    assert df.columns == list(result.columns)
    assert_rows_equal(df, result.fetchall())


def assert_near_quantile(estimate, values, probability):
    """Assert that a quantile estimate's relative rank error is within 0.001, plus one row."""
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def get_physical_plan(df, capsys):
    """Return the DataFrame's physical plan as text."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_publishing(table):
    """Fail writes to `table` after the data files are written but before the commit marker is."""
    original_commit = CommitLog.commit

    def patched_commit(commit_log, write, *args):
        def write_and_fail(directory, commit_number):
            write(directory, commit_number)
            raise Stopped

        return original_commit(
            commit_log,
            write_and_fail if commit_log.path.endswith(f"/{table}") else write,
            *args,
        )

    with patch.object(CommitLog, "commit", patched_commit):
        yield


def _order(row):
    """Return a sort key with exact values first, so floating-point error cannot reorder rows."""
    exact_keys = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return exact_keys, [value is None for value in row], float_keys


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list | tuple):
        pairs = zip(actual, expected, strict=True)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, Real):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
