"""Helpers for order-insensitive comparison of Spark results with expected rows."""

import contextlib
import io
import math

import duckdb
import pytest

TABLES = [
    "permits",
    "permit_csv",
    "permit_updates",
    "source_files",
    "source_rows",
    "cleaning_rules",
    "lineitem",
]

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir, sql):
    """Return the DuckDB relation for a query over the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (df.collect(), expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_rows(df, expected.fetchall())


def assert_near_rank(value, values, percentile):
    """Assert that ``value`` is in ``values`` and ranks within one percentage point of ``percentile``."""
    sorted_values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    min_rank = (percentile - 1) * len(sorted_values) // 100
    max_rank = math.ceil((percentile + 1) * len(sorted_values) / 100)
    assert value in sorted_values[max(min_rank - 1, 0) : max_rank]


def get_physical_plan(df):
    """Return the formatted physical plan of ``df`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def max_operator_output_rows(df):
    """Execute ``df`` and return the largest output row count of any operator in its plan."""
    df.collect()
    return max(_iter_row_counts(df._jdf.queryExecution().executedPlan()))


def _iter_row_counts(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_row_counts(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_row_counts(node.plan())
    elif node.metrics().contains("numOutputRows"):
        yield node.metrics().apply("numOutputRows").value()
    for i in range(node.children().size()):
        yield from _iter_row_counts(node.children().apply(i))


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _row_sort_key(row):
    return [
        f"{value + 0.0:.7e}" if isinstance(value, float) else repr(value)
        for value in row
    ]
