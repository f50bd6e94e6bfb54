"""Helpers for comparing a Spark result with the result of a DuckDB query over the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tracemart.sql_statements import build_statement

# Unrounded floats, whose last digits depend on the order of operations. All other columns must match exactly.
UNROUNDED_COLUMNS = {
    *(
        "mean_value",
        "median_value",
        "stddev_value",
        "slope",
        "intercept",
        "trend",
        "avg_orders",
        "avg_revenue",
    ),
    *("quantile_value", "cut", "lower_edge", "upper_edge"),
}

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in the data folder."""
    # Parquet statistics exclude NaN, so DuckDB would wrongly infer from them that a column contains no NaNs.
    conn = duckdb.connect(config={"disabled_optimizers": "statistics_propagation"})
    for path in Path(data_folder).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect and sort the DataFrame's rows, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def fetch_sql_rows(statement_name: str, data_folder: str, *columns: str) -> list[tuple]:
    """Run a named SQL statement in DuckDB and return the given columns as sorted rows."""
    with connect(data_folder) as conn:
        return sort_rows(
            conn.sql(build_statement(statement_name)).select(*columns).fetchall()
        )


def assert_matches_sql(df: DataFrame, sql: str, data_folder: str) -> None:
    """Assert that the DataFrame and the DuckDB query have the same columns, types and rows, ignoring row order."""
    with connect(data_folder) as conn:
        relation = conn.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types))
        columns = sorted(df.columns, key=UNROUNDED_COLUMNS.__contains__)
        expected = sort_rows(
            relation.select(*(f'"{name}"' for name in columns)).fetchall()
        )
    actual = collect_sorted_rows(df, *columns)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for name, left, right in zip(columns, actual_row, expected_row):
            if name in UNROUNDED_COLUMNS and None not in (left, right):
                assert math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-8), (
                    name,
                    actual_row,
                    expected_row,
                )
            else:
                assert left == right, (name, actual_row, expected_row)
