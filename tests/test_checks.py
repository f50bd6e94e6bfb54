"""Tests for data quality checks and the cleaning steps that precede them."""

from datetime import datetime

import pytest

from tests.comparison import collect_sorted_rows
from tracemart.operators import cleaning
from tracemart.operators.checks import Between, InSet, NotNull, Unique, run_checks


def outcome(spark, check, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
    (result,) = collect_sorted_rows(
        run_checks(df, [check]), "evaluated_count", "unexpected_count", "passed"
    )
    return result


def test_unique_flags_all_duplicate_rows_and_ignores_nulls(spark):
    assert outcome(spark, Unique("v"), ["a", "a", "b", None, None]) == (3, 2, False)


def test_in_set_requires_exact_string_match(spark):
    assert outcome(spark, InSet("v", ("a",)), ["a", "A", " a", "", None]) == (
        4,
        3,
        False,
    )


def test_between_bounds_are_inclusive(spark):
    assert outcome(
        spark, Between("v", 0.01, 5), [0.01, 5.0, 0.009, 5.001, None], "double"
    ) == (4, 2, False)


@pytest.mark.parametrize(
    ("filled", "mostly", "passed"), [(90, 0.9, True), (89, 0.9, False), (7, 0.07, True)]
)
def test_pass_threshold_is_inclusive(spark, filled, mostly, passed):
    values = ["x"] * filled + [None] * (100 - filled)
    assert outcome(spark, NotNull("v", mostly=mostly), values) == (
        100,
        100 - filled,
        passed,
    )


def test_check_passes_when_no_rows_are_evaluated(spark):
    assert outcome(spark, InSet("v", ("a",)), [None]) == (0, 0, True)


def test_multiple_uniqueness_checks_run_per_group(spark):
    df = spark.createDataFrame(
        [(1, "a", "x"), (1, "a", "y"), (2, "a", "y")], "g int, p string, q string"
    )
    results_df = run_checks(df, [Unique("p"), Unique("q")], ["g"])
    unexpected_counts = collect_sorted_rows(
        results_df, "g", "column_name", "unexpected_count"
    )
    assert unexpected_counts == [(1, "p", 2), (1, "q", 0), (2, "p", 0), (2, "q", 0)]


def test_rejects_invalid_threshold_and_empty_suite(spark):
    with pytest.raises(ValueError, match="mostly"):
        NotNull("v", mostly=90)
    with pytest.raises(ValueError, match="no checks"):
        run_checks(spark.range(1), [])


def test_normalize_name_replaces_each_inner_space_with_underscore():
    assert cleaning.normalize_name(" ORDER  Item ID ") == "order__item_id"


def test_deduplicates_before_parsing_timestamps(spark):
    rows = [
        ("2023-01-05", float("nan")),
        ("2023-01-05", None),
        ("2023-01-05 00:00:00", None),
    ]
    raw_df = cleaning.build_raw_table(
        spark.createDataFrame(rows, "due_date string, amount double")
    )
    assert collect_sorted_rows(raw_df) == [(datetime(2023, 1, 5), None)] * 2


def test_timestamp_columns_are_inferred_by_name_unless_specified(spark):
    df = spark.createDataFrame([], "approved_at string, due_date string")
    assert cleaning.parse_time_columns(df).dtypes == [
        ("approved_at", "string"),
        ("due_date", "timestamp_ntz"),
    ]
    explicit_df = cleaning.parse_time_columns(df, ["approved_at"])
    assert explicit_df.dtypes == [
        ("approved_at", "timestamp_ntz"),
        ("due_date", "string"),
    ]


def test_deduplicate_by_key_keeps_one_row_without_merging_values(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, "b", None), (1, "c", "a")], "k int, p string, q string"
    )
    assert collect_sorted_rows(cleaning.deduplicate_by_key(df, ["k"], ["p", "q"])) == [
        (1, "b", None)
    ]
