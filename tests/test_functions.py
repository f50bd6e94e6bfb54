"""Tests for timestamp, money and JSON column expressions. The malformed inputs are synthetic."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracemart.functions import json_values, money, times
from tracemart.functions.text import column, strip_padding


def evaluate(spark, expression, schema, cases):
    """Map each test case (a single value or a tuple of values) to the expression's result."""
    df = spark.createDataFrame(
        [case if isinstance(case, tuple) else (case,) for case in cases], schema
    )
    results = df.select(expression(*map(F.col, df.columns))).collect()
    return {case: result[0] for case, result in zip(cases, results, strict=True)}


def sum_and_round_to_cents(*amounts):
    return float(
        sum(Decimal(str(amount)) for amount in amounts).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
    )


def test_parse_time_accepts_only_valid_timestamps_in_default_formats(spark):
    expected = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2023-07-01": datetime(2023, 7, 1),
    }
    expected |= dict.fromkeys(
        [
            "2023",
            "2024-07",
            "2023-02-29",
            "2023-1-5",
            "2023-01-05T10:00:00",
            "2023-01-05 10:00",
        ]
    )
    expected |= dict.fromkeys(
        [
            " 2023-01-05",
            "2023-01-05\n",
            "2023-01-05 24:00:00",
            "0000-00-00 00:00:00",
            "",
            None,
        ]
    )
    assert evaluate(spark, times.parse_time, "text string", expected) == expected


def test_custom_formats_require_exact_match_and_valid_timestamp(spark):
    formats = ["%Y-%m-%dT%H:%M:%S.%f", "%d.%m.%Y", "%d/%m/%Y %H:%M"]
    expected = {
        "2023-07-01": datetime(2023, 7, 1),
        "2023-01-05T10:00:00.25": datetime(2023, 1, 5, 10, 0, 0, 250_000),
        "29.02.2024": datetime(2024, 2, 29),
        "10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
    }
    expected |= dict.fromkeys(
        [
            "2023-01-05T10:00:00",
            "2023-01-05T10:00:00.1234567",
            "29.02.2023",
            "29x02x2024",
        ]
    )
    expected |= dict.fromkeys(
        ["1.2.2024", "01.02.0000", "10/03/2024 24:00", "29.02.2024\n", None]
    )
    assert (
        evaluate(
            spark, lambda text: times.parse_time(text, formats), "text string", expected
        )
        == expected
    )
    with pytest.raises(ValueError, match="time format"):
        times.parse_time(F.col("text"), ["%d %b %Y"])


def test_parse_utc_time_requires_utc_offset_and_zero_or_six_fractional_digits(spark):
    expected = {
        "2024-01-02T03:04:05+00:00": datetime(2024, 1, 2, 3, 4, 5),
        "2024-01-02T03:04:05.000006+00:00": datetime(2024, 1, 2, 3, 4, 5, 6),
    }
    expected |= dict.fromkeys(
        [
            "2024-01-02T03:04:05.5+00:00",
            "2024-01-02T03:04:05Z",
            "2024-01-02T03:04:05+01:00",
        ]
    )
    assert evaluate(spark, times.parse_utc_time, "text string", expected) == expected


def test_format_utc_time_uses_microsecond_precision(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 1, 2, 3, 4, 5, 120),
        datetime(2024, 1, 2, 3, 4, 5, 500000),
    ]
    expected = {
        ts: ts.isoformat(timespec="microseconds") + "+00:00" for ts in timestamps
    }
    assert (
        evaluate(spark, times.format_utc_time, "time timestamp_ntz", timestamps)
        == expected
    )


def test_time_differences_count_calendar_days_and_ignore_daylight_saving(spark):
    dst_interval = (datetime(2024, 3, 9, 23), datetime(2024, 3, 10, 4, 0, 0, 1))
    schema = "start timestamp_ntz, end timestamp_ntz"
    intervals = [dst_interval, dst_interval[::-1]]
    assert list(evaluate(spark, times.days_between, schema, intervals).values()) == [
        1,
        -1,
    ]
    assert list(
        evaluate(spark, times.microseconds_between, schema, intervals).values()
    ) == [18000000001, -18000000001]


def test_add_money_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    pairs = [
        (1.005, 0.0),
        (2.675, 0.0),
        (0.0025, 0.0025),
        (0.004, 0.0009),
        (123456789.125, 0.01),
    ]
    pairs += [
        (10.004999999999999, 0.0),
        (2.674999999999, 0.0),
        (0.004999999999999999, 1e-18),
    ]
    pairs += [(rng.uniform(0, 1000), rng.random()) for _ in range(200)]
    pairs += [
        (rng.randrange(10**6) / 1000, rng.randrange(10**6) / 10 ** rng.randrange(5))
        for _ in range(500)
    ]
    assert evaluate(spark, money.add_money, "a double, b double", pairs) == {
        pair: sum_and_round_to_cents(*pair) for pair in pairs
    }


def test_sum_money_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(index % 100, rng.randrange(10**7) / 1000) for index in range(3000)]
    expected = {
        group: sum_and_round_to_cents(*(amount for key, amount in rows if key == group))
        for group in range(100)
    }
    for num_partitions in (1, 7):
        amounts_df = spark.createDataFrame(rows, "key int, amount double").repartition(
            num_partitions
        )
        assert (
            dict(
                amounts_df.groupBy("key")
                .agg(money.sum_money(F.col("amount")))
                .collect()
            )
            == expected
        )


def test_ratios_round_half_away_from_zero_and_percentages_half_to_even(spark):
    ratios = {(201, 200): 1.01, (-201, 200): -1.01, (1, 3): 0.33, (1, 0): None}
    assert (
        evaluate(
            spark,
            lambda a, b: money.rounded_ratio(a, b, 2),
            "a bigint, b bigint",
            ratios,
        )
        == ratios
    )
    percentages = {
        (1, 16): 6.2,
        (3, 16): 18.8,
        (2, 3): 66.7,
        (1, 2000): 0.0,
        (3, 2000): 0.2,
    }
    assert (
        evaluate(spark, money.percentage, "a bigint, b bigint", percentages)
        == percentages
    )


def test_strip_padding_trims_only_spaces_and_non_breaking_spaces(spark):
    expected = {" \N{NO-BREAK SPACE}a b ": "a b", "\ta": "\ta", "  ": "", None: None}
    assert evaluate(spark, strip_padding, "text string", expected) == expected


def test_column_name_can_contain_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.`b").select(column("a.`b")).first()[0] == 0


def test_parse_object_requires_exactly_one_json_object(spark):
    valid = ["{}", ' \r\n{"a": [1, {"b": null}]}\t', '{"a": "}, {"}']
    invalid = [
        "",
        "null",
        "7",
        "[{}]",
        '"{}"',
        "{",
        "{} x",
        "{}}",
        "{}]",
        "{},",
        "{},1]",
        "{}{}",
        "{},{}",
        None,
    ]
    invalid += [
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": "\n"}',
        '{"a": {"b": tru}}',
    ]
    accepted = evaluate(
        spark,
        lambda text: json_values.parse_object(text).isNotNull(),
        "text string",
        valid + invalid,
    )
    assert accepted == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_parse_object_accepts_large_unknown_fields_within_documented_limits(spark):
    values = [
        '"' + "x" * 21_000_000 + '"',
        "[" * 2400 + "]" * 2400,
        "7" * 1200,
        "[" * 2600 + "]" * 2600,
    ]
    df = spark.createDataFrame(
        [(f'{{"unknown": {value}}}',) for value in values], "text string"
    )
    accepted = df.select(json_values.parse_object(F.col("text")).isNotNull()).collect()
    assert [row[0] for row in accepted] == [True, True, True, False]


def test_cast_variant_returns_null_for_mismatched_json_types(spark):
    schema = StructType.fromDDL(
        "s string, n bigint, b boolean, l array<struct<s string>>"
    )
    expected = {
        '{"s": "\\u00e9", "n": -3, "b": false, "l": [{"s": "7"}]}': (
            "é",
            -3,
            False,
            [("7",)],
        ),
        '{"s": 7, "n": "7", "b": "true", "l": {"s": "x"}}': (None, None, None, None),
        '{"s": {"a": 1}, "n": 1.5, "b": 1, "l": 7}': (None, None, None, None),
        '{"l": [7, {"s": true}, {"s": ""}]}': (
            None,
            None,
            None,
            [None, (None,), ("",)],
        ),
        '{"S": "x", "n": 99999999999999999999, "b": null, "l": []}': (
            None,
            None,
            None,
            [],
        ),
    }
    actual = evaluate(
        spark,
        lambda text: json_values.cast_variant(F.parse_json(text), schema),
        "text string",
        expected,
    )
    assert actual == expected
