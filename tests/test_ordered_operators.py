"""Compare row positions, running totals, quantiles and series statistics with plain Python and NumPy results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import sort_rows, collect_sorted_rows
from tracemart.operators import distributions, sequences, series

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(scope="module")
def history():
    """Return (group, step, value) rows with mostly null values. One hot key spans most of the range partitions."""
    rng = random.Random(3)
    groups = rng.choices(["hot", "a", "z", None], [14, 2, 2, 2], k=900)
    return [
        (group, step, rng.randrange(50) if rng.random() < 0.02 else None)
        for step, group in enumerate(groups)
    ]


def create_shuffled_df(spark, rows):
    return spark.createDataFrame(
        random.Random(4).sample(rows, len(rows)), "g string, step int, v bigint"
    )


def create_values_df(spark, values):
    return spark.createDataFrame(
        [(None if value is None else float(value),) for value in values], "v double"
    )


def create_frequencies_df(spark, values):
    return distributions.build_frequency_table(
        create_values_df(spark, values), F.col("v")
    )


def test_positions_are_consecutive_across_partitions(spark, history):
    result_df = sequences.with_position(create_shuffled_df(spark, history), ["step"])
    assert collect_sorted_rows(result_df, "step", "position", "last_position") == [
        (step, step + 1, 900) for step in range(900)
    ]


def test_running_totals_restart_in_each_group(spark, history):
    totals, expected = Counter(), []
    for group, step, _ in history:
        totals[group] += step
        expected.append((group, step, totals[group]))
    result_df = sequences.with_running_total(
        sequences.range_partition(create_shuffled_df(spark, history), ["step"]),
        "step",
        ["g"],
    )
    actual = collect_sorted_rows(result_df, "g", "step", "running_total", "group_total")
    assert actual == sort_rows((*row, totals[row[0]]) for row in expected)


@pytest.mark.parametrize(
    "partitions",
    ["1", "8", "40"],
    ids=["no group hot", "one group hot", "all groups hot"],
)
def test_previous_value_is_forward_filled_across_all_null_partitions(
    spark, configure, history, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    last_non_null, expected = {}, []
    for group, step, value in history:
        expected.append((step, last_non_null.get(group)))
        if value is not None:
            last_non_null[group] = value
    result_df = sequences.with_previous(
        create_shuffled_df(spark, history), F.col("v"), ["step"], ["g"]
    )
    assert collect_sorted_rows(result_df, "step", "previous") == expected


def test_hot_key_is_split_across_tasks(spark, history):
    result_df = sequences.with_previous(
        create_shuffled_df(spark, history), F.col("v"), ["step"], ["g"]
    )
    rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows if row.g == "hot"}) >= 4


def test_preview_returns_distinct_rows_with_nulls_last(spark):
    df = spark.createDataFrame(
        [(2, "b"), (2, "b"), (2, None), (2, "a"), (None, "a"), (1, "a")],
        "n int, t string",
    )
    preview_df = sequences.preview(df, "n", descending=True)
    assert collect_sorted_rows(preview_df) == [
        (1, 2, "a"),
        (2, 2, "b"),
        (3, 2, None),
        (4, 1, "a"),
        (5, None, "a"),
    ]
    assert collect_sorted_rows(sequences.preview(df, limit=1)) == [(1, 1, "a")]


def test_quantiles_match_numpy_in_every_group(spark):
    rng = random.Random(5)
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    groups = {
        "wide": [rng.gauss(0, 9) for _ in range(800)],
        "ties": rng.choices([1.0, 2.0, 9.0], k=101),
        None: [4.0],
    }
    df = spark.createDataFrame(
        [(g, v) for g, values in groups.items() for v in values], "g string, v double"
    )
    actual = distributions.quantiles(
        distributions.build_frequency_table(df, F.col("v"), ["g"]), probabilities, ["g"]
    ).collect()
    assert {row.g: row.value_count for row in actual} == {
        g: len(values) for g, values in groups.items()
    }
    for row in actual:
        assert row.quantiles == pytest.approx(np.quantile(groups[row.g], probabilities))


def test_quantiles_reject_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        distributions.quantiles(create_frequencies_df(spark, [1]), [99])


def test_trim_outliers_keeps_only_values_strictly_below_cutoff(spark):
    actual = collect_sorted_rows(
        distributions.trim_outliers(
            create_values_df(spark, [1, 2, 4, 10, None]), "v", 0.99
        )
    )
    assert actual == [(value, pytest.approx(9.82)) for value in (1, 2, 4)]
    assert distributions.trim_outliers(
        create_values_df(spark, [0.1] * 7), "v", 0.99
    ).isEmpty()


def test_histogram_puts_maximum_in_last_bin_and_constant_in_first_bin(spark):
    assert collect_sorted_rows(
        distributions.histogram(create_frequencies_df(spark, [0, 4, 5, 10]), 2)
    ) == [(1, 0, 5, 2), (2, 5, 10, 2)]
    assert collect_sorted_rows(
        distributions.histogram(create_frequencies_df(spark, [3, 3]), 50)
    ) == [(1, 3, 3, 2)]


def test_histogram_with_explicit_range_excludes_upper_bound(spark):
    histogram_df = distributions.histogram(
        create_frequencies_df(spark, [-1, 0, 5, 6]), 2, (0, 6)
    )
    assert collect_sorted_rows(histogram_df) == [(1, 0, 3, 1), (2, 3, 6, 1)]


def test_value_on_iqr_fence_is_whisker_not_outlier(spark):
    frequencies_df = create_frequencies_df(
        spark, [-6, 10, 10, 12, 15, 18, 20, 20, 35]
    ).withColumn("g", F.lit("x"))
    assert collect_sorted_rows(distributions.box_stats(frequencies_df, "g")) == [
        ("x", 9, 10, 15, 20, 10, 35, 1)
    ]


def test_fit_trends_treats_null_as_zero_and_requires_three_points(spark):
    series_values = {"rising": [1, 2, 4, 10], "gappy": [None, 3, 6], "short": [1, 2]}
    rows = [
        (name, 7 * step**2, v)
        for name, values in series_values.items()
        for step, v in enumerate(values)
    ]
    fitted = collect_sorted_rows(
        series.fit_trends(create_shuffled_df(spark, rows), "v", "step", ["g"]),
        "g",
        "slope",
        "intercept",
    )
    assert fitted == [
        ("gappy", 3, 0),
        ("rising", pytest.approx(2.9), pytest.approx(-0.1)),
        ("short", None, None),
    ]


def test_describe_skips_nulls_and_returns_sample_stddev(spark):
    (stats,) = collect_sorted_rows(
        series.describe(create_values_df(spark, [1, 2, 4, 10, None]), ["v"])
    )
    assert stats == ("v", 4, 4.25, 3, pytest.approx(4.0311, abs=1e-4), 1, 10)
