"""Exact quantiles, histograms and box plots without collecting a column into a single task.

Spark's exact ``percentile`` keeps all distinct values of a group in one task's memory. These operators
work on a distributed *frequency table* instead: the group columns, a distinct ``value`` and its
``frequency``, as returned by :func:`build_frequency_table`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.operators.joins import skew_join
from tracemart.operators.sequences import (
    range_partition,
    is_range_partitioned,
    with_running_total,
)

# Distance from the quartiles to the box plot fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5

_MILLION = 10**6


def build_frequency_table(
    df: DataFrame, value: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each non-null value per group."""
    grouped = df.where(value.isNotNull()).groupBy(
        *by, value.cast("double").alias("value")
    )
    return grouped.agg(F.count("*").alias("frequency"))


def sort_by_value(freq_df: DataFrame) -> DataFrame:
    """Range-partition and sort a frequency table by value and materialize it, unless already range-partitioned.

    :func:`quantiles` does this automatically. Sorting up front lets several calls share one sort, even after a filter.
    """
    if is_range_partitioned(freq_df):
        return freq_df
    return range_partition(
        freq_df, ["value", *freq_df.drop("value", "frequency").columns]
    )


def _interpolated_quantile(share: float) -> Column:
    """Return an aggregate over running totals that interpolates the value at zero-based rank ``share * (n - 1)``.

    Ranks are scaled to integer millionths so that rounding errors cannot miss an exact match.
    """
    target_rank = (F.col("group_total") - 1) * round(share * _MILLION)
    last_rank = (F.col("running_total") - 1) * _MILLION
    lower = F.min(F.when(last_rank > target_rank - _MILLION, F.col("value")))
    upper = F.min(F.when(last_rank >= target_rank, F.col("value")))
    return F.when(lower == upper, lower).otherwise(
        lower + F.max(target_rank % _MILLION) / _MILLION * (upper - lower)
    )


def quantiles(
    freq_df: DataFrame, shares: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_count`` and interpolated ``quantiles`` per group, one for each probability in ``shares``."""
    if not all(
        0 <= share <= 1 and math.isclose(share, round(share, 6), rel_tol=1e-12)
        for share in shares
    ):
        raise ValueError(
            f"quantile shares must lie from 0 to 1 and have at most six decimals, got {shares}"
        )
    return (
        with_running_total(sort_by_value(freq_df), "frequency", by)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("frequency"), F.lit(0)).alias("value_count"),
            F.array(*map(_interpolated_quantile, shares)).alias("quantiles"),
        )
    )


def overall_quantile(freq_df: DataFrame, share: float) -> Column:
    """Compute a quantile across all groups of a frequency table, as a literal to allow predicate pushdown."""
    return F.lit(quantiles(freq_df, [share]).first()["quantiles"][0]).cast("double")


def filter_below_quantile(freq_df: DataFrame, share: float) -> DataFrame:
    """Filter a frequency table to values strictly below the overall quantile."""
    return freq_df.where(F.col("value") < overall_quantile(freq_df, share))


def trim_outliers(df: DataFrame, col_name: str, share: float) -> DataFrame:
    """Keep rows strictly below the column's quantile and add that threshold as ``cut``. Scans the input twice."""
    threshold = overall_quantile(build_frequency_table(df, F.col(col_name)), share)
    return df.where(F.col(col_name) < threshold).withColumn("cut", threshold)


def histogram(
    freq_df: DataFrame, bins: int, bounds: tuple[float, float] | None = None
) -> DataFrame:
    """Return a frequency table's non-empty bins: 1-based ``bin``, ``lower_edge``, ``upper_edge`` and ``frequency``.

    Equal-width bins cover the half-open interval ``bounds``; values outside it or at its upper bound are
    excluded. By default the bins run from the minimum to the maximum value, which falls in the last bin.
    Integer values are binned exactly.
    """
    value = F.col("value")
    if bounds is None:
        bounds = freq_df.agg(F.min(value), F.max(value)).first()
    else:
        freq_df = freq_df.where((value >= bounds[0]) & (value < bounds[1]))
    low, high = (F.lit(edge).cast("double") for edge in bounds)
    index = F.coalesce(
        F.floor(F.try_divide(bins * (value - low), high - low)), F.lit(0)
    )
    bins_df = freq_df.groupBy(F.least(index + 1, F.lit(bins)).alias("bin")).agg(
        F.sum("frequency").alias("frequency")
    )
    return bins_df.select(
        "bin",
        (low + (F.col("bin") - 1) * (high - low) / bins).alias("lower_edge"),
        (low + F.col("bin") * (high - low) / bins).alias("upper_edge"),
        "frequency",
    )


def box_stats(freq_df: DataFrame, by: str) -> DataFrame:
    """Return the count, quartiles, whiskers and outlier count for each non-null group of a frequency table.

    The whiskers end at the outermost values within the fences. Fence comparisons are exact for integer values.
    """
    quartiles_df = quantiles(freq_df, [0.25, 0.5, 0.75], [by]).select(by, "quantiles")
    q1, median, q3 = (F.col("quantiles")[index] for index in range(3))
    fence_offset = IQR_MULTIPLIER * (q3 - q1)
    within_fences = F.col("value").between(q1 - fence_offset, q3 + fence_offset)
    return (
        skew_join(freq_df, quartiles_df, by, "inner")
        .groupBy(by)
        .agg(
            F.sum("frequency").alias("value_count"),
            F.min(q1).alias("q1"),
            F.min(median).alias("median_value"),
            F.min(q3).alias("q3"),
            F.min(F.when(within_fences, F.col("value"))).alias("lower_whisker"),
            F.max(F.when(within_fences, F.col("value"))).alias("upper_whisker"),
            F.sum(F.when(within_fences, 0).otherwise(F.col("frequency"))).alias(
                "outlier_count"
            ),
        )
    )
