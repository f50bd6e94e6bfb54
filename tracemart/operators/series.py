"""Statistics for pre-aggregated time series, such as one value per month.

Any number of series is supported, but each is processed in a single task. Use these operators only when
series length is bounded by the number of calendar periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Minimum number of points for a meaningful trend line.
MIN_TREND_POINTS = 3


def with_series_position(
    df: DataFrame, order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the zero-based row index within each series. Missing periods leave no gaps."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(order_by))
    return df.withColumn("position", (row_number - 1).cast("bigint"))


def _regression_aggregates(value_col: str) -> tuple[Column, Column, Column]:
    """Return aggregates for the point count and the least-squares slope and intercept, treating null as 0."""
    y = F.coalesce(F.col(value_col), F.lit(0.0))
    x = F.col("position")
    return F.count("*"), F.regr_slope(y, x), F.regr_intercept(y, x)


def with_trend(
    df: DataFrame, value_col: str, order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the ``slope`` of the series' linear trend and the fitted value ``trend``."""
    point_count, slope, intercept = (
        expr.over(Window.partitionBy(*by)) for expr in _regression_aggregates(value_col)
    )
    slope = F.when(point_count >= MIN_TREND_POINTS, slope)
    trend = intercept + slope * F.col("position")
    return with_series_position(df, order_by, by).withColumns(
        {"slope": slope, "trend": trend}
    )


def fit_trends(
    df: DataFrame, value_col: str, order_by: str, by: Sequence[str]
) -> DataFrame:
    """Return ``point_count``, the ``first`` and ``last`` period, ``slope`` and ``intercept`` for each series."""
    point_count, slope, intercept = _regression_aggregates(value_col)
    return (
        with_series_position(df, order_by, by)
        .groupBy(*by)
        .agg(
            point_count.alias("point_count"),
            F.min(order_by).alias("first"),
            F.max(order_by).alias("last"),
            F.when(point_count >= MIN_TREND_POINTS, slope).alias("slope"),
            F.when(point_count >= MIN_TREND_POINTS, intercept).alias("intercept"),
        )
    )


def describe(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return one row per metric column with its count, mean, median, sample standard deviation, min and max."""

    def build_stats_struct(col_name: str) -> Column:
        value = F.col(col_name).cast("double")
        return F.struct(
            F.lit(col_name).alias("metric"),
            F.count(value).alias("value_count"),
            F.avg(value).alias("mean_value"),
            F.median(value).alias("median_value"),
            F.stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return df.agg(F.array(*map(build_stats_struct, metrics)).alias("metrics")).select(
        F.inline("metrics")
    )
