"""Distributions of order value, delivery time and on-time rate for paid orders of any status.

Each report takes the order fact table and, except for the extract, uses all rows without sampling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.money import to_cents, percentage
from tracemart.operators import distributions
from tracemart.operators.cleaning import filter_not_null
from tracemart.operators.reshaping import unpivot_metrics
from tracemart.operators.sequences import with_position

# Values at or above this quantile are treated as outliers because they would distort the chart scale.
OUTLIER_QUANTILE = 0.99
REPORTED_PERCENTILES = (25, 50, 75, 90, 99)

# Maximum number of rows an interactive chart can handle.
MAX_EXTRACT_ROWS = 50_000


def filter_paid_orders(fact_df: DataFrame) -> DataFrame:
    """Return the fact rows with a positive ``total_paid``."""
    return fact_df.where(F.col("total_paid") > 0)


def extract_paid_orders(fact_df: DataFrame, limit: int = MAX_EXTRACT_ROWS) -> DataFrame:
    """Return up to ``limit`` arbitrary paid orders with the columns used by the charts."""
    columns = (
        "order_id",
        "total_paid",
        "delivery_days",
        "item_count",
        "on_time",
        "payment_type",
        "customer_state",
    )
    return filter_paid_orders(fact_df).select(*columns).limit(limit)


def explode_quantiles(
    percentiles: Sequence[int], values: Column, output_col: str
) -> Column:
    """Explode ``values`` into one (``quantile_pct``, ``output_col``) row per percentile, matched by index."""
    structs = (
        F.struct(
            F.lit(percentile).cast("bigint").alias("quantile_pct"),
            values[index].alias(output_col),
        )
        for index, percentile in enumerate(percentiles)
    )
    return F.inline(F.array(*structs))


def exact_quantiles(
    fact_df: DataFrame, percentiles: Sequence[int] = REPORTED_PERCENTILES
) -> DataFrame:
    """Compute exact quantiles of order value and delivery days. A metric with no values has null quantiles."""
    metrics = ["total_paid", "delivery_days"]
    frequency_df = distributions.build_frequency_table(
        unpivot_metrics(filter_paid_orders(fact_df), [], metrics, "value"),
        F.col("value"),
        ["metric"],
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = distributions.quantiles(
        distributions.sort_by_value(frequency_df), probabilities, ["metric"]
    )
    metrics_df = fact_df.sparkSession.range(1).select(
        F.explode(F.lit(metrics)).alias("metric")
    )
    return (
        metrics_df.join(quantiles_df, "metric", "left")
        .fillna({"value_count": 0})
        .select(
            "*", explode_quantiles(percentiles, F.col("quantiles"), "quantile_value")
        )
        .select("metric", "quantile_pct", "value_count", "quantile_value")
    )


def _get_trimmed_frequencies(
    fact_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the order value frequency table without outliers, in whole cents so boundary comparisons are exact."""
    frequency_df = distributions.build_frequency_table(
        filter_paid_orders(fact_df), to_cents(F.col("total_paid")), group_cols
    )
    return distributions.filter_below_quantile(
        distributions.sort_by_value(frequency_df), OUTLIER_QUANTILE
    )


def _from_cents(df: DataFrame, *column_names: str) -> DataFrame:
    return df.withColumns({name: F.col(name) / 100 for name in column_names})


def compute_value_histogram(fact_df: DataFrame, bins: int = 50) -> DataFrame:
    """Count paid orders in equal-width bins of order value, excluding outliers."""
    histogram_df = distributions.histogram(_get_trimmed_frequencies(fact_df), bins)
    return _from_cents(histogram_df, "lower_edge", "upper_edge").withColumnRenamed(
        "frequency", "order_count"
    )


def compute_delivery_histogram(
    fact_df: DataFrame, bins: int = 40, days_per_bin: int = 3
) -> DataFrame:
    """Count paid orders in bins of delivery days, starting at 0. Values beyond the last bin are excluded."""
    frequency_df = distributions.build_frequency_table(
        filter_paid_orders(fact_df), F.col("delivery_days")
    )
    return distributions.histogram(frequency_df, bins, (0, bins * days_per_bin)).select(
        "bin",
        F.col("lower_edge").cast("bigint").alias("lower_days"),
        F.col("upper_edge").cast("bigint").alias("upper_days"),
        F.col("frequency").alias("order_count"),
    )


def compute_value_box_plots(fact_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of order value per primary payment type, using one global outlier threshold."""
    frequency_df = _get_trimmed_frequencies(
        filter_not_null(fact_df, "payment_type"), ["payment_type"]
    )
    box_stats_df = distributions.box_stats(
        frequency_df, "payment_type"
    ).withColumnRenamed("value_count", "order_count")
    return _from_cents(
        box_stats_df, "q1", "median_value", "q3", "lower_whisker", "upper_whisker"
    )


def rank_states_by_on_time_rate(fact_df: DataFrame) -> DataFrame:
    """Rank customer states by the on-time delivery rate of their paid orders, lowest first."""
    state_rates_df = (
        filter_not_null(filter_paid_orders(fact_df), "customer_state", "on_time")
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("on_time").alias("on_time_count"),
        )
        .withColumn(
            "on_time_pct", percentage(F.col("on_time_count"), F.col("order_count"))
        )
    )
    return with_position(state_rates_df, ["on_time_pct", "customer_state"]).drop(
        "last_position"
    )
