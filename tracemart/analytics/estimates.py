"""Sketch-based approximate quantiles and distinct counts.

Each task aggregates its rows into one small sketch per group, so only sketches are shuffled, regardless of
group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.analytics.paid_orders import (
    REPORTED_PERCENTILES,
    filter_paid_orders,
    explode_quantiles,
)
from tracemart.functions.times import month_label
from tracemart.models.kpis import filter_delivered_orders
from tracemart.operators.cleaning import filter_not_null


def approx_value_quantiles(
    fact_df: DataFrame,
    percentiles: Sequence[int] = REPORTED_PERCENTILES,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate quantiles of paid order value, with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "total_paid", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        filter_paid_orders(fact_df)
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select(
            "value_count",
            explode_quantiles(percentiles, F.col("estimates"), "estimate"),
        )
        .select("quantile_pct", "value_count", "estimate")
    )


def approx_seller_price_quartiles(
    items_df: DataFrame, accuracy: int = 500
) -> DataFrame:
    """Return each seller's priced item count, exact minimum and maximum price, and approximate quartiles.

    The quartiles have a relative rank error of at most ``1 / accuracy``.
    """
    seller_stats_df = (
        filter_not_null(items_df, "seller_id", "price")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("item_count"),
            F.min("price").alias("min_price"),
            F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias(
                "quartiles"
            ),
            F.max("price").alias("max_price"),
        )
    )
    quartiles = (
        F.col("quartiles")[index].alias(name)
        for index, name in enumerate(("q1", "median_price", "q3"))
    )
    return seller_stats_df.select(
        "seller_id", "item_count", "min_price", *quartiles, "max_price"
    )


def approx_distinct_counts_by_period(
    orders_df: DataFrame, precision: int = 15
) -> DataFrame:
    """Estimate distinct order and customer counts for delivered orders by month, by year and overall (``all``).

    Yearly and overall counts merge the monthly HyperLogLog sketches, so the orders are scanned once. The
    relative standard error is about ``2 ** (-precision / 2)``, or 0.6% by default.
    """
    id_columns = {"order_estimate": "order_id", "customer_estimate": "customer_id"}
    monthly_sketches_df = (
        filter_delivered_orders(orders_df)
        .groupBy("month")
        .agg(
            *(
                F.hll_sketch_agg(source, precision).alias(name)
                for name, source in id_columns.items()
            )
        )
    )
    month = month_label(F.col("month"))
    periods = F.explode(F.array(month, F.substring(month, 1, 4), F.lit("all")))
    return (
        monthly_sketches_df.withColumn("period", periods)
        .groupBy("period")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            )
        )
    )
