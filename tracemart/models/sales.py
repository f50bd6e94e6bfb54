"""Sales marts: delivered orders aggregated by seller and by product category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.money import sum_money
from tracemart.functions.times import month_label
from tracemart.models.fact import is_on_time
from tracemart.models.kpis import UNKNOWN, filter_delivered_orders
from tracemart.operators.cleaning import filter_not_null
from tracemart.operators.joins import skew_join


def delivered_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the line items of delivered orders with their purchase ``year_month``.

    Duplicate order ids resolve to the earliest purchase month, so the join does not duplicate items.
    """
    order_months = (
        filter_delivered_orders(orders)
        .groupBy("order_id")
        .agg(month_label(F.min("month")).alias("year_month"))
    )
    return skew_join(items, order_months, "order_id", "inner")


def _line_aggregates() -> list[Column]:
    return [
        F.count("*").alias("item_count"),
        sum_money(F.col("price")).alias("sales"),
        sum_money(F.col("freight")).alias("freight"),
    ]


def sales_by_seller_and_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate distinct orders and products, item count, sales and freight per seller and purchase month."""
    return (
        delivered_lines(orders, filter_not_null(items, "seller_id"))
        .groupBy("seller_id", "year_month")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("product_id").alias("product_count"),
            *_line_aggregates(),
        )
    )


def product_categories(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return one ``category`` per product, translated to English where possible.

    Conflicting categories or translations resolve to the lexicographically smallest value.
    """
    join_key = "product_category_name"
    categories = products.groupBy("product_id").agg(F.min(join_key).alias(join_key))
    english_names = translations.groupBy(join_key).agg(
        F.min("product_category_name_english").alias("english")
    )
    return skew_join(categories, english_names, join_key).select(
        "product_id", F.coalesce("english", join_key).alias("category")
    )


def sales_by_category_and_month(
    orders: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate distinct orders, item count, sales and freight per category and purchase month."""
    return (
        skew_join(delivered_lines(orders, items), categories, "product_id")
        .fillna({"category": UNKNOWN})
        .groupBy("category", "year_month")
        .agg(F.count_distinct("order_id").alias("order_count"), *_line_aggregates())
    )


def punctuality_by_seller(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute delivered and late order counts, on-time percentage and average delivery days per seller.

    An order counts once for each of its sellers. Orders are pre-aggregated to avoid join fan-out when an
    order id is duplicated on both sides.
    """
    order_totals = (
        orders.where((F.col("order_status") == "delivered") & is_on_time().isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(~is_on_time()).alias("late_rows"),
            F.count("delivery_days").alias("timed_rows"),
            F.sum("delivery_days").alias("days"),
        )
    )
    order_sellers = (
        filter_not_null(items, "seller_id").select("order_id", "seller_id").distinct()
    )
    order_count = F.sum("rows")
    late_count = F.sum("late_rows")
    return (
        skew_join(order_sellers, order_totals, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            order_count.alias("order_count"),
            late_count.alias("late_count"),
            (100 * (order_count - late_count) / order_count).alias("on_time_pct"),
            F.try_divide(F.sum("days"), F.sum("timed_rows")).alias("avg_delivery_days"),
        )
    )
