"""KPI marts: delivered orders aggregated by purchase month.

Each mart is built in two steps. The *totals* are counts and exact sums, which a streaming job can update
incrementally. The KPIs are then derived as rounded ratios of those totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.money import rounded_ratio, sum_cents
from tracemart.functions.times import month_label, month_start
from tracemart.operators.packing import pack_string_columns, find_packable_columns

MART_SCHEMA = """month timestamp_ntz, year_month string, order_count bigint, customer_count bigint,
    revenue double, avg_ticket double, total_freight double, total_items bigint, avg_items double,
    on_time_pct double, avg_delivery_days double, card_orders bigint, boleto_orders bigint"""

# Placeholder for null grouping keys.
UNKNOWN = "unknown"

# Maps each order count column to the primary payment type it counts.
PAYMENT_MIX = {"card_orders": "credit_card", "boleto_orders": "boleto"}


def filter_delivered_orders(orders: DataFrame) -> DataFrame:
    """Keep delivered orders with a non-null purchase timestamp and add the purchase ``month``."""
    delivered = orders.where(
        (F.col("order_status") == "delivered") & F.col("purchased_at").isNotNull()
    )
    return delivered.withColumn("month", month_start(F.col("purchased_at")))


def delivery_aggregates() -> list[Column]:
    """Return the fact table aggregates that do not depend on items or payments."""
    return [
        F.count("*").alias("fact_rows"),
        F.count("on_time").alias("flagged_rows"),
        F.count_if("on_time").alias("on_time_rows"),
        F.count("delivery_days").alias("timed_rows"),
        F.sum("delivery_days").alias("days"),
    ]


def compute_kpis_from_totals(
    totals: DataFrame, group_keys: Sequence[str] = ("month",)
) -> DataFrame:
    """Derive the eleven KPIs from each group's totals, alongside the grouping keys and ``year_month``."""
    row_count = F.col("fact_rows")
    return totals.select(
        *group_keys,
        month_label(F.col("month")).alias("year_month"),
        "order_count",
        "customer_count",
        (F.col("paid_cents") / 100).alias("revenue"),
        rounded_ratio(F.col("paid_cents"), 100 * row_count, 2).alias("avg_ticket"),
        (F.col("freight_cents") / 100).alias("total_freight"),
        "total_items",
        rounded_ratio(F.col("total_items"), row_count, 2).alias("avg_items"),
        rounded_ratio(100 * F.col("on_time_rows"), F.col("flagged_rows"), 2).alias(
            "on_time_pct"
        ),
        rounded_ratio(F.col("days"), F.col("timed_rows"), 1).alias("avg_delivery_days"),
        "card_orders",
        "boleto_orders",
    )


def _aggregate_totals(fact: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate delivered orders per group. Distinct counts run separately so that they shuffle only narrow rows."""
    grouped = pack_string_columns(
        filter_delivered_orders(fact),
        find_packable_columns(["order_id", "customer_id"], fact),
    ).groupBy(*group_keys)
    sums = grouped.agg(
        *delivery_aggregates(),
        sum_cents(F.col("total_paid")).alias("paid_cents"),
        sum_cents(F.col("total_freight")).alias("freight_cents"),
        F.sum("item_count").alias("total_items"),
        *(
            F.count_if(F.col("payment_type") == payment_type).alias(name)
            for name, payment_type in PAYMENT_MIX.items()
        ),
    )
    distinct_counts = grouped.agg(
        *(
            F.count_distinct(f"{name}_id").alias(f"{name}_count")
            for name in ("order", "customer")
        )
    )
    return sums.join(distinct_counts, list(group_keys))


def kpis_by_month(fact: DataFrame) -> DataFrame:
    """Compute KPIs for each month with at least one delivered order.

    Order and customer counts are distinct; all other metrics are aggregated over fact rows.
    """
    return compute_kpis_from_totals(_aggregate_totals(fact, "month"))


def kpis_by_state_and_month(fact: DataFrame) -> DataFrame:
    """Compute KPIs per customer state and month. Orders with a null state are grouped under ``unknown``."""
    filled = fact.fillna({"customer_state": UNKNOWN})
    return compute_kpis_from_totals(
        _aggregate_totals(filled, "customer_state", "month"), ["customer_state"]
    )
