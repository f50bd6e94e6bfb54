"""Staging transforms for the order fact's four source tables: enforce required keys, clean values, rename columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.money import add_money
from tracemart.functions.text import strip_padding
from tracemart.functions.times import days_between
from tracemart.operators.cleaning import (
    deduplicate_by_key,
    parse_time_columns,
    filter_not_null,
)

# Rows with a null in any of these columns are dropped during staging.
REQUIRED_KEYS = {
    "orders": ("order_id",),
    "customers": ("customer_id",),
    "order_items": ("order_id", "product_id"),
    "order_payments": ("order_id",),
}

# Maps raw order milestone timestamp columns to their staged names.
MILESTONE_COLUMNS = {
    "order_purchase_timestamp": "purchased_at",
    "order_approved_at": "approved_at",
    "order_delivered_customer_date": "delivered_customer_at",
    "order_estimated_delivery_date": "estimated_delivery_at",
}


def stage_orders(raw: DataFrame) -> DataFrame:
    """Drop orders with a null id, parse milestone timestamps and add the calendar days from purchase to delivery."""
    orders = parse_time_columns(
        filter_not_null(raw, *REQUIRED_KEYS["orders"]), MILESTONE_COLUMNS
    )
    return orders.withColumnsRenamed(MILESTONE_COLUMNS).select(
        "order_id",
        "customer_id",
        "order_status",
        *MILESTONE_COLUMNS.values(),
        days_between(F.col("purchased_at"), F.col("delivered_customer_at")).alias(
            "delivery_days"
        ),
    )


def stage_customers(raw: DataFrame) -> DataFrame:
    """Return one row per customer id, with a lowercase city and an uppercase state.

    If an id has conflicting rows, the first in sort order is kept intact, so the result is deterministic.
    """
    customers = filter_not_null(raw, *REQUIRED_KEYS["customers"]).select(
        "customer_id",
        "customer_unique_id",
        F.lower(strip_padding(F.col("customer_city"))).alias("city"),
        F.upper(strip_padding(F.col("customer_state"))).alias("state"),
    )
    return deduplicate_by_key(
        customers, ["customer_id"], ["customer_unique_id", "city", "state"]
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Keep items with order and product ids and add ``line_total``. Invalid amounts are nulled; the row is kept."""
    items = filter_not_null(raw, *REQUIRED_KEYS["order_items"]).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.when(F.col("price") > 0, F.col("price")).alias("price"),
        F.when(F.col("freight_value") >= 0, F.col("freight_value")).alias("freight"),
    )
    return items.withColumn("line_total", add_money(F.col("price"), F.col("freight")))


def is_nonzero_payment() -> Column:
    """Check whether the raw payment value is positive. Evaluated before rounding, so sub-cent amounts pass."""
    return F.col("payment_value") > 0


def stage_order_payments(raw: DataFrame) -> DataFrame:
    """Keep positive payments with a non-null order id and round their amounts to cents."""
    return (
        filter_not_null(raw, *REQUIRED_KEYS["order_payments"])
        .where(is_nonzero_payment())
        .select(
            "order_id",
            "payment_sequential",
            "payment_type",
            F.col("payment_installments").alias("installments"),
            F.round("payment_value", 2).alias("amount"),
        )
    )


STAGING_TRANSFORMS = {
    "orders": stage_orders,
    "customers": stage_customers,
    "order_items": stage_order_items,
    "order_payments": stage_order_payments,
}
