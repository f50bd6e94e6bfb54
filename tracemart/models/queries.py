"""Queries that compute the models directly from the extracts in a data folder, without persisting any tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tracemart.models import audits, fact, kpis, sales, staging
from tracemart.operators.cleaning import deduplicate_rows
from tracemart.operators.reshaping import union_all
from tracemart.sources.extracts import read_source

# Default processing timestamp when the fact table is computed outside a load. Fixed to keep reruns deterministic.
SNAPSHOT_TIME = datetime(2025, 7, 1)


def _read_extracts(
    spark: SparkSession, data_folder: str, *tables: str
) -> dict[str, DataFrame]:
    return {table: read_source(spark, data_folder, table) for table in tables}


def _stage_orders_without_dedup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stage orders without deduplication, which is redundant for reports that already group by order id."""
    return staging.stage_orders(read_source(spark, data_folder, "orders"))


def stg_orders(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return deduplicated orders with a non-null id, parsed milestone timestamps and days to delivery."""
    return staging.stage_orders(
        deduplicate_rows(read_source(spark, data_folder, "orders"))
    )


def stg_customers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return one row per customer id with a normalized city and state.

    Deduplicating by key also removes exact duplicates, so no separate pass is needed.
    """
    return staging.stage_customers(read_source(spark, data_folder, "customers"))


def stg_order_items(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return deduplicated items that have order and product ids, with invalid amounts nulled and a line total."""
    return staging.stage_order_items(
        deduplicate_rows(read_source(spark, data_folder, "order_items"))
    )


def stg_order_payments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return deduplicated positive payments with a non-null order id, rounded to cents."""
    return staging.stage_order_payments(
        deduplicate_rows(read_source(spark, data_folder, "order_payments"))
    )


def item_rollup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return item, product and seller counts, subtotal, freight and the sum of line totals per order."""
    return fact.build_per_order(
        fact.roll_up_items,
        _read_extracts(spark, data_folder, "order_items"),
        staged=False,
    )


def payment_rollup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the total paid, payment count, maximum installments and primary payment type per order."""
    return fact.roll_up_payments(stg_order_payments(spark, data_folder))


def fact_orders(
    spark: SparkSession, data_folder: str, processed_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return orders enriched with customer location, an on-time flag, and item and payment measures."""
    orders, items, payments = _read_extracts(
        spark, data_folder, "orders", "order_items", "order_payments"
    ).values()
    return fact.order_fact(
        orders,
        stg_customers(spark, data_folder),
        items,
        payments,
        processed_at,
        staged=False,
    )


def monthly_kpis(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return monthly KPIs: orders, customers, revenue, average ticket, freight, items, delivery and payment mix."""
    extracts = _read_extracts(
        spark, data_folder, "orders", "order_items", "order_payments"
    )
    return kpis.kpis_by_month(
        fact.build_per_order(fact.with_measures, extracts, staged=False)
    )


def state_monthly_kpis(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return monthly KPIs per customer state."""
    return kpis.kpis_by_state_and_month(fact_orders(spark, data_folder))


def seller_monthly_sales(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return sales from delivered orders per seller and month."""
    orders = _stage_orders_without_dedup(spark, data_folder)
    return sales.sales_by_seller_and_month(orders, stg_order_items(spark, data_folder))


def category_monthly_sales(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return sales from delivered orders per translated product category and month."""
    categories = sales.product_categories(
        read_source(spark, data_folder, "products"),
        read_source(spark, data_folder, "product_category_translation"),
    )
    orders = _stage_orders_without_dedup(spark, data_folder)
    return sales.sales_by_category_and_month(
        orders, stg_order_items(spark, data_folder), categories
    )


def on_time_by_seller(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the on-time rate and average delivery time of each seller's delivered orders."""
    items = staging.stage_order_items(read_source(spark, data_folder, "order_items"))
    return sales.punctuality_by_seller(stg_orders(spark, data_folder), items)


def staging_losses(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return staged and dropped row counts for each staging table, broken down by drop reason."""
    return union_all(
        audits.count_staging_losses(read_source(spark, data_folder, table), table)
        for table in staging.STAGING_TRANSFORMS
    )


def join_coverage(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the unmatched row counts on both sides of each of the fact table's three joins."""
    orders = stg_orders(spark, data_folder)
    join_specs = [
        (stg_customers(spark, data_folder), "customers", "customer_id"),
        (stg_order_items(spark, data_folder), "order_items", "order_id"),
        (stg_order_payments(spark, data_folder), "order_payments", "order_id"),
    ]
    return union_all(audits.compute_join_coverage(orders, *spec) for spec in join_specs)


def payment_reconciliation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return orders whose payments do not reconcile with their line totals."""
    return audits.find_unreconciled_orders(
        _stage_orders_without_dedup(spark, data_folder),
        stg_order_items(spark, data_folder),
        stg_order_payments(spark, data_folder),
    )
