"""Analytics queries that run directly on the extracts in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemart.analytics import estimates, late_risk, monthly, paid_orders
from tracemart.models import queries as models
from tracemart.models.fact import with_customer_location, with_measures
from tracemart.models.kpis import kpis_by_month
from tracemart.models.staging import stage_customers, stage_order_items, stage_orders
from tracemart.operators import distributions
from tracemart.operators.cleaning import deduplicate_rows
from tracemart.operators.joins import skew_join
from tracemart.sources.extracts import read_source
from tracemart.sources.scratch import materialize


def _orders_with_payments(spark: SparkSession, data_folder: str) -> DataFrame:
    payments_df = models.stg_order_payments(spark, data_folder)
    return with_measures(models.stg_orders(spark, data_folder), payments=payments_df)


def _build_charted_kpis(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the mart's order and payment KPIs. They do not depend on order items, so that table is not read."""
    null_columns = dict.fromkeys(
        ["item_count", "total_freight"], F.lit(None).cast("bigint")
    )
    mart_df = kpis_by_month(
        _orders_with_payments(spark, data_folder).withColumns(null_columns)
    )
    return mart_df.select("month", "year_month", *monthly.CHARTED_KPIS)


def kpi_describe(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the mean, median, standard deviation, minimum and maximum of each monthly KPI."""
    return monthly.describe_kpis(models.monthly_kpis(spark, data_folder))


def kpi_trend(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit a linear trend to each monthly KPI."""
    return monthly.fit_kpi_trends(models.monthly_kpis(spark, data_folder))


def kpi_long_form(spark: SparkSession, data_folder: str) -> DataFrame:
    """Unpivot the order, revenue and payment mix KPIs to one row per month and measure."""
    return monthly.unpivot_kpis(_build_charted_kpis(spark, data_folder))


def seasonality(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute mean monthly orders and revenue for each month of the year."""
    return monthly.compute_seasonality(_build_charted_kpis(spark, data_folder))


def seller_sales_trends(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit a linear trend to each seller's monthly sales to identify growth or decline."""
    return monthly.fit_seller_trends(models.seller_monthly_sales(spark, data_folder))


def paid_orders_sample(
    spark: SparkSession, data_folder: str, limit: int = paid_orders.MAX_EXTRACT_ROWS
) -> DataFrame:
    """Return up to ``limit`` paid orders for interactive charts.

    The limit is applied first so that only the matching order items and customers need to be staged.
    """
    sample_df = materialize(
        paid_orders.filter_paid_orders(_orders_with_payments(spark, data_folder)).limit(
            limit
        )
    )

    def read_matching_rows(table: str, join_key: str) -> DataFrame:
        return skew_join(
            read_source(spark, data_folder, table),
            sample_df.select(join_key),
            join_key,
            "left_semi",
        )

    orders_df = with_customer_location(
        sample_df, stage_customers(read_matching_rows("customers", "customer_id"))
    )
    items_df = stage_order_items(
        deduplicate_rows(read_matching_rows("order_items", "order_id"))
    )
    return paid_orders.extract_paid_orders(with_measures(orders_df, items_df), limit)


def paid_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute exact quantiles of order value and delivery time over all paid orders."""
    return paid_orders.exact_quantiles(_orders_with_payments(spark, data_folder))


def trim_outliers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return priced order items excluding the top 1% by price, along with the exact price threshold."""
    items_df = materialize(
        models.stg_order_items(spark, data_folder).drop("freight", "line_total")
    )
    return distributions.trim_outliers(items_df, "price", paid_orders.OUTLIER_QUANTILE)


def value_histogram(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute a 50-bin histogram of paid order values, excluding the top 1%."""
    return paid_orders.compute_value_histogram(
        _orders_with_payments(spark, data_folder)
    )


def delivery_histogram(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute a 40-bin histogram of delivery times for paid orders, up to 120 days."""
    return paid_orders.compute_delivery_histogram(
        _orders_with_payments(spark, data_folder)
    )


def payment_box_stats(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute box plot statistics of order value per primary payment type."""
    return paid_orders.compute_value_box_plots(
        _orders_with_payments(spark, data_folder)
    )


def on_time_by_state(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank customer states by the on-time delivery rate of their paid orders."""
    orders_df = _orders_with_payments(spark, data_folder)
    return paid_orders.rank_states_by_on_time_rate(
        with_customer_location(orders_df, models.stg_customers(spark, data_folder))
    )


def approx_paid_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute approximate quantiles of order value, including the outlier threshold."""
    return estimates.approx_value_quantiles(_orders_with_payments(spark, data_folder))


def approx_seller_quartiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute approximate quartiles of item price per seller."""
    return estimates.approx_seller_price_quartiles(
        models.stg_order_items(spark, data_folder)
    )


def approx_monthly_distincts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute approximate distinct order and customer counts per month, per year and overall."""
    return estimates.approx_distinct_counts_by_period(
        stage_orders(read_source(spark, data_folder, "orders"))
    )


def late_delivery_risk(
    spark: SparkSession, data_folder: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict late delivery probability for orders placed on or after ``cutoff``, training on earlier orders."""
    orders_df = with_customer_location(
        models.stg_orders(spark, data_folder), models.stg_customers(spark, data_folder)
    )
    return late_risk.score_new_orders(
        with_measures(orders_df, models.stg_order_items(spark, data_folder)), cutoff
    )
