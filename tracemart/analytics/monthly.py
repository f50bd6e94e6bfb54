"""Monthly time series reports on the KPI mart and per-seller sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.operators import series
from tracemart.operators.reshaping import unpivot_metrics

# Default KPIs for summary statistics and trend lines (HEADLINE_KPIS) and for multi-series charts (CHARTED_KPIS).
HEADLINE_KPIS = (
    "order_count",
    "revenue",
    "avg_ticket",
    "on_time_pct",
    "avg_delivery_days",
    "customer_count",
    "total_items",
)
CHARTED_KPIS = ("order_count", "revenue", "card_orders", "boleto_orders")

# Month abbreviations in Portuguese, the language of the marketplace.
MONTH_NAMES = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)


def filter_by_period(
    mart_df: DataFrame, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Filter to months from ``start_month`` to ``end_month`` inclusive (``YYYY-MM``). ``None`` means unbounded."""
    if start_month is not None:
        mart_df = mart_df.where(F.col("year_month") >= start_month)
    if end_month is not None:
        mart_df = mart_df.where(F.col("year_month") <= end_month)
    return mart_df


def describe_kpis(
    mart_df: DataFrame, metrics: Sequence[str] = HEADLINE_KPIS
) -> DataFrame:
    """Return each KPI's non-null month count, mean, median, standard deviation, minimum and maximum."""
    return series.describe(mart_df, metrics).withColumnRenamed(
        "value_count", "month_count"
    )


def fit_kpi_trends(
    mart_df: DataFrame, metrics: Sequence[str] = HEADLINE_KPIS
) -> DataFrame:
    """Fit a linear trend per KPI and return each month's ``observed`` value, ``slope`` and fitted ``trend``."""
    observations_df = unpivot_metrics(mart_df, ["year_month"], metrics, "observed")
    fitted_df = series.with_trend(observations_df, "observed", "year_month", ["metric"])
    return fitted_df.select(
        "metric", "year_month", "position", "observed", "slope", "trend"
    )


def unpivot_kpis(
    mart_df: DataFrame, metrics: Sequence[str] = CHARTED_KPIS
) -> DataFrame:
    """Unpivot to long format, with one row per month and KPI, for multi-series charts."""
    return unpivot_metrics(mart_df, ["year_month"], metrics, "metric_value")


def compute_seasonality(mart_df: DataFrame) -> DataFrame:
    """Average order count and revenue by calendar month, across the years that have data for that month."""
    month_number = F.month("month")
    return mart_df.groupBy(
        month_number.cast("bigint").alias("month_number"),
        F.element_at(F.lit(list(MONTH_NAMES)), month_number).alias("month_name"),
    ).agg(
        F.count("*").alias("year_count"),
        F.avg("order_count").alias("avg_orders"),
        F.avg("revenue").alias("avg_revenue"),
    )


def fit_seller_trends(seller_sales_df: DataFrame) -> DataFrame:
    """Return each seller's count and range of months with sales, and the linear sales trend over those months."""
    return series.fit_trends(
        seller_sales_df, "sales", "year_month", ["seller_id"]
    ).withColumnsRenamed(
        {"point_count": "month_count", "first": "first_month", "last": "last_month"}
    )
