"""Entry points that run each streaming job over all available input in a data directory.

Each job stores its tables and checkpoint under ``location``. Rerunning with the same location processes
only the files added since the last run. Without a location, the job starts fresh in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tracemart.streaming.catalog import create_job


def stream_collect_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store the posts that are JSON events and return a receipt for every post."""
    return create_job(spark, "collect-events", data_dir, location).catch_up()


def stream_event_count(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the running counts of accepted and rejected posts."""
    return create_job(spark, "count-events", data_dir, location).catch_up()


def stream_daily_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count starts, completions and failures per day, attributing late events to their event date."""
    return create_job(spark, "daily-events", data_dir, location).catch_up()


def stream_edge_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the lineage graph's distinct edges and return the resulting table."""
    return create_job(spark, "edges", data_dir, location).catch_up()


def stream_job_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert each job's latest state and return the resulting table."""
    return create_job(spark, "job-states", data_dir, location).catch_up()


def stream_ingest_items(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append deduplicated order items to the raw table and return the table."""
    return create_job(spark, "ingest-items", data_dir, location).catch_up()


def stream_order_checks(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the current results of the five data quality checks on orders."""
    return create_job(spark, "order-checks", data_dir, location).catch_up()


def stream_monthly_kpis(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update the monthly KPI mart from the order, order item and payment streams and return it."""
    return create_job(spark, "monthly-kpis", data_dir, location).catch_up()
