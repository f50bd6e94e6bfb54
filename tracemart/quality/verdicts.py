"""Summaries of check results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.money import percentage


def _check_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("checks_total"),
        F.count_if("passed").alias("checks_passed"),
    ]


def pass_rates(results_df: DataFrame) -> DataFrame:
    """Return each table's total checks, passed checks and pass rate. All checks are weighted equally."""
    counts_df = results_df.groupBy("table_name").agg(*_check_count_aggregates())
    return counts_df.withColumn(
        "pass_pct", percentage(F.col("checks_passed"), F.col("checks_total"))
    )


def failures(results_df: DataFrame) -> DataFrame:
    """Return the failed checks with the number of rows that violated each."""
    return results_df.where(~F.col("passed")).select(
        "table_name", "column_name", "expectation", "unexpected_count"
    )


def overall_verdict(results_df: DataFrame) -> DataFrame:
    """Return one row with the total and passed check counts and an ``all_passed`` flag."""
    return results_df.agg(*_check_count_aggregates()).withColumn(
        "all_passed", F.col("checks_passed") == F.col("checks_total")
    )
