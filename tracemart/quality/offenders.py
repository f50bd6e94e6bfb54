"""Drill-down queries for finding the values and rows that caused a check to fail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.functions.text import column
from tracemart.functions.times import month_label
from tracemart.models.kpis import UNKNOWN
from tracemart.operators.checks import Between, Check, InSet, run_checks, with_verdict
from tracemart.operators.cleaning import filter_not_null


def count_missing_values(df: DataFrame, mostly: float = 0.9) -> DataFrame:
    """Return each column's row count, null count and whether its non-null fraction is at least ``mostly``."""
    non_null_counts = (F.count(column(name)).alias(name) for name in df.columns)
    totals_df = df.agg(F.count("*").alias("evaluated_count"), *non_null_counts)
    counts_df = totals_df.unpivot(
        "evaluated_count", None, "column_name", "filled"
    ).withColumns(
        {
            "unexpected_count": F.col("evaluated_count") - F.col("filled"),
            "mostly": F.lit(mostly),
        }
    )
    results_df = with_verdict(counts_df)
    return results_df.select(
        "column_name",
        "evaluated_count",
        F.col("unexpected_count").alias("null_count"),
        "passed",
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each non-null ``key_value`` that occurs more than once, with its ``row_count``."""
    counts_df = (
        filter_not_null(df, key)
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.where(F.col("row_count") > 1)


def find_values_outside_set(df: DataFrame, check: InSet) -> DataFrame:
    """Return each value outside the allowed set, with its row count and share of the non-null rows."""
    evaluated_count = df.agg(check.evaluated_count()).scalar()
    return (
        df.where(check.is_broken())
        .groupBy(
            F.lit(check.column_name).alias("column_name"),
            check.value.alias("unexpected_value"),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", F.col("row_count") / evaluated_count)
    )


def find_rows_outside_range(df: DataFrame, check: Between, key: str) -> DataFrame:
    """Return the ``row_key``, ``observed`` value and ``side`` (below or above) of each out-of-range row."""
    side = F.when(check.value < check.low, "below").otherwise("above")
    return df.where(check.is_broken()).select(
        F.col(key).alias("row_key"), check.value.alias("observed"), side.alias("side")
    )


def count_orphans(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row counting non-null foreign keys, orphan rows and distinct keys missing from the parent.

    Both sides are reduced to one row per key before the join to avoid skew from frequent keys.
    """
    key_counts_df = (
        filter_not_null(df, foreign_key)
        .groupBy(F.col(foreign_key).alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    parent_keys_df = parent_df.select(F.col(parent_key).alias("known")).distinct()
    is_orphan = F.col("known").isNull()
    return key_counts_df.join(
        parent_keys_df, F.col("value") == F.col("known"), "left"
    ).agg(
        F.lit(foreign_key).alias("column_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("evaluated_count"),
        F.coalesce(F.sum(F.when(is_orphan, F.col("rows"))), F.lit(0)).alias(
            "orphan_rows"
        ),
        F.count_if(is_orphan).alias("orphan_values"),
    )


def run_checks_by_month(
    df: DataFrame, checks: Sequence[Check], time_column: str
) -> DataFrame:
    """Run the checks per ``year_month`` of ``time_column``. Null timestamps are grouped under ``unknown``."""
    with_month_df = df.withColumn(
        "year_month", F.coalesce(month_label(F.col(time_column)), F.lit(UNKNOWN))
    )
    return run_checks(with_month_df, checks, ["year_month"])
