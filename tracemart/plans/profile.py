"""Read-only profiling of warehouse tables."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.plans.concurrency import run_concurrently
from tracemart.plans.modelling import MART_TABLE
from tracemart.sources.local_rows import create_local_df
from tracemart.sources.warehouse import Warehouse

# Columns the dashboard requires to display each table.
CRITICAL_COLUMNS = {MART_TABLE: ("on_time_pct", "year_month", "avg_delivery_days")}

_SIZES_SCHEMA = "table_name string, position bigint, row_count bigint, column_count bigint, required_present boolean"


def infer_tier(table_name: Column) -> Column:
    """Infer a table's tier from its name using the first matching rule, or return null if none matches."""
    return (
        F.when(table_name.startswith("raw_"), "raw")
        .when(table_name.startswith("validated_"), "validated")
        .when(table_name.contains("stg"), "staging")
        .when(table_name.contains("fact"), "fact")
        .when(table_name.contains("mart") | table_name.contains("kpis"), "mart")
    )


def profile_tables(
    warehouse: Warehouse,
    required_columns: Mapping[str, Sequence[str]] = CRITICAL_COLUMNS,
) -> DataFrame:
    """Return each table's tier, row and column counts, and whether it has its required columns, in name order."""

    def profile_table(indexed_table: tuple[int, str]) -> dict[str, Any]:
        position, table = indexed_table
        df = warehouse.read(table)
        return {
            "table_name": table,
            "position": position,
            "row_count": df.count(),
            "column_count": len(df.columns),
            "required_present": (
                set(required_columns[table]) <= set(df.columns)
                if table in required_columns
                else None
            ),
        }

    profiles = run_concurrently(
        warehouse.spark, profile_table, enumerate(warehouse.tables(), start=1)
    )
    return create_local_df(warehouse.spark, profiles, _SIZES_SCHEMA).select(
        "table_name",
        "position",
        infer_tier(F.col("table_name")).alias("tier"),
        "row_count",
        "column_count",
        "required_present",
    )
