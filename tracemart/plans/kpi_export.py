"""Export the stored monthly KPIs for a period to a single CSV file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.analytics.monthly import filter_by_period
from tracemart.functions.times import month_label
from tracemart.models.kpis import MART_SCHEMA
from tracemart.operators.series import with_series_position
from tracemart.sources.csv_files import read_csv, write_csv
from tracemart.sources.local_rows import create_local_df
from tracemart.sources.warehouse import Warehouse


def find_mart(warehouse: Warehouse) -> DataFrame:
    """Return the first table with ``kpis`` in its name, adding ``year_month`` if absent, or an empty DataFrame."""
    for table in warehouse.tables():
        if "kpis" in table.lower():
            df = warehouse.read(table)
            if "year_month" in df.columns:
                return df
            return df.select(
                "month",
                month_label(F.col("month")).alias("year_month"),
                *df.drop("month").columns
            )
    return create_local_df(warehouse.spark, [], MART_SCHEMA)


def export_kpis(
    warehouse: Warehouse,
    output_dir: str,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Write the KPIs from ``start`` to ``end`` (all months by default) to a new directory, sorted by month.

    Returns the rows read back from the file, with a zero-based ``position`` column.
    """
    period_df = filter_by_period(find_mart(warehouse), start, end)
    write_csv(
        period_df.coalesce(1).sortWithinPartitions("month"),
        output_dir,
        timestampNTZFormat="yyyy-MM-dd",
    )
    exported_df = read_csv(warehouse.spark, output_dir, period_df.schema)
    return with_series_position(exported_df, "month").select(
        "position", *exported_df.columns
    )
