"""Publish the dataset catalog."""

from pyspark.sql import DataFrame

from tracemart.lineage.catalog import describe_datasets
from tracemart.sources.warehouse import Warehouse

CATALOG_TABLE = "dataset_catalog"


def refresh_catalog(events: DataFrame, reports: Warehouse) -> DataFrame:
    """Rebuild the catalog from lineage events, overwrite the stored table and return it."""
    reports.replace(CATALOG_TABLE, describe_datasets(events))
    return reports.read(CATALOG_TABLE)
