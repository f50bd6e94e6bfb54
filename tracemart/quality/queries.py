"""Data quality reports on the extracts in a data folder. Exact duplicate rows are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemart.operators.checks import Between, InSet
from tracemart.operators.cleaning import nan_to_null, build_raw_table
from tracemart.operators.reshaping import union_all
from tracemart.operators.sequences import preview
from tracemart.quality import offenders, verdicts
from tracemart.quality.suites import (
    SUITES,
    Suites,
    get_checks_by_type,
    with_table_name,
    run_suite,
)
from tracemart.sources.check_results import (
    read_check_results,
    results_folder,
    write_check_results,
)
from tracemart.sources.extracts import EXTRACT_SCHEMAS, read_source
from tracemart.sources.scratch import new_scratch_path

# The expected unique key of each table.
UNIQUE_KEYS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
}

# The key used to look up a failing row in each table.
LOOKUP_KEYS = UNIQUE_KEYS | {"order_payments": "order_id"}

# Foreign keys, excluding the join keys of the order fact table.
FOREIGN_KEYS = {
    ("order_items", "product_id"): ("products", "product_id"),
    ("order_items", "seller_id"): ("sellers", "seller_id"),
    ("order_reviews", "order_id"): ("orders", "order_id"),
    ("products", "product_category_name"): (
        "product_category_translation",
        "product_category_name",
    ),
    ("customers", "customer_zip_code_prefix"): (
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
    ("sellers", "seller_zip_code_prefix"): (
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
}


def _read_raw_table(spark: SparkSession, data_folder: str, table: str) -> DataFrame:
    return build_raw_table(read_source(spark, data_folder, table))


def _run_suites(
    spark: SparkSession, data_folder: str, suites: Suites = SUITES
) -> DataFrame:
    return union_all(
        run_suite(_read_raw_table(spark, data_folder, table), table, checks)
        for table, checks in suites.items()
    )


def check_results(
    spark: SparkSession,
    data_folder: str,
    suites: Suites = SUITES,
    location: str | None = None,
) -> DataFrame:
    """Run the suites, overwrite the stored JSON results and read them back."""
    location = location or new_scratch_path(spark)
    write_check_results(_run_suites(spark, data_folder, suites), location)
    return read_check_results(spark, results_folder(location))


def pass_rate_by_table(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each table's check pass rate, computed from the stored results."""
    return verdicts.pass_rates(check_results(spark, data_folder))


def failed_checks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the failed checks for triage."""
    return verdicts.failures(_run_suites(spark, data_folder))


def pass_totals(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the total number of checks run and passed."""
    return verdicts.overall_verdict(_run_suites(spark, data_folder))


def null_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return null counts for every column of every raw table."""
    return union_all(
        with_table_name(
            offenders.count_missing_values(_read_raw_table(spark, data_folder, table)),
            table,
        )
        for table in EXTRACT_SCHEMAS
    )


def repeated_keys(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the order, customer and product IDs that appear in more than one distinct row."""
    return union_all(
        with_table_name(
            offenders.find_duplicate_keys(
                _read_raw_table(spark, data_folder, table), key
            ),
            table,
        )
        for table, key in UNIQUE_KEYS.items()
    )


def unexpected_values(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the order statuses and payment types outside the allowed sets, with their frequencies."""
    return union_all(
        with_table_name(
            offenders.find_values_outside_set(
                _read_raw_table(spark, data_folder, table), check
            ),
            table,
        )
        for table, check in get_checks_by_type(SUITES, InSet)
    )


def out_of_range_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the payment values and product weights outside their allowed ranges."""
    return union_all(
        with_table_name(
            offenders.find_rows_outside_range(
                _read_raw_table(spark, data_folder, table), check, LOOKUP_KEYS[table]
            ),
            table,
        )
        for table, check in get_checks_by_type(SUITES, Between)
    )


def orphan_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    """For each foreign key, count the rows with no match in the parent table."""
    count_dfs = []
    for (table, foreign_key), (parent_table, parent_key) in FOREIGN_KEYS.items():
        orphan_counts_df = offenders.count_orphans(
            _read_raw_table(spark, data_folder, table),
            foreign_key,
            read_source(spark, data_folder, parent_table),
            parent_key,
        )
        count_dfs.append(
            with_table_name(orphan_counts_df, table).withColumn(
                "parent_table", F.lit(parent_table)
            )
        )
    return union_all(count_dfs)


def checks_by_month(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the order checks per purchase month to show when data quality issues began."""
    orders_df = _read_raw_table(spark, data_folder, "orders")
    return offenders.run_checks_by_month(
        orders_df, SUITES["orders"], "order_purchase_timestamp"
    )


def table_preview(
    spark: SparkSession,
    data_folder: str,
    table: str = "order_items",
    by: str = "price",
    limit: int = 5,
) -> DataFrame:
    """Return a table's top distinct rows by one column. Defaults to the highest-priced order items."""
    return preview(
        nan_to_null(read_source(spark, data_folder, table)),
        by,
        descending=True,
        limit=limit,
    )
