"""Data quality check suites for the marketplace's raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.operators.checks import (
    Between,
    Check,
    InSet,
    NotNull,
    Unique,
    run_checks,
)

Suites = Mapping[str, Sequence[Check]]

# Allowed order statuses and payment types.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "processing",
    "canceled",
    "invoiced",
    "unavailable",
    "created",
    "approved",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

SUITES: Suites = {
    "orders": (
        NotNull("order_id"),
        Unique("order_id"),
        NotNull("customer_id"),
        InSet("order_status", ORDER_STATUSES),
        NotNull("order_purchase_timestamp", mostly=0.90),
    ),
    "order_payments": (
        NotNull("order_id"),
        Between("payment_value", 0.01, 100000, mostly=0.99),
        InSet("payment_type", PAYMENT_TYPES),
    ),
    "products": (
        NotNull("product_id"),
        Unique("product_id"),
        Between("product_weight_g", 1, 100000, mostly=0.95),
    ),
}


def with_table_name(df: DataFrame, table: str) -> DataFrame:
    """Prepend a ``table_name`` column."""
    return df.select(F.lit(table).alias("table_name"), "*")


def run_suite(df: DataFrame, table: str, checks: Sequence[Check]) -> DataFrame:
    """Run a table's checks and return one row per check with its counts and pass/fail status."""
    return with_table_name(run_checks(df, checks), table)


def get_checks_by_type(
    suites: Suites, check_type: type[Check]
) -> list[tuple[str, Check]]:
    """Return a ``(table, check)`` pair for every check of the given type."""
    return [
        (table, check)
        for table, checks in suites.items()
        for check in checks
        if isinstance(check, check_type)
    ]
