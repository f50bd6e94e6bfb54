"""Data quality audits: rows dropped in staging, join coverage and payment reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.money import sum_cents
from tracemart.models.staging import REQUIRED_KEYS, is_nonzero_payment
from tracemart.operators.cleaning import count_copies
from tracemart.operators.reshaping import union_all


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def count_staging_losses(source: DataFrame, table: str) -> DataFrame:
    """Return a one-row breakdown of source rows into duplicate, missing-key, rule-filtered and staged counts."""
    has_keys = F.lit(True)
    for key in REQUIRED_KEYS[table]:
        has_keys &= F.col(key).isNotNull()
    valid_key_count = F.count_if(has_keys)
    staged_count = {
        "customers": F.count_distinct("customer_id"),
        "order_payments": F.count_if(has_keys & is_nonzero_payment()),
    }.get(table, valid_key_count)
    source_count = _sum_or_zero(F.col("copies"))
    distinct_count = F.count("*")
    return count_copies(source, "copies").agg(
        F.lit(table).alias("table_name"),
        source_count.alias("source_rows"),
        (source_count - distinct_count).alias("repeated_rows"),
        (distinct_count - valid_key_count).alias("missing_key_rows"),
        (valid_key_count - staged_count).alias("rule_rows"),
        staged_count.alias("staged_rows"),
    )


def compute_join_coverage(
    orders: DataFrame, right: DataFrame, table: str, join_key: str
) -> DataFrame:
    """Return one row with the total and unmatched row counts for each side of a join.

    Rows are counted per key instead of joined, so duplicate keys do not cause fan-out.
    """
    keys = union_all(
        df.select(join_key, F.lit(df is orders).alias("is_order"))
        for df in (orders, right)
    )
    key_counts = keys.groupBy(join_key).agg(
        F.count_if("is_order").alias("orders"),
        F.count_if(~F.col("is_order")).alias("joined"),
    )

    def count_unmatched(side: str, other_side: str) -> Column:
        return _sum_or_zero(
            F.when(F.col(join_key).isNull() | (F.col(other_side) == 0), F.col(side))
        )

    return key_counts.agg(
        F.lit(table).alias("joined_table"),
        _sum_or_zero(F.col("orders")).alias("order_rows"),
        count_unmatched("orders", "joined").alias("orders_unmatched"),
        _sum_or_zero(F.col("joined")).alias("joined_rows"),
        count_unmatched("joined", "orders").alias("joined_unmatched"),
    )


def find_unreconciled_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders whose payments and line totals differ by at least one cent, along with the difference."""
    inputs = [
        orders.select("order_id", F.lit(True).alias("is_order")),
        items.select("order_id", "line_total"),
        payments.select("order_id", "amount"),
    ]
    entries = union_all(inputs, pad=True)
    balances = entries.groupBy("order_id").agg(
        F.bool_or("is_order").alias("is_order"),
        sum_cents(F.col("line_total")).alias("due"),
        sum_cents(F.col("amount")).alias("paid"),
    )
    due_cents = F.col("due")
    paid_cents = F.col("paid")
    return balances.where(F.col("is_order") & (paid_cents != due_cents)).select(
        "order_id",
        (due_cents / 100).alias("items_total"),
        (paid_cents / 100).alias("total_paid"),
        ((paid_cents - due_cents) / 100).alias("difference"),
    )
