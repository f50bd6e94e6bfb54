"""Order fact table: staged orders enriched with customer location and item and payment measures.

Each enrichment can be applied separately, so a report reads only the tables it needs.

Two equivalent plans handle skew. Most orders are shuffled once by ``order_id``, then deduplicated, aggregated and
joined within the partition. Hot keys are processed in multiple stages, so no single task receives all their rows.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.money import sum_cents, sum_money
from tracemart.functions.ordering import nulls_last_key
from tracemart.models.staging import STAGING_TRANSFORMS
from tracemart.operators.cleaning import deduplicate_rows
from tracemart.operators.joins import skew_join
from tracemart.operators.packing import (
    pack_string_columns,
    find_packable_columns,
    unpack_string_columns,
)
from tracemart.operators.partitioning import find_hot_keys
from tracemart.operators.reshaping import union_all

# Measures that default to 0 for orders with no items or payments. The other payment measures stay null.
ZERO_FILL_COLUMNS = (
    "item_count",
    "product_count",
    "seller_count",
    "subtotal",
    "total_freight",
    "total_paid",
)

# These columns account for most of the fact table's shuffle size.
_ID_COLUMNS = ("order_id", "customer_id", "product_id", "seller_id")


def roll_up_items(items: DataFrame, together: bool = False) -> DataFrame:
    """Aggregate items per order: item count, distinct products and sellers, subtotal, freight and sum of line totals.

    Set ``together`` if the input is already partitioned by ``order_id``, to count distinct values without a shuffle.
    """

    def count_distinct(column: str) -> Column:
        return (
            F.size(F.collect_set(column)).cast("bigint")
            if together
            else F.count_distinct(column)
        )

    return items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        count_distinct("product_id").alias("product_count"),
        count_distinct("seller_id").alias("seller_count"),
        sum_money(F.col("price")).alias("subtotal"),
        sum_money(F.col("freight")).alias("total_freight"),
        (sum_cents(F.col("line_total")) / 100).alias("items_total"),
    )


def payment_precedence() -> Column:
    """Return a sort key that ranks the largest payment first, breaking ties by sequence number and then by type."""
    return nulls_last_key(
        -F.col("amount"), F.col("payment_sequential"), F.col("payment_type")
    )


def roll_up_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order: total paid, payment count, maximum installments and the largest payment's type."""
    return payments.groupBy("order_id").agg(
        (sum_cents(F.col("amount")) / 100).alias("total_paid"),
        F.count("*").alias("payment_count"),
        F.max("installments").alias("max_installments"),
        F.min_by("payment_type", payment_precedence()).alias("payment_type"),
    )


def is_on_time() -> Column:
    """Check whether delivery was at or before the estimated time, to the second. Null if either timestamp is null."""
    return F.col("delivered_customer_at") <= F.col("estimated_delivery_at")


def with_customer_location(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_city`` and ``customer_state``, which are null for orders with no matching customer."""
    locations = customers.select(
        "customer_id",
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
    )
    return skew_join(orders, locations, "customer_id")


def with_measures(
    orders: DataFrame,
    items: DataFrame | None = None,
    payments: DataFrame | None = None,
    together: bool = False,
) -> DataFrame:
    """Add ``on_time`` and per-order measures from staged items, staged payments or both.

    Both are pre-aggregated to one row per order to avoid join fan-out. Set ``together`` if the inputs are already
    co-partitioned by ``order_id``, in which case no shuffle is needed.
    """
    rollups = (
        [] if items is None else [roll_up_items(items, together).drop("items_total")]
    )
    rollups += [] if payments is None else [roll_up_payments(payments)]
    enriched = orders.withColumn("on_time", is_on_time())
    for rollup in rollups:
        enriched = (
            enriched.join(rollup, "order_id", "left")
            if together
            else skew_join(enriched, rollup, "order_id")
        )
    return enriched.fillna(
        0,
        [
            name
            for rollup in rollups
            for name in rollup.columns
            if name in ZERO_FILL_COLUMNS
        ],
    )


def build_per_order(
    transform: Callable[..., DataFrame],
    tables: Mapping[str, DataFrame],
    staged: bool = True,
    packed_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` to the tables, processing hot ``order_id`` keys separately.

    ``transform`` is called with ``together=True`` for co-partitioned inputs and ``together=False`` for hot keys.
    If ``staged`` is false, ``tables`` holds raw extracts keyed by source name, which are deduplicated and staged first.
    ``packed_columns`` are encoded with :func:`pack_string_columns` before being passed to ``transform``.
    """

    def build_plan(predicate: Column, together: bool) -> DataFrame:
        subsets = {
            name: pack_string_columns(df.where(predicate), packed_columns)
            for name, df in tables.items()
        }
        subsets = {
            name: df.repartition("order_id") if together else df
            for name, df in subsets.items()
        }
        staged_tables = (
            df if staged else STAGING_TRANSFORMS[name](deduplicate_rows(df))
            for name, df in subsets.items()
        )
        return transform(*staged_tables, together=together)

    if not (
        hot_keys := find_hot_keys(
            union_all(df.select("order_id") for df in tables.values())
        )
    ):
        return build_plan(F.lit(True), together=True)
    is_hot_key = F.col("order_id").isin(hot_keys)
    return build_plan(~is_hot_key, together=True).unionByName(
        build_plan(is_hot_key, together=False)
    )


def order_fact(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    processed_at: datetime | None = None,
    staged: bool = True,
) -> DataFrame:
    """Build the fact table with one row per staged order row, regardless of status.

    ``processed_at`` is recorded in UTC and defaults to the current time. ``customers`` must already be staged.
    The other tables may be raw extracts; see :func:`build_per_order`.
    """
    run_timestamp = processed_at or datetime.now(UTC)
    run_timestamp = (
        run_timestamp.astimezone(UTC).replace(tzinfo=None)
        if run_timestamp.tzinfo
        else run_timestamp
    )
    tables = {"orders": orders, "order_items": items, "order_payments": payments}
    packed_columns = find_packable_columns(_ID_COLUMNS, customers, *tables.values())
    order_measures = build_per_order(with_measures, tables, staged, packed_columns)
    measures_start = order_measures.columns.index("on_time")
    order_columns = order_measures.columns[:measures_start]
    measure_columns = order_measures.columns[measures_start:]
    enriched = with_customer_location(
        order_measures, pack_string_columns(customers, packed_columns)
    )
    fact = unpack_string_columns(enriched, packed_columns).select(
        *order_columns, "customer_city", "customer_state", *measure_columns
    )
    return fact.withColumn(
        "processed_at", F.lit(run_timestamp.isoformat()).cast("timestamp_ntz")
    )
