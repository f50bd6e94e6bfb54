"""Incremental monthly KPI mart that handles late and out-of-order orders, order items and payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracemart.functions.money import (
    DUST_TYPE,
    to_cents,
    rounding_residual,
    round_total_cents,
)
from tracemart.models.fact import is_on_time, payment_precedence
from tracemart.models.kpis import (
    MART_SCHEMA,
    PAYMENT_MIX,
    filter_delivered_orders,
    delivery_aggregates,
    compute_kpis_from_totals,
)
from tracemart.models.staging import STAGING_TRANSFORMS, stage_orders
from tracemart.operators.reshaping import union_all
from tracemart.streaming.arrivals import StreamDeduplicator
from tracemart.streaming.jobs import StreamJob
from tracemart.streaming.sinks import BatchPartitionedTable, UpsertTable
from tracemart.streaming.summaries import BucketedSummaryStore
from tracemart.streaming.totals import sum_by_key, negate_totals

_TABLES = ("orders", "order_items", "order_payments")
_BUYERS = "buyers"


def _build_order_rollups(
    new_df: DataFrame, previous_rollups: DataFrame | None
) -> DataFrame:
    """Aggregate each order into one row per ``month`` with delivered rows, plus a null-month row for items and payments."""
    orders, items, payments = (
        STAGING_TRANSFORMS[table](new_df.where(F.col("_table") == table))
        for table in _TABLES
    )
    freight = F.col("freight")
    main_payment = F.struct(payment_precedence().alias("precedence"), "payment_type")
    partial_rollups = [
        filter_delivered_orders(orders)
        .withColumn("on_time", is_on_time())
        .groupBy("order_id", "month")
        .agg(*delivery_aggregates()),
        items.select(
            "order_id",
            F.lit(1).alias("items"),
            to_cents(freight).alias("freight"),
            rounding_residual(freight).alias("dust"),
        ),
        payments.select(
            "order_id",
            to_cents(F.col("amount")).alias("paid"),
            main_payment.alias("main_payment"),
        ),
    ]
    combined_df = union_all(
        (
            partial_rollups
            if previous_rollups is None
            else [*partial_rollups, previous_rollups]
        ),
        pad=True,
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in combined_df.drop(
            "order_id", "month", "dust", "main_payment"
        ).columns
    )
    return combined_df.groupBy("order_id", "month").agg(
        *sum_exprs,
        F.sum("dust").cast(DUST_TYPE).alias("dust"),
        F.min("main_payment").alias("main_payment"),
    )


def _compute_monthly_totals(rollups: DataFrame) -> DataFrame:
    """Aggregate order rollups by month. An order's items and payments count once for each of its delivered rows."""
    order_measures = rollups.where("month IS NULL").select(
        "order_id", "items", "freight", "dust", "paid", "main_payment"
    )
    delivery_rollups = rollups.where("month IS NOT NULL").drop(
        *order_measures.columns[1:]
    )
    measure_exprs = {
        "paid_cents": F.col("paid"),
        "freight_cents": round_total_cents(F.col("freight"), F.col("dust")),
        "total_items": F.col("items"),
        **{
            name: (F.col("main_payment.payment_type") == payment_type).cast("int")
            for name, payment_type in PAYMENT_MIX.items()
        },
    }
    return (
        delivery_rollups.join(order_measures, "order_id", "left")
        .groupBy("month")
        .agg(
            F.count("*").alias("order_count"),
            *(
                F.sum(name).alias(name)
                for name in delivery_rollups.drop("order_id", "month").columns
            ),
            *(
                F.sum(F.coalesce(expr, F.lit(0)) * F.col("fact_rows")).alias(name)
                for name, expr in measure_exprs.items()
            ),
        )
    )


class MonthlyMart(StreamJob):
    """Maintains a mart that matches the batch mart over all input so far, using the same staging and KPI rules.

    Per-order rollups are stored instead of raw rows. Each micro-batch reads the rollups of the affected orders,
    merges in its new rows, and applies the delta to the monthly totals. Distinct customer counts are not additive
    across orders, so each (month, customer) pair is streamed as a separate row and counted on first occurrence.
    """

    def __init__(
        self, orders: DataFrame, items: DataFrame, payments: DataFrame, location: str
    ) -> None:
        monthly_customers = filter_delivered_orders(stage_orders(orders)).select(
            "month", "customer_id"
        )
        streams = zip((*_TABLES, _BUYERS), (orders, items, payments, monthly_customers))
        tagged_streams = (
            stream.withColumn("_table", F.lit(table)) for table, stream in streams
        )
        self.arrivals = StreamDeduplicator(
            union_all(tagged_streams, pad=True), "order_id"
        )
        super().__init__(self.arrivals.updates, location)
        self.rollups = BucketedSummaryStore(
            self.spark, f"{location}/rollups", "order_id"
        )
        self.totals = BatchPartitionedTable(self.spark, f"{location}/totals")
        self.mart = UpsertTable(
            self.spark, f"{location}/mart", StructType.fromDDL(MART_SCHEMA), ["month"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_batch = self.arrivals.sort_out(batch_df)
        previous_rollups = self.rollups.read(deduped_batch)
        updated_rollups = self.rollups.write(
            deduped_batch, _build_order_rollups(deduped_batch.new, previous_rollups)
        )
        monthly_customers = deduped_batch.new.where(F.col("_table") == _BUYERS)
        partial_totals = [
            _compute_monthly_totals(updated_rollups).withColumn("changes", F.lit(1)),
            monthly_customers.groupBy("month").agg(
                F.count("customer_id").alias("customer_count")
            ),
        ]
        if previous_rollups is not None:
            partial_totals.append(
                negate_totals(_compute_monthly_totals(previous_rollups), ["month"])
            )
        if self.totals.batch_ids(before=batch_id):
            partial_totals.append(self.totals.latest(before=batch_id).drop("changes"))
        self.totals.supersede(batch_id, sum_by_key(partial_totals, ["month"]))
        self.mart.upsert(
            batch_id,
            compute_kpis_from_totals(
                self.totals.read([batch_id]).where(F.col("changes") > 0)
            ),
        )

    def result(self) -> DataFrame:
        return self.mart.read()
