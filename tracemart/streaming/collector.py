"""Event collector that writes posted payloads to an event log and records a receipt for each post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.functions.events import (
    COMPLETE,
    entry_count,
    has_type,
    job_name,
    or_unnamed,
)
from tracemart.functions.json_values import to_single_line
from tracemart.operators.partitioning import repartition_small_scan
from tracemart.sources.event_documents import parse_documents
from tracemart.streaming.jobs import StreamJob
from tracemart.streaming.sinks import BatchPartitionedTable
from tracemart.streaming.totals import sum_by_key


def _parse_posts(posts: DataFrame) -> DataFrame:
    return parse_documents(repartition_small_scan(posts, "post_id"), "body")


def _build_receipts(posts: DataFrame) -> DataFrame:
    event_columns = {
        "job_name": job_name(),
        "event_type": or_unnamed(F.col("event_type")),
        "input_count": entry_count("inputs"),
        "output_count": entry_count("outputs"),
    }
    receipts = _parse_posts(posts).select(
        *(
            "post_id",
            "body",
            "accepted",
            F.when(~F.col("accepted"), F.col("body")).alias("rejected_body"),
        ),
        *(
            F.when(F.col("accepted"), column).alias(name)
            for name, column in event_columns.items()
        ),
    )
    return receipts.withColumn(
        "incomplete", has_type(COMPLETE) & (F.least("input_count", "output_count") == 0)
    )


class EventCollector(StreamJob):
    """Appends each body that is exactly one JSON object, in full, to the event log at ``<location>/events``.

    The result has one receipt per post with an ``accepted`` flag. Receipts for accepted posts include the job name,
    event type, input and output counts, and a flag for COMPLETE events with no inputs or no outputs. Rejected
    bodies are stored with their receipts.
    """

    _RECEIPT_SCHEMA = """post_id bigint, accepted boolean, job_name string, event_type string, input_count bigint,
        output_count bigint, incomplete boolean, rejected_body string"""

    def __init__(self, posts: DataFrame, location: str) -> None:
        super().__init__(posts.select("post_id", "body"), location)
        self.log = BatchPartitionedTable(
            self.spark, f"{location}/events", "value string", "text"
        )
        self.receipts = BatchPartitionedTable(
            self.spark, f"{location}/receipts", self._RECEIPT_SCHEMA
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        receipts = _build_receipts(batch_df).persist()
        try:
            self.log.write(
                batch_id,
                receipts.where("accepted").select(to_single_line(F.col("body"))),
            )
            self.receipts.write(batch_id, receipts.drop("body"))
        finally:
            receipts.unpersist()

    def result(self) -> DataFrame:
        return self.receipts.read().drop("rejected_body")

    def rejected(self) -> DataFrame:
        """Return the ``post_id`` and ``body`` of every rejected post."""
        return (
            self.receipts.read()
            .where("NOT accepted")
            .selectExpr("post_id", "rejected_body AS body")
        )


class PostCounter(StreamJob):
    """Writes a single row with the running counts of accepted and rejected posts after each micro-batch."""

    def __init__(self, posts: DataFrame, location: str) -> None:
        super().__init__(posts.select("post_id", "body"), location)
        self.counts = BatchPartitionedTable(
            self.spark,
            f"{location}/counts",
            "accepted_count bigint, rejected_count bigint",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = _parse_posts(batch_df).agg(
            F.count_if("accepted").alias("accepted_count"),
            F.count_if(~F.col("accepted")).alias("rejected_count"),
        )
        self.counts.supersede(
            batch_id,
            sum_by_key([batch_counts, self.counts.latest(before=batch_id)], keys=[]),
        )

    def result(self) -> DataFrame:
        return self.counts.latest()
