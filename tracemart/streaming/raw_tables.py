"""Streaming ingestion and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tracemart.operators.checks import Check, Unique, compute_check_counts, with_verdict
from tracemart.operators.cleaning import parse_time_columns
from tracemart.operators.reshaping import union_all
from tracemart.quality.offenders import find_duplicate_keys
from tracemart.streaming.arrivals import StreamDeduplicator, DeduplicatedBatch
from tracemart.streaming.jobs import StreamJob
from tracemart.streaming.sinks import BatchPartitionedTable
from tracemart.streaming.summaries import BucketedSummaryStore
from tracemart.streaming.totals import sum_by_key, compute_deltas


class StreamingIngest(StreamJob):
    """Deduplicates a stream, parses its timestamp columns and appends the new rows to a raw table."""

    def __init__(self, stream_df: DataFrame, location: str) -> None:
        self.arrivals = StreamDeduplicator(stream_df)
        super().__init__(self.arrivals.updates, location)
        self.table = BatchPartitionedTable(
            self.spark, f"{location}/table", parse_time_columns(stream_df).schema
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(
            batch_id, parse_time_columns(self.arrivals.sort_out(batch_df).new)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class StreamingChecks(StreamJob):
    """Incrementally evaluates a check suite over all distinct rows so far. Failed checks do not stop the stream.

    The suite must have exactly one uniqueness check, on the table's key. That check only needs to know whether a key
    previously had zero, one or multiple rows, so past rows are never reread and only duplicate keys are stored.
    """

    _IDENTITY = ("column_name", "expectation", "mostly")
    _SCHEMA = """column_name string, expectation string, mostly double, evaluated_count bigint,
        unexpected_count bigint, passed boolean"""

    def __init__(
        self, stream_df: DataFrame, location: str, checks: Sequence[Check]
    ) -> None:
        key_columns = [
            check.column_name for check in checks if isinstance(check, Unique)
        ]
        if len(key_columns) != 1:
            raise ValueError(
                f"a running suite needs exactly one uniqueness check, got {len(key_columns)}"
            )
        self.checks, self.key = checks, key_columns[0]
        self.arrivals = StreamDeduplicator(stream_df, self.key)
        super().__init__(self.arrivals.updates, location)
        self.repeated_keys = BucketedSummaryStore(
            self.spark, f"{location}/repeated_keys", self.key
        )
        self.results = BatchPartitionedTable(
            self.spark, f"{location}/results", self._SCHEMA
        )

    def _count(self, df: DataFrame) -> DataFrame:
        return compute_check_counts(parse_time_columns(df), self.checks)

    def _stand_ins(self, deduped_batch: DeduplicatedBatch) -> DataFrame | None:
        """Build key-only placeholder rows for the batch's previously seen keys: one per key, or two if duplicated."""
        if deduped_batch.known is None:
            return None
        known_keys = deduped_batch.known.select(self.key)
        duplicate_keys = self.repeated_keys.read(deduped_batch)
        return union_all(
            [
                deduped_batch.new.limit(0),
                known_keys,
                *([] if duplicate_keys is None else [duplicate_keys]),
            ],
            pad=True,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_batch = self.arrivals.sort_out(batch_df)
        new_df = deduped_batch.new
        placeholder_df = self._stand_ins(deduped_batch)
        combined_df = (
            new_df if placeholder_df is None else new_df.unionByName(placeholder_df)
        )
        self.repeated_keys.write(
            deduped_batch,
            find_duplicate_keys(combined_df, self.key)
            .select("key_value")
            .toDF(self.key),
        )

        previous_counts = self.results.latest(before=batch_id).drop("passed")
        deltas = compute_deltas(self._count, self._IDENTITY, new_df, placeholder_df)
        self.results.supersede(
            batch_id,
            with_verdict(sum_by_key([previous_counts, deltas], self._IDENTITY)),
        )

    def result(self) -> DataFrame:
        return self.results.latest().drop("mostly")
