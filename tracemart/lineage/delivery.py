"""Send stored events to a lineage collector in parallel from the executors.

Executor-side functions are nested and use only the standard library and Arrow, so they are
serialized by value and this package does not need to be installed on the executors.
"""

import signal
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.operators.partitioning import repartition_small_scan
from tracemart.sources.collector_client import (
    SUCCESS_STATUS_CODES,
    TIMEOUT_SECONDS,
    Sender,
)
from tracemart.sources.event_documents import to_event_json


def _make_batch_sender(
    send: Sender, timeout: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    class SendTimeout(BaseException):
        """Extends ``BaseException`` so that a sender's retry loop does not catch it as an ``Exception``."""

    def raise_timeout(*_: object) -> None:
        raise SendTimeout

    def send_with_timeout(payload: str) -> int | None:
        try:
            signal.setitimer(signal.ITIMER_REAL, timeout)
            try:
                return int(send(payload, timeout))
            finally:
                signal.setitimer(signal.ITIMER_REAL, 0)
        except (Exception, SendTimeout):
            return None

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_handler = signal.signal(signal.SIGALRM, raise_timeout)
        try:
            for batch in batches:
                status_codes = pa.array(
                    map(send_with_timeout, batch["document"].to_pylist()), pa.int64()
                )
                yield batch.drop_columns("document").append_column(
                    "status_code", status_codes
                )
        finally:
            signal.signal(signal.SIGALRM, previous_handler)

    return send_batches


def deliver_events(
    events_df: DataFrame,
    send: Sender,
    output_path: str,
    timeout: float = TIMEOUT_SECONDS,
    senders: int | None = None,
) -> DataFrame:
    """Send every event and return the ``status_code`` and ``delivered`` flag for each ``event_id``.

    Results also include ``run_id`` and ``event_type``, which identify the event to the collector.
    A sender error or exceeded ``timeout`` fails only that event and leaves its status null. Results are
    written to ``output_path``, which must not exist, and read back so that later actions do not resend
    events. Task retries do resend, so delivery is at-least-once. ``senders`` sets the number of sending
    tasks to limit load on the collector. By default, all cores are used.
    """
    partitioned_df = (
        events_df.repartition(senders, "event_id")
        if senders
        else repartition_small_scan(events_df, "event_id")
    )
    payloads_df = partitioned_df.select(
        "event_id", "run.run_id", "event_type", to_event_json().alias("document")
    )
    schema = "event_id bigint, run_id string, event_type string, status_code bigint"
    responses_df = payloads_df.mapInArrow(_make_batch_sender(send, timeout), schema)
    results_df = responses_df.withColumn(
        "delivered",
        F.coalesce(F.col("status_code").isin(*SUCCESS_STATUS_CODES), F.lit(False)),
    )
    results_df.write.parquet(output_path)
    return events_df.sparkSession.read.schema(results_df.schema).parquet(output_path)
