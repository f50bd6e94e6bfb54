"""Registry of streaming jobs by name, with the source tables that each one reads."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from tracemart.quality.suites import SUITES
from tracemart.sources.extracts import MAX_BYTES_PER_BATCH, stream_source
from tracemart.sources.scratch import new_scratch_path
from tracemart.streaming.collector import EventCollector, PostCounter
from tracemart.streaming.jobs import StreamJob
from tracemart.streaming.lineage_tables import track_days, track_edges, track_jobs
from tracemart.streaming.monthly_mart import MonthlyMart
from tracemart.streaming.raw_tables import StreamingChecks, StreamingIngest

JOBS: dict[str, tuple[Callable[..., StreamJob], Sequence[str]]] = {
    "collect-events": (EventCollector, ["lineage_posts"]),
    "count-events": (PostCounter, ["lineage_posts"]),
    "daily-events": (track_days, ["lineage_events"]),
    "edges": (track_edges, ["lineage_events"]),
    "job-states": (track_jobs, ["lineage_events"]),
    "ingest-items": (StreamingIngest, ["order_items"]),
    "order-checks": (partial(StreamingChecks, checks=SUITES["orders"]), ["orders"]),
    "monthly-kpis": (MonthlyMart, ["orders", "order_items", "order_payments"]),
}


def create_job(
    spark: SparkSession,
    name: str,
    data_folder: str,
    location: str | None = None,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> StreamJob:
    """Create the named job over the tables in a data folder, without starting it.

    Given the ``location`` of an earlier run, the job resumes and processes only the files added since. Otherwise,
    it starts from the beginning in a new scratch folder.
    """
    job_factory, tables = JOBS[name]
    streams = [
        stream_source(spark, data_folder, table, batch_bytes) for table in tables
    ]
    return job_factory(*streams, location or new_scratch_path(spark))
