"""Lineage tables maintained incrementally from an event stream. Late events are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.functions.events import (
    COMPLETE,
    FAIL,
    START,
    entry_count,
    has_inputs_and_outputs,
    has_type,
    job_name,
    event_sort_key,
    metric,
)
from tracemart.functions.times import parse_utc_time
from tracemart.lineage.graph import build_edges
from tracemart.streaming.jobs import StreamJob, UpsertJob


def track_days(events: DataFrame, location: str) -> StreamJob:
    """Create a job that counts events by type for each event date, as well as those received on a later date."""
    event_day = F.col("event_day")
    daily_counts = (
        events.withColumn("event_day", parse_utc_time(F.col("event_time")).cast("date"))
        .where(event_day.isNotNull())
        .groupBy(event_day)
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(has_type(START)).alias("start_count"),
            F.count_if(has_type(COMPLETE)).alias("complete_count"),
            F.count_if(has_type(FAIL)).alias("fail_count"),
            F.count_if(has_type(COMPLETE) & ~has_inputs_and_outputs()).alias(
                "incomplete_count"
            ),
            F.count_if(F.col("received_at").cast("date") > event_day).alias(
                "late_count"
            ),
        )
    )
    return UpsertJob(daily_counts, location, ["event_day"])


def track_edges(events: DataFrame, location: str) -> StreamJob:
    """Create a job that upserts distinct lineage edges with their event counts and first and last received times."""
    keys = ["source", "job_name", "target"]
    edge_stats = (
        build_edges(events, once_per_event=True)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("event_count"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return UpsertJob(edge_stats, location, keys)


def track_jobs(events: DataFrame, location: str) -> StreamJob:
    """Create a job that upserts the latest event per job name by event time, ignoring older events that arrive late."""
    job_state = F.struct(
        "event_id",
        "event_type",
        "event_time",
        entry_count("inputs").alias("input_count"),
        entry_count("outputs").alias("output_count"),
        metric("row_count"),
    )
    latest_states = (
        events.where(has_type(START, COMPLETE, FAIL))
        .groupBy(job_name())
        .agg(F.max_by(job_state, event_sort_key()).alias("state"))
    )
    return UpsertJob(
        latest_states.select("job_name", "state.*"), location, ["job_name"]
    )
