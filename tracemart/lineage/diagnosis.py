"""Event log diagnostics: timeline, summary counts, and COMPLETE events with missing inputs or outputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.events import (
    COMPLETE,
    IO_DIRECTIONS,
    dataset_names,
    entry_count,
    has_inputs_and_outputs,
    has_type,
    is_completion_with_io,
    job_name,
    metric,
    sort_time,
)
from tracemart.lineage.graph import datasets
from tracemart.operators.sequences import with_position


def build_timeline(events: DataFrame) -> DataFrame:
    """Return every event with its row number in both oldest-first and newest-first order."""
    timeline_events = events.select(
        "event_id", "event_time", "event_type", job_name(), sort_time()
    )
    return with_position(timeline_events, ["sort_time", "event_id"]).select(
        "event_id",
        F.col("position").alias("oldest_first"),
        (F.col("last_position") + 1 - F.col("position")).alias("newest_first"),
        "event_time",
        "event_type",
        "job_name",
    )


def build_run_report(events: DataFrame) -> DataFrame:
    """Return one row per event with its metrics and its sorted, comma-separated input and output names."""

    def format_dataset_names(direction: str) -> Column:
        return F.concat_ws(",", F.sort_array(dataset_names(direction)))

    metric_columns = map(
        metric,
        (
            "row_count",
            "column_count",
            "duplicates_removed",
            "checks_total",
            "checks_passed",
        ),
    )
    return events.select(
        job_name(),
        "event_type",
        format_dataset_names("inputs").alias("inputs"),
        format_dataset_names("outputs").alias("output"),
        *metric_columns,
    )


def check_completions(events: DataFrame) -> DataFrame:
    """Return input and output counts for each COMPLETE event; ``ok`` is true if both are nonzero."""
    return events.where(has_type(COMPLETE)).select(
        "event_id",
        job_name(),
        entry_count("inputs").alias("input_count"),
        entry_count("outputs").alias("output_count"),
        has_inputs_and_outputs().alias("ok"),
    )


def count_io_by_job(events: DataFrame) -> DataFrame:
    """Count COMPLETE events and their dataset entries per job and ``side``, in long format for a bar chart."""
    totals = (F.sum(f"{label}_count").alias(label) for label in IO_DIRECTIONS.values())
    job_counts = (
        check_completions(events)
        .groupBy("job_name")
        .agg(F.count("*").alias("complete_count"), *totals)
    )
    return job_counts.unpivot(
        ["job_name", "complete_count"],
        list(IO_DIRECTIONS.values()),
        "side",
        "entry_count",
    )


def find_jobs_with_missing_io(events: DataFrame) -> DataFrame:
    """Return jobs that completed without inputs or outputs, with counts. An empty result means the graph is intact."""
    job_counts = (
        check_completions(events)
        .groupBy("job_name")
        .agg(
            F.count_if(~F.col("ok")).alias("incomplete_count"),
            F.count_if("ok").alias("ok_count"),
            F.count_if(F.col("input_count") == 0).alias("no_input_count"),
            F.count_if(F.col("output_count") == 0).alias("no_output_count"),
        )
    )
    return job_counts.where(F.col("incomplete_count") > 0)


def summarize_lineage(events: DataFrame) -> DataFrame:
    """Return one row with event, completion, job, dataset and edge counts, and whether the graph is intact."""
    is_valid_completion = is_completion_with_io()
    incomplete_count = F.count_if(has_type(COMPLETE) & ~has_inputs_and_outputs())
    edge_count = F.sum(
        F.when(is_valid_completion, entry_count("inputs") * entry_count("outputs"))
    )
    counts = events.agg(
        F.count("*").alias("event_count"),
        F.count_if(has_type(COMPLETE)).alias("complete_count"),
        F.count_if(is_valid_completion).alias("ok_count"),
        incomplete_count.alias("incomplete_count"),
        F.count_distinct(F.when(is_valid_completion, job_name())).alias("job_count"),
        F.coalesce(edge_count, F.lit(0)).alias("edge_count"),
    )
    return counts.select(
        *counts.drop("edge_count").columns,
        datasets(events).agg(F.count("*")).scalar().alias("dataset_count"),
        "edge_count",
        (F.col("incomplete_count") == 0).alias("intact"),
    )
