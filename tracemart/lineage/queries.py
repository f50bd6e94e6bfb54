"""Lineage reports on the event log, the posts and the recorded runs in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemart.functions.events import IO_DIRECTIONS, dataset_names, metric
from tracemart.lineage import dependencies, diagnosis, graph, jobs, runs
from tracemart.operators.partitioning import repartition_small_scan
from tracemart.plans.cataloguing import refresh_catalog
from tracemart.sources.event_documents import (
    ERROR_FACET,
    METRICS_FACET,
    has_metrics,
    parse_documents,
)
from tracemart.sources.event_log import EventLog, RawEventLog
from tracemart.sources.extracts import read_source
from tracemart.sources.scratch import new_scratch_path
from tracemart.sources.warehouse import Warehouse


def _load_events(spark: SparkSession, data_folder: str) -> DataFrame:
    return read_source(spark, data_folder, "lineage_events")


def emit_run_events(
    spark: SparkSession, data_folder: str, log_folder: str | None = None
) -> DataFrame:
    """Reset the log, write the recorded runs as START, COMPLETE and FAIL events, and return the stored events."""
    log = EventLog(spark, log_folder or new_scratch_path(spark))
    log.reset()
    runs.log_runs(
        repartition_small_scan(read_source(spark, data_folder, "job_runs"), "run_id"),
        log,
    )

    def format_datasets(direction: str) -> Column:
        qualified_names = F.transform(
            direction,
            lambda dataset: F.concat_ws("|", dataset["namespace"], dataset["name"]),
        )
        return F.concat_ws(",", qualified_names).alias(direction)

    error_message = F.col("run.facets.error_message")
    return log.read().select(
        F.col("run.run_id").cast("bigint").alias("run_id"),
        "event_type",
        "event_time",
        F.col("job.name").alias("job_name"),
        *map(format_datasets, IO_DIRECTIONS),
        F.when(error_message.isNotNull(), ERROR_FACET)
        .when(has_metrics(), METRICS_FACET)
        .alias("facet"),
        metric("row_count"),
        error_message.alias("message"),
    )


def event_scan(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse the posted documents into a flat, typed table, skipping any that are not JSON objects."""
    posts = repartition_small_scan(
        read_source(spark, data_folder, "lineage_posts"), "post_id"
    )
    events = parse_documents(posts, "body").where("accepted")
    return events.select(
        "post_id",
        "event_type",
        "event_time",
        "run.run_id",
        F.col("job.name").alias("job_name"),
        *(
            F.concat_ws(",", dataset_names(direction)).alias(f"{label}_names")
            for direction, label in IO_DIRECTIONS.items()
        ),
        *map(metric, ("row_count", "checks_total", "checks_passed", "fallback")),
        "run.facets.error_message",
    )


def dataset_catalog(
    spark: SparkSession, data_folder: str, location: str | None = None
) -> DataFrame:
    """Reset the log, write the accepted posts to it, and refresh the catalog of each dataset's writers and readers."""
    location = location or new_scratch_path(spark)
    log = RawEventLog(spark, f"{location}/posts")
    log.reset()
    log.append_posts(
        repartition_small_scan(
            read_source(spark, data_folder, "lineage_posts"), "post_id"
        )
    )
    return refresh_catalog(log.read(), Warehouse(spark, location))


def event_timeline(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return all events, numbered in both oldest-first and newest-first order."""
    return diagnosis.build_timeline(_load_events(spark, data_folder))


def lineage_edges(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return source-to-target dataset edges, with the job and event that produced each."""
    return graph.build_edges(_load_events(spark, data_folder)).drop("received_at")


def lineage_layout(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each dataset's layer, short label and position in the graph layout."""
    return graph.compute_layout(_load_events(spark, data_folder))


def lineage_segments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the line segments that connect datasets in the graph layout."""
    return graph.build_segments(_load_events(spark, data_folder))


def job_io(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each job's inputs and outputs from its earliest COMPLETE event that declares both."""
    return graph.get_job_datasets(_load_events(spark, data_folder))


def current_job_io(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each job's inputs and outputs from its latest COMPLETE event that declares both."""
    return graph.get_job_datasets(_load_events(spark, data_folder), latest=True)


def job_io_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return total input and output counts across each job's COMPLETE events."""
    return diagnosis.count_io_by_job(_load_events(spark, data_folder))


def lineage_integrity(spark: SparkSession, data_folder: str) -> DataFrame:
    """Check whether each completed run declared at least one input and one output."""
    return diagnosis.check_completions(_load_events(spark, data_folder))


def incomplete_jobs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return jobs that completed with missing inputs or outputs, with occurrence counts."""
    return diagnosis.find_jobs_with_missing_io(_load_events(spark, data_folder))


def lineage_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return summary counts for the log and its graph, and whether the graph is intact."""
    return diagnosis.summarize_lineage(_load_events(spark, data_folder))


def job_health(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each job's start, completion, failure, fallback and check counts, with its latest outcome."""
    return jobs.summarize_job_health(_load_events(spark, data_folder))


def row_count_changes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the change in each job's output row count between consecutive runs."""
    return jobs.compute_row_count_changes(_load_events(spark, data_folder))


def job_row_flow(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each run's input and output row counts to show where rows are dropped."""
    return jobs.compute_row_flow(_load_events(spark, data_folder))


def job_io_changes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the inputs and outputs that each job added or removed between runs."""
    return jobs.find_io_changes(_load_events(spark, data_folder))


def run_durations(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each run's duration, matching its end event to the job's latest preceding START."""
    return jobs.compute_run_durations(_load_events(spark, data_folder))


def dead_end_datasets(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return output datasets that no other dataset depends on."""
    return dependencies.find_leaf_datasets(_load_events(spark, data_folder))


def stale_datasets(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return datasets that are stale because an input was rewritten after their latest write."""
    return dependencies.find_stale_datasets(_load_events(spark, data_folder))


def mart_provenance(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the runs that contributed data to each mart's latest write."""
    return dependencies.find_mart_upstream_runs(_load_events(spark, data_folder))


def upstream_sources(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return all upstream source files for each mart."""
    return dependencies.find_mart_source_files(_load_events(spark, data_folder))


def failure_impact(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return every dataset downstream of a job whose latest run failed."""
    return dependencies.find_downstream_of_failed_jobs(_load_events(spark, data_folder))


def quality_impact(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return datasets last published with failed or skipped checks, and everything downstream of them."""
    return dependencies.find_downstream_of_failed_checks(
        _load_events(spark, data_folder)
    )


def rebuild_order(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign each dataset a topological level so that it can be rebuilt after all its dependencies."""
    return dependencies.compute_rebuild_levels(_load_events(spark, data_folder))


def lineage_components(spark: SparkSession, data_folder: str) -> DataFrame:
    """Group datasets into connected components, which can be migrated or rebuilt independently."""
    return dependencies.find_dataset_components(_load_events(spark, data_folder))


def lineage_cycles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return datasets that depend on themselves, directly or transitively."""
    return dependencies.find_circular_dependencies(_load_events(spark, data_folder))
