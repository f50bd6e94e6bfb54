"""Build lineage events in bulk from a scheduler's run records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.events import COMPLETE, FAIL, IO_DIRECTIONS, START, or_unnamed
from tracemart.functions.times import format_utc_time
from tracemart.sources.event_documents import (
    DEFAULT_NAMESPACE,
    EVENT_SCHEMA_URL,
    PRODUCER,
)
from tracemart.sources.event_log import EventLog


def _events(
    runs: DataFrame, event_type: Column, time_column: str, namespace: str
) -> DataFrame:
    def fill_defaults(dataset: Column) -> Column:
        return F.struct(
            F.coalesce(dataset["namespace"], F.lit(namespace)).alias("namespace"),
            or_unnamed(dataset["name"]).alias("name"),
        )

    facets = F.struct(
        F.when(event_type == COMPLETE, F.col("metrics")).alias("metrics"),
        F.when(event_type == FAIL, F.col("error_message")).alias("error_message"),
    )
    return runs.select(
        event_type.alias("event_type"),
        format_utc_time(F.col(time_column)).alias("event_time"),
        F.struct(
            F.col("run_id").cast("string").alias("run_id"), facets.alias("facets")
        ).alias("run"),
        F.struct(
            F.lit(namespace).alias("namespace"), F.col("job_name").alias("name")
        ).alias("job"),
        *(
            F.coalesce(F.transform(direction, fill_defaults), F.array()).alias(
                direction
            )
            for direction in IO_DIRECTIONS
        ),
        F.lit(PRODUCER).alias("producer"),
        F.lit(EVENT_SCHEMA_URL).alias("schema_url"),
    )


def start_events(runs: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Build a START event for each run. Datasets without a namespace default to ``namespace``."""
    return _events(runs, F.lit(START), "started_at", namespace)


def end_events(runs: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Build an end event for each finished run: FAIL with its error message, if any, or COMPLETE with its metrics."""
    event_type = F.when(F.col("error_message").isNull(), COMPLETE).otherwise(FAIL)
    return _events(
        runs.where(F.col("ended_at").isNotNull()), event_type, "ended_at", namespace
    )


def log_runs(runs: DataFrame, log: EventLog) -> None:
    """Append START events before end events, so that readers never see an end event without its START."""
    log.append(start_events(runs, log.namespace))
    log.append(end_events(runs, log.namespace))
