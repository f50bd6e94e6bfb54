"""Job run history: outcomes and changes between consecutive runs.

The log may be heavily skewed toward one job, so runs are compared using ``with_previous``, which splits skewed keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.events import (
    COMPLETE,
    FAIL,
    IO_DIRECTIONS,
    START,
    dataset_set,
    has_type,
    is_completion_with_io,
    job_name,
    event_sort_key,
    metric,
    sort_time,
)
from tracemart.functions.times import microseconds_between, parse_utc_time
from tracemart.operators.sequences import with_previous

_EVENT_SORT_COLUMNS = ["sort_time", "event_id"]


def filter_named_job_events(events: DataFrame) -> DataFrame:
    """Return events with a job name. The others cannot be attributed to any job's history."""
    return events.where(F.col("job.name").isNotNull())


def summarize_job_health(events: DataFrame) -> DataFrame:
    """Return each job's start, completion, failure, fallback and check counts, with its latest outcome and error."""

    def sum_completed_metric(metric_name: str) -> Column:
        return F.coalesce(
            F.sum(F.when(has_type(COMPLETE), metric(metric_name))), F.lit(0)
        ).alias(metric_name)

    def get_latest_value(column_name: str, *event_types: str) -> Column:
        return F.max_by(column_name, F.when(has_type(*event_types), event_sort_key()))

    complete_count = F.count_if(has_type(COMPLETE))
    fail_count = F.count_if(has_type(FAIL))
    return events.groupBy(job_name()).agg(
        F.count_if(has_type(START)).alias("start_count"),
        complete_count.alias("complete_count"),
        fail_count.alias("fail_count"),
        F.try_divide(fail_count, complete_count + fail_count).alias("fail_share"),
        F.count_if(has_type(COMPLETE) & metric("fallback")).alias("fallback_count"),
        sum_completed_metric("checks_total"),
        sum_completed_metric("checks_passed"),
        get_latest_value("event_type", COMPLETE, FAIL).alias("last_outcome"),
        get_latest_value("run.facets.error_message", FAIL).alias("last_error"),
    )


def compute_row_count_changes(events: DataFrame) -> DataFrame:
    """Compare each row count reported by a COMPLETE event with the previous one for the same job."""
    row_counts = (
        filter_named_job_events(events)
        .where(has_type(COMPLETE) & metric("row_count").isNotNull())
        .select("event_id", job_name(), metric("row_count"), sort_time())
    )
    delta = F.col("row_count") - F.col("previous")
    return with_previous(
        row_counts, F.col("row_count"), _EVENT_SORT_COLUMNS, ["job_name"]
    ).select(
        "event_id",
        "job_name",
        "row_count",
        F.col("previous").alias("previous_count"),
        delta.alias("row_change"),
        F.try_divide(delta, "previous").alias("change_share"),
    )


def with_last_write(runs: DataFrame, write_value: Column) -> DataFrame:
    """Return one row per run and input ``dataset``, with its latest prior writer's ``write_value`` as ``previous``.

    ``runs`` must have ``sort_time``, ``event_id``, and ``inputs`` and ``outputs`` as arrays of distinct names. If a
    run reads and writes the same dataset, the read is ordered before the write.
    """
    inputs, outputs = (F.coalesce(direction, F.array()) for direction in IO_DIRECTIONS)
    accesses = runs.select(
        "*", F.posexplode(F.concat(inputs, outputs)).alias("step", "dataset")
    )
    is_write = F.col("step") >= F.size(inputs)
    accesses = accesses.withColumns(
        {"is_write": is_write, "write": F.when(is_write, write_value)}
    ).drop("step", *IO_DIRECTIONS)
    accesses_with_previous = with_previous(
        accesses, F.col("write"), [*_EVENT_SORT_COLUMNS, "is_write"], ["dataset"]
    )
    return accesses_with_previous.where("NOT is_write").drop("is_write", "write")


def compute_row_flow(events: DataFrame) -> DataFrame:
    """Return input and output row counts for each COMPLETE event with an output, one row per ``source`` it read.

    Jobs report only output counts, so ``rows_in`` comes from the latest prior COMPLETE event that wrote the source.
    It is null if there is no such event, or if that event has no row count or has multiple outputs. ``target`` lists
    the sorted output names. ``rows_lost`` is null unless the run has exactly one input and one output.
    """
    inputs, outputs = map(dataset_set, IO_DIRECTIONS)
    runs = events.where(has_type(COMPLETE) & (F.array_size(outputs) > 0)).select(
        *(
            "event_id",
            job_name(),
            sort_time(),
            metric("row_count"),
            inputs.alias("inputs"),
            outputs.alias("outputs"),
        ),
        F.array_join(F.sort_array(outputs), ",").alias("target"),
        ((F.array_size(inputs) == 1) & (F.array_size(outputs) == 1)).alias(
            "is_one_to_one"
        ),
    )
    write_value = F.struct(
        F.when(F.array_size("outputs") == 1, F.col("row_count")).alias("rows")
    )
    return with_last_write(runs, write_value).select(
        "event_id",
        "job_name",
        F.col("dataset").alias("source"),
        "target",
        F.col("previous.rows").alias("rows_in"),
        F.col("row_count").alias("rows_out"),
        F.when(
            F.col("is_one_to_one"), F.col("previous.rows") - F.col("row_count")
        ).alias("rows_lost"),
    )


def _explode_io_changes() -> Column:
    """Generate one row per ``side`` and ``change``, with the ``names`` added or removed since the ``previous`` run."""
    change_structs = []
    for direction, label in IO_DIRECTIONS.items():
        current = F.col(direction)
        previous = F.col("previous")[direction]
        for change_type, names in (
            ("added", F.array_except(current, previous)),
            ("removed", F.array_except(previous, current)),
        ):
            change_structs.append(
                F.struct(
                    F.lit(label).alias("side"),
                    F.lit(change_type).alias("change"),
                    names.alias("names"),
                )
            )
    return F.inline(F.array(*change_structs))


def find_io_changes(events: DataFrame) -> DataFrame:
    """Return datasets added or removed between a job's consecutive COMPLETE events with both inputs and outputs."""
    runs = (
        filter_named_job_events(events)
        .where(is_completion_with_io())
        .select(
            "event_id",
            job_name(),
            sort_time(),
            *(dataset_set(direction).alias(direction) for direction in IO_DIRECTIONS),
        )
    )
    return (
        with_previous(
            runs,
            F.struct("event_id", *IO_DIRECTIONS),
            _EVENT_SORT_COLUMNS,
            ["job_name"],
        )
        .select(
            "event_id",
            "job_name",
            F.col("previous.event_id").alias("previous_event_id"),
            _explode_io_changes(),
        )
        .select(
            "event_id",
            "side",
            F.explode("names").alias("dataset"),
            "job_name",
            "previous_event_id",
            "change",
        )
    )


def compute_run_durations(events: DataFrame) -> DataFrame:
    """Return the microseconds between each COMPLETE or FAIL event and the job's latest START at or before it.

    Some producers assign a new run ID to every event, so events are matched by timestamp instead. Events without a
    valid timestamp are ignored.
    """
    run_events = (
        filter_named_job_events(events)
        .where(has_type(START, COMPLETE, FAIL))
        .select(
            "event_id",
            job_name(),
            "event_type",
            parse_utc_time(F.col("event_time")).alias("time"),
        )
        .withColumn("is_end", F.when(F.col("time").isNotNull(), ~has_type(START)))
    )
    start_event = F.when(~F.col("is_end"), F.struct("event_id", "time"))
    return (
        with_previous(
            run_events, start_event, ["time", "is_end", "event_id"], ["job_name"]
        )
        .where("is_end")
        .select(
            "event_id",
            "job_name",
            F.col("event_type").alias("outcome"),
            F.col("previous.event_id").alias("start_event_id"),
            microseconds_between(F.col("previous.time"), F.col("time")).alias(
                "duration_us"
            ),
        )
    )
