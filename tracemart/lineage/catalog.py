"""Dataset catalog summarizing each dataset's writers, readers and latest write."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.events import (
    COMPLETE,
    IO_DIRECTIONS,
    NAME_PLACEHOLDER,
    dataset_set,
    has_type,
    job_name,
    metric,
    sort_time,
)
from tracemart.lineage.graph import infer_layer


def describe_datasets(events_df: DataFrame) -> DataFrame:
    """Return one row per dataset in COMPLETE events. The ``last_*`` columns are null if it was never written.

    Reads and writes are pre-aggregated by job so that counting distinct jobs needs no second pass.
    """
    write_info = F.struct(
        sort_time(), "event_id", job_name(), "event_time", metric("row_count")
    )
    exploded_io = F.posexplode(F.array(*map(dataset_set, IO_DIRECTIONS))).alias(
        "side", "names"
    )
    job_stats_df = (
        events_df.where(has_type(COMPLETE))
        .select(job_name(), write_info.alias("write"), exploded_io)
        .select(
            "job_name",
            "write",
            (F.col("side") == 1).alias("is_write"),
            F.explode("names").alias("dataset"),
        )
        .where(F.col("dataset") != NAME_PLACEHOLDER)
        .groupBy("dataset", "is_write", "job_name")
        .agg(
            F.count("*").alias("events"),
            F.max(F.when(F.col("is_write"), F.col("write"))).alias("write"),
        )
    )

    def count_events_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("events")).otherwise(0))

    is_write = F.col("is_write")
    last_write = F.max("write")
    return job_stats_df.groupBy("dataset").agg(
        infer_layer(F.col("dataset")).alias("layer"),
        count_events_if(is_write).alias("write_count"),
        count_events_if(~is_write).alias("read_count"),
        F.count_if(is_write).alias("writer_count"),
        F.count_if(~is_write).alias("reader_count"),
        last_write["job_name"].alias("last_job"),
        last_write["event_time"].alias("last_event_time"),
        last_write["row_count"].alias("last_row_count"),
    )
