"""Lineage graph construction and layout: nodes are datasets, and edges are labeled with jobs.

Only COMPLETE events with both inputs and outputs are included. Missing names appear as ``?``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.events import (
    IO_DIRECTIONS,
    NAME_PLACEHOLDER,
    dataset_names,
    is_completion_with_io,
    job_name,
    event_sort_key,
    short_label,
)
from tracemart.operators.joins import skew_join
from tracemart.operators.sequences import with_position

# Layers in left-to-right order, each mapped to the dataset name substring that identifies it.
LAYER_MARKERS = {
    "file": "file://",
    "raw": "/raw_",
    "validated": "/validated_",
    "staging": "/stg_",
    "fact": "/fact_",
    "mart": "/mart_",
}
LAYERS = {name: index for index, name in enumerate(LAYER_MARKERS)}


def infer_layer(dataset: Column) -> Column:
    """Return the index of the first layer whose marker appears in the dataset name, defaulting to raw."""
    matches = (
        F.when(dataset.contains(marker), LAYERS[name])
        for name, marker in LAYER_MARKERS.items()
    )
    return F.coalesce(*matches, F.lit(LAYERS["raw"])).cast("bigint")


def build_edges(events: DataFrame, once_per_event: bool = False) -> DataFrame:
    """Return ``source``, ``job_name`` and ``target`` for each input-output pair, with the event ID and arrival time.

    Reruns produce duplicate edges. So do duplicate entries within an event, unless ``once_per_event`` is set.
    """
    inputs, outputs = (
        (
            F.array_distinct(dataset_names(direction))
            if once_per_event
            else F.col(f"{direction}.name")
        )
        for direction in IO_DIRECTIONS
    )
    return (
        events.where(is_completion_with_io())
        .select(
            "event_id",
            "received_at",
            inputs.alias("source"),
            job_name(),
            outputs.alias("target"),
        )
        .withColumn("source", F.explode_outer("source"))
        .withColumn("target", F.explode_outer("target"))
        .fillna(NAME_PLACEHOLDER, ["source", "target"])
    )


def datasets(events: DataFrame) -> DataFrame:
    """Return each distinct ``dataset`` in the graph from the input and output arrays, without building edges."""
    names = F.explode_outer(F.concat("inputs.name", "outputs.name"))
    return (
        events.where(is_completion_with_io())
        .select(names.alias("dataset"))
        .fillna(NAME_PLACEHOLDER)
        .distinct()
    )


def compute_layout(events: DataFrame) -> DataFrame:
    """Return each dataset's short ``label`` and coordinates: ``layer`` as x, ``y`` in name order centered on 0."""
    ranked_nodes = with_position(
        datasets(events).withColumn("layer", infer_layer(F.col("dataset"))),
        ["layer", "dataset"],
    )
    layer_midpoints = ranked_nodes.groupBy("layer").agg(
        (F.min("position") + F.count("*") / 2).alias("middle")
    )
    return ranked_nodes.join(F.broadcast(layer_midpoints), "layer").select(
        "dataset",
        short_label(F.col("dataset")).alias("label"),
        "layer",
        (F.col("position") - F.col("middle")).alias("y"),
    )


def build_segments(events: DataFrame) -> DataFrame:
    """Return one line segment per distinct source-target pair, with the coordinates of both endpoints."""
    layout = compute_layout(events)
    segments = (
        build_edges(events)
        .groupBy("source", "target")
        .agg(F.count("*").alias("edge_count"))
    )
    for endpoint in ("source", "target"):
        segments = skew_join(
            segments,
            layout.select("dataset", "layer", "y").toDF(
                endpoint, f"{endpoint}_x", f"{endpoint}_y"
            ),
            endpoint,
        )
    return segments


def get_job_datasets(events: DataFrame, latest: bool = False) -> DataFrame:
    """Return each job's datasets from its earliest (or ``latest``) COMPLETE event with both inputs and outputs."""
    event_io = F.struct(
        "event_id",
        *(dataset_names(direction).alias(direction) for direction in IO_DIRECTIONS),
    )
    agg_func = F.max_by if latest else F.min_by
    selected_events = (
        events.where(is_completion_with_io())
        .groupBy(job_name())
        .agg(agg_func(event_io, event_sort_key()).alias("event"))
    )
    io_structs = (
        F.struct(F.lit(label).alias("side"), F.col("event")[direction].alias("names"))
        for direction, label in IO_DIRECTIONS.items()
    )
    return (
        selected_events.select(
            "job_name", "event.event_id", F.inline(F.array(*io_structs))
        )
        .select("*", F.posexplode("names").alias("index", "dataset"))
        .select(
            "job_name",
            "side",
            (F.col("index") + 1).cast("bigint").alias("position"),
            "event_id",
            "dataset",
            short_label(F.col("dataset")).alias("label"),
        )
    )
