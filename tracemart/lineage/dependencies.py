"""Dependency and impact analysis on the lineage graph.

Each output of a COMPLETE event depends on each of its inputs. Unnamed datasets are excluded
because their shared placeholder would connect unrelated datasets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.events import (
    COMPLETE,
    FAIL,
    IO_DIRECTIONS,
    NAME_PLACEHOLDER,
    dataset_set,
    has_type,
    job_name,
    event_sort_key,
    metric,
    sort_time,
)
from tracemart.functions.times import parse_utc_time
from tracemart.lineage.graph import LAYERS, infer_layer
from tracemart.lineage.jobs import filter_named_job_events, with_last_write
from tracemart.operators import graphs
from tracemart.operators.joins import skew_join
from tracemart.sources.scratch import materialize


def _named_datasets(direction: str) -> Column:
    return F.array_remove(dataset_set(direction), NAME_PLACEHOLDER)


def _get_dependency_events(events: DataFrame) -> DataFrame:
    """Return COMPLETE events that define at least one dependency, with their distinct input and output names."""
    completions = events.where(has_type(COMPLETE)).select(
        "received_at", job_name(), *(_named_datasets(d).alias(d) for d in IO_DIRECTIONS)
    )
    return completions.where(
        (F.array_size("inputs") > 0) & (F.array_size("outputs") > 0)
    )


def build_dependency_graph(events: DataFrame) -> DataFrame:
    """Return distinct (``source``, ``target``) edges, materialized so that a traversal scans the log only once."""
    exploded_inputs = _get_dependency_events(events).select(
        F.explode("inputs").alias("source"), "outputs"
    )
    return materialize(
        exploded_inputs.select(
            "source", F.explode("outputs").alias("target")
        ).distinct()
    )


def find_leaf_datasets(events: DataFrame) -> DataFrame:
    """Return outputs that no other dataset depends on, with writer count, write count and latest arrival time."""
    dataset = F.col("dataset")
    is_output = F.col("index") < F.array_size("outputs")
    has_downstream = ~is_output & (F.col("outputs") != F.array(dataset))
    accesses = _get_dependency_events(events).select(
        "*", F.posexplode(F.concat("outputs", "inputs")).alias("index", "dataset")
    )
    dataset_stats = accesses.groupBy(dataset).agg(
        F.count_distinct(F.when(is_output, F.col("job_name"))).alias("writer_count"),
        F.count_if(is_output).alias("write_count"),
        F.max(F.when(is_output, F.col("received_at"))).alias("last_received_at"),
        F.bool_or(has_downstream).alias("is_used"),
    )
    return dataset_stats.where(~F.col("is_used")).drop("is_used")


def find_stale_datasets(events: DataFrame) -> DataFrame:
    """Return datasets whose latest write used a direct input that has since been rewritten."""
    writes = (
        events.where(has_type(COMPLETE))
        .withColumn("written_at", parse_utc_time(F.col("event_time")))
        .where(F.col("written_at").isNotNull())
    )
    last_writes = materialize(
        writes.select(
            "written_at", "event_id", F.explode(dataset_set("outputs")).alias("dataset")
        )
        .groupBy("dataset")
        .agg(F.max(F.struct("written_at", "event_id")).alias("last"))
        .select("dataset", "last.*")
    )
    event_inputs = events.where(has_type(COMPLETE)).select(
        "event_id", dataset_set("inputs").alias("inputs")
    )
    inputs = skew_join(last_writes, event_inputs, "event_id", "inner").select(
        "dataset", "written_at", F.explode("inputs").alias("input")
    )
    input_times = last_writes.select("dataset", "written_at").toDF("input", "input_at")
    return (
        skew_join(inputs, input_times, "input", "inner")
        .where(F.col("input_at") > F.col("written_at"))
        .groupBy("dataset", "written_at")
        .agg(
            F.count("*").alias("newer_inputs"),
            F.max("input_at").alias("newest_input_at"),
        )
    )


def find_mart_source_files(events: DataFrame) -> DataFrame:
    """Return every upstream ``source_file`` of each ``mart``, with the shortest path length as ``hops``."""
    upstream_edges = graphs.reverse_edges(build_dependency_graph(events))
    marts = upstream_edges.where(infer_layer(F.col("source")) == LAYERS["mart"]).select(
        F.col("source").alias("node")
    )
    paths = graphs.shortest_paths(upstream_edges, marts).where(
        infer_layer(F.col("node")) == LAYERS["file"]
    )
    return paths.select(
        F.col("origin").alias("mart"), F.col("node").alias("source_file"), "hops"
    )


def find_mart_upstream_runs(events: DataFrame) -> DataFrame:
    """Return the run that last wrote each ``mart`` and all its upstream runs, with the minimum ``hops`` to each.

    A completed run depends on the most recent prior write of each of its inputs. Runs that read a whole directory
    (``.../*``) only wrap a load and are excluded.
    """
    is_load_wrapper = F.coalesce(
        F.exists(_named_datasets("inputs"), lambda name: name.endswith("/*")),
        F.lit(False),
    )
    completions = events.where(has_type(COMPLETE) & ~is_load_wrapper)
    runs = completions.select(
        "event_id",
        sort_time(),
        *(_named_datasets(direction).alias(direction) for direction in IO_DIRECTIONS)
    )
    run_dependencies = with_last_write(runs, F.col("event_id")).selectExpr(
        "event_id AS source", "previous AS target"
    )

    writes = runs.select("event_id", "sort_time", F.explode("outputs").alias("mart"))
    last_write_id = F.max(F.struct("sort_time", "event_id"))["event_id"].alias("origin")
    origins = materialize(
        writes.where(infer_layer(F.col("mart")) == LAYERS["mart"])
        .groupBy("mart")
        .agg(last_write_id)
    )
    paths = graphs.shortest_paths(
        materialize(run_dependencies.dropna().distinct()),
        origins.selectExpr("origin AS node"),
    )

    upstream_runs = skew_join(paths, origins, "origin", "inner").selectExpr(
        "mart", "node AS event_id", "hops"
    )
    run_details = completions.select(
        "event_id", job_name(), "event_time", metric("row_count")
    )
    return skew_join(upstream_runs, run_details, "event_id", "inner").select(
        "mart", *run_details.columns, "hops"
    )


def find_downstream_datasets(events: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the single-column ``datasets`` and everything downstream, with the nearest origin as ``cause``."""
    reachable = graphs.nearest_origins(
        build_dependency_graph(events), datasets.toDF("node")
    )
    return reachable.select(
        F.col("node").alias("dataset"), "hops", F.col("origin").alias("cause")
    )


def find_downstream_of_failed_jobs(events: DataFrame) -> DataFrame:
    """Return the outputs of jobs whose latest run failed, and all datasets downstream of them."""
    failed_outputs = F.when(has_type(FAIL), _named_datasets("outputs"))
    last_runs = (
        filter_named_job_events(events)
        .where(has_type(COMPLETE, FAIL))
        .groupBy("job.name")
        .agg(F.max_by(failed_outputs, event_sort_key()).alias("broken"))
    )
    return find_downstream_datasets(events, last_runs.select(F.explode("broken")))


def find_downstream_of_failed_checks(events: DataFrame) -> DataFrame:
    """Return datasets whose checks failed or could not run on the latest write, and everything downstream.

    Validation publishes a table regardless of its check results, so this shows how far suspect data may have spread.
    """
    is_suspect = metric("fallback") | (metric("checks_passed") < metric("checks_total"))
    last_writes = (
        events.where(has_type(COMPLETE))
        .withColumn("dataset", F.explode(_named_datasets("outputs")))
        .groupBy("dataset")
        .agg(F.max_by(is_suspect, event_sort_key()).alias("is_doubtful"))
    )
    return find_downstream_datasets(
        events, last_writes.where("is_doubtful").select("dataset")
    )


def compute_rebuild_levels(events: DataFrame) -> DataFrame:
    """Return each dataset's topological level as ``wave``. Datasets in or downstream of a cycle are ``blocked``."""
    return graphs.longest_path_depths(build_dependency_graph(events)).select(
        F.col("node").alias("dataset"),
        "parent_count",
        F.col("depth").isNull().alias("blocked"),
        F.col("depth").alias("wave"),
    )


def find_dataset_components(events: DataFrame) -> DataFrame:
    """Return each dataset's connected ``component``, identified by its minimum dataset name, and the component size."""
    # Connectivity ignores edge direction, so linking all of an event's datasets to a single hub is enough.
    hub = F.col("outputs")[0]
    spokes = F.concat("inputs", F.array_remove("outputs", hub))
    star_edges = (
        _get_dependency_events(events)
        .select(F.explode(spokes).alias("source"), hub.alias("target"))
        .distinct()
    )
    return graphs.connected_components(materialize(star_edges)).toDF(
        "dataset", "component", "component_size"
    )


def find_circular_dependencies(events: DataFrame) -> DataFrame:
    """Return datasets that depend on themselves, directly or transitively, grouped by strongly connected component."""
    edges = build_dependency_graph(events)
    self_loops = edges.where(F.col("source") == F.col("target")).select(
        F.col("source").alias("node"), "target"
    )
    return (
        graphs.cycle_groups(edges)
        .join(self_loops, "node", "full")
        .select(
            F.col("node").alias("dataset"),
            F.coalesce("group", "node").alias("cycle_group"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.col("target").isNotNull().alias("self_loop"),
        )
    )
