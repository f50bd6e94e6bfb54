"""Order-dependent operators for tables and groups of any size.

A window function processes each group in a single task. For groups too large for that, these operators
split the sorted rows into range partitions of roughly equal size. Each partition is processed independently,
and per-partition summaries carry the running state across boundaries. There are at most as many range
partitions as shuffle partitions, so those summaries are safe to broadcast.

The ``order_by`` columns sort ascending and must uniquely identify each row within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tracemart.functions.text import column
from tracemart.sources.scratch import materialize


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID ``_slice`` and a ``_row`` number consecutive within it.

    Partition boundaries are sampled, so the result is materialized to keep them the same for every reader.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def is_range_partitioned(df: DataFrame) -> bool:
    """Return whether ``df`` has the ``_slice`` column added by :func:`range_partition`."""
    return "_slice" in df.columns


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(col_name: str, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(col_name).over(_preceding_frame(window)), F.lit(0))


def with_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, the 1-based global row number, and ``last_position``, the total row count."""
    partitioned_df = range_partition(df, order_by)
    sizes_df = partitioned_df.groupBy("_slice").agg(
        F.count("*").alias("_size"), F.min("_row").alias("_first_row")
    )
    offsets_df = sizes_df.select(
        "_slice",
        (_sum_preceding("_size", Window.orderBy("_slice")) - F.col("_first_row")).alias(
            "_shift"
        ),
        F.sum("_size").over(Window.partitionBy()).alias("last_position"),
    )
    position = F.col("_row") + F.col("_shift") + 1
    return partitioned_df.join(F.broadcast(offsets_df), "_slice").select(
        *df.columns, position.alias("position"), "last_position"
    )


def with_running_total(
    partitioned_df: DataFrame, weight_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight_col`` per group, and ``group_total``.

    Takes the output of :func:`range_partition`, optionally filtered, so several aggregations can reuse one sort.
    """
    # Struct equality is null-safe for fields, so null groups also join to their offsets.
    keyed_df = partitioned_df.withColumn("_part", F.struct(*by, "_slice"))
    group_window = Window.partitionBy(*(f"_part.{name}" for name in by))
    offsets_df = (
        keyed_df.groupBy("_part")
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            "_part",
            _sum_preceding("_weight", group_window.orderBy("_part._slice")).alias(
                "_offset"
            ),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    cumulative_window = (
        Window.partitionBy("_part")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_offset") + F.sum(weight_col).over(cumulative_window)
    return keyed_df.join(offsets_df, "_part").select(
        *partitioned_df.columns, running_total.alias("running_total"), "group_total"
    )


def _find_hot_values(df: DataFrame, value: Column) -> list[int]:
    """Return values with more rows than the average shuffle partition. There are fewer of them than partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = df.groupBy(value.alias("value")).count()
    avg_partition_rows = counts_df.agg(F.sum("count") / num_partitions).scalar()
    return [
        row.value
        for row in counts_df.where(F.col("count") > avg_partition_rows).collect()
    ]


def _with_previous_across_partitions(
    df: DataFrame, value: Column, order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    partitioned_df = range_partition(df, [*by, *order_by])
    group_key = F.struct(*by)
    last_non_null = F.max_by(
        F.struct(group_key.alias("group"), value.alias("value")),
        F.when(value.isNotNull(), F.col("_row")),
    )
    boundary_values_df = (
        partitioned_df.groupBy("_slice")
        .agg(last_non_null.alias("_tail"))
        .select(
            "_slice",
            F.last("_tail", True)
            .over(_preceding_frame(Window.orderBy("_slice")))
            .alias("_carried"),
        )
    )
    local_previous = F.last(value, True).over(
        _preceding_frame(Window.partitionBy("_slice", *by).orderBy("_row"))
    )
    boundary_value = F.when(
        F.col("_carried.group") == group_key, F.col("_carried.value")
    )
    return (
        partitioned_df.withColumn("_in_slice", local_previous)
        .join(F.broadcast(boundary_values_df), "_slice")
        .select(*df.columns, F.coalesce("_in_slice", boundary_value).alias("previous"))
    )


def with_previous(
    df: DataFrame, value: Column, order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``previous``: the last non-null ``value`` among the preceding rows of the same group.

    This is equivalent to ``lag`` when ``value`` has no nulls, and to an as-of join when it is sparse.
    Groups are counted first, and only those that would overload a task are range-partitioned.
    """
    group_hash = F.xxhash64(*by)
    hot_groups = _find_hot_values(df, group_hash)
    previous = F.last(value, True).over(
        _preceding_frame(Window.partitionBy(*by).orderBy(*order_by))
    )
    if not hot_groups:
        return df.withColumn("previous", previous)
    is_hot = group_hash.isin(hot_groups)
    non_skewed_df = df.where(~is_hot).withColumn("previous", previous)
    return non_skewed_df.unionByName(
        _with_previous_across_partitions(df.where(is_hot), value, order_by, by)
    )


def preview(
    df: DataFrame, by: str | None = None, descending: bool = False, limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` distinct rows sorted on ``by`` (default: the first column), with their ``position``.

    The other columns break ties, ascending and in schema order. Nulls always sort last. Only rows with
    one of the top ``limit`` sort key values can appear in the result, so only those are deduplicated.
    """
    by = by or df.columns[0]
    primary_sort = (
        column(by).desc_nulls_last() if descending else column(by).asc_nulls_last()
    )
    order_by = [
        primary_sort,
        *(column(name).asc_nulls_last() for name in df.columns if name != by),
    ]
    top_keys_df = (
        df.select(column(by))
        .distinct()
        .orderBy(primary_sort)
        .limit(limit)
        .toDF("_leader")
    )
    candidates_df = df.join(
        F.broadcast(top_keys_df), column(by).eqNullSafe(F.col("_leader")), "left_semi"
    )
    position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return (
        candidates_df.distinct()
        .orderBy(*order_by)
        .limit(limit)
        .select(position.alias("position"), "*")
    )
