"""Helpers for reading, materializing and joining document tables."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemart.functions.text import column
from tracemart.operators.joins import skew_join
from tracemart.sources.scratch import materialize_measured, materialize_with_cleanup

# Maximum measured size at which a materialized table is broadcast.
BROADCAST_BYTES = 32 * 2**20

# Broadcast threshold multiplier for indexes probed by every word in a corpus, to avoid shuffling the probe side.
_INDEX_SIZE_FACTOR = 16

# Inputs with fewer bytes per core are repartitioned, because Spark would scan them with too few tasks.
_SMALL_BYTES_PER_CORE = 4 * 2**20

# Keep Arrow batches small: sending one to a Python task holds several copies of it, all outside the executor's heap.
_BATCH_BYTES = 2**21

_settings_lock = threading.RLock()


class Stored(NamedTuple):
    """A table materialized to shared storage, with the metrics collected during the write."""

    rows: DataFrame
    measures: dict[str, Any]

    @property
    def row_count(self) -> int:
        return self.measures["row_count"]

    @property
    def is_small(self) -> bool:
        """Whether the table is known to be small enough to broadcast."""
        return (self.measures["byte_count"] or 0) <= BROADCAST_BYTES

    @property
    def is_small_index(self) -> bool:
        return (
            self.measures["byte_count"] or 0
        ) <= BROADCAST_BYTES * _INDEX_SIZE_FACTOR

    def select(self, *cols: str) -> "Stored":
        """Select a subset of columns. As with :meth:`where`, the metrics become upper bounds."""
        return Stored(self.rows.select(*cols), self.measures)

    def where(self, condition: str) -> "Stored":
        return Stored(self.rows.where(condition), self.measures)


class TextVariants(NamedTuple):
    """All ``rows`` and the ``distinct`` ones, with a ``variant`` column to distinguish texts that share an id."""

    rows: DataFrame
    distinct: DataFrame
    ids_recur: bool


def read_table(spark: SparkSession, data_folder: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table from a data folder."""
    return spark.read.parquet(f"{data_folder}/{table}.parquet")


def filter_docs_with_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, and repartition small inputs to use every core."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    docs = docs.where(F.col("doc_id").isNotNull())
    return (
        docs.repartition(cores)
        if estimated_bytes < cores * _SMALL_BYTES_PER_CORE
        else docs
    )


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols`` cast to string, from rows that have an id."""
    return filter_docs_with_id(docs).select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *(F.col(name).cast("string") for name in extra_cols),
    )


def sort_for_determinism(texts: DataFrame) -> DataFrame:
    """Sort texts within partitions, for tasks whose output partitioning depends on how their input is batched.

    If such a task is lost after some of its output was fetched, the retry must produce identical output.
    """
    return texts.sortWithinPartitions("doc_id", "text")


def null_safe_key(name: str) -> Column:
    """Build a null-safe join key from a string column."""
    return F.coalesce(F.concat(F.lit("+"), name), F.lit(""))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _settings_lock:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


def _eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each query in this context ends, instead of waiting for garbage collection."""
    return _override_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python tasks in this context to a few megabytes. Rows are never split."""
    return _override_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size, assuming array elements are numbers or structs of numbers and short strings."""
    size = F.lit(16 + 8 * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size += F.coalesce(F.octet_length(column(name)), F.lit(0))
        elif dtype.startswith("array"):
            size += F.coalesce(F.array_size(column(name)), F.lit(0)).cast("long") * (
                8 + 16 * dtype.count(":")
            )
    return size


def store(
    df: DataFrame, options: Mapping[str, str] | None = None, **metrics: Column
) -> Stored:
    """Materialize the DataFrame to the cluster's shared storage, so that later steps survive executor loss."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return Stored(
            *materialize_measured(
                df,
                options=options,
                byte_count=F.sum(_estimate_row_bytes(df)),
                **metrics,
            )
        )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], **options: str
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate tables and shuffle files."""
    with _eager_shuffle_cleanup(spark):
        return materialize_with_cleanup(spark, compute, **options)


def join_by_size(
    df: DataFrame, table: Stored, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a stored table, using a broadcast join if the table is small and a skew-aware join otherwise."""
    if table.is_small:
        return df.join(
            F.broadcast(table.rows), on if isinstance(on, str) else list(on), how
        )
    return skew_join(df, table.rows, on, how)


def find_text_variants(texts: DataFrame) -> TextVariants:
    """Assign variants and deduplicate. Only rows with a duplicate id are hashed and shuffled; others get variant 0."""
    duplicate_ids = store(texts.groupBy("doc_id").count().where("count > 1"))
    if not duplicate_ids.row_count:
        df = texts.withColumn("variant", F.lit(0).cast("long"))
        return TextVariants(df, df, ids_recur=False)
    variant = (
        F.when(F.isnull("count"), 0).otherwise(F.xxhash64("text")).alias("variant")
    )
    df = join_by_size(texts, duplicate_ids, "doc_id").select(*texts.columns, variant)
    distinct_df = df.where("variant = 0").union(
        store(df.where("variant != 0").distinct()).rows
    )
    return TextVariants(df, distinct_df, ids_recur=True)


def probe_index(df: DataFrame, index: Stored, on: str) -> DataFrame:
    """Inner join like :func:`join_by_size`, with a higher broadcast threshold for large inputs with few matches."""
    return (
        df.join(F.broadcast(index.rows), on)
        if index.is_small_index
        else skew_join(df, index.rows, on, "inner")
    )


def filter_by_doc_ids(docs: DataFrame, ids: Stored, listed: bool = True) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids``, or absent from it if not ``listed``. Columns are unchanged."""
    ids_df = (F.broadcast(ids.rows) if ids.is_small else ids.rows).select("doc_id")
    docs = docs.where(F.col("doc_id").isNotNull())
    return docs.join(
        ids_df,
        docs["doc_id"] == ids_df["doc_id"],
        "left_semi" if listed else "left_anti",
    )
