"""Materialize intermediate tables on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tracemart.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured for intermediate data. Only local sessions fall back to a temporary folder."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tracemart-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder and return its path. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/tracemart-{uuid.uuid4().hex}"
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_scratch_paths.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the block when it exits, so long-running jobs do not accumulate them."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scratch_paths:
            file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Compute the DataFrame once, write it to Parquet with the given options and read it back.

    Unlike a checkpoint, a stored table has a known size, so later joins broadcast it only if it is small.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark)
    rows.write.mode("append").options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], **options: str
) -> DataFrame:
    """Like :func:`materialize`, but also delete the intermediate tables that ``compute`` creates."""
    folder = new_scratch_path(spark)
    with scratch_scope(spark):
        rows = compute()
        rows.write.mode("append").options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_measured(
    rows: DataFrame, options: Mapping[str, str] | None = None, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return ``row_count`` and the given aggregate metrics."""
    observed_df, observation = storage.observe_metrics(rows, **measures)
    return materialize(observed_df, **(options or {})), observation.get
