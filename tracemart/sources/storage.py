"""File operations on any storage that Spark supports, using the Hadoop FileSystem API."""

import re
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# The marker file that Spark creates in a folder once a write is committed.
_SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for the path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_matching_names(
    spark: SparkSession, parent: str, pattern: str, step: int = 0
) -> list[str]:
    """Return the sorted, distinct names matched by path segment ``step`` of a glob such as ``*/x`` under ``parent``."""
    file_system, glob_path = resolve_hadoop_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", parent) + "/" + pattern
    )
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or []
    )
    return sorted({path.split("/")[step - depth] for path in paths})


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a committed write."""
    return list_matching_names(spark, parent, f"*/{_SUCCESS_MARKER}")


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small file to the folder without starting a Spark job. Readers never see a partial file."""
    file_system, temp_path = resolve_hadoop_path(spark, f"{folder}/.{name}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(
        temp_path, resolve_hadoop_path(spark, f"{folder}/{name}")[1]
    ):
        raise OSError(f"could not publish {folder}/{name}")


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``row_count`` and the given aggregates while the DataFrame is written.

    The metrics are collected in the write tasks, where Spark counts a retried task only once.
    """
    observation = Observation()
    aggregates = [
        metric.alias(name)
        for name, metric in {"row_count": F.count("*"), **metrics}.items()
    ]
    return df.observe(observation, *aggregates), observation


def overwrite_table(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    *partition_by: str,
    **options: str,
) -> None:
    """Overwrite the whole table in the folder and write a success marker, regardless of cluster defaults.

    Use this only on subfolders that the library manages within a location, never on the root location itself.
    """
    options |= {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    df.write.partitionBy(*partition_by).save(
        folder, file_format, "overwrite", **options
    )
