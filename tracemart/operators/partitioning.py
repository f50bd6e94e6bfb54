"""Repartitioning and hot key detection for balancing work across cores."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with fewer rows than this never overloads a task.
HOT_KEY_MIN_ROWS = 100_000

# Expected sample count for a key with HOT_KEY_MIN_ROWS rows, high enough that missing it is extremely unlikely.
_HOT_KEY_SAMPLE_ROWS = 200


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores by a unique ``key``, unless it has more partitions than cores.

    Spark sizes scan tasks by compressed bytes and cannot split a row group, so a few megabytes can
    mean minutes of parsing for one task.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores, key)
    )


def find_hot_keys(keys_df: DataFrame) -> list[Any]:
    """Sample a single-column DataFrame to find keys that would overload a task.

    A hot key has more rows than the average shuffle partition, so there are fewer hot keys than partitions.
    """
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = (
        keys_df.toDF("key")
        .dropna()
        .sample(fraction=min(_HOT_KEY_SAMPLE_ROWS / HOT_KEY_MIN_ROWS, 1.0), seed=0)
    )
    frequent_df = (
        sample_df.groupBy("key")
        .count()
        .where(F.col("count") >= min(_HOT_KEY_SAMPLE_ROWS, HOT_KEY_MIN_ROWS) / 2)
    )
    top_key_counts = (
        frequent_df.orderBy(F.desc("count")).limit(num_partitions).collect()
    )
    avg_partition_rows = sample_df.count() / num_partitions if top_key_counts else 0
    return [key for key, count in top_key_counts if count > avg_partition_rows]
