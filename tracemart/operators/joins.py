"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"


def skew_join(
    left_df: DataFrame, right_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can split a hot key across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. That rules out the common case where ``right_df`` was just aggregated
    by the join key. Adding the key's hash as an extra join column gives the join its own partitioning,
    which meets both conditions. Spark can still broadcast a small table.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hashed_left_df, hashed_right_df = (
        df.withColumn(_KEY_HASH, F.xxhash64(*join_keys)) for df in (left_df, right_df)
    )
    right_cols = [name for name in right_df.columns if name not in join_keys]
    return hashed_left_df.join(hashed_right_df, [_KEY_HASH, *join_keys], how).select(
        *left_df.columns, *right_cols
    )
