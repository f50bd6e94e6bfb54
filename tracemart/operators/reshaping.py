"""Union, unpivot and compare DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.functions.text import column
from tracemart.operators.packing import pack_string_columns, find_packable_columns


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union one or more DataFrames by name, keeping duplicates. With ``pad``, fill missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def unpivot_metrics(
    df: DataFrame, id_cols: Sequence[str], metrics: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot metrics to long format: the ID columns, ``metric`` and ``value_col`` as a double. Nulls are kept."""
    wide_df = df.select(*id_cols, *(F.col(name).cast("double") for name in metrics))
    return wide_df.unpivot(list(id_cols), list(metrics), "metric", value_col)


def count_differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return a one-row diff summary: ``rows_before``, ``rows_after``, ``rows_added`` and ``rows_removed``.

    Rows are compared on all columns with null-safe equality, and duplicates are matched one-to-one.
    """
    union_df = union_all(
        [
            old_df.withColumn("_is_new", F.lit(False)),
            new_df.withColumn("_is_new", F.lit(True)),
        ],
        pad=True,
    )
    union_df = pack_string_columns(
        union_df, find_packable_columns(union_df.columns, union_df)
    )
    counts_df = union_df.groupBy(*map(column, union_df.drop("_is_new").columns)).agg(
        F.count_if(~F.col("_is_new")).alias("_old"), F.count_if("_is_new").alias("_new")
    )
    old, new = F.col("_old"), F.col("_new")
    metrics = {
        "rows_before": old,
        "rows_after": new,
        "rows_added": new - old,
        "rows_removed": old - new,
    }
    return counts_df.agg(
        *(
            F.sum(F.greatest(count, F.lit(0))).alias(name)
            for name, count in metrics.items()
        )
    ).fillna(0)
