"""Helpers for updating aggregates incrementally without reprocessing the full history."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.operators.reshaping import union_all


def negate_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Negate every non-key column, so that adding the result retracts the original totals."""
    return totals.withColumns(
        {name: -F.col(name) for name in totals.columns if name not in keys}
    )


def compute_deltas(
    aggregate_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    new_df: DataFrame,
    previous_df: DataFrame | None,
) -> DataFrame:
    """Return signed deltas that retract the totals of ``previous_df`` and add those of its union with ``new_df``."""
    if previous_df is None:
        return aggregate_fn(new_df)
    return aggregate_fn(previous_df.unionByName(new_df)).unionByName(
        negate_totals(aggregate_fn(previous_df), keys)
    )


def sum_by_key(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the DataFrames, allowing missing columns, and sum every non-key column by ``keys``."""
    combined_df = union_all(dfs, pad=True)
    return combined_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in combined_df.columns if name not in keys)
    )
