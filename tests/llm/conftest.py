"""Fixtures for the text operator tests."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tracemart.llm import parcels, tables


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch, configure) -> None:
    """Treat every materialized table as too large to broadcast, and force a multi-hop shuffle for even a few shards."""
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def stored_sizes(monkeypatch: pytest.MonkeyPatch) -> dict[tuple[str, ...], dict]:
    """Record the metrics of the most recently materialized table for each tuple of column names."""
    materialize = tables.materialize_measured
    metrics_by_columns = {}

    def materialize_and_record(df: DataFrame, **metric_exprs):
        materialized, metrics = materialize(df, **metric_exprs)
        metrics_by_columns[tuple(df.columns)] = metrics
        return materialized, metrics

    monkeypatch.setattr(tables, "materialize_measured", materialize_and_record)
    return metrics_by_columns


@pytest.fixture
def python_steps(
    monkeypatch: pytest.MonkeyPatch, capsys
) -> Callable[[DataFrame], list[str]]:
    """Return a function listing Python and Cartesian operators in the plans of a result and all materialized tables."""
    materialize = tables.materialize_measured

    def explain_and_materialize(df: DataFrame, **metric_exprs):
        df.explain()
        return materialize(df, **metric_exprs)

    def find_python_operators(result_df: DataFrame) -> list[str]:
        result_df.explain()
        return re.findall(
            r"\w*(?:Python|Pandas|Arrow|Cartesian)\w*", capsys.readouterr().out
        )

    monkeypatch.setattr(tables, "materialize_measured", explain_and_materialize)
    return find_python_operators
