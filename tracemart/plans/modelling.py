"""Materialise model definitions as warehouse tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter
from typing import Any

from pyspark.sql import DataFrame

from tracemart.models.fact import order_fact
from tracemart.models.kpis import kpis_by_month
from tracemart.models.sales import sales_by_seller_and_month
from tracemart.models.staging import STAGING_TRANSFORMS
from tracemart.plans.concurrency import run_concurrently
from tracemart.sources.local_rows import create_local_df
from tracemart.sources.warehouse import Warehouse

FACT_TABLE = "fact_orders"
MART_TABLE = "mart_monthly_kpis"
REPORT_SCHEMA = (
    "table_name string, inputs string, row_count bigint, column_count bigint"
)

# Staging sources that have a check suite, and are therefore read from their validated table if it exists.
_PREFER_VALIDATED = ("orders", "order_payments")


@dataclass(frozen=True)
class Model:
    """A table ``name`` built by a ``definition`` that takes one DataFrame per entry in ``inputs``, in order.

    A model receives only its declared inputs, so its recorded lineage matches what it actually read.
    """

    name: str
    inputs: Sequence[str]
    definition: Callable[..., DataFrame]
    partition_by: Sequence[str] = ()

    @classmethod
    def from_sql(cls, name: str, inputs: Sequence[str], query: str) -> "Model":
        """Create a model from a Spark SQL query that references its inputs as placeholders: ``FROM {stg_orders}``.

        Escape literal braces by doubling them.
        """
        return cls(
            name,
            inputs,
            lambda *dfs: dfs[0].sparkSession.sql(query, **dict(zip(inputs, dfs))),
        )


SELLER_MONTHLY = Model(
    "mart_seller_monthly", ["stg_orders", "stg_order_items"], sales_by_seller_and_month
)


def build_model(warehouse: Warehouse, model: Model) -> dict[str, Any]:
    """Overwrite the model's table and return its report row. Errors are recorded as a job failure and re-raised."""
    with warehouse.record(f"model_{model.name}", model.inputs, model.name) as metrics:
        if model.name in model.inputs:
            raise ValueError(f"{model.name} cannot be replaced while it is being read")
        df = model.definition(
            *run_concurrently(warehouse.spark, warehouse.read, model.inputs)
        )
        metrics["row_count"] = warehouse.replace(model.name, df, model.partition_by)
    return {
        "table_name": model.name,
        "inputs": ",".join(sorted(model.inputs)),
        "row_count": metrics["row_count"],
        "column_count": len(df.columns),
    }


def staging_model(warehouse: Warehouse, table: str) -> Model:
    """Return the ``stg_<table>`` model, sourced from the validated table if preferred and available, else raw."""
    source = f"raw_{table}"
    if table in _PREFER_VALIDATED:
        source = warehouse.preferred(f"validated_{table}", source)
    return Model(f"stg_{table}", [source], STAGING_TRANSFORMS[table])


def standard_models(
    warehouse: Warehouse, processed_at: datetime | None = None
) -> list[Model]:
    """Return the models for the four staging tables, the fact table and the KPI mart."""
    staging = [staging_model(warehouse, table) for table in STAGING_TRANSFORMS]
    fact = Model(
        FACT_TABLE,
        [model.name for model in staging],
        partial(order_fact, processed_at=processed_at),
    )
    return [*staging, fact, Model(MART_TABLE, [FACT_TABLE], kpis_by_month)]


def build_in_dependency_order(
    warehouse: Warehouse, models: Sequence[Model]
) -> DataFrame:
    """Build models in topological order, running independent ones concurrently, and return a report row for each.

    If a model fails, its downstream models are not started and the error is raised.
    """
    by_name = {model.name: model for model in models}
    sorter = TopologicalSorter(
        {model.name: by_name.keys() & set(model.inputs) for model in models}
    )
    reports = []
    sorter.prepare()
    while ready := sorter.get_ready():
        reports += run_concurrently(
            warehouse.spark, lambda name: build_model(warehouse, by_name[name]), ready
        )
        sorter.done(*ready)
    return create_local_df(warehouse.spark, reports, REPORT_SCHEMA)


def build_standard_models(
    warehouse: Warehouse, processed_at: datetime | None = None
) -> DataFrame:
    """Rebuild the four staging tables, the fact table and the mart in order, and return a report row for each."""
    return build_in_dependency_order(
        warehouse, standard_models(warehouse, processed_at)
    )
