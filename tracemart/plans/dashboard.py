"""Publish precomputed reports so that the dashboard only has to read small tables."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from tracemart.analytics import monthly, paid_orders
from tracemart.lineage import diagnosis, graph
from tracemart.plans.concurrency import run_concurrently
from tracemart.plans.kpi_export import find_mart
from tracemart.plans.modelling import FACT_TABLE
from tracemart.quality import verdicts
from tracemart.sources.local_rows import create_local_df
from tracemart.sources.scratch import materialize, scratch_scope
from tracemart.sources.warehouse import Warehouse


def _report_builders(
    warehouse: Warehouse, events: DataFrame, first: str | None, last: str | None
) -> dict[str, Callable[[], DataFrame]]:
    fact_df = warehouse.read(FACT_TABLE)
    mart_df = find_mart(warehouse)
    period_df = monthly.filter_by_period(mart_df, first, last)
    check_results_df = warehouse.check_results()

    return {
        "lineage_edges": lambda: graph.build_edges(events).drop("received_at"),
        "lineage_layout": lambda: graph.compute_layout(events),
        "job_io": lambda: graph.get_job_datasets(events),
        "lineage_integrity": lambda: diagnosis.check_completions(events),
        "lineage_summary": lambda: diagnosis.summarize_lineage(events),
        "kpi_describe": lambda: monthly.describe_kpis(period_df),
        "kpi_trend": lambda: monthly.fit_kpi_trends(period_df),
        "kpi_long_form": lambda: monthly.unpivot_kpis(period_df),
        "seasonality": lambda: monthly.compute_seasonality(mart_df),
        "pass_rate_by_table": lambda: verdicts.pass_rates(check_results_df),
        "failed_checks": lambda: verdicts.failures(check_results_df),
        "value_histogram": lambda: paid_orders.compute_value_histogram(fact_df),
        "delivery_histogram": lambda: paid_orders.compute_delivery_histogram(fact_df),
        "payment_box_stats": lambda: paid_orders.compute_value_box_plots(fact_df),
        "on_time_by_state": lambda: paid_orders.rank_states_by_on_time_rate(fact_df),
    }


def refresh_dashboard(
    warehouse: Warehouse,
    dashboard: Warehouse,
    events: DataFrame | None = None,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Overwrite the fifteen report tables in ``dashboard`` and return each ``report`` with its ``row_count``.

    The source warehouse is not modified. Lineage reports use ``events``, which defaults to the warehouse's event
    log. The months ``first`` and ``last`` filter the three KPI reports; seasonality always uses all years.
    """
    spark = warehouse.spark

    def publish_report(report_name: str) -> dict[str, Any]:
        return {
            "report": report_name,
            "row_count": dashboard.replace(report_name, builders[report_name]()),
        }

    with scratch_scope(spark):
        builders = _report_builders(
            warehouse,
            materialize(warehouse.events.read()) if events is None else events,
            first,
            last,
        )
        return create_local_df(
            spark,
            run_concurrently(spark, publish_report, builders),
            "report string, row_count bigint",
        )
