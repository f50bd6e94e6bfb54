"""Run data quality checks on raw tables and publish them as validated tables.

Checks are non-blocking. Every raw row is published even if checks fail or a suite cannot run,
so the models and the lineage graph remain complete.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tracemart.operators.checks import Check
from tracemart.plans.concurrency import run_concurrently
from tracemart.quality.suites import SUITES, Suites, run_suite
from tracemart.sources.check_results import RESULT_SCHEMA, write_check_results
from tracemart.sources.event_documents import Metrics
from tracemart.sources.extracts import EXTRACT_SCHEMAS
from tracemart.sources.local_rows import create_local_df
from tracemart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REPORT_SCHEMA = """table_name string, outcome string, row_count bigint, checks_total bigint, checks_passed bigint,
    all_passed boolean, fallback boolean"""


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating one table.

    ``outcome`` is ``checked``, ``copied`` (no suite is defined), ``fallback`` (the suite could not run,
    so the table was copied unchecked) or ``failed`` (the table could not be copied).
    """

    table_name: str
    outcome: str
    row_count: int = 0
    results: Sequence[dict[str, Any]] = ()

    @property
    def metrics(self) -> Metrics:
        """Return the metrics that the validation job reports on completion."""
        metrics: Metrics = {"row_count": self.row_count}
        if self.outcome == "checked":
            passed_count = sum(result["passed"] for result in self.results)
            metrics |= {
                "checks_total": len(self.results),
                "checks_passed": passed_count,
            }
        if self.outcome == "fallback":
            metrics["fallback"] = True
        return metrics

    @property
    def report(self) -> dict[str, Any]:
        """Return this table's row in the validation report."""
        all_passed = (
            all(result["passed"] for result in self.results) if self.results else None
        )
        base_row = {
            "table_name": self.table_name,
            "outcome": self.outcome,
            "all_passed": all_passed,
            "fallback": False,
        }
        return base_row | self.metrics


def _run_table_checks(
    raw_df: DataFrame, table: str, checks: Sequence[Check]
) -> tuple[str, list[dict[str, Any]]]:
    """Run the checks and return the outcome along with one result per executed check."""
    if not checks:
        return "copied", []
    try:
        return "checked", [
            result.asDict() for result in run_suite(raw_df, table, checks).collect()
        ]
    except Exception:
        logger.exception(
            "the checks of %s could not run; publishing it unchecked", table
        )
        return "fallback", []


def validate_table(
    warehouse: Warehouse, table: str, checks: Sequence[Check] = ()
) -> ValidationResult:
    """Check ``raw_<table>`` and copy it to ``validated_<table>``. Errors are recorded, never raised."""
    source = f"raw_{table}"
    target = f"validated_{table}"
    try:
        with warehouse.record(f"validate_{table}", [source], target) as metrics:
            raw_df = warehouse.read(source)
            outcome, results = _run_table_checks(raw_df, table, checks)
            validation = ValidationResult(
                target, outcome, warehouse.replace(target, raw_df), results
            )
            metrics |= validation.metrics
    except Exception:
        logger.exception("%s could not be published", target)
        return ValidationResult(target, "failed")
    return validation


def validate_tables(
    warehouse: Warehouse,
    tables: Iterable[str] = tuple(EXTRACT_SCHEMAS),
    suites: Suites = SUITES,
    retained_results: Iterable[dict[str, Any]] = (),
) -> DataFrame:
    """Validate and report on each table, overwriting stored check results with this run's plus ``retained_results``."""
    spark = warehouse.spark
    validations = run_concurrently(
        spark,
        lambda table: validate_table(warehouse, table, suites.get(table, ())),
        tables,
    )
    results = [
        *retained_results,
        *(result for validation in validations for result in validation.results),
    ]
    write_check_results(
        create_local_df(spark, results, RESULT_SCHEMA), warehouse.location
    )
    non_empty = [validation for validation in validations if validation.row_count]
    logger.info(
        "%d of %d validated tables are not empty", len(non_empty), len(validations)
    )
    return create_local_df(
        spark, (validation.report for validation in validations), REPORT_SCHEMA
    )
