"""Full pipeline run: CSV files through the raw, validated, staging and fact tables to the KPI mart."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tracemart.plans.ingest import (
    MANIFEST,
    LandingFile,
    ingest_files,
    landing_dataset_name,
)
from tracemart.plans.modelling import MART_TABLE, build_standard_models
from tracemart.plans.validation import validate_tables
from tracemart.quality.suites import SUITES, Suites
from tracemart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadReport:
    """Reports from the ingestion, validation and modelling steps, each with one row per table."""

    ingested: DataFrame
    validated: DataFrame
    modelled: DataFrame

    @property
    def status(self) -> str:
        """Return ``done``, or ``stale`` with the tables that were not overwritten, leaving models on older data."""
        skipped = [
            f"{row.table_name} {row.status}"
            for row in self.ingested.collect()
            if row.status != "loaded"
        ]
        skipped += [
            f"{row.table_name} failed"
            for row in self.validated.collect()
            if row.outcome == "failed"
        ]
        return f"stale: {', '.join(skipped)}" if skipped else "done"


def load_warehouse(
    warehouse: Warehouse,
    landing_dir: str,
    manifest: Sequence[LandingFile] = MANIFEST,
    suites: Suites = SUITES,
    processed_at: datetime | None = None,
) -> LoadReport:
    """Run ingestion, validation and modelling, logging lineage events for each step and for the overall run.

    Missing files and failed checks do not stop the run, but missing files are listed in its status. A model
    failure aborts the run and is raised. Every step overwrites its table, so rerun the load to recover.
    """
    with warehouse.events.record(
        "full_run", [landing_dataset_name("*")], [warehouse.dataset(MART_TABLE)]
    ) as metrics:
        report = LoadReport(
            ingest_files(warehouse, landing_dir, manifest),
            validate_tables(warehouse, [file.table for file in manifest], suites),
            build_standard_models(warehouse, processed_at),
        )
        metrics["status"] = report.status
    return report
