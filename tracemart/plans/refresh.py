"""Selective refresh: reload corrected files and use recorded lineage to rebuild only their downstream tables."""

from collections.abc import Collection, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.lineage.dependencies import find_downstream_datasets
from tracemart.operators.reshaping import count_differences
from tracemart.plans.concurrency import run_concurrently
from tracemart.plans.ingest import (
    MANIFEST,
    LandingFile,
    ingest_files,
    landing_dataset_name,
)
from tracemart.plans.modelling import Model, build_in_dependency_order, standard_models
from tracemart.plans.validation import validate_tables
from tracemart.quality.suites import SUITES, Suites
from tracemart.sources.local_rows import create_local_df
from tracemart.sources.scratch import scratch_scope
from tracemart.sources.warehouse import Warehouse

REPORT_SCHEMA = """table_name string, rebuilt boolean, rows_before bigint, rows_after bigint, rows_added bigint,
    rows_removed bigint, problem string"""


def find_affected_tables(warehouse: Warehouse, file_names: Collection[str]) -> set[str]:
    """Return the tables downstream of the given landing files, according to the warehouse's event log."""
    tables_by_dataset = {
        warehouse.dataset(table): table for table in warehouse.tables()
    }
    sources_df = create_local_df(
        warehouse.spark,
        ({"file": landing_dataset_name(name)} for name in file_names),
        "file string",
    )
    with scratch_scope(warehouse.spark):
        downstream_df = find_downstream_datasets(
            warehouse.events.read(), sources_df
        ).where(F.col("dataset").isin(list(tables_by_dataset)))
        return {tables_by_dataset[row.dataset] for row in downstream_df.collect()}


def _summarize_table_change(
    warehouse: Warehouse, table: str, version_before: int
) -> dict[str, Any]:
    after_df = warehouse.read(table).drop("processed_at")
    rebuilt = warehouse.version(table) != version_before
    if rebuilt:
        before_df = (
            warehouse.read(table, version_before).drop("processed_at")
            if version_before
            else after_df.limit(0)
        )
        counts = count_differences(before_df, after_df).first().asDict()
    else:
        counts = dict.fromkeys(("rows_before", "rows_after"), after_df.count()) | {
            "rows_added": 0,
            "rows_removed": 0,
        }
    return {"table_name": table, "rebuilt": rebuilt} | counts


def refresh_warehouse(
    warehouse: Warehouse,
    landing_dir: str,
    changed_files: Collection[str],
    manifest: Sequence[LandingFile] = MANIFEST,
    suites: Suites = SUITES,
    own_models: Sequence[Model] = (),
    processed_at: datetime | None = None,
) -> DataFrame:
    """Reload changed files into an existing warehouse, rebuild downstream tables and report changes per table.

    A ``missing`` or ``failed`` file changes nothing and is reported in its raw table's ``problem`` field. Affected
    tables that are neither standard models nor in ``own_models`` cannot be rebuilt and are reported as ``stale``.
    """
    if unknown_files := set(changed_files) - {file.name for file in manifest}:
        raise ValueError(
            f"the manifest has no file named {', '.join(sorted(unknown_files))}"
        )
    spark = warehouse.spark
    versions_before = {table: warehouse.version(table) for table in warehouse.tables()}

    files_by_table = {
        f"raw_{file.table}": file for file in manifest if file.name in changed_files
    }
    failed_loads = (
        ingest_files(warehouse, landing_dir, list(files_by_table.values()))
        .where("status != 'loaded'")
        .collect()
    )
    problems = {
        row.table_name: f"{files_by_table[row.table_name].name} {row.status}"
        for row in failed_loads
    }
    affected_tables = find_affected_tables(
        warehouse,
        [file.name for table, file in files_by_table.items() if table not in problems],
    )

    if tables_to_validate := [
        file.table for file in manifest if f"validated_{file.table}" in affected_tables
    ]:
        retained_results = [
            row.asDict()
            for row in warehouse.check_results().collect()
            if row.table_name not in tables_to_validate
        ]
        validation_rows = validate_tables(
            warehouse, tables_to_validate, suites, retained_results
        ).collect()
        problems |= {
            row.table_name: row.outcome
            for row in validation_rows
            if row.outcome == "failed"
        }
    models = [*standard_models(warehouse, processed_at), *own_models]
    build_in_dependency_order(
        warehouse, [model for model in models if model.name in affected_tables]
    )

    def build_report_row(table: str) -> dict[str, Any]:
        if not warehouse.has(table):
            return {"table_name": table, "rebuilt": False, "problem": problems[table]}
        change = _summarize_table_change(
            warehouse, table, versions_before.get(table, 0)
        )
        is_stale = table in affected_tables and not change["rebuilt"]
        return change | {"problem": problems.get(table, "stale" if is_stale else None)}

    return create_local_df(
        spark,
        run_concurrently(
            spark, build_report_row, sorted({*warehouse.tables(), *problems})
        ),
        REPORT_SCHEMA,
    )
