"""Ingest CSV files from a landing directory into raw tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.functions.text import column
from tracemart.operators.cleaning import (
    count_copies_with_bloom_filter,
    normalize_columns,
    parse_time_columns,
    unparsed_time_columns,
)
from tracemart.plans.concurrency import run_concurrently
from tracemart.sources import storage
from tracemart.sources.csv_files import read_csv
from tracemart.sources.event_documents import Metrics
from tracemart.sources.extracts import EXTRACT_SCHEMAS
from tracemart.sources.local_rows import create_local_df
from tracemart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FILE_PATTERN = "{table}.csv"
REPORT_SCHEMA = "table_name string, status string, row_count bigint, column_count bigint, duplicates_removed bigint"


@dataclass(frozen=True)
class LandingFile:
    """A CSV file or directory to load into ``raw_<table>``. Types are inferred if no schema is given.

    ``time_columns`` are detected by name by default, and ``time_formats`` lists additional formats to accept.
    Setting ``line_breaks=False`` saves a scan, but the load fails if any field spans multiple lines.
    """

    table: str
    name: str
    schema: str | None = None
    time_columns: Sequence[str] | None = None
    time_formats: Sequence[str] = ()
    line_breaks: bool = True


def build_manifest(
    file_names: Mapping[str, str], pattern: str = FILE_PATTERN
) -> tuple[LandingFile, ...]:
    """Build a manifest of the nine extracts from ``pattern``. ``file_names`` overrides names or adds tables."""
    names = {table: pattern.format(table=table) for table in EXTRACT_SCHEMAS} | dict(
        file_names
    )
    return tuple(
        LandingFile(table, name, EXTRACT_SCHEMAS.get(table))
        for table, name in names.items()
    )


MANIFEST = build_manifest({})


def landing_dataset_name(file_name: str) -> str:
    """Return a landing file's lineage dataset name, which is independent of the landing directory's path."""
    return f"file://landing/{file_name}"


def write_raw_table(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    time_columns: Sequence[str] | None = None,
    time_formats: Sequence[str] = (),
) -> Metrics:
    """Normalise column names, deduplicate with minimal shuffling, parse timestamps and overwrite ``raw_<table>``.

    Duplicates are counted per distinct row at write time, because a count taken before the shuffle would be
    inflated by stage retries. If there are time columns, the ``unparsed_times`` metric gives the number of
    written rows with an unparseable value in each.
    """
    deduped_df = count_copies_with_bloom_filter(normalize_columns(df), "_copies")
    columns_to_parse = unparsed_time_columns(deduped_df, time_columns)
    not_null_flags = {
        name: f"_had_time_{index}" for index, name in enumerate(columns_to_parse)
    }
    flagged_df = deduped_df.withColumns(
        {flag: column(name).isNotNull() for name, flag in not_null_flags.items()}
    )
    parse_failures = {
        flag: F.count_if(F.col(flag) & column(name).isNull())
        for name, flag in not_null_flags.items()
    }
    parsed_df = parse_time_columns(flagged_df, columns_to_parse, time_formats)
    observed_df, observation = storage.observe_metrics(
        parsed_df, repeats=F.sum(F.col("_copies") - 1), **parse_failures
    )
    metrics: Metrics = {
        "row_count": warehouse.replace(
            f"raw_{table}", observed_df.drop("_copies", *parse_failures)
        ),
        "column_count": len(df.columns),
        "duplicates_removed": (observed_metrics := observation.get)["repeats"] or 0,
    }
    if unparsed_counts := {
        name: observed_metrics[flag] for name, flag in not_null_flags.items()
    }:
        metrics["unparsed_times"] = unparsed_counts
    if any(unparsed_counts.values()):
        logger.info(
            "in raw_%s, values that are no time became null: %s", table, unparsed_counts
        )
    return metrics


def ingest_file(warehouse: Warehouse, landing_dir: str, file: LandingFile) -> Metrics:
    """Load one file and return its metrics. Errors are recorded as a job failure and re-raised."""
    inputs = [landing_dataset_name(file.name)]
    outputs = [warehouse.dataset(f"raw_{file.table}")]
    with warehouse.events.record(f"ingest_{file.table}", inputs, outputs) as metrics:
        df = read_csv(
            warehouse.spark, f"{landing_dir}/{file.name}", file.schema, file.line_breaks
        )
        metrics |= write_raw_table(
            warehouse, file.table, df, file.time_columns, file.time_formats
        )
    return metrics


def ingest_files(
    warehouse: Warehouse, landing_dir: str, manifest: Sequence[LandingFile] = MANIFEST
) -> DataFrame:
    """Load every file in the manifest and report each as ``loaded``, ``missing`` or ``failed``.

    A missing or failed file does not prevent the others from loading.
    """

    def try_ingest(file: LandingFile) -> Metrics:
        report = {"table_name": f"raw_{file.table}"}
        if not storage.exists(warehouse.spark, f"{landing_dir}/{file.name}"):
            logger.warning("%s is not in %s", file.name, landing_dir)
            return report | {"status": "missing"}
        try:
            return (
                report
                | {"status": "loaded"}
                | ingest_file(warehouse, landing_dir, file)
            )
        except Exception:
            logger.exception("%s could not be loaded", file.name)
            return report | {"status": "failed"}

    return create_local_df(
        warehouse.spark,
        run_concurrently(warehouse.spark, try_ingest, manifest),
        REPORT_SCHEMA,
    )
