"""Command-line interface with one subcommand per job. Run ``python -m tracemart --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tracemart.analytics import queries as analytics_queries
from tracemart.lineage import diagnosis
from tracemart.lineage import queries as lineage_queries
from tracemart.lineage.delivery import deliver_events
from tracemart.lineage.dependencies import find_downstream_datasets
from tracemart.models import queries as model_queries
from tracemart.operators.sequences import preview
from tracemart.plans.cataloguing import refresh_catalog
from tracemart.plans.dashboard import refresh_dashboard
from tracemart.plans.full_run import load_warehouse
from tracemart.plans.ingest import (
    FILE_PATTERN,
    LandingFile,
    ingest_files,
    build_manifest,
)
from tracemart.plans.kpi_export import export_kpis
from tracemart.plans.modelling import Model, build_model, build_standard_models
from tracemart.plans.profile import profile_tables
from tracemart.plans.refresh import refresh_warehouse
from tracemart.plans.validation import validate_tables
from tracemart.quality import queries as quality_queries
from tracemart.session import build_session
from tracemart.sources.collector_client import http_sender
from tracemart.sources.event_documents import DEFAULT_NAMESPACE
from tracemart.sources.event_log import read_events
from tracemart.sources.extracts import (
    MAX_BYTES_PER_BATCH,
    EXTRACT_SCHEMAS,
    get_source_path,
)
from tracemart.sources.local_rows import create_local_df
from tracemart.sources.warehouse import DEFAULT_NAME, Warehouse
from tracemart.streaming.catalog import JOBS, create_job

Options = argparse.Namespace
Action = Callable[[SparkSession, Options], list[DataFrame]]

# Register every public function defined in a ``queries`` module as a report.
REPORTS = {
    name: function
    for module in (model_queries, quality_queries, analytics_queries, lineage_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _create_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    sender = http_sender(options.collector) if options.collector else None
    return Warehouse(spark, options.warehouse, options.name, options.namespace, sender)


def _build_manifest(options: Options) -> list[LandingFile]:
    def apply_file_options(file: LandingFile) -> LandingFile:
        time_columns = [
            name for table, name in options.time_column if table == file.table
        ] or None
        line_breaks = file.table not in options.no_line_breaks
        return replace(
            file,
            time_columns=time_columns,
            time_formats=options.time_format,
            line_breaks=line_breaks,
        )

    return list(
        map(apply_file_options, build_manifest(dict(options.file), options.pattern))
    )


def _load_events(spark: SparkSession, options: Options) -> DataFrame:
    return read_events(spark, options.events, options.one_per_file, options.archive)


def _run(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Load the CSV files through raw, validated, staging and fact tables to the KPI mart."""
    warehouse = _create_warehouse(spark, options)
    if options.reset_log:
        warehouse.events.reset()
    report = load_warehouse(warehouse, options.landing, _build_manifest(options))
    print(f"status: {report.status}")
    return [report.ingested, report.validated, report.modelled]


def _refresh(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Take in corrected files, rebuild only the tables that they feed, and report what changed."""
    return [
        refresh_warehouse(
            _create_warehouse(spark, options),
            options.landing,
            options.changed,
            _build_manifest(options),
        )
    ]


def _ingest(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Load the CSV files into raw tables."""
    return [
        ingest_files(
            _create_warehouse(spark, options), options.landing, _build_manifest(options)
        )
    ]


def _validate(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Check the raw tables and publish them as validated tables."""
    warehouse = _create_warehouse(spark, options)
    return [validate_tables(warehouse, options.tables), warehouse.check_results()]


def _models(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Rebuild the staging tables, the order fact and the KPI mart."""
    return [build_standard_models(_create_warehouse(spark, options))]


def _model(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Build a table of your own from a SQL file, and record its lineage."""
    model = Model.from_sql(
        options.table,
        options.inputs,
        Path(options.sql_file).read_text(encoding="utf-8"),
    )
    print(
        f"{model.name}: {build_model(_create_warehouse(spark, options), model)['row_count']} rows"
    )
    return []


def _profile(spark: SparkSession, options: Options) -> list[DataFrame]:
    """List the warehouse's tables with their tier and size."""
    return [profile_tables(Warehouse(spark, options.warehouse))]


def _preview(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Show the first five rows of a table."""
    return [
        preview(
            Warehouse(spark, options.warehouse).read(options.table),
            options.by,
            options.descending,
        )
    ]


def _log(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Show what the warehouse's jobs read, wrote and counted, newest first."""
    events_df = Warehouse(spark, options.warehouse).events.read()
    return [
        diagnosis.build_run_report(events_df.orderBy("event_time", ascending=False))
    ]


def _dashboard(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Refresh the report tables behind the dashboard."""
    warehouse = Warehouse(spark, options.warehouse)
    report_warehouse = Warehouse(spark, options.reports)
    return [
        refresh_dashboard(
            warehouse, report_warehouse, first=options.first, last=options.last
        )
    ]


def _export(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Export the monthly KPIs of a period as CSV."""
    return [
        export_kpis(
            Warehouse(spark, options.warehouse),
            options.output,
            options.first,
            options.last,
        )
    ]


def _diagnose(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Summarise stored events, and name the jobs that completed without inputs or outputs."""
    events_df = _load_events(spark, options)
    return [
        diagnosis.summarize_lineage(events_df),
        diagnosis.find_jobs_with_missing_io(events_df),
    ]


def _impact(spark: SparkSession, options: Options) -> list[DataFrame]:
    """List everything that some datasets feed, nearest first."""
    sources_df = create_local_df(
        spark, ({"dataset": name} for name in options.datasets), "dataset string"
    )
    return [
        find_downstream_datasets(_load_events(spark, options), sources_df).orderBy(
            "hops", "dataset"
        )
    ]


def _catalog(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Store a catalog of every dataset in the events, with its writers, readers and last write."""
    return [
        refresh_catalog(_load_events(spark, options), Warehouse(spark, options.reports))
    ]


def _tabulate(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Store JSON events as the event table of a data folder, on which all lineage reports run."""
    _load_events(spark, options).write.parquet(
        get_source_path(options.data, "lineage_events")
    )
    return []


def _deliver(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Post stored events to a lineage collector, and store what became of each."""
    results_df = deliver_events(
        _load_events(spark, options),
        http_sender(options.collector),
        options.output,
        senders=options.senders,
    )
    return [results_df.groupBy("delivered", "status_code").count()]


def _report(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Compute one model or report straight from the source tables."""
    return [REPORTS[options.report](spark, options.data)]


def _stream(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Run a streaming job until it has caught up, or continuously."""
    job = create_job(
        spark, options.job, options.data, options.location, options.batch_bytes
    )
    job.start(options.every).awaitTermination()
    return [job.result()]


def _create_parent_parser(*parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
    """Create a parent parser for arguments shared by several subcommands."""
    return argparse.ArgumentParser(add_help=False, parents=parents)


def _create_output_parser() -> argparse.ArgumentParser:
    parser = _create_parent_parser()
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write all rows of the last result to this new Parquet folder",
    )
    return parser


def _create_landing_parser() -> argparse.ArgumentParser:
    parser = _create_parent_parser()
    parser.add_argument("landing", help="folder with the CSV files")
    parser.add_argument(
        "--pattern",
        default=FILE_PATTERN,
        help="how the files are named; %(default)s by default",
    )
    file_group = parser.add_argument_group(
        "about the files", "each of these may be repeated"
    )
    repeatable_options = {
        "--file": (
            ("TABLE", "FILE"),
            "load TABLE from FILE instead of TABLE.csv, or add a table",
        ),
        "--time-column": (
            ("TABLE", "COLUMN"),
            "parse the named columns of TABLE as times, and no others",
        ),
        "--time-format": (
            "FORMAT",
            "also accept times like '%%d/%%m/%%Y %%H:%%M:%%S.%%f'",
        ),
        "--no-line-breaks": (
            "TABLE",
            "save a pass over TABLE, and fail if a field has a line break after all",
        ),
    }
    for flag, (metavar, help_text) in repeatable_options.items():
        nargs = None if isinstance(metavar, str) else len(metavar)
        file_group.add_argument(
            flag,
            nargs=nargs,
            action="append",
            default=[],
            metavar=metavar,
            help=help_text,
        )
    return parser


def _add_loading_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    warehouse_parser = _create_parent_parser()
    warehouse_parser.add_argument("warehouse", help="location of the warehouse")
    warehouse_parser.add_argument(
        "--name", default=DEFAULT_NAME, help="the warehouse's name in lineage events"
    )
    warehouse_parser.add_argument(
        "--namespace",
        default=DEFAULT_NAMESPACE,
        help="the namespace of its jobs and datasets",
    )
    warehouse_parser.add_argument(
        "--collector",
        metavar="URL",
        help="also post each event to this lineage collector",
    )
    landing_parser = _create_landing_parser()

    run_parser = add_command("run", _run, landing_parser, warehouse_parser)
    run_parser.add_argument(
        "--reset-log",
        action="store_true",
        help="archive the event log and start an empty one",
    )
    add_command("refresh", _refresh, landing_parser, warehouse_parser).add_argument(
        "changed", nargs="+", help="files such as orders.csv"
    )
    add_command("ingest", _ingest, landing_parser, warehouse_parser)
    validate_parser = add_command("validate", _validate, warehouse_parser)
    validate_parser.add_argument(
        "--tables",
        nargs="+",
        default=list(EXTRACT_SCHEMAS),
        help="the tables, without raw_",
    )
    add_command("models", _models, warehouse_parser)
    model_parser = add_command("model", _model, warehouse_parser)
    model_parser.add_argument("table", help="name of the table to build")
    model_parser.add_argument(
        "sql_file", help="file with a Spark SQL query that names each input in braces"
    )
    model_parser.add_argument(
        "inputs", nargs="+", help="the tables that the query reads"
    )


def _add_reading_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    warehouse_parser = _create_parent_parser()
    warehouse_parser.add_argument("warehouse", help="location of the warehouse")
    period_parser = _create_parent_parser(warehouse_parser)
    period_parser.add_argument(
        "--first", metavar="YYYY-MM", help="first month of the period"
    )
    period_parser.add_argument(
        "--last", metavar="YYYY-MM", help="last month of the period"
    )

    add_command("profile", _profile, warehouse_parser)
    preview_parser = add_command("preview", _preview, warehouse_parser)
    preview_parser.add_argument("table", help="name of a table in the warehouse")
    preview_parser.add_argument("--by", help="column to sort by; the first by default")
    preview_parser.add_argument(
        "--descending", action="store_true", help="show the greatest values"
    )
    add_command("log", _log, warehouse_parser, _create_output_parser())
    add_command("dashboard", _dashboard, period_parser).add_argument(
        "reports", help="location of the report tables"
    )
    add_command("export", _export, period_parser).add_argument(
        "output", help="new folder for the CSV file"
    )


def _add_event_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    events_parser = _create_parent_parser()
    events_parser.add_argument(
        "events",
        help="folder with JSON events at any depth, such as <warehouse>/events",
    )
    events_parser.add_argument(
        "--one-per-file",
        action="store_true",
        help="each file is one event instead of JSON Lines",
    )
    events_parser.add_argument(
        "--archive",
        action="store_true",
        help="also read the volumes from before a log was reset",
    )

    add_command("diagnose", _diagnose, events_parser, _create_output_parser())
    impact_parser = add_command(
        "impact", _impact, events_parser, _create_output_parser()
    )
    impact_parser.add_argument(
        "datasets", nargs="+", help="names such as table://wh/raw_orders"
    )
    add_command("catalog", _catalog, events_parser).add_argument(
        "reports", help="location of the report tables"
    )
    add_command("tabulate", _tabulate, events_parser).add_argument(
        "data", help="data folder that has no event table yet"
    )
    deliver_parser = add_command("deliver", _deliver, events_parser)
    deliver_parser.add_argument("collector", help="base URL of the lineage collector")
    deliver_parser.add_argument("output", help="new folder for the outcomes")
    deliver_parser.add_argument("--senders", type=int, help="number of tasks that send")


def _add_source_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    report_parser = add_command("report", _report, _create_output_parser())
    report_parser.add_argument(
        "report", choices=sorted(REPORTS), metavar="report", help="one of: %(choices)s"
    )
    report_parser.add_argument("data", help="folder with the source tables as Parquet")
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "job", choices=sorted(JOBS), metavar="job", help="one of: %(choices)s"
    )
    stream_parser.add_argument("data", help="folder with the source tables as Parquet")
    stream_parser.add_argument(
        "location",
        help="folder for the job's tables and progress; use the same one to resume",
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look for input this often: '1 minute'",
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=MAX_BYTES_PER_BATCH,
        help="most bytes per table and micro-batch",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tracemart", description="A traceable order warehouse on Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="most rows to print per result",
    )
    parser.set_defaults(save=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    _add_loading_commands(add_command)
    _add_reading_commands(add_command)
    _add_event_commands(add_command)
    _add_source_commands(add_command)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand and print its results. Job errors propagate, so the process exits non-zero."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tracemart").setLevel(logging.INFO)
    results = options.action(spark or build_session(), options)
    if options.save:
        results.pop().write.parquet(options.save)
    for result_df in results:
        result_df.show(options.show, truncate=False)
