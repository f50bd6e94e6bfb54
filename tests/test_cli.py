"""End-to-end tests for the command-line interface."""

import pytest

from tests.small_shop import write_landing_files
from tracemart.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_pipeline_steps_run_as_separate_commands(spark, run, tmp_path):
    landing = write_landing_files(tmp_path / "landing")
    warehouse = tmp_path / "warehouse"
    (tmp_path / "landing" / "export 7.csv").write_text("Order ID,units\no1,2\n")
    (tmp_path / "late.sql").write_text(
        "SELECT order_id FROM {fact_orders} WHERE NOT on_time"
    )

    assert "|raw_returns|loaded|1|2|0|" in run(
        "ingest", landing, warehouse, "--file", "returns", "export 7.csv"
    )
    assert "|validated_orders|checked|7|5|3|" in run(
        "validate", warehouse, "--tables", "orders"
    )
    assert "|stg_order_payments|raw_order_payments|5|5|" in run("models", warehouse)
    assert "late:1rows" in run(
        "model", warehouse, "late", tmp_path / "late.sql", "fact_orders"
    )
    assert "|1|o2|" in run("preview", warehouse, "late")
    assert "|late|2|NULL|1|1|NULL|" in run("profile", warehouse)
    assert "|2018-03|" in run(
        "export", warehouse, tmp_path / "kpis", "--first", "2018-02"
    )
    assert "|36|18|18|0|" in run("diagnose", warehouse / "events")
    assert "|model_late|COMPLETE|table://wh/fact_orders|table://wh/late|1|" in run(
        "--show", 1, "log", warehouse
    )
    assert "|table://wh/late|3|" in run(
        "impact", warehouse / "events", "table://wh/raw_customers"
    )
    assert (
        run(
            "impact",
            warehouse / "events",
            "table://wh/fact_orders",
            "--save",
            tmp_path / "impact",
        )
        == ""
    )
    assert spark.read.parquet(str(tmp_path / "impact")).count() == 3
    assert "|table://wh/fact_orders|4|1|2|1|2|model_fact_orders|" in run(
        "catalog", warehouse / "events", tmp_path
    )
    run("tabulate", warehouse / "events", tmp_path / "data")
    assert "|table://wh/stg_customers|4|2|2|" in run(
        "report", "job_row_flow", tmp_path / "data"
    )


def test_ingest_and_refresh_accept_time_format_and_line_break_options(run, tmp_path):
    (tmp_path / "visits.csv").write_text("day\n31.01.2024\n")
    folders = (tmp_path, tmp_path / "warehouse")
    file_args = ("--file", "visits", "visits.csv")
    format_args = (
        "--time-column",
        "visits",
        "day",
        "--time-format",
        "%d.%m.%Y",
        "--no-line-breaks",
        "visits",
    )
    run("ingest", *folders, *file_args, *format_args)
    assert "|2024-01-3100:00:00|" in run(
        "preview", tmp_path / "warehouse", "raw_visits"
    )
    (tmp_path / "visits.csv").write_text("day\n31.01.2024\n01.02.2024\n")
    refresh_output = run("refresh", *folders, "visits.csv", *file_args, *format_args)
    assert "|raw_visits|true|1|2|1|0|" in refresh_output


def test_report_is_printed_or_saved(spark, run, awkward, tmp_path):
    assert "|11|" in run("report", "pass_totals", awkward)
    assert run("report", "lineage_edges", awkward, "--save", tmp_path / "edges") == ""
    assert spark.read.parquet(str(tmp_path / "edges")).columns == [
        "event_id",
        "source",
        "job_name",
        "target",
    ]


def test_stream_resumes_from_checkpoint(run, awkward, tmp_path):
    first_output = run(
        "stream", "count-events", awkward, tmp_path, "--batch-bytes", 1000
    )
    assert "accepted_count" in first_output
    assert run("stream", "count-events", awkward, tmp_path) == first_output


def test_delivery_to_invalid_url_reports_every_event_without_raising(run, tmp_path):
    (tmp_path / "events").mkdir()
    (tmp_path / "events" / "log.json").write_text("{}\n{}\n")
    assert "|false|NULL|2|" in run(
        "deliver", tmp_path / "events", "no-address", tmp_path / "outcomes"
    )


def test_rejects_unknown_report(run, awkward):
    with pytest.raises(SystemExit):
        run("report", "horoscope", awkward)
