"""End-to-end tests for a full load of the small shop dataset and the downstream jobs that read the warehouse."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from tests.comparison import collect_sorted_rows
from tests.small_shop import FILES, write_landing_files
from tracemart.lineage import diagnosis
from tracemart.plans.dashboard import refresh_dashboard
from tracemart.plans.full_run import load_warehouse
from tracemart.plans.kpi_export import export_kpis
from tracemart.plans.modelling import Model, build_model
from tracemart.plans.profile import profile_tables
from tracemart.plans.refresh import refresh_warehouse
from tracemart.quality import verdicts
from tracemart.sources import storage
from tracemart.sources.scratch import get_shared_folder
from tracemart.sources.warehouse import MissingTableError, Warehouse

RUN_TIME = datetime(2025, 7, 1)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    load_warehouse(
        warehouse,
        write_landing_files(tmp_path_factory.mktemp("landing")),
        processed_at=RUN_TIME,
    )
    return warehouse


@pytest.fixture
def copied(loaded, warehouse):
    shutil.copytree(loaded.location, warehouse.location)
    return warehouse


def snapshot_tables(warehouse):
    return {
        table: collect_sorted_rows(warehouse.read(table))
        for table in warehouse.tables()
    }


def get_file_mtimes(warehouse):
    return {
        path: path.stat().st_mtime_ns for path in Path(warehouse.location).rglob("*")
    }


def test_fact_orders_has_expected_rows(loaded):
    fact_df = loaded.read("fact_orders")
    assert collect_sorted_rows(
        fact_df, "order_id", "customer_state", "delivery_days", *fact_df.columns[10:20]
    ) == [
        ("o1", "SP", 1, True, 2, 1, 2, 100.0, 5.0, 105.0, 2, 3, "credit_card"),
        ("o2", "RJ", 5, False, 2, 2, 1, 32.5, 7.5, 40.0, 2, 1, "boleto"),
        ("o3", "SP", None, None, 0, 0, 0, 0.0, 0.0, 0.0, None, None, None),
        ("o4", None, 3, None, 1, 1, 1, 20.0, 2.0, 22.0, 1, 1, "debit_card"),
        ("o5", "RJ", None, None, 0, 0, 0, 0.0, 0.0, 0.0, None, None, None),
        ("o6", "RJ", None, True, 0, 0, 0, 0.0, 0.0, 0.0, None, None, None),
    ]
    assert set(collect_sorted_rows(fact_df, "processed_at")) == {(RUN_TIME,)}


def test_monthly_kpi_mart_has_expected_rows(loaded):
    assert collect_sorted_rows(loaded.read("mart_monthly_kpis")) == [
        (
            datetime(2018, 1, 1),
            "2018-01",
            3,
            2,
            145.0,
            48.33,
            12.5,
            4,
            1.33,
            50.0,
            3.0,
            1,
            1,
        ),
        (
            datetime(2018, 3, 1),
            "2018-03",
            1,
            1,
            22.0,
            22.0,
            2.0,
            1,
            1.0,
            None,
            3.0,
            0,
            0,
        ),
    ]


def test_failed_checks_are_stored_without_dropping_rows(loaded):
    assert collect_sorted_rows(verdicts.failures(loaded.check_results())) == [
        ("order_payments", "payment_value", "between", 1),
        ("orders", "order_id", "not_null", 1),
        ("orders", "order_purchase_timestamp", "not_null", 1),
        ("products", "product_weight_g", "between", 1),
    ]
    assert collect_sorted_rows(loaded.read("validated_orders")) == collect_sorted_rows(
        loaded.read("raw_orders")
    )


def test_full_load_records_complete_lineage(loaded):
    assert collect_sorted_rows(diagnosis.summarize_lineage(loaded.events.read())) == [
        (50, 25, 25, 0, 25, 34, 28, True)
    ]


def test_no_job_starts_before_its_inputs_are_complete(loaded):
    events = loaded.events.read().where("job.name != 'full_run'").collect()
    completion_times = {
        event.outputs[0].name: event.event_time
        for event in events
        if event.event_type == "COMPLETE"
    }
    for event in events:
        assert all(
            completion_times.get(dataset.name, "") < event.event_time
            for dataset in event.inputs
        )


def test_rerun_after_failure_matches_clean_run(loaded, warehouse, tmp_path):
    with pytest.raises(MissingTableError, match="raw_order_payments"):
        load_warehouse(
            warehouse,
            write_landing_files(
                tmp_path / "landing", FILES.keys() - {"order_payments"}
            ),
        )
    assert len(warehouse.tables()) == 19
    load_warehouse(
        warehouse, write_landing_files(tmp_path / "landing"), processed_at=RUN_TIME
    )
    assert snapshot_tables(warehouse) == snapshot_tables(loaded)
    failures_df = warehouse.events.read().where(
        "event_type = 'FAIL' AND run.facets.error_message != ''"
    )
    assert collect_sorted_rows(failures_df, "job.name") == [
        ("full_run",),
        ("model_stg_order_payments",),
        ("validate_order_payments",),
    ]


def test_load_reports_stale_status_when_raw_tables_are_not_refreshed(copied, tmp_path):
    landing = write_landing_files(tmp_path / "landing", FILES.keys() - {"sellers"})
    (tmp_path / "landing" / "order_payments.csv").write_text(
        "order_id,payment_sequential\no1,first\n"
    )
    expected_status = "stale: raw_order_payments failed, raw_sellers missing"
    assert load_warehouse(copied, landing).status == expected_status
    complete_events_df = copied.events.read().where(
        "job.name = 'full_run' AND event_type = 'COMPLETE'"
    )
    assert collect_sorted_rows(complete_events_df, "run.facets.metrics.status") == [
        ("done",),
        (expected_status,),
    ]


def test_refresh_rebuilds_only_tables_downstream_of_changed_file(
    loaded, copied, tmp_path
):
    build_model(
        copied,
        Model(
            "unknown_to_the_refresh",
            ["fact_orders"],
            lambda fact_df: fact_df.select("order_id"),
        ),
    )
    build_model(
        copied,
        paid_model := Model(
            "paid", ["fact_orders"], lambda fact_df: fact_df.select("total_paid")
        ),
    )
    (tmp_path / "order_payments.csv").write_text(
        "\n".join(FILES["order_payments"]).replace(",1,0.00", ",1,9.00")
    )
    mtimes_before = get_file_mtimes(copied)

    report_df = refresh_warehouse(
        copied,
        str(tmp_path),
        ["order_payments.csv", "orders.csv"],
        own_models=[paid_model],
    )
    assert report_df.count() == 26
    assert collect_sorted_rows(report_df.where("rebuilt OR problem IS NOT NULL")) == [
        ("fact_orders", True, 6, 6, 1, 1, None),
        ("mart_monthly_kpis", True, 2, 2, 1, 1, None),
        ("paid", True, 6, 6, 1, 1, None),
        ("raw_order_payments", True, 6, 6, 1, 1, None),
        ("raw_orders", False, 7, 7, 0, 0, "orders.csv missing"),
        ("stg_order_payments", True, 5, 6, 1, 0, None),
        ("unknown_to_the_refresh", False, 6, 6, 0, 0, "stale"),
        ("validated_order_payments", True, 6, 6, 1, 1, None),
    ]
    written_tables = {
        path.parts[-3]
        for path in get_file_mtimes(copied).keys() - mtimes_before.keys()
        if path.suffix == ".parquet"
    }
    assert sorted(written_tables) == [
        table
        for (table,) in collect_sorted_rows(report_df.where("rebuilt"), "table_name")
    ]
    assert copied.check_results().count() == 11
    assert (
        collect_sorted_rows(verdicts.failures(copied.check_results()))
        == collect_sorted_rows(verdicts.failures(loaded.check_results()))[1:]
    )


def test_profile_lists_every_table_without_modifying_warehouse(loaded):
    mtimes_before = get_file_mtimes(loaded)
    profile = collect_sorted_rows(profile_tables(loaded))
    assert len(profile) == 24
    assert profile[:3] == [
        ("fact_orders", 1, "fact", 6, 21, None),
        ("mart_monthly_kpis", 2, "mart", 2, 13, True),
        ("raw_customers", 3, "raw", 4, 4, None),
    ]
    assert get_file_mtimes(loaded) == mtimes_before


def test_dashboard_refresh_returns_written_row_counts_without_modifying_source(
    spark, loaded, warehouse
):
    mtimes_before = get_file_mtimes(loaded)
    scratch_before = storage.list_matching_names(spark, get_shared_folder(spark), "*")
    row_counts = dict(refresh_dashboard(loaded, warehouse, first="2018-02").collect())
    assert (
        storage.list_matching_names(spark, get_shared_folder(spark), "*")
        == scratch_before
    )
    assert row_counts == {
        report: len(rows) for report, rows in snapshot_tables(warehouse).items()
    }
    assert len(row_counts) == 15
    assert (
        row_counts.items()
        >= {
            "lineage_edges": 28,
            "kpi_trend": 7,
            "seasonality": 2,
            "failed_checks": 4,
        }.items()
    )
    assert get_file_mtimes(loaded) == mtimes_before


def test_export_writes_single_file_sorted_by_month(loaded, tmp_path):
    exported_df = export_kpis(loaded, str(tmp_path / "kpis"))
    assert collect_sorted_rows(exported_df.drop("position")) == collect_sorted_rows(
        loaded.read("mart_monthly_kpis")
    )
    (file,) = (tmp_path / "kpis").glob("*.csv")
    assert [line.split(",")[1] for line in file.read_text().splitlines()] == [
        "year_month",
        "2018-01",
        "2018-03",
    ]


def test_export_finds_mart_by_name_and_derives_year_month(loaded, warehouse, tmp_path):
    assert export_kpis(warehouse, str(tmp_path / "none")).isEmpty()
    warehouse.replace("old_KPIs", loaded.read("mart_monthly_kpis").drop("year_month"))
    exported_df = export_kpis(warehouse, str(tmp_path / "some"), "2018-03", "2018-03")
    assert collect_sorted_rows(exported_df, "position", "year_month") == [
        (0, "2018-03")
    ]
