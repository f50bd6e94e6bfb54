"""Tests for the individual ingest, validation and modelling jobs, with a focus on failure handling.

The malformed files are synthetic test data.
"""

import json
import logging
from datetime import datetime
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from tests.comparison import collect_sorted_rows
from tests.small_shop import write_landing_files
from tracemart.operators.checks import NotNull
from tracemart.plans.concurrency import run_concurrently
from tracemart.plans.ingest import (
    LandingFile,
    ingest_file,
    ingest_files,
    build_manifest,
    write_raw_table,
)
from tracemart.plans.modelling import Model, build_model, staging_model
from tracemart.plans.validation import validate_tables
from tracemart.sources import storage
from tracemart.sources.check_results import read_check_results
from tracemart.sources.scratch import new_scratch_path, scratch_scope, get_shared_folder
from tracemart.sources.warehouse import MissingTableError


def collect_job_outcomes(warehouse):
    return collect_sorted_rows(
        warehouse.events.read().where("event_type != 'START'"), "job.name", "event_type"
    )


def test_ingest_continues_after_missing_and_malformed_files(warehouse, tmp_path):
    landing = write_landing_files(tmp_path, ["orders"])
    (tmp_path / "torn.csv").write_text("a,b\n1,2,3\n")
    (tmp_path / "blank.csv").write_text("")
    manifest = [
        LandingFile(table, f"{table}.csv")
        for table in ("torn", "blank", "absent", "orders")
    ]
    assert collect_sorted_rows(ingest_files(warehouse, landing, manifest)) == [
        ("raw_absent", "missing", None, None, None),
        ("raw_blank", "failed", None, None, None),
        ("raw_orders", "loaded", 7, 7, 1),
        ("raw_torn", "failed", None, None, None),
    ]
    assert collect_job_outcomes(warehouse) == [
        ("ingest_blank", "FAIL"),
        ("ingest_orders", "COMPLETE"),
        ("ingest_torn", "FAIL"),
    ]


def test_manifest_uses_filename_pattern_unless_overridden():
    files = {
        file.table: file
        for file in build_manifest(
            {"sellers": "s.csv", "returns": "r.csv"}, "x_{table}.csv"
        )
    }
    assert [files[table].name for table in ("orders", "sellers", "returns")] == [
        "x_orders.csv",
        "s.csv",
        "r.csv",
    ]
    assert [table for table, file in files.items() if file.schema is None] == [
        "returns"
    ]


def test_failed_ingest_preserves_existing_table(warehouse, tmp_path):
    file = LandingFile("stock", "stock.csv", "units bigint")
    (tmp_path / file.name).write_text("units\n5\n")
    ingest_file(warehouse, str(tmp_path), file)
    (tmp_path / file.name).write_text("units\nmany\n")
    with pytest.raises(Exception, match="must be bigint"):
        ingest_file(warehouse, str(tmp_path), file)
    assert collect_sorted_rows(warehouse.read("raw_stock")) == [(5,)]


def test_unparseable_timestamps_are_counted_per_column(warehouse, tmp_path):
    (tmp_path / "log.csv").write_text(
        "at,ship_date\n05/01/2023,2023-01-06\nsoon,x\nsoon,x\nNA,\n"
    )
    inferred_report = ingest_file(
        warehouse, str(tmp_path), LandingFile("log", "log.csv")
    )
    explicit_report = ingest_file(
        warehouse,
        str(tmp_path),
        LandingFile("log", "log.csv", None, ["at"], ["%d/%m/%Y"]),
    )
    assert (inferred_report["unparsed_times"], explicit_report["unparsed_times"]) == (
        {"ship_date": 1},
        {"at": 1},
    )
    assert collect_sorted_rows(warehouse.read("raw_log")) == [
        (datetime(2023, 1, 5), "2023-01-06"),
        (None, "x"),
        (None, None),
    ]


def test_counts_stay_exact_when_tasks_are_retried(spark, warehouse):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = (
        spark.range(0, 100, numPartitions=2)
        .selectExpr("id % 60 AS id")
        .mapInArrow(fail_once, "id bigint")
    )
    assert warehouse.replace("plain", df) == warehouse.read("plain").count() == 100
    assert write_raw_table(warehouse, "ids", df) == {
        "row_count": 60,
        "column_count": 1,
        "duplicates_removed": 40,
    }


def test_validation_publishes_available_tables_despite_errors(spark, warehouse, caplog):
    caplog.set_level(logging.INFO, "tracemart")
    for table in ("sound", "narrow", "unchecked"):
        warehouse.replace(f"raw_{table}", spark.range(3))
    suites = {
        "sound": [NotNull("id")],
        "narrow": [NotNull("absent")],
        "gone": [NotNull("id")],
    }
    assert collect_sorted_rows(
        validate_tables(warehouse, [*suites, "unchecked"], suites)
    ) == [
        ("validated_gone", "failed", 0, None, None, None, False),
        ("validated_narrow", "fallback", 3, None, None, None, True),
        ("validated_sound", "checked", 3, 1, 1, True, False),
        ("validated_unchecked", "copied", 3, None, None, None, False),
    ]
    assert "3 of 4 validated tables are not empty" in caplog.messages
    assert collect_job_outcomes(warehouse)[:2] == [
        ("validate_gone", "FAIL"),
        ("validate_narrow", "COMPLETE"),
    ]
    assert collect_sorted_rows(
        warehouse.events.read().where("run.facets.metrics.fallback"), "job.name"
    ) == [("validate_narrow",)]
    assert collect_sorted_rows(warehouse.check_results()) == [
        ("sound", "id", "not_null", 3, 0, True)
    ]

    validate_tables(warehouse, ["unchecked"], suites)
    assert warehouse.check_results().isEmpty()


def test_reads_check_results_from_json_array(spark, tmp_path):
    (tmp_path / "results.json").write_text(
        json.dumps([{"table_name": "a", "passed": True}] * 2, indent=2)
    )
    assert (
        collect_sorted_rows(
            read_check_results(spark, str(tmp_path), as_array=True),
            "table_name",
            "passed",
        )
        == [("a", True)] * 2
    )


def test_only_checked_tables_are_staged_from_their_validated_copy(spark, warehouse):
    for table in ("validated_orders", "validated_customers"):
        warehouse.replace(table, spark.range(1))
    sources = [
        staging_model(warehouse, table).inputs
        for table in ("orders", "order_payments", "customers")
    ]
    assert sources == [["validated_orders"], ["raw_order_payments"], ["raw_customers"]]


def test_sql_model_is_materialized_with_lineage(spark, warehouse):
    warehouse.replace("ids", spark.range(5))
    report = build_model(
        warehouse,
        Model.from_sql("even", ["ids"], "SELECT * FROM {ids} WHERE id % 2 = 0"),
    )
    assert report == {
        "table_name": "even",
        "inputs": "ids",
        "row_count": 3,
        "column_count": 1,
    }
    complete_events_df = warehouse.events.read().where("event_type = 'COMPLETE'")
    assert collect_sorted_rows(
        complete_events_df,
        "inputs.name",
        "outputs.name",
        "run.facets.metrics.row_count",
    ) == [(["table://wh/ids"], ["table://wh/even"], 3)]


def test_partitioned_model_overwrites_all_partitions(spark, configure, warehouse):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    model = Model(
        "by_part",
        ["ids"],
        lambda ids: ids.selectExpr("id", "concat('p', id) AS part"),
        ["part"],
    )
    for row_count in (3, 1):
        warehouse.replace("ids", spark.range(row_count))
        build_model(warehouse, model)
    assert collect_sorted_rows(warehouse.read("by_part")) == [(0, "p0")]


def test_invalid_model_fails_before_overwriting_tables(spark, warehouse):
    warehouse.replace("ids", spark.range(2))
    with pytest.raises(AnalysisException):
        build_model(warehouse, Model("typo", ["ids"], lambda ids: ids.select("absent")))
    with pytest.raises(ValueError, match="being read"):
        build_model(warehouse, Model("ids", ["ids"], lambda ids: ids))
    assert collect_job_outcomes(warehouse) == [
        ("model_ids", "FAIL"),
        ("model_typo", "FAIL"),
    ]
    assert warehouse.read("ids").count() == 2


def test_failed_model_write_preserves_last_committed_table(spark, warehouse):
    model = Model("shares", ["ids"], lambda ids: ids.selectExpr("6 div id AS share"))
    for start_id in (1, 2, 3):
        warehouse.replace("ids", spark.range(start_id, 4))
        build_model(warehouse, model)
    warehouse.replace("ids", spark.range(0, 4))
    for _ in range(2):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            build_model(warehouse, model)
        assert collect_sorted_rows(warehouse.read("shares")) == [(2,)]


def test_partially_written_table_is_treated_as_missing(warehouse):
    folder = Path(warehouse.folder("torn"), "slot-1")
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").touch()
    assert warehouse.tables() == []
    with pytest.raises(MissingTableError):
        warehouse.read("torn")


def test_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace("../..", spark.range(1))


def test_concurrent_tasks_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(4 // divisor), [0, 1, 2])
    assert sorted(results) == [2, 4]


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_path = new_scratch_path(spark)
    with scratch_scope(spark):
        scoped_path = new_scratch_path(spark)
        assert storage.exists(spark, scoped_path)
    assert [storage.exists(spark, path) for path in (unscoped_path, scoped_path)] == [
        True,
        False,
    ]


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = MagicMock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
