"""Test that streaming jobs match batch results regardless of micro-batch boundaries or interruptions."""

import json

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests import awkward_data
from tests.comparison import assert_matches_sql, sort_rows, collect_sorted_rows
from tracemart.operators.checks import NotNull, Unique
from tracemart.sources.event_log import read_events
from tracemart.sql_statements import build_statement
from tracemart.streaming.catalog import create_job
from tracemart.streaming.raw_tables import StreamingChecks
from tracemart.streaming.sinks import BatchPartitionedTable, UpsertTable

REFERENCE_SQL_BY_JOB = {
    "collect-events": "post_receipts",
    "count-events": "post_counts",
    "daily-events": "daily_events",
    "edges": "distinct_edges",
    "job-states": "job_states",
    "ingest-items": "raw_order_items",
    "order-checks": "order_check_results",
    "monthly-kpis": "monthly_kpis",
}
TABLES = awkward_data.tables()


def write_input_part(folder, table_names, part):
    part_tables = {
        name: TABLES[name].take(list(range(part, len(TABLES[name]), 3)))
        for name in table_names
    }
    return awkward_data.write_data_folder(folder, part_tables, part)


def crash_before_commit(job):
    """Run the job and make it fail after writing its next micro-batch but before committing it."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("power cut")

    job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up()


def test_duplicate_key_in_later_batch_also_flags_first_occurrence(spark, tmp_path):
    schema = "id string, state string"
    input_path = str(tmp_path / "rows")
    actual = []
    for rows in (
        [("a", "new"), ("b", "new")],
        [("a", "new"), ("a", "paid")],
        [("a", None), ("b", "new")],
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            input_path
        )
        stream_df = spark.readStream.schema(schema).parquet(input_path)
        result_df = StreamingChecks(
            stream_df, str(tmp_path / "job"), [Unique("id"), NotNull("state")]
        ).catch_up()
        actual.append(
            [
                row[1:]
                for row in collect_sorted_rows(
                    result_df, "column_name", "evaluated_count", "unexpected_count"
                )
            ]
        )
    assert actual == [[(2, 0), (2, 0)], [(3, 2), (3, 0)], [(4, 3), (4, 1)]]


def test_collector_stores_full_payload_of_every_accepted_event(spark, tmp_path):
    for part in range(3):
        data_folder = write_input_part(tmp_path / "data", ["lineage_posts"], part)
    job = create_job(
        spark, "collect-events", data_folder, str(tmp_path / "job"), batch_bytes=1
    )
    accepted_ids = {
        receipt.post_id for receipt in job.catch_up().where("accepted").collect()
    }
    posted = [
        post["body"]
        for post in TABLES["lineage_posts"].to_pylist()
        if post["post_id"] in accepted_ids
    ]
    stored = [line.value for line in job.log.read().collect()]
    assert job.log.batch_ids() == [0, 1, 2]
    assert sorted(repr(json.loads(text)) for text in stored) == sorted(
        repr(json.loads(text)) for text in posted
    )
    assert read_events(spark, str(tmp_path / "job" / "events")).count() == len(
        accepted_ids
    )
    all_posts = [
        (post["post_id"], post["body"]) for post in TABLES["lineage_posts"].to_pylist()
    ]
    assert collect_sorted_rows(job.rejected()) == sort_rows(
        post for post in all_posts if post[0] not in accepted_ids
    )


def test_running_job_processes_new_files_as_they_arrive(spark, awkward, tmp_path):
    data_folder = write_input_part(tmp_path / "data", ["lineage_events"], 0)
    job = create_job(spark, "job-states", data_folder, str(tmp_path / "job"))
    query = job.start(every="100 milliseconds")
    try:
        for part in (1, 2):
            query.processAllAvailable()
            write_input_part(tmp_path / "upload", ["lineage_events"], part)
            relative_path = f"lineage_events.parquet/part-{part}.parquet"
            (tmp_path / "data" / relative_path).hardlink_to(
                tmp_path / "upload" / relative_path
            )
        # The first call may return based on a directory listing that started before the last file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), build_statement("job_states"), awkward)


def test_upsert_table_compacts_changes_and_removes_obsolete_batches(spark, tmp_path):
    schema = StructType.fromDDL("key string, value int")
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], merge_every=2)
    expected = {}
    for batch_id in [0, 1, 2, 2, 3, 4, 4, 5]:
        changes = {f"k{batch_id}": batch_id, "every": batch_id, None: batch_id // 2}
        table.upsert(
            batch_id, spark.createDataFrame(changes.items(), schema).coalesce(1)
        )
        expected |= changes
        assert collect_sorted_rows(table.read()) == sort_rows(expected.items())
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "batch=2",
        "batch=4",
    ]
    assert sorted(path.name for path in (tmp_path / "changes").iterdir()) == [
        "batch=3",
        "batch=4",
        "batch=5",
    ]


def test_batches_from_previous_run_are_retained(spark, tmp_path):
    BatchPartitionedTable(spark, str(tmp_path)).supersede(0, spark.range(1))
    resumed = BatchPartitionedTable(spark, str(tmp_path))
    for batch_id in (1, 2, 3):
        resumed.supersede(batch_id, spark.range(batch_id, batch_id + 1))
    assert resumed.batch_ids() == [0, 2, 3]
    assert collect_sorted_rows(resumed.latest()) == [(3,)]
