"""Test lineage and quality reports on small synthetic datasets with hand-computed expected results."""

import pytest

from tests.comparison import collect_sorted_rows
from tracemart.lineage import catalog, dependencies, diagnosis, graph, jobs
from tracemart.quality import offenders
from tracemart.sources.extracts import SCHEMAS
from tracemart.sources.local_rows import create_local_df

A = "t/raw_a"
B = "t/raw_b"
FACT = "t/fact_f"
MART = "t/mart_m"

# Completed runs in chronological order, as (job, inputs, outputs, metrics). Event IDs start at 1.
RUNS = [
    ("load_a", ["file://a"], [A], {"row_count": 10}),
    (
        "load_b",
        ["file://b"],
        [B],
        {"row_count": 4, "checks_total": 2, "checks_passed": 1},
    ),
    ("join", [A, B, A], [FACT], {"row_count": 9}),
    ("sum", [FACT], [MART], {"row_count": 2}),
    ("load_a", ["file://a"], [A], None),
    ("join", [A], [FACT], {"row_count": 8, "fallback": True}),
    ("sum", [FACT, MART], [MART], None),
    ("all", ["file://*"], [A, MART], {"row_count": 99}),
    ("copy", [A], ["t/copy"], {"row_count": 7}),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        {
            "event_id": event_id,
            "event_type": "COMPLETE",
            "event_time": f"2024-01-0{event_id}T00:00:00+00:00",
            "job": {"name": job},
            "inputs": [{"name": name} for name in inputs],
            "outputs": [{"name": name} for name in outputs],
            "run": {"facets": {"metrics": metrics}},
        }
        for event_id, (job, inputs, outputs, metrics) in enumerate(RUNS, start=1)
    ]
    return create_local_df(spark, rows, SCHEMAS["lineage_events"])


def test_row_flow_includes_every_input_and_tracks_every_write(events):
    assert collect_sorted_rows(
        jobs.compute_row_flow(events).where("event_id > 2").drop("job_name")
    ) == [
        (3, A, FACT, 10, 9, None),
        (3, B, FACT, 4, 9, None),
        (4, FACT, MART, 9, 2, 7),
        (5, "file://a", A, None, None, None),
        (6, A, FACT, None, 8, None),
        (7, FACT, MART, 8, None, None),
        (7, MART, MART, 2, None, None),
        (8, "file://*", f"{MART},{A}", None, 99, None),
        (9, A, "t/copy", None, 7, None),
    ]


def test_provenance_traces_exact_upstream_runs_and_excludes_enclosing_run(events):
    assert collect_sorted_rows(
        dependencies.find_mart_upstream_runs(events),
        "mart",
        "event_id",
        "job_name",
        "row_count",
        "hops",
    ) == [
        (MART, 1, "load_a", 10, 3),
        (MART, 2, "load_b", 4, 3),
        (MART, 3, "join", 9, 2),
        (MART, 4, "sum", 2, 1),
        (MART, 5, "load_a", None, 2),
        (MART, 6, "join", 8, 1),
        (MART, 7, "sum", None, 0),
    ]


def test_catalog_counts_events_and_jobs_for_reads_and_writes(events):
    datasets_df = catalog.describe_datasets(events).drop("last_event_time")
    assert collect_sorted_rows(
        datasets_df.where(datasets_df.dataset.isin("file://a", A, MART))
    ) == [
        ("file://a", 0, 0, 2, 0, 1, None, None),
        (MART, 5, 3, 1, 2, 1, "all", 99),
        (A, 1, 3, 3, 2, 2, "all", 99),
    ]


def test_check_failures_propagate_downstream_from_latest_writes(events):
    assert collect_sorted_rows(
        dependencies.find_downstream_of_failed_checks(events)
    ) == [(FACT, 0, FACT), (MART, 1, FACT), (B, 0, B)]


def test_job_datasets_use_latest_completed_run_and_io_counts_use_all_runs(events):
    join_events_df = events.where("job.name = 'join'")
    assert collect_sorted_rows(graph.get_job_datasets(join_events_df, latest=True)) == [
        ("join", "input", 1, 6, A, "raw_a"),
        ("join", "output", 1, 6, FACT, "fact_f"),
    ]
    assert collect_sorted_rows(diagnosis.count_io_by_job(join_events_df)) == [
        ("join", 2, "input", 4),
        ("join", 2, "output", 2),
    ]


def test_build_segments_returns_one_segment_per_distinct_edge(events):
    assert collect_sorted_rows(
        graph.build_segments(events.where("job.name = 'join'"))
    ) == [
        (A, FACT, 3, 1, -1.0, 4, -0.5),
        (B, FACT, 1, 1, 0.0, 4, -0.5),
    ]


def test_count_orphans_reports_rows_and_distinct_keys(spark):
    items_df = spark.createDataFrame(
        [(seller,) for seller in ("s1", "s1", "s2", "s2", "s3", None)], "seller string"
    )
    sellers_df = spark.createDataFrame(
        [("s1",), ("s1",), ("s9",), (None,)], "id string"
    )
    assert collect_sorted_rows(
        offenders.count_orphans(items_df, "seller", sellers_df, "id")
    ) == [("seller", 5, 3, 2)]
