"""Tests for recording, reading and delivering lineage events. The malformed documents are synthetic test data."""

import json
import time
import urllib.error
import urllib.request
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from tests.comparison import collect_sorted_rows
from tracemart.functions.events import metric
from tracemart.lineage.delivery import deliver_events
from tracemart.sources.collector_client import http_sender
from tracemart.sources.event_documents import METRIC_MEMBERS
from tracemart.sources.event_log import EventLog, RawEventLog, read_events
from tracemart.sources.extracts import read_source


@pytest.fixture
def log(spark, tmp_path):
    return EventLog(spark, str(tmp_path / "events"))


@pytest.fixture
def events(spark, awkward):
    return read_source(spark, awkward, "lineage_events")


def read_stored_events(log):
    documents = (
        json.loads(path.read_text()) for path in Path(log.folder).rglob("[!.]*.json")
    )
    return sorted(documents, key=lambda document: document["eventTime"])


def test_run_emits_start_and_complete_events_with_same_run_id(log):
    with log.record(
        "load", ["bare", {"namespace": "other", "name": "given"}], ["out"]
    ) as metrics:
        assert [document["eventType"] for document in read_stored_events(log)] == [
            "START"
        ]
        metrics |= {"row_count": 3, "fallback": True, "own": "x"}
    start, end = read_stored_events(log)
    assert (end["eventType"], end["run"]["runId"]) == (
        "COMPLETE",
        start["run"]["runId"],
    )
    assert end["inputs"] == [
        {"namespace": "shop", "name": "bare"},
        {"namespace": "other", "name": "given"},
    ]
    assert (
        end["run"]["facets"]["dataQualityMetrics"].items()
        >= {"rowCount": 3, "fallback": True, "own": "x"}.items()
    )
    assert start["run"]["facets"] == {}


def test_error_is_recorded_and_reraised(log):
    with pytest.raises(OSError, match="disk"), log.record("load", ["in"], ["out"]):
        raise OSError("disk\nfull")
    assert collect_sorted_rows(
        log.read(), "event_type", "run.facets.error_message"
    ) == [("FAIL", "disk\nfull"), ("START", None)]


def test_reset_archives_existing_events(spark, log):
    assert log.read().isEmpty()
    for job in ("old", "new"):
        log.reset()
        assert log.read().isEmpty()
        with log.record(job, ["in"], ["out"]):
            pass
    assert collect_sorted_rows(log.read(), "job.name") == [("new",)] * 2
    assert [
        read_events(spark, log.folder, archive=archive).count()
        for archive in (False, True)
    ] == [2, 4]


def test_event_ids_are_stable_across_appends_and_split_sizes(
    spark, configure, log, events
):
    def collect_event_keys(df):
        return collect_sorted_rows(df, "event_id", "event_time", "job.name")

    log.append(events.union(events).coalesce(1))
    keys_before = collect_event_keys(log.read())
    assert len({event_id for event_id, *_ in keys_before}) == len(keys_before)
    with log.record("later", ["in"], ["out"]):
        pass
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    assert (
        collect_event_keys(
            read_events(spark, log.folder).where("job.name IS DISTINCT FROM 'later'")
        )
        == keys_before
    )


def test_raw_event_log_preserves_payloads_and_post_ids(spark, tmp_path):
    bodies = {
        7: ' {\r\n"eventType": "START", "own": {"_eventId":1}}\n',
        -2: "{ }",
        9: '{"eventType": 5}',
        11: "[]",
    }
    log = RawEventLog(spark, str(tmp_path / "posts"))
    assert log.read().isEmpty()
    log.append_posts(spark.createDataFrame(bodies.items(), "post_id long, body string"))
    assert collect_sorted_rows(log.read(), "event_id", "event_type") == [
        (-2, None),
        (7, "START"),
        (9, None),
    ]
    stored_events = [
        json.loads(line.value)
        for line in spark.read.text(log.folder, recursiveFileLookup=True).collect()
    ]
    assert all(
        json.loads(bodies[event.pop("_eventId")]) == event for event in stored_events
    )


def test_stored_outcomes_identify_undelivered_events(spark, log, tmp_path):
    with log.record("first", ["in"], ["out"]):
        pass
    outcomes_df = deliver_events(
        log.read(),
        lambda document, _: 500 if "COMPLETE" in document else 200,
        str(tmp_path / "sent"),
    )
    with log.record("second", ["in"], ["out"]):
        pass
    undelivered_df = read_events(spark, log.folder).join(
        outcomes_df.where("NOT delivered"), ["event_id", "event_type"]
    )
    assert collect_sorted_rows(
        undelivered_df.where("run_id = run.run_id"), "job.name", "event_type"
    ) == [("first", "COMPLETE")]


def test_json_round_trip_preserves_events(log, events):
    log.append(events)
    columns = [
        "event_type",
        "event_time",
        "job",
        "inputs",
        "outputs",
        "run.run_id",
        "run.facets.error_message",
    ]
    actual_df, expected_df = (
        df.select(*columns, *map(metric, METRIC_MEMBERS)) for df in (log.read(), events)
    )
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_reads_one_event_per_file_and_skips_malformed_files(spark, tmp_path):
    documents = [
        '{\n "eventType": "FAIL",\n "eventType": "START"\n}',
        '{"eventType": "STA',
        "{}",
        "",
    ]
    for i, document in enumerate(documents):
        (tmp_path / f"{i}.json").write_text(document)
    assert collect_sorted_rows(
        read_events(spark, str(tmp_path), one_per_file=True), "event_type"
    ) == [("START",), (None,)]


def test_collector_errors_do_not_fail_job(spark, tmp_path):
    send = MagicMock(side_effect=[ConnectionError("down"), 500])
    log = EventLog(spark, str(tmp_path), send=send)
    with log.record("load", ["in"], ["out"]):
        pass
    assert [
        json.loads(call.args[0]) for call in send.call_args_list
    ] == read_stored_events(log)


def test_delivery_reports_every_event_without_duplicate_sends(events, tmp_path):
    call_log_path = tmp_path / "calls"

    def send(document, timeout):
        with call_log_path.open("a") as file:
            file.write(f"{timeout}\n")
        return {"START": 200, "COMPLETE": 201, "FAIL": 202}[
            json.loads(document)["eventType"]
        ]

    outcomes_df = deliver_events(events, send, str(tmp_path / "outcomes"), senders=3)
    actual_outcomes = set(
        collect_sorted_rows(
            outcomes_df.join(events, "event_id"),
            events.event_type,
            "status_code",
            "delivered",
        )
    )
    expected_responses = {
        ("START", 200, True),
        ("COMPLETE", 201, True),
        ("FAIL", 202, False),
    }
    assert actual_outcomes == expected_responses | {
        ("complete", None, False),
        (None, None, False),
    }
    assert outcomes_df.count() == events.count()
    assert call_log_path.read_text().split() == ["5.0"] * events.count()


@pytest.mark.parametrize("senders", [None, 1])
def test_send_timeout_does_not_affect_other_events(events, tmp_path, senders):
    def send(document, timeout):
        time.sleep(60 if json.loads(document)["eventType"] == "FAIL" else 0)
        return 200

    slow_df, fast_df = (
        events.where(events.event_type == event_type).limit(1)
        for event_type in ("FAIL", "START")
    )
    outcomes_df = deliver_events(
        slow_df.union(fast_df),
        send,
        str(tmp_path / "outcomes"),
        timeout=0.5,
        senders=senders,
    )
    statuses = collect_sorted_rows(
        outcomes_df.join(events, "event_id"), events.event_type, "status_code"
    )
    assert statuses == [("FAIL", None), ("START", 200)]


def test_http_sender_posts_json_and_returns_success_or_error_status(monkeypatch):
    success_response = MagicMock()
    success_response.__enter__.return_value.status = 201
    urlopen = MagicMock(
        side_effect=[success_response, urllib.error.HTTPError("", 422, "", None, None)]
    )
    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    send = http_sender("http://collector.example/")
    assert [send("{}", 5), send("{}", 5)] == [201, 422]
    request = urlopen.call_args.args[0]
    assert (request.full_url, request.data) == (
        "http://collector.example/api/v1/lineage",
        b"{}",
    )
    assert urlopen.call_args.kwargs == {"timeout": 5}
