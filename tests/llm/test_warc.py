"""Exact round-trip tests for WARC archives. All records and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import sort_rows, collect_sorted_rows
from tracemart.llm import warc
from tracemart.sources.local_rows import create_local_df

DATE = "2024-01-01T00:00:00Z"


def record(record_id, block):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n"
    )
    header += (
        f"WARC-Target-URI:\r\n urn:{record_id}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


BLOCKS = [
    b"",
    b"plain",
    record(9, b"a record within a record"),
    b"\r\n\r\n",
    random.Random(1).randbytes(2_500_000),
]
RECORDS = [record(record_id, block) for record_id, block in enumerate(BLOCKS)]
WARC_BYTES = b"".join(RECORDS)


def run_normalization(spark, tmp_path, files):
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    results = warc.normalize_archives(
        warc.list_archives(spark, str(tmp_path / "in")), str(tmp_path / "out put")
    ).collect()
    return {Path(result.source).name: result for result in results}


def read_indexed_records(result):
    """Read and decompress an archive's records using its sidecar index, as an external reader would."""
    path = result.path.removeprefix("file:")
    archive = Path(path).read_bytes()
    entries = map(json.loads, Path(path + warc.INDEX_SUFFIX).read_text().splitlines())
    return [
        gzip.decompress(archive[entry["offset"] :][: entry["length"]])
        for entry in entries
    ]


def test_normalizes_any_gzip_layout_to_one_member_per_record(spark, tmp_path):
    files = {
        "whole 100%.warc.gz": gzip.compress(WARC_BYTES, 1),
        "plain.warc": WARC_BYTES,
        "pieces.warc.gz": gzip.compress(WARC_BYTES[:150])
        + gzip.compress(WARC_BYTES[150:], 1),
    }
    results = run_normalization(spark, tmp_path, files)
    assert results.keys() == files.keys()
    for result in results.values():
        assert (result.records, result.damage, read_indexed_records(result)) == (
            len(RECORDS),
            None,
            RECORDS,
        )
        assert (
            gzip.decompress(Path(result.path.removeprefix("file:")).read_bytes())
            == WARC_BYTES
        )

    index_df = warc.read_index(spark, str(tmp_path / "out put"))
    assert sorted(
        row.payload for row in warc.read_records(index_df, split_bytes=200).collect()
    ) == sorted(BLOCKS * 3)
    assert (
        collect_sorted_rows(
            warc.read_records(index_df.where("url = 'urn:1'")), "payload"
        )
        == [(b"plain",)] * 3
    )


def test_corrupt_archive_keeps_complete_records_without_failing_other_archives(
    spark, tmp_path
):
    files = {
        "cut.warc.gz": gzip.compress(WARC_BYTES, 1)[:-999_999],
        "cut.warc": WARC_BYTES[:-999_999],
        "junk.warc": RECORDS[0] + b"junk",
        "no-length.warc": RECORDS[0] + b"WARC/1.0\r\n\r\n",
        "empty.warc.gz": gzip.compress(b""),
    }
    results = run_normalization(spark, tmp_path, files)
    assert [results[name].records for name in files] == [4, 4, 1, 1, 0]
    assert [name for name, result in results.items() if not result.damage] == [
        "empty.warc.gz"
    ]
    assert all(
        read_indexed_records(result) == RECORDS[: result.records]
        for result in results.values()
    )


def test_normalization_is_idempotent(spark, tmp_path):
    run_normalization(spark, tmp_path, {"a.warc": b"".join(RECORDS[:3])})
    original_files = {
        path: path.read_bytes() for path in (tmp_path / "out put").iterdir()
    }
    archives_df = warc.list_archives(spark, str(tmp_path / "in"))
    warc.normalize_archives(
        archives_df.union(archives_df).union(spark.sql("SELECT NULL")),
        str(tmp_path / "out put"),
    )
    assert {
        path: path.read_bytes() for path in (tmp_path / "out put").iterdir()
    } == original_files


PAGES = [
    (
        page_id,
        f"http://example.org/{page_id}",
        "<p>hot</p>" if page_id % 3 else f"é{page_id}",
    )
    for page_id in range(90)
]
PAGES += [
    (-1, None, None),
    (100, "a\r\nWARC-Type: x", ""),
    (101, "ü", WARC_BYTES[:400].decode("latin-1")),
    (None, "u", "h"),
]
PAGES += [
    (102, "", "long " * 400_000),
    *[(103, "twice", "<p>twice</p>")] * 2,
    (104, "again", "<p>twice</p>"),
]


@pytest.mark.parametrize(
    ("pages", "min_revisit_bytes"), [(PAGES, 0), (PAGES, 11), ([], 0)]
)
def test_pages_round_trip_through_archives(spark, tmp_path, pages, min_revisit_bytes):
    page_dicts = (dict(zip(("page_id", "url", "html"), page)) for page in pages)
    pages_df = create_local_df(
        spark, page_dicts, "page_id long, url string, html string"
    ).withColumn("digest", F.lit("extra"))
    archives_df = warc.archive_pages(
        pages_df,
        str(tmp_path / "whole"),
        DATE,
        min_revisit_bytes,
        archive_bytes=500_000,
    )
    warc.normalize_archives(archives_df, str(tmp_path / "split"))
    captures_df = warc.extract_page_captures(
        warc.read_records(warc.read_index(spark, str(tmp_path / "split")))
    )

    payloads = [
        (page_id, (html or "").encode())
        for page_id, _, html in pages
        if page_id is not None
    ]
    expected = []
    for page_id, payload in payloads:
        first_id = min(
            other_id for other_id, other_payload in payloads if other_payload == payload
        )
        type_and_ref = (
            ("revisit", first_id)
            if first_id < page_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert collect_sorted_rows(captures_df) == sort_rows(expected)


@pytest.mark.parametrize("html", ["'one and the same'", "string(id)"])
def test_skewed_page_id_is_distributed_across_archives(spark, tmp_path, html):
    pages_df = spark.range(2000, numPartitions=40).selectExpr(
        "1L AS page_id", "'urn:hot' AS url", f"{html} AS html"
    )
    archives_df = warc.archive_pages(
        pages_df, str(tmp_path / "whole"), DATE, archive_bytes=150_000
    )
    record_counts = [
        result.records
        for result in warc.normalize_archives(
            archives_df, str(tmp_path / "split")
        ).collect()
    ]
    assert sum(record_counts) == 2000
    assert max(record_counts) < 700
