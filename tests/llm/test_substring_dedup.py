"""Tests for substring deduplication, checked against a brute-force index of all byte windows."""

import random
from itertools import groupby

import pytest

from tests.comparison import sort_rows
from tests.llm.corpus import (
    create_documents_df,
    get_texts_with_ids,
    make_edge_case_rows,
    generate_text,
)
from tracemart.llm.substring_dedup import remove_repeated_text


def brute_force_dedup(rows, length):
    texts = [(doc_id, text.encode()) for doc_id, text in get_texts_with_ids(rows)]
    first_doc_by_window = {}
    for doc_id, text in sorted(texts):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_doc_by_window[text[start : start + length]] < doc_id:
                duplicate_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], deduplicated


def removed(spark, rows, **kwargs):
    results = remove_repeated_text(create_documents_df(spark, rows), **kwargs).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    )


def make_overlapping_texts(count):
    """Yield (doc_id, text) rows built from roughly 50-byte slices of a common text. A third share one passage."""
    rng = random.Random(1)
    pool = generate_text(rng, 1500)
    shared_passage = generate_text(rng, 30, "east")
    for doc_id in rng.sample(range(count), count):
        fragments = [
            pool[(start := rng.randrange(len(pool))) : start + rng.randrange(30, 80)]
            for _ in range(5)
        ]
        fragments.insert(
            rng.randrange(5),
            shared_passage if doc_id % 3 == 0 else "ab" * rng.randrange(40),
        )
        yield doc_id, "".join(fragments)


@pytest.mark.parametrize(
    ("length", "bucket_bytes"),
    [(50, 2**22), (50, 2000), (7, 5000), (1, 5000), (130, 5000)],
)
def test_removes_duplicate_windows_regardless_of_bucket_boundaries(
    spark, length, bucket_bytes
):
    rows = list(make_overlapping_texts(300))
    assert removed(spark, rows, length=length, bucket_bytes=bucket_bytes) == sort_rows(
        brute_force_dedup(rows, length)
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    longest = max((text for _, text in get_texts_with_ids(rows)), key=len)
    rows += [
        (20_000, "w" * 49),
        (20_001, "w" * 50),
        (20_002, longest[::-1][:99] + longest[400_000:600_000]),
    ]
    assert removed(spark, rows, bucket_bytes=30_000) == sort_rows(
        brute_force_dedup(rows, 50)
    )


def test_ignores_matches_spanning_document_boundaries_or_within_one_document(spark):
    first = "abcdefghijklmnopqrstuvwxyz0123"
    second = "ABCDEFGHIJKLMNOPQRSTUVWXYZ4567"
    rows = [
        (1, first),
        (2, second),
        (3, (first + second) * 2),
        (4, f"<{first}{second[:20]}>"),
    ]
    assert [row[2] for row in removed(spark, rows)] == [[], [], [], [(1, 51)]]


def test_removes_spans_per_row_for_duplicate_ids(spark):
    rows = [(1, "abcdef"), (2, "--abcdef"), (2, "xyz")]
    assert [row[3] for row in removed(spark, rows, length=6)] == [
        b"abcdef",
        b"xyz",
        b"--",
    ]


def test_handles_skewed_doc_id(spark):
    rows = [
        (doc_id if doc_id % 3 else 100, text)
        for doc_id, text in make_overlapping_texts(300)
    ]
    assert removed(spark, rows * 2, bucket_bytes=5000) == sort_rows(
        brute_force_dedup(rows * 2, 50)
    )


def test_aggregates_spans_once_for_duplicate_rows(spark, stored_sizes):
    text = generate_text(random.Random(2), 100)
    span_table_sizes = []
    for num_copies in (2, 500):
        rows = [(1, text), *[(2, f"{text}.")] * num_copies]
        assert removed(spark, rows) == sort_rows(brute_force_dedup(rows, 50))
        span_table_sizes.append(stored_sizes["doc_id", "variant", "found"])
    assert span_table_sizes[0] == span_table_sizes[1]


def test_handles_empty_input(spark):
    assert removed(spark, []) == []
