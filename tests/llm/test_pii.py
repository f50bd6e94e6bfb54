"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tracemart.llm import pii
from tracemart.llm.pii_seeds import find_seeds


def find_reference_seeds(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        return (
            sum(
                sum(divmod(digit * (1 + n % 2), 10))
                for n, digit in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    )


def test_seed_rules_match_reference_regexes():
    rng, kinds = random.Random(1), set()
    fragments = [
        *"@@..++--  ()a_%\n0179",
        "0255",
        "256",
        "1.2",
        "a@b.c",
        "4111 1111 1111 1111",
        "000000",
        "+1 (555) 010",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert sorted(find_seeds(text.encode())) == (
            expected := find_reference_seeds(text)
        ), text
        kinds |= {kind for kind, *_ in expected}
    assert kinds == {"email", "ip", "card", "phone"}


@pytest.mark.parametrize("run", [b"a", b"7", b"a@", b"=a", b"+1", b"0.", b"a-@a-"])
def test_avoids_quadratic_time_on_repetitive_input(run):
    assert {kind for kind, *_ in find_seeds(run * 300_000)} <= {"ip"}


def collect_pii_values(docs, findings):
    joined_df = findings.spans.join(docs.select("doc_id", "text"), "doc_id")
    return set(
        collect_sorted_rows(
            joined_df.selectExpr(
                "kind", "substring(text, int(start) + 1, int(end - start))"
            )
        )
    )


@pytest.mark.usefixtures("as_if_large")
def test_pattern_bootstrapping_discovers_identifiers_iteratively(spark):
    rng = random.Random(2)
    handles = [f"KX-{n}7731" for n in range(8)]
    badges = ["ZZ/40017", "ZZ/40018"]
    sentences = [f"reach me at user{n}@example.org" for n in range(30)] + [
        f"reach me at {name}" for name in handles
    ]
    sentences += [f"member badge: {name}" for name in handles + badges]
    sentences += [f"the host{n}@example.org" for n in range(30)] + [
        "the A380-800",
        "order number 99887766",
    ]
    sentences += [
        f"{word} {generate_text(rng, 2)}" for word in ("the", "at") for _ in range(200)
    ]
    docs = create_documents_df(
        spark,
        [
            (n, f"{generate_text(rng, 9)} {text} {generate_text(rng, 60)}")
            for n, text in enumerate(sentences)
        ],
    )

    findings = pii.find_personal_data(docs)
    assert {
        value for kind, value in collect_pii_values(docs, findings) if kind != "email"
    } == {*handles, *badges}
    confidence = dict(findings.patterns.collect())
    assert confidence.keys() == {"me at _", "badge _", "member badge _"}
    assert 1 > confidence["me at _"] > confidence["badge _"]

    first_iteration_values = collect_pii_values(
        docs, pii.find_personal_data(docs, max_iterations=1)
    )
    assert {
        value for kind, value in first_iteration_values if kind == "identifier"
    } == set(handles)


def test_bootstrapping_finds_all_identifiers_in_long_chain(spark):
    groups = [[f"user{n}@example.org" for n in range(3)]]
    groups += [[f"KX-{step}77{n}" for n in range(3)] for step in range(7)]
    links = zip("abcdefg", groups, groups[1:])
    texts = [
        f"{word} {value} after{word}"
        for word, known, new in links
        for value in [*known * 30, *new]
    ]
    docs = create_documents_df(spark, enumerate(texts))
    identifiers = {
        value
        for kind, value in collect_pii_values(docs, pii.find_personal_data(docs))
        if kind == "identifier"
    }
    assert identifiers == {value for group in groups[1:] for value in group}


def test_handles_edge_case_rows_unicode_offsets_and_overlapping_spans(spark):
    redacted_by_text = {
        "\N{ROCKET}é a@b.cd ü 10.0.0.1.": "\N{ROCKET}é [EMAIL] ü [IP].",
        "+1.22.133.244 or 4111-1111-1111-1111, not 4111-1111-1111-1112": "[PHONE] or [CARD], not 4111-1111-1111-1112",
        'API_KEY = "0123456789abcdef0123" x = 0123456789abcdefabcd': 'API_KEY = "[SECRET]" x = 0123456789abcdefabcd',
        "w" * 600_000 + " me@example.org": "w" * 600_000 + " [EMAIL]",
    }
    rows = [
        *make_edge_case_rows(),
        *((1, text) for text in redacted_by_text),
        (1, next(iter(redacted_by_text))),
    ]
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    spans_df = pii.find_personal_data(docs).spans

    doc_rows = pii.collect_spans_by_document(docs, spans_df).collect()
    assert len(doc_rows) == len(rows) - 1
    spans_per_doc = [
        [(span.kind, span.start, span.end) for span in row.spans] for row in doc_rows
    ]
    assert spans_per_doc.count([("email", 3, 9), ("ip", 12, 20)]) == 2

    redacted_df = pii.redact(docs, spans_df)
    expected_df = create_documents_df(
        spark,
        [
            (row[0], redacted_by_text.get(row[1], row[1]), *row[2:])
            for row in rows
            if row[0] is not None
        ],
    )
    assert redacted_df.dtypes == docs.dtypes
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        expected_df.withColumn("n_chars", F.length("text"))
    )


def test_handles_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert pii.redact(docs, pii.find_personal_data(docs).spans).isEmpty()
