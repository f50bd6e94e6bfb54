"""Tests for license detection."""

import random

import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tracemart.llm import licenses
from tracemart.llm.license_templates import TEMPLATES, Template


def test_detects_every_template_at_any_offset_without_python_udfs(spark, python_steps):
    rng, rows, expected = random.Random(1), [], []
    for template in TEMPLATES:
        for offset in (0, 7):
            notice = (
                template.text.upper().replace(" ", "\n * ") if offset else template.text
            )
            expected.append((len(rows), template.license, 1.0))
            rows.append(
                (
                    len(rows),
                    f"{generate_text(rng, offset)} {notice} {generate_text(rng, offset)}",
                )
            )
    rows.append(
        (
            len(rows),
            "The terms of the lease are reserved for the public, and all rights to the software too.",
        )
    )
    matches_df = licenses.find_licenses(create_documents_df(spark, rows))
    assert (
        collect_sorted_rows(matches_df, "doc_id", "license", "containment") == expected
    )
    assert python_steps(matches_df) == []


@pytest.mark.usefixtures("as_if_large")
def test_edited_notices_match_only_at_or_above_containment_threshold(spark):
    rng = random.Random(2)
    notice = " ".join(f"term{number}" for number in range(41))
    variants = [replace_random_words(rng, notice, rng.randrange(8)) for _ in range(300)]
    bigram_sets = [
        set(zip(text.split(), text.split()[1:])) for text in (notice, *variants)
    ]
    containments = [
        (doc_id, len(bigrams & bigram_sets[0]) / 40)
        for doc_id, bigrams in enumerate(bigram_sets[1:])
    ]
    rows = [
        (doc_id, f"{generate_text(rng, doc_id % 9)} {variant} {generate_text(rng, 9)}")
        for doc_id, variant in enumerate(variants)
    ]
    matches_df = licenses.find_licenses(
        create_documents_df(spark, rows), [Template("own", "permissive", notice)]
    )
    assert collect_sorted_rows(matches_df, "doc_id", "containment") == [
        row for row in containments if row[1] >= 0.8
    ]


@pytest.mark.parametrize("probability", [0.9, 0.99, 0.9999])
def test_band_count_is_minimal_for_collision_probability(probability):
    bands = licenses.compute_required_bands(5, 0.8, probability)
    miss_prob = 1 - (4 / 6) ** licenses.ROWS_PER_BAND
    assert 1 - miss_prob ** (bands - 1) < probability <= 1 - miss_prob**bands


def test_report_handles_edge_case_rows_and_multiple_notices(spark):
    multi_notice_row = (
        1,
        "Released under the MIT License. All rights reserved. Licensed under CC BY-SA 4.0.",
    )
    rows = [
        *make_edge_case_rows(),
        multi_notice_row,
        multi_notice_row,
        (2, "All rights reserved. " * 3000),
    ]
    docs = create_documents_df(spark, rows)
    report = collect_sorted_rows(
        licenses.license_report(docs, licenses.find_licenses(docs))
    )
    assert len(report) == len(rows) - 1
    assert [row for row in report if row[1:] != (0, "", "none")] == [
        *[(1, 3, "CC-BY-SA-4.0,LicenseRef-all-rights-reserved,MIT", "restricted")] * 2,
        (2, 3000, "LicenseRef-all-rights-reserved", "restricted"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_detects_notices_in_all_texts_with_duplicate_id(spark):
    permissive = "Released under the MIT License."
    texts = [permissive, f"{permissive} Enjoy!", "Copyright me. All rights reserved."]
    matches_df = licenses.find_licenses(
        create_documents_df(spark, [(1, text) for text in texts])
    )
    assert collect_sorted_rows(matches_df, "doc_id", "license") == [
        (1, "LicenseRef-all-rights-reserved"),
        (1, "MIT"),
    ]


@pytest.mark.parametrize(
    ("rows", "templates"),
    [([], TEMPLATES), ([(1, "free")], [Template("a", "b", "free")])],
)
def test_no_matches_for_empty_input_or_single_word_template(spark, rows, templates):
    assert licenses.find_licenses(create_documents_df(spark, rows), templates).isEmpty()
