"""Tests for the text queries on the sample tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, connect, collect_sorted_rows
from tests.llm.test_pii import find_reference_seeds
from tracemart.llm import queries
from tracemart.llm.pii_seeds import BASE_KINDS
from tracemart.llm.tables import read_table
from tracemart.sql_statements import build_statement


def run_reference_sql(sql, data_dir):
    with connect(data_dir) as conn:
        return sorted(conn.sql(sql).fetchall())


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.repeated_text])
def test_query_matches_reference_sql(spark, sample_data, query):
    assert_matches_sql(
        query(spark, sample_data), build_statement(query.__name__), sample_data
    )


def test_language_accuracy_on_held_out_documents(spark, sample_data):
    predictions_df = queries.document_languages(spark, sample_data).join(
        read_table(spark, sample_data, "documents"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .agg(F.avg(F.expr("int(lang = lang_pred)")))
        .first()[0]
        > 0.97
    )


def test_low_quality_documents_have_higher_drop_rate(spark, sample_data):
    scored_df = queries.text_quality(spark, sample_data).join(
        read_table(spark, sample_data, "labels"), "doc_id"
    )
    untrusted_df = scored_df.where("quality = 0 OR toxic = 1")
    drop_rates = dict(
        untrusted_df.groupBy("quality").agg(F.avg(F.expr("int(NOT keep)"))).collect()
    )
    assert drop_rates[0] > 0.4
    assert drop_rates[1] < 0.1


def test_flags_documents_containing_benchmark_items_as_contaminated(spark, sample_data):
    reference_sql = """WITH plain AS (
            SELECT doc_id, item_id, regexp_replace(lower(text), '[^\\pL\\pN]+', '', 'g') AS letters
            FROM (FROM documents UNION ALL BY NAME FROM benchmark)
        )
        SELECT DISTINCT document.doc_id FROM plain document JOIN plain item ON contains(document.letters, item.letters)
        WHERE document.doc_id IS NOT NULL AND item.item_id IS NOT NULL"""
    contaminated_df = queries.benchmark_contamination(spark, sample_data).where(
        "contaminated"
    )
    assert collect_sorted_rows(contaminated_df, "doc_id") == run_reference_sql(
        reference_sql, sample_data
    )


def test_licensed_documents_match_keyword_search(spark, sample_data):
    reference_sql = "SELECT doc_id FROM documents WHERE regexp_matches(lower(text), 'license|rights')"
    licensed_df = queries.document_licenses(spark, sample_data).where("n_notices > 0")
    assert collect_sorted_rows(licensed_df, "doc_id") == run_reference_sql(
        reference_sql, sample_data
    )


def test_pii_spans_match_reference_regexes(spark, sample_data):
    texts = dict(run_reference_sql("SELECT doc_id, text FROM documents", sample_data))
    results = queries.personal_data(spark, sample_data).collect()
    assert len(results) == len(texts)
    for row in results:
        seeds = sorted(
            find_reference_seeds(texts[row.doc_id]),
            key=lambda seed: (seed[1], BASE_KINDS.index(seed[0])),
        )
        spans = [":".join(map(str, seed)) for seed in seeds]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(seed[0] == kind for seed in seeds) for kind in BASE_KINDS
        ]
        assert set(spans) <= set(row.spans.split(","))


def test_source_totals_are_within_tolerance_of_targets(spark, sample_data):
    source_totals = (
        queries.source_mix(spark, sample_data)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert all(
        sampled_words == pytest.approx(target, rel=0.02)
        for _, target, sampled_words in source_totals
    )
