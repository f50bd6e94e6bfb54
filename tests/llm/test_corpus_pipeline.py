"""Pipeline tests on a corpus with injected cases. The email address and the benchmark item are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    LANGUAGES,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tracemart.llm.tables import store

RNG = random.Random(1)
BENCHMARK_ITEM = generate_text(RNG, 30)
CLEAN_ROWS = [
    (n, generate_text(RNG, 200, LANGUAGES[n % 3]), LANGUAGES[n % 3], "ab"[n % 2])
    for n in range(120)
]
INJECTED_ROWS = [
    (200, CLEAN_ROWS[0][1], "north", "a"),
    (201, replace_random_words(RNG, CLEAN_ROWS[3][1], 2), "north", "a"),
    (
        202,
        f"{generate_text(RNG, 99)} {BENCHMARK_ITEM} {generate_text(RNG, 99)}",
        "north",
        "a",
    ),
    (203, f"{generate_text(RNG, 99)} someone@example.org", "north", "a"),
]


def data_folder(spark, folder, rows):
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_or_modifies_only_expected_documents(spark, tmp_path):
    folder = data_folder(
        spark, tmp_path, CLEAN_ROWS + INJECTED_ROWS + make_edge_case_rows()
    )
    docs = source_df = spark.read.parquet(f"{folder}/documents.parquet")
    texts, affected_ids = dict(collect_sorted_rows(docs, "doc_id", "text")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, previous_texts = store(stage(spark, docs, folder)).rows, texts
        texts = dict(collect_sorted_rows(docs, "doc_id", "text"))
        affected_ids[name] = {
            doc_id
            for doc_id, text in previous_texts.items()
            if texts.get(doc_id, 0) != text
        }
        assert docs.dtypes == source_df.dtypes

    # These three texts have letters but belong to no language, so they may or may not pass the confidence threshold.
    assert affected_ids.pop("language_id") - {10_003, 10_005, 10_006} == {
        None,
        10_000,
        10_001,
        10_002,
        10_004,
    }
    assert affected_ids == {
        "near_duplicates": {200, 201, 10_008},
        "decontamination": {202},
        "personal_data": {203},
    }
    assert texts[203].endswith(" [EMAIL]")
    assert docs.where("n_chars = length(text)").count() == len(texts)


def test_mix_matches_source_weights(spark, tmp_path):
    mix_df = corpus_pipeline.run(
        spark, data_folder(spark, tmp_path, CLEAN_ROWS + INJECTED_ROWS[:3])
    )
    assert dict(mix_df.groupBy("source").count().collect()) == pytest.approx(
        {"a": 120 * 5 / 7, "b": 120 * 2 / 7}, abs=1
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, data_folder(spark, tmp_path, [])).isEmpty()
