"""Tests for the byte-level language classifier: gradient checks and held-out accuracy."""

import random
from dataclasses import replace

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    LANGUAGES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tracemart.llm import language_id


def make_labelled_rows(seed, count):
    rng = random.Random(seed)
    languages = rng.choices(LANGUAGES, [10, 3, 1], k=count)
    return [
        (doc_id, generate_text(rng, rng.randrange(3, 300), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def network(spark):
    return language_id.train(
        create_documents_df(spark, make_labelled_rows(1, 300) + make_edge_case_rows()),
        max_documents=150,
        steps=150,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial = language_id.LanguageNetwork.untrained("abc", rng)
    network = replace(
        initial,
        **{
            name: vars(initial)[name].astype(float)
            for name in vars(initial).keys() - {"languages"}
        },
    )
    windows = rng.integers(257, size=(language_id.WINDOW_BYTES + 3, 5))
    labels = rng.integers(3, size=5)
    for weight, gradient in zip(network.weights, network.gradients(windows, labels)[1]):
        delta = (
            1e-7 * rng.normal(size=weight.shape) * ((weight != 0) | (weight.ndim == 1))
        )
        loss_before = network.gradients(windows, labels)[0]
        weight += delta
        assert network.gradients(windows, labels)[0] - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_held_out_accuracy(spark, network):
    rows = make_labelled_rows(2, 300)
    unlabelled_df = create_documents_df(spark, [row[:2] for row in rows])
    predicted = dict(
        collect_sorted_rows(
            language_id.identify_languages(unlabelled_df, network),
            "doc_id",
            "lang_pred",
        )
    )
    assert sum(predicted[doc_id] == lang for doc_id, _, lang in rows) >= 297


def test_prediction_uses_full_text(spark, network):
    rng = random.Random(3)
    text = f"{generate_text(rng, 3000, 'south')} {generate_text(rng, 9000, 'north')}"
    (prediction,) = language_id.identify_languages(
        create_documents_df(spark, [(1, text)]), network
    ).collect()
    assert (prediction.lang_pred, prediction.score) == (
        "north",
        pytest.approx(0.77, abs=0.04),
    )


def test_training_is_independent_of_partitioning(spark):
    docs = create_documents_df(spark, make_labelled_rows(4, 60))
    first_model, second_model = (
        language_id.train(docs.repartition(num_partitions), max_documents=30, steps=5)
        for num_partitions in (1, 5)
    )
    assert all(map(np.array_equal, first_model.weights, second_model.weights))


def test_handles_edge_case_rows(spark, network):
    docs = create_documents_df(spark, make_edge_case_rows())
    ids_without_letters = [10_000, 10_001, 10_002, 10_004]
    predictions = collect_sorted_rows(language_id.identify_languages(docs, network))
    assert len(predictions) == len(make_edge_case_rows()) - 1
    assert [row for row in predictions if row[1] not in LANGUAGES] == [
        (doc_id, "und", 0.0) for doc_id in ids_without_letters
    ]
    assert all(0 <= score <= 1 for *_, score in predictions)
    filtered_df = language_id.filter_by_language(
        docs, network, min_score=0.99, languages=["south"]
    )
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [(10_007,), (10_008,)]


def test_handles_no_labels_single_label_and_empty_input(spark, network):
    docs = create_documents_df(spark, [(1, "some text"), (2, "42")])
    no_label_model = language_id.train(docs)
    assert collect_sorted_rows(
        language_id.identify_languages(docs, no_label_model)
    ) == [(1, "und", 0.0), (2, "und", 0.0)]
    assert collect_sorted_rows(
        language_id.filter_by_language(docs, no_label_model), "doc_id"
    ) == [(1,)]
    single_label_model = language_id.train(
        create_documents_df(spark, [(1, "text", "only")])
    )
    assert collect_sorted_rows(
        language_id.identify_languages(docs, single_label_model)
    ) == [(1, "only", 1.0), (2, "und", 0.0)]
    assert language_id.identify_languages(
        create_documents_df(spark, []), network
    ).isEmpty()
