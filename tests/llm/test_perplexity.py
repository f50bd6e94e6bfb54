"""Tests for the sharded trigram model, checked against a recursive in-memory reference implementation."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    get_texts_with_ids,
    make_edge_case_rows,
    generate_text,
)
from tracemart.llm import perplexity
from tracemart.llm.text_arrays import TextBlock, text_blocks


class ReferenceModel:
    """Trigram model with interpolated modified Kneser-Ney smoothing, as defined by Chen and Goodman."""

    def __init__(self, texts):
        self.words = {word for text in texts for word in text.encode().lower().split()}
        counts, self.orders = (
            Counter(ngram for text in texts for ngram in self.trigrams(text)),
            [],
        )
        for _ in range(3):
            n = Counter(counts.values())
            discount = [0, 0.5, 1, 1.5]
            if all(n[count] for count in (1, 2, 3, 4)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                discount = [0, *estimates] if min(estimates) > 0 else discount
            totals = defaultdict(int)
            backoff_mass = defaultdict(float)
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discount[min(count, 3)]
            self.orders.insert(0, (counts, discount, totals, backoff_mass))
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        words = [
            word if word in self.words else "unknown"
            for word in text.encode().lower().split()
        ]
        padded = ["start", "start", *words, "end"] if words else []
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 2)
        counts, discount, totals, backoff_mass = self.orders[len(ngram) - 1]
        lower_order_prob = self.probability(ngram[1:])
        count = counts[ngram]
        context = ngram[:-1]
        if context not in totals:
            return lower_order_prob
        return (
            count - discount[min(count, 3)] + backoff_mass[context] * lower_order_prob
        ) / totals[context]

    def perplexity(self, text):
        probabilities = [self.probability(ngram) for ngram in self.trigrams(text)]
        return (
            math.exp(-sum(map(math.log, probabilities)) / len(probabilities))
            if probabilities
            else None
        )


def assert_matches_reference(scored_df, rows, reference):
    expected = {
        doc_id: reference.perplexity(text) or 0
        for doc_id, text in get_texts_with_ids(rows)
    }
    actual = scored_df.collect()
    assert {row.doc_id: row.perplexity or 0 for row in actual} == pytest.approx(
        expected, rel=1e-5
    )
    assert {row.doc_id: row.n_words for row in actual} == {
        i: len(t.encode().split()) for i, t in get_texts_with_ids(rows)
    }


RNG = random.Random(5)
TRAINING_TEXTS = [
    generate_text(RNG, RNG.randrange(1, 300), lang)
    for lang in ("north", "south")
    for _ in range(150)
]


@pytest.fixture(scope="module")
def model(spark):
    return perplexity.train(
        create_documents_df(spark, enumerate([*TRAINING_TEXTS, None, ""])),
        words_per_shard=6000,
    )


def test_reference_probabilities_sum_to_one_for_any_context():
    reference = ReferenceModel(TRAINING_TEXTS)
    for context in [
        ("start", "start"),
        (b"sk", b"sk"),
        (b"sk", b"la"),
        ("unknown", "unknown"),
    ]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "end", "unknown"]
        ) == pytest.approx(1)


def test_sharded_scores_match_reference_including_edge_cases(spark, model):
    rng = random.Random(6)
    rows = [
        *enumerate(
            TRAINING_TEXTS[:20]
            + [generate_text(rng, 80, lang) for lang in ("north", "south", "east") * 9]
        ),
        *make_edge_case_rows(),
    ]
    assert model.shard_count > 5
    assert_matches_reference(
        perplexity.compute_perplexities(create_documents_df(spark, rows), model),
        rows,
        ReferenceModel(TRAINING_TEXTS),
    )


@pytest.mark.usefixtures("as_if_large")
def test_replicating_hot_bigram_shard_preserves_scores(spark, model):
    rng = random.Random(7)
    rows = [(doc_id, "sk " * 20 + generate_text(rng, 10)) for doc_id in range(1000)]
    scored_df = perplexity.compute_perplexities(
        create_documents_df(spark, rows), model, passes=1, words_per_task=3000
    )
    assert_matches_reference(scored_df, rows, ReferenceModel(TRAINING_TEXTS))


@pytest.mark.parametrize("trusted", [["a b a b c a", "b a d"], []])
def test_handles_sparse_training_data_and_words_outside_broadcast_vocabulary(
    spark, trusted
):
    rows = [(1, "a b c"), (2, "e e a")]
    model = perplexity.train(
        create_documents_df(spark, enumerate(trusted)), max_words=2
    )
    assert_matches_reference(
        perplexity.compute_perplexities(create_documents_df(spark, rows), model),
        rows,
        ReferenceModel(trusted),
    )


@pytest.mark.usefixtures("as_if_large")
def test_rare_words_keep_separate_counts_across_shards(spark):
    rng = random.Random(9)
    rows = [
        *enumerate(
            TRAINING_TEXTS[:20]
            + [generate_text(rng, 80, lang) for lang in ("north", "south", "east") * 9]
        ),
        *make_edge_case_rows(),
    ]
    model = perplexity.train(
        create_documents_df(spark, enumerate(TRAINING_TEXTS)),
        max_words=30,
        words_per_shard=6000,
    )
    assert_matches_reference(
        perplexity.compute_perplexities(
            create_documents_df(spark, rows), model, passes=2
        ),
        rows,
        ReferenceModel(TRAINING_TEXTS),
    )


def test_only_rare_training_words_are_encoded_as_hashes(spark):
    vocabulary = perplexity.train(
        create_documents_df(spark, [(1, "a a a b b c d")]), max_words=2
    ).vocabulary
    (*_, word_ids), _ = vocabulary.trigrams(
        TextBlock.of(pa.array(["a c never d seen"]))
    )
    assert (word_ids[1:-1] < 0).tolist() == [False, True, False, True, False]


def test_arrow_batch_size_is_bounded(spark, monkeypatch):
    def size_checked_text_blocks(batches):
        for batch in batches:
            if batch.nbytes > 2**22:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from text_blocks([batch])

    monkeypatch.setattr(perplexity, "text_blocks", size_checked_text_blocks)
    monkeypatch.setattr("tracemart.llm.tables._SMALL_BYTES_PER_CORE", 0)
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    text_expr = "repeat(repeat('w', 500) || id || ' ', 100) AS text"
    docs = spark.range(0, 200, numPartitions=1).selectExpr(
        "id AS doc_id", text_expr, "'north' AS lang"
    )
    assert (
        collect_sorted_rows(
            perplexity.compute_perplexities(docs, perplexity.train(docs)), "n_words"
        )
        == [(100,)] * 200
    )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_large_shards_are_stored_in_separate_uncompressed_row_groups(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    text_expr = "array_join(transform(sequence(1, 1000), place -> string(hash(id, place) % 30000)), ' ') AS text"
    model = perplexity.train(
        spark.range(600).selectExpr("id AS doc_id", text_expr), words_per_shard=2**18
    )
    (file,) = model.shards.inputFiles()
    metadata = pq.read_metadata(file)
    row_groups = list(map(metadata.row_group, range(metadata.num_row_groups)))
    assert [(group.num_rows, group.column(1).compression) for group in row_groups] == [
        (1, "UNCOMPRESSED")
    ] * 3


def test_merging_counts_has_bounded_peak_memory():
    rng = np.random.default_rng(1)
    chunks = (list(rng.integers(1, 2**20, (4, 2**15))) for _ in range(40))
    tracemalloc.start()
    try:
        totals = perplexity._sum_by_key(chunks, 3)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(totals[0]) == 40 * 2**15
    assert peak < 2.25 * sum(column.nbytes for column in totals)


def test_per_language_thresholds_reject_noisy_text(spark, model):
    rng = random.Random(8)
    # The noisy documents are synthetic: ordinary text with symbols appended to each word.
    rows = [
        (doc_id, generate_text(rng, 200, lang), lang)
        for doc_id, lang in enumerate(("north", "south") * 45)
    ]
    rows += [
        (100 + n, generate_text(rng, 200, lang).replace(" ", "$$ "), lang)
        for n, _, lang in rows[:10]
    ]
    rows += [(200, generate_text(rng, 50, "east"), None), (201, None, "north")]
    results = perplexity.apply_thresholds(
        perplexity.compute_perplexities(
            create_documents_df(spark, rows), model, passes=1
        )
    ).collect()
    assert {row.doc_id for row in results if not row.keep} == {*range(100, 110), 201}
    for lang in ("north", "south", None):
        lang_rows = [row for row in results if row.lang == lang and row.perplexity]
        assert lang_rows[0].threshold == pytest.approx(
            np.quantile([row.perplexity for row in lang_rows], 0.9)
        )


def test_handles_empty_input(spark, model):
    assert (
        collect_sorted_rows(
            perplexity.apply_thresholds(
                perplexity.compute_perplexities(
                    create_documents_df(spark, []), model, passes=1
                )
            )
        )
        == []
    )
