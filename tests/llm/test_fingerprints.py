"""Tests for Order MinHash, checked against the exact collision probability that it estimates."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tracemart.llm import fingerprints


def collision_probability(text_a, text_b):
    """Return the fraction of all pairs of occurrence-indexed 2-mers that appear in both texts in the same order."""

    def get_kmer_positions(text):
        words = [*text.split(), ""]
        occurrences = Counter()
        positions = {}
        for index in range(len(words)):
            occurrences[kmer := tuple(words[index : index + 2])] += 1
            positions[kmer, occurrences[kmer]] = index
        return positions

    a = get_kmer_positions(text_a)
    b = get_kmer_positions(text_b)
    num_concordant = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    return num_concordant / (len(a | b) * (len(a | b) - 1) / 2)


def compute_similarities(spark, pairs, **options):
    df = spark.createDataFrame(
        [(index, *pair) for index, pair in enumerate(pairs)],
        "n int, a string, b string",
    )
    first_signature_df = fingerprints.with_signature(
        df, text="a", **options
    ).withColumnRenamed("signature", "own")
    signatures_df = fingerprints.with_signature(first_signature_df, text="b", **options)
    return [
        similarity
        for _, similarity in collect_sorted_rows(
            signatures_df.select(
                "n", fingerprints.signature_similarity("own", "signature")
            )
        )
    ]


def test_similarity_estimates_exact_collision_probability(spark):
    rng, trials = random.Random(1), 25
    transforms = {
        "same": lambda text: text,
        "few edits": lambda text: replace_random_words(rng, text, 4),
        "many edits": lambda text: replace_random_words(rng, text, 25),
        "halves swapped": lambda text: " ".join(text.split()[75:] + text.split()[:75]),
        "said twice": lambda text: f"{text} {text}",
        "unrelated": lambda text: generate_text(rng, 150, "south"),
    }
    pairs = [
        (text := generate_text(rng, 150), transform(text))
        for transform in transforms.values()
        for _ in range(trials)
    ]
    estimated = compute_similarities(spark, pairs)
    exact = [collision_probability(*pair) for pair in pairs]
    means = {}
    for index, name in enumerate(transforms):
        means[name] = sum(estimated[index * trials :][:trials]) / trials
        assert means[name] == pytest.approx(
            sum(exact[index * trials :][:trials]) / trials, abs=0.05
        ), name
    assert (
        1
        == means["same"]
        > means["few edits"]
        > means["halves swapped"]
        > means["said twice"]
        > means["unrelated"]
    )


def test_longer_tuples_are_more_sensitive_to_order(spark):
    rng = random.Random(2)
    words = generate_text(rng, 500).split()
    shuffled_pairs = [(" ".join(words), " ".join(rng.sample(words, len(words))))]
    similarities = [
        compute_similarities(spark, shuffled_pairs, k=1, tuple_size=size, tuples=256)[0]
        for size in (1, 2, 4)
    ]
    assert 1 == similarities[0] > similarities[1] > similarities[2]


def test_handles_edge_case_rows_without_python_udfs(spark, python_steps):
    rows = make_edge_case_rows()
    fingerprints_df = fingerprints.fingerprint_documents(
        create_documents_df(spark, rows)
    )
    fingerprint_by_id = dict(
        collect_sorted_rows(fingerprints_df, "doc_id", "fingerprint")
    )
    assert (
        fingerprints_df.where(F.col("fingerprint").rlike("^[0-9a-f]{512}$")).count()
        == len(rows) - 1
    )
    assert (
        fingerprint_by_id[10_000]
        == fingerprint_by_id[10_001]
        == fingerprint_by_id[10_002]
    )
    assert fingerprint_by_id[10_007] == fingerprint_by_id[10_008]
    assert len(set(fingerprint_by_id.values())) == len(fingerprint_by_id) - 3
    assert python_steps(fingerprints_df) == []


def test_preserves_extra_columns_with_conflicting_names_on_empty_input(spark):
    docs = create_documents_df(spark, [])
    signatures_df = fingerprints.with_signature(docs)
    assert signatures_df.columns == [
        *docs.drop("text", "signature").columns,
        "signature",
    ]
    assert signatures_df.isEmpty()
