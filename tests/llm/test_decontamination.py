"""Tests for benchmark decontamination, using a synthetic benchmark."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    get_texts_with_ids,
    make_edge_case_rows,
    generate_text,
)
from tracemart.llm import decontamination, tables


def create_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").withColumn(
        "pairs", F.lit("extra")
    )


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def test_simhash_is_bitwise_majority_of_window(spark):
    rng = random.Random(1)
    windows = [
        [to_signed_int64(rng.getrandbits(64)) for _ in range(size)]
        for size in [*decontamination.STRIDES] * 5
    ]
    df = spark.createDataFrame([(window,) for window in windows], "window array<long>")
    for window, simhash in decontamination.with_simhash(df, "window").collect():
        majority_bits = (
            2 * sum(value >> bit & 1 for value in window) > len(window)
            for bit in range(64)
        )
        assert simhash == to_signed_int64(
            sum(is_set << bit for bit, is_set in enumerate(majority_bits))
        )


@pytest.mark.parametrize(("radius", "blocks"), [(7, 4), (3, 4), (8, 3), (1, 2)])
def test_simhashes_within_hamming_radius_share_a_block_key(spark, radius, blocks):
    rng, pairs = random.Random(2), []
    for _ in range(500):
        bits = rng.getrandbits(64)
        pairs.append(
            (
                to_signed_int64(bits),
                to_signed_int64(
                    bits ^ sum(1 << bit for bit in rng.sample(range(64), radius))
                ),
                11,
            )
        )
    df = spark.createDataFrame(pairs, "simhash long, other long, size int")
    indexed_df = df.withColumn(
        "listed", decontamination.block_keys(blocks, radius // blocks)
    )
    probed_df = indexed_df.withColumn("simhash", F.col("other")).withColumn(
        "asked", decontamination.block_keys(blocks)
    )
    assert probed_df.where(F.arrays_overlap("listed", "asked")).count() == len(pairs)


def test_finds_items_of_any_length_at_any_offset_without_python_udfs(
    spark, python_steps
):
    rng = random.Random(3)
    items = {
        length: replace_random_words(rng, generate_text(rng, length, "south"), 2)
        for length in [*range(2, 42), 300]
    }
    rows = [(doc_id, generate_text(rng, 200, "south")) for doc_id in range(50)]
    expected = []
    for length, item in items.items():
        for offset in range(9):
            copy = item.upper().replace(" ", "!!\n") if offset % 2 else item
            expected.append((len(rows), length, 1.0))
            rows.append(
                (
                    len(rows),
                    f"{generate_text(rng, offset)} {copy} {generate_text(rng, offset * 7 % 5)}",
                )
            )
    matches_df = decontamination.find_benchmark_matches(
        create_documents_df(spark, rows), create_benchmark_df(spark, items.items())
    )
    assert (
        collect_sorted_rows(matches_df, "doc_id", "item_id", "similarity") == expected
    )
    assert python_steps(matches_df) == []


@pytest.mark.usefixtures("as_if_large")
def test_edited_and_truncated_copies_have_exact_weighted_similarity(spark):
    rng = random.Random(4)
    template = generate_text(rng, 16, "east")
    items = [f"{template} {generate_text(rng, 40, 'south')}" for _ in range(20)]
    copies = [
        replace_random_words(rng, item, 2) if index % 2 else item.rsplit(" ", 9)[0]
        for index, item in enumerate(items)
    ]
    texts = [
        f"{generate_text(rng, 30)} {copy} {generate_text(rng, 30)}"
        for copy in [*copies, template, items[0][-90:]]
    ]

    def get_bigrams(text):
        return set(zip(text.split(), text.split()[1:]))

    item_freq = Counter(bigram for item in items for bigram in get_bigrams(item))

    def sum_idf(bigrams):
        return sum(math.log1p(len(items) / item_freq[bigram]) for bigram in bigrams)

    expected = {
        (n, n): sum_idf(get_bigrams(item) & get_bigrams(texts[n]))
        / sum_idf(get_bigrams(item))
        for n, item in enumerate(items)
    }
    matches = decontamination.find_benchmark_matches(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(items)),
    ).collect()
    assert {
        (row.doc_id, row.item_id): row.similarity for row in matches
    } == pytest.approx(expected)
    assert all(abs(row.first_word - 30) <= 2 for row in matches)


def make_edited_copies(rng, lengths):
    """Generate benchmark items, and texts containing copies of them with words replaced, deleted, inserted or moved."""
    items = [generate_text(rng, length, "south") for length in lengths]
    texts = []
    for item in items:
        words = item.split()
        middle = len(words) // 2
        copies = [
            [*words[:middle], "qq", *words[middle + 1 :]],
            ["qq" if index % 6 == 5 else word for index, word in enumerate(words)],
            [word for index, word in enumerate(words) if index % 7 != 4],
            [
                f"qq {word}" if index % 4 == 3 else word
                for index, word in enumerate(words)
            ],
            [*words[middle:], *words[:middle]],
            replace_random_words(
                rng, item, rng.randint(1, len(words) // 4 + 1)
            ).split(),
        ]
        texts += [
            " ".join(
                [
                    generate_text(rng, rng.randrange(20)),
                    *copy,
                    generate_text(rng, rng.randrange(9)),
                ]
            )
            for copy in copies
        ]
    return items, texts


def brute_force_similarities(texts, items, min_similarity):
    """Return the best sliding-window similarity for each (text, item) pair that reaches ``min_similarity``.

    Each window spans the item's length plus four bigrams of slack on either side.
    """
    text_bigrams, item_bigrams = (
        [list(pairwise(text.split())) for text in group] for group in (texts, items)
    )
    item_freq = Counter(bigram for bigrams in item_bigrams for bigram in set(bigrams))
    similarities = {}
    for item_id, query_bigrams in enumerate(item_bigrams):
        weights = {
            bigram: math.log1p(len(items) / item_freq[bigram])
            for bigram in query_bigrams
        }
        for doc_id, bigrams in enumerate(text_bigrams):
            overlaps = (
                weights.keys() & bigrams[start : start + len(query_bigrams) + 8]
                for start in range(len(bigrams))
            )
            max_similarity = max(
                (sum(map(weights.get, overlap)) for overlap in overlaps), default=0
            ) / sum(weights.values())
            if max_similarity >= min_similarity:
                similarities[doc_id, item_id] = max_similarity
    return similarities


@pytest.mark.parametrize("min_similarity", [0.6, 0.35])
def test_matches_brute_force_for_edited_items_of_any_length(spark, min_similarity):
    items, texts = make_edited_copies(random.Random(7), [*range(2, 61), 150])
    docs = create_documents_df(spark, enumerate(texts))
    benchmark_df = create_benchmark_df(spark, enumerate(items))
    matches = decontamination.find_benchmark_matches(
        docs, benchmark_df, min_similarity
    ).collect()
    expected = brute_force_similarities(texts, items, min_similarity)
    assert len(expected) > 300
    assert {
        (row.doc_id, row.item_id): row.similarity for row in matches
    } == pytest.approx(expected)


def test_reports_first_word_of_copy_with_no_intact_window(spark):
    words = [f"w{index}" for index in range(16)]
    text = " ".join(
        ["one", "two", "three", *words[:5], "qq", *words[6:10], "qq", *words[11:]]
    )
    matches_df = decontamination.find_benchmark_matches(
        create_documents_df(spark, [(1, text)]),
        create_benchmark_df(spark, [(2, " ".join(words))]),
    )
    assert list(map(tuple, matches_df.collect())) == [(1, 2, pytest.approx(11 / 15), 3)]


def test_oversized_index_is_broadcast_without_variants(
    spark, monkeypatch, stored_sizes
):
    rng = random.Random(5)
    items = [generate_text(rng, 40, "south") for _ in range(30)]
    docs = create_documents_df(
        spark,
        enumerate(
            f"{generate_text(rng, 30)} {replace_random_words(rng, item, 5)}"
            for item in items * 4
        ),
    )
    benchmark_df = create_benchmark_df(spark, enumerate(items))
    expected = collect_sorted_rows(
        decontamination.find_benchmark_matches(docs, benchmark_df)
    )
    full_index_size = stored_sizes["key", "near"]
    monkeypatch.setattr(tables, "BROADCAST_BYTES", full_index_size["byte_count"] // 32)
    assert (
        collect_sorted_rows(decontamination.find_benchmark_matches(docs, benchmark_df))
        == expected
        != []
    )
    assert stored_sizes["key", "near"]["row_count"] * 17 == full_index_size["row_count"]


def test_candidates_are_grouped_per_text_for_skewed_doc_id(spark, stored_sizes):
    rng = random.Random(6)
    item = generate_text(rng, 20, "south")
    rows = [
        (1, f"{generate_text(rng, 3 + extra_words)} {item}")
        for extra_words in range(300)
    ]
    matches_df = decontamination.find_benchmark_matches(
        create_documents_df(spark, [*rows, (2, rows[5][1])]),
        create_benchmark_df(spark, [(7, item)]),
    )
    assert collect_sorted_rows(matches_df) == [(1, 7, 1.0, 3), (2, 7, 1.0, 8)]
    assert stored_sizes["text_hash", "places"]["row_count"] == len(rows)


def test_handles_edge_case_rows_and_items(spark):
    rows = make_edge_case_rows()
    texts = dict(get_texts_with_ids(rows))
    suffix = " ".join(texts[10_009].split()[-25:])
    items = [
        (1, None),
        (2, ""),
        (3, "x"),
        (4, suffix),
        (4, suffix),
        (None, texts[10_050]),
        (5, texts[10_050]),
    ]
    docs = create_documents_df(spark, rows)
    matches_df = decontamination.find_benchmark_matches(
        docs, create_benchmark_df(spark, items)
    )
    report_df = decontamination.contamination_report(docs, matches_df)
    assert report_df.count() == len(rows) - 1
    assert collect_sorted_rows(report_df.where("contaminated")) == [
        (10_009, True, 1, 1.0),
        *[(10_050, True, 2, 1.0)] * 2,
    ]
    clean_df = decontamination.drop_contaminated(docs, matches_df)
    assert (clean_df.dtypes, clean_df.count()) == (docs.dtypes, len(rows) - 4)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c")]), ([(1, "a b c")], [])]
)
def test_empty_input_returns_no_matches(spark, rows, items):
    assert decontamination.find_benchmark_matches(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    ).isEmpty()
