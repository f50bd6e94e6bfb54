"""Tests for source mixing: targets checked against exact fractions, and balanced sampling with the cube method."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    get_texts_with_ids,
    make_edge_case_rows,
)
from tracemart.llm import mixing
from tracemart.llm.tables import store

WEIGHT_CYCLE = (5, 2, 1)


def compute_exact_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: WEIGHT_CYCLE[index % 3] for index, name in enumerate(names)}
    targets = {}
    while True:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        if not (
            capped_sources := [
                name
                for name, weight in weights.items()
                if weight * words_per_weight > 3 * sizes[name]
            ]
        ):
            return targets | {
                name: float(weight * words_per_weight)
                for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def make_corpus():
    rng = random.Random(1)
    counts = {
        "Web": 1500,
        "books": 400,
        "code": 500,
        "forum": 30,
        "news": 300,
        "\N{ROCKET}": 200,
        "￮": 90,
        None: 250,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * int(rng.lognormvariate(3.5, 1)), None, source)
        for n, source in enumerate(sources)
    ]
    return [*rows, (len(rows), " ", None, "blank")]


def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.random(40)
    sizes = np.array([0, 0, 7, 7, 7, 7, *rng.integers(1, 900, 34)])
    trials = np.array(
        [mixing.run_flight_phase(probabilities, sizes, rng) for _ in range(3000)]
    )
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= 2
    assert trials.sum(axis=1) == pytest.approx(probabilities.sum())
    assert trials @ sizes == pytest.approx(probabilities @ sizes)
    assert trials.mean(axis=0) == pytest.approx(probabilities, abs=0.04)


@pytest.mark.parametrize("block_size", [512, 40])
def test_every_source_meets_word_and_document_targets(spark, block_size):
    rows, sizes = make_corpus(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    plan_rows = mixing.plan_mix(
        create_documents_df(spark, rows),
        mixing.weight_round_robin(WEIGHT_CYCLE),
        block_size=block_size,
    ).collect()
    assert sorted(row.doc_id for row in plan_rows) == [row[0] for row in rows]
    for source, target in compute_exact_targets(sizes).items():
        source_rows, rate = [
            row for row in plan_rows if row.source == source
        ], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            abs(row.copies - rate) < 1
            and row.taken == row.copies * row.size <= 3 * row.size
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.01)
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=mixing.LANDING_SIZE / 2
        )


@pytest.mark.usefixtures("as_if_large")
def test_plan_is_independent_of_partitioning(spark):
    docs = create_documents_df(spark, make_corpus())
    weight_fn = mixing.weight_by_name({"Web": 1, None: 2})
    first_plan, second_plan = (
        collect_sorted_rows(
            mixing.plan_mix(docs.repartition(num_partitions), weight_fn, share=0.25)
        )
        for num_partitions in (1, 7)
    )
    assert first_plan == second_plan
    assert {row[6] for row in first_plan if row[4]} == {"Web", None}


def test_plans_and_applies_mix_on_edge_case_rows(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    plan_df = mixing.plan_mix(docs, mixing.weight_round_robin(WEIGHT_CYCLE))
    expected_sizes = sorted(
        (doc_id, len(text.encode().split()))
        for doc_id, text in get_texts_with_ids(make_edge_case_rows())
    )
    assert collect_sorted_rows(plan_df, "doc_id", "size") == expected_sizes
    mix_df = store(mixing.apply_mix(docs, plan_df)).rows
    assert mix_df.columns == [*docs.drop("copy").columns, "copy"]
    copies = [
        (doc_id, copy + 1)
        for doc_id, count in collect_sorted_rows(plan_df, "doc_id", "copies")
        for copy in range(count)
    ]
    assert collect_sorted_rows(mix_df, "doc_id", "copy") == sorted(copies)


@pytest.mark.parametrize("repeats_per_run", [4096, 50])
def test_heavily_duplicated_row_is_one_sampling_unit_and_follows_plan(
    spark, monkeypatch, repeats_per_run
):
    monkeypatch.setattr(mixing, "REPEATS_PER_RUN", repeats_per_run)
    original_decide, unit_counts = mixing._decide, []
    monkeypatch.setattr(
        mixing,
        "_decide",
        lambda units, *args: unit_counts.append(units.count())
        or original_decide(units, *args),
    )
    rows = [(0, "a b c", ("north", "south")[n % 2], "hot") for n in range(301)]
    rows += [
        (n, "w " * (1 + n % 7), "north", ("hot", "other")[n % 2]) for n in range(1, 601)
    ]
    docs = create_documents_df(spark, rows)
    plan_df = mixing.plan_mix(docs, mixing.weight_by_name({"hot": 4, "other": 1}))
    hot_rows = [row for row in plan_df.collect() if row.source == "hot"]
    assert unit_counts == [601]
    assert (
        sorted({row.copies for row in hot_rows if row.doc_id == 0}) == [1, 2]
        and len(hot_rows) == 601
    )
    assert sum(row.taken for row in hot_rows) == pytest.approx(
        hot_rows[0].target, abs=3
    )
    copies = [
        (doc_id, copy + 1)
        for doc_id, count in collect_sorted_rows(plan_df, "doc_id", "copies")
        for copy in range(count)
    ]
    mix_df = store(mixing.apply_mix(docs, plan_df)).rows
    assert collect_sorted_rows(mix_df, "doc_id", "copy", "lang") == [
        (*copy, "north") for copy in sorted(copies)
    ]


def test_mix_excludes_unsampled_duplicates(spark):
    docs = create_documents_df(spark, [(1, "a b c", None, "web")] * 10)
    plan_df = mixing.plan_mix(docs, mixing.weight_by_name({"web": 1}), share=0.3)
    assert (
        collect_sorted_rows(mixing.apply_mix(docs, plan_df), "doc_id", "copy")
        == [(1, 1)] * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, "a")]])
def test_handles_input_without_words(spark, rows):
    plan_df = mixing.plan_mix(
        create_documents_df(spark, rows), mixing.weight_round_robin(WEIGHT_CYCLE)
    )
    assert collect_sorted_rows(
        plan_df, "doc_id", "size", "source_size", "target", "taken"
    ) == [(1, 0, 0, 0.0, 0)] * len(rows)
