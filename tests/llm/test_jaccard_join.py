"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    get_texts_with_ids,
    make_edge_case_rows,
    generate_text,
)
from tracemart.llm.components import find_connected_components
from tracemart.llm.jaccard_join import (
    SimilarityConfig,
    deduplicate_by_group,
    find_near_duplicate_groups,
)


def brute_force_groups(rows, similarity=SimilarityConfig()):
    def get_shingles(words):
        starts = range(max(len(words) - similarity.shingle_words + 1, bool(words)))
        return {
            tuple(words[start : start + similarity.shingle_words]) for start in starts
        }

    shingle_sets = [
        (doc_id, get_shingles(text.encode().lower().split()))
        for doc_id, text in get_texts_with_ids(rows)
    ]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        overlap = len(a & b)
        if (
            overlap
            and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)
            and id_b not in groups[id_a]
        ):
            groups |= dict.fromkeys(merged := groups[id_a] | groups[id_b], merged)
    return sort_rows(
        (doc_id, len(shingles), min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def make_near_duplicate_rows(seed):
    """Generate edited, truncated and chained copies above and below the similarity threshold, in many size bands."""
    rng, texts = random.Random(seed), []
    for length in [*range(1, 40), *range(40, 700, 17)]:
        text = generate_text(rng, length)
        truncated = " ".join(
            text.split()[: 4 + (length - 4) * 4 // 5 + rng.randrange(2)]
        )
        texts += [text, text.encode().upper().decode().replace(" ", "\n\t"), truncated]
        for _ in range(3):
            texts.append(
                text := replace_random_words(rng, text, length // 48 + rng.randrange(2))
            )
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(2, 55), SimilarityConfig(1, 100)],
    ids=str,
)
def test_groups_match_brute_force(spark, similarity):
    rows = make_near_duplicate_rows(similarity.percent)
    assert collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows), similarity)
    ) == brute_force_groups(rows, similarity)


@pytest.mark.usefixtures("as_if_large")
def test_tiled_join_handles_skewed_group_and_shared_boilerplate(spark, monkeypatch):
    monkeypatch.setattr("tracemart.llm.jaccard_join._BLOCKS_PER_SHARD", 5000)
    rng = random.Random(3)
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60, "south")
    texts = [replace_random_words(rng, original, rng.randrange(7)) for _ in range(400)]
    texts += [replace_random_words(rng, text, 2) for text in texts[:100]]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(4, 40))}" for _ in range(400)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected = brute_force_groups(rows)
    assert 100 < len({component_id for *_, component_id in expected}) < 700
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(
                create_documents_df(spark, rows), tile_shingles=30_000
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (7, "one text of this id"),
        (7, "and another one"),
        (3, "AND another one"),
    ]
    docs = create_documents_df(spark, rows)
    groups_df = find_near_duplicate_groups(docs)
    assert collect_sorted_rows(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_groups(rows)
    deduplicated_df = deduplicate_by_group(docs, groups_df)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(
        {(component_id,) for *_, component_id in brute_force_groups(rows)}
    )


def test_duplicate_rows_are_assigned_to_tiles_once(spark, stored_sizes):
    rng = random.Random(4)
    text = generate_text(rng, 100)
    other_rows = [
        (0, replace_random_words(rng, text, 1)),
        *((doc_id, generate_text(rng, 100)) for doc_id in range(2, 50)),
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, [*other_rows, *[(1, text)] * 3000])
    )
    assert collect_sorted_rows(groups_df) == sort_rows(
        [*brute_force_groups(other_rows), *[(1, 96, 0)] * 3000]
    )
    assert stored_sizes["circle", "tile", "doc_id", "label"]["row_count"] <= 4


def test_tiles_are_assigned_per_text_for_skewed_doc_id(spark, stored_sizes):
    rng = random.Random(5)
    texts = [generate_text(rng, 100) for _ in range(200)]
    rows = [(500, text) for text in texts] + [
        (doc_id, replace_random_words(rng, text, 1))
        for doc_id, text in enumerate(texts[:9])
    ]
    rows += [(500, replace_random_words(rng, text, 1)) for text in texts[100:]]
    assert collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows))
    ) == brute_force_groups(rows)
    assert stored_sizes["circle", "tile", "doc_id", "label"]["row_count"] == 2 * (
        9 + 100
    )


@pytest.mark.usefixtures("as_if_large")
def test_doc_id_with_only_duplicate_texts_merges_their_groups(spark):
    rows = [
        (1, "first text"),
        (2, "second text"),
        (3, "third text"),
        (9, "FIRST text"),
        (9, "SECOND text"),
    ]
    rows += [(8, "third text"), (8, None)]
    assert collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows))
    ) == brute_force_groups(rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("links_per_task", [1000, 40])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, links_per_task
):
    chains = [
        random.Random(index).sample(range(100 * index, 100 * index + 50), 50)
        for index in range(3)
    ]
    edges_df = spark.createDataFrame(
        [edge for ids in chains for edge in zip(ids, ids[1:])],
        "source long, target long",
    )
    expected = sorted((node, min(ids)) for ids in chains for node in ids)
    assert (
        collect_sorted_rows(find_connected_components(edges_df, 147, links_per_task))
        == expected
    )
