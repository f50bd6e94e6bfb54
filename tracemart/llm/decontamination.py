"""Benchmark decontamination using SimHash and multi-index Hamming search. No Python code runs on executors.

1. Each item is assigned a window size based on its length, and all its windows of that size are fingerprinted.
   Documents are fingerprinted with the same window sizes, at a stride small enough that every copy of an item contains
   a full window. Long items are also indexed with short windows, to match edited or truncated copies.
2. Fingerprints are split into blocks. Two fingerprints within ``radius`` bits have a block within ``radius // blocks``
   bits (Norouzi, Punjani and Fleet, 2012). One side enumerates all such variants, so an equi-join finds every pair.
3. Edits can push every window outside the radius, so each item's rarest bigrams are also matched at every position.
   Enough are used that any span reaching the threshold contains one. A sweep line then finds the text's best span.
4. Each candidate gives the item's expected position in the document. That span is verified against the item's shingles.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemart.llm.tables import (
    Stored,
    join_by_size,
    filter_by_doc_ids,
    probe_index,
    store,
    select_texts,
)
from tracemart.llm.word_pairs import (
    slice_with_margin,
    with_window_size,
    with_strided_windows,
    with_windows,
    with_word_pairs,
)
from tracemart.operators.joins import skew_join

# Maps window size (in bigrams) to stride. Sizes are odd so the majority vote on a fingerprint bit cannot tie.
STRIDES = {1: 1, 3: 1, 5: 1, 7: 2, 11: 3, 15: 4, 23: 6, 31: 8}

_SHORT_WINDOW, _LONGEST_WINDOW = 11, max(STRIDES)

# Maximum shift between a copy and the item, in inserted or deleted words.
_SLACK_BIGRAMS = 4

# Fraction of documents sampled to estimate bigram frequencies. Affects performance only, not results.
_FREQUENCY_SAMPLE_FRACTION = 0.02

# An item's most frequent bigrams are skipped while their cumulative weight is below this fraction of the threshold.
_COMMON_WEIGHT_FRACTION = 0.75

# The sweep line sums normalized weights as integer multiples of this unit, so equally good spans tie exactly.
_WEIGHT_UNIT = 2.0**-52

# Floating-point tolerance for similarity bounds.
_TOLERANCE = 1e-9


def with_simhash(windows: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and the ``simhash`` of ``window``, the bitwise majority of the window's hashes.

    A tree of bitwise full adders computes all 64 majority votes at once. Its final carry is set where at least 16
    of the 31 inputs are set. Shorter windows are padded with equal numbers of all-zero and all-one values.
    """
    cols_by_weight = [[f"bit_{i}" for i in range(_LONGEST_WINDOW)], [], [], [], []]
    padded_inputs = (
        f"coalesce(get(window, {i}), {-(i % 2)}L) AS {name}"
        for i, name in enumerate(cols_by_weight[0])
    )
    df = windows.selectExpr(*keep_cols, *padded_inputs)
    adder_id = 0
    while not cols_by_weight[-1]:
        exprs = []
        next_cols = [[] for _ in cols_by_weight]
        for weight, names in enumerate(cols_by_weight):
            remainder = len(names) % 3
            exprs += names[:remainder]
            next_cols[weight] += names[:remainder]
            for a, b, c in zip(*[iter(names[remainder:])] * 3):
                adder_id += 1
                exprs += [
                    f"{a} ^ {b} ^ {c} AS sum_{adder_id}",
                    f"({a} & {b}) | ({c} & ({a} ^ {b})) AS carry_{adder_id}",
                ]
                next_cols[weight].append(f"sum_{adder_id}")
                next_cols[weight + 1].append(f"carry_{adder_id}")
        df, cols_by_weight = df.selectExpr(*keep_cols, *exprs), next_cols
    return df.select(*keep_cols, F.col(cols_by_weight[-1][0]).alias("simhash"))


def block_keys(blocks: int, max_flips: int = 0) -> Column:
    """Build join keys from the window ``size`` and each ``simhash`` block, with up to ``max_flips`` bits flipped."""
    block_bits = 64 // blocks
    single_bit_masks = [1 << bit for bit in range(block_bits)]
    masks = [
        sum(combo)
        for count in range(max_flips + 1)
        for combo in combinations(single_bit_masks, count)
    ]
    values = [
        f"(shiftrightunsigned(simhash, {block * block_bits}) & {2**block_bits - 1}L)"
        for block in range(blocks)
    ]
    keys = [
        f"shiftleft(bigint(size * {blocks} + {block}), 32) | {value}"
        for block, value in enumerate(values)
    ]
    if not max_flips:
        return F.array(*map(F.expr, keys))
    masks_col = F.lit(masks).cast("array<long>")
    return F.flatten(
        F.transform(
            F.array(*map(F.expr, keys)),
            lambda key: F.transform(masks_col, key.bitwiseXOR),
        )
    )


def _build_weighted_items(benchmark: DataFrame) -> Stored:
    """Return each distinct item with its bigrams (``pairs``) and its distinct IDF-weighted bigrams (``weighted``)."""
    texts = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    items = store(
        with_word_pairs(texts.withColumn("item", F.xxhash64("item_id", "text")))
    )
    shingles = items.rows.select(
        "item", F.explode(F.array_distinct("pairs")).alias("shingle")
    )
    idf_weights = shingles.groupBy("shingle").agg(
        F.log1p(items.row_count / F.count("*")).alias("weight")
    )
    weighted = F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias(
        "weighted"
    )
    item_weights = (
        skew_join(shingles, idf_weights, "shingle").groupBy("item").agg(weighted)
    )
    return store(
        with_window_size(items.rows.join(item_weights, "item"), STRIDES),
        sizes=F.collect_set("size"),
    )


def _hamming_search(
    probes: DataFrame, fingerprints: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Join each probe to every ``simhash`` in ``fingerprints`` within ``radius``, adding the Hamming ``distance``.

    Block variants are expanded on the index side to minimize lookups. If that alone makes the index too large to
    broadcast, they are expanded on the probe side instead. This finds the same pairs without shuffling the corpus.
    """

    def with_keys(df: DataFrame, max_flips: int) -> DataFrame:
        return df.select("*", F.explode(block_keys(blocks, max_flips)).alias("key"))

    def build_index(max_flips: int) -> Stored:
        return store(
            with_keys(
                fingerprints.select("size", "simhash").distinct(), max_flips
            ).selectExpr("key", "simhash AS near")
        )

    index = build_index(radius // blocks)
    probe_flips = 0
    if (
        radius >= blocks
        and not index.is_small_index
        and (exact_index := build_index(0)).is_small_index
    ):
        index, probe_flips = exact_index, radius // blocks
    candidates = probe_index(with_keys(probes, probe_flips), index, "key")
    hits = candidates.select(
        *probes.drop("simhash").columns,
        "near",
        F.expr("bit_count(simhash ^ near) AS distance"),
    )
    return hits.where(F.col("distance") <= radius).withColumnRenamed("near", "simhash")


def _find_candidates(
    texts: DataFrame, items: Stored, radius: int, blocks: int
) -> DataFrame:
    """Return each ``start`` implied by a SimHash match and its minimum ``distance``, per ``text_hash`` and ``item``."""
    sizes = F.explode(
        F.array_distinct(F.array("size", F.least("size", F.lit(_SHORT_WINDOW))))
    ).alias("size")
    item_windows = with_windows(
        items.rows.select("item", "length", "pairs", sizes, F.lit(1).alias("stride"))
    )
    fingerprints = store(
        with_simhash(item_windows, "item", "length", "size", "start").withColumnRenamed(
            "start", "offset"
        )
    )

    window_sizes = sorted(
        {
            size
            for item_size in items.measures["sizes"]
            for size in (item_size, min(item_size, _SHORT_WINDOW))
        }
    )
    windows = with_strided_windows(
        with_word_pairs(texts), {size: STRIDES[size] for size in window_sizes}
    )
    hits = _hamming_search(
        with_simhash(windows, "text_hash", "size", "start"),
        fingerprints.rows,
        radius,
        blocks,
    )
    item_hits = join_by_size(hits, fingerprints, ["size", "simhash"], "inner")
    hits_by_start = item_hits.groupBy(
        "text_hash", "item", "length", F.expr("start - offset AS start")
    )
    return hits_by_start.agg(F.min("distance").alias("distance"))


def _total_weight(weighted_shingles: Column) -> Column:
    return F.aggregate(
        weighted_shingles, F.lit(0.0), lambda total, shingle: total + shingle["weight"]
    )


def _normalize_shingle_weights(items: Stored) -> Stored:
    """Return the normalized weight (``share``) and first ``offset`` of each distinct ``shingle`` per ``item``."""
    totals = items.rows.withColumn("total", _total_weight(F.col("weighted")))
    shingles = totals.select("item", "length", "pairs", "total", F.inline("weighted"))
    offset = "int(array_position(pairs, shingle)) - 1 AS offset"
    return store(
        shingles.selectExpr(
            "item", "length", "shingle", "weight / total AS share", offset
        )
    )


def _find_candidate_texts(
    texts: DataFrame, shingles: Stored, min_similarity: float
) -> Stored:
    """Return (``text_hash``, ``item``) pairs whose rare bigrams reach the threshold if all common ones also match."""
    sampled = with_word_pairs(texts.sample(fraction=_FREQUENCY_SAMPLE_FRACTION, seed=0))
    # With a plain explode, Spark would infer a filter that re-tokenizes the text once per word.
    sampled = sampled.select(F.explode_outer("pairs").alias("shingle"))
    frequencies = (
        probe_index(
            sampled, store(shingles.rows.select("shingle").distinct()), "shingle"
        )
        .groupBy("shingle")
        .count()
    )
    item_window = Window.partitionBy("item")
    frequency_window = item_window.orderBy(
        F.desc_nulls_last("count"), "share", "shingle"
    )
    is_common = (
        F.sum("share").over(frequency_window) < min_similarity * _COMMON_WEIGHT_FRACTION
    )
    ranked = skew_join(shingles.rows, frequencies, "shingle").withColumn(
        "is_common", is_common
    )
    ranked = ranked.withColumn(
        "common", F.sum(F.expr("if(is_common, share, 0)")).over(item_window)
    )
    rare_shingles = store(
        ranked.where("NOT is_common").select("shingle", "item", "share", "common")
    )

    bigrams = with_word_pairs(texts).select(
        "text_hash", F.explode(F.array_distinct("pairs")).alias("shingle")
    )
    grouped_matches = (
        probe_index(bigrams, rare_shingles, "shingle")
        .distinct()
        .groupBy("text_hash", "item", "common")
    )
    upper_bounds = grouped_matches.agg(
        (F.col("common") + F.sum("share")).alias("bound")
    )
    return store(
        upper_bounds.where(F.col("bound") >= min_similarity - _TOLERANCE).select(
            "text_hash", "item"
        )
    )


def _find_best_spans(
    texts: DataFrame, items: Stored, min_similarity: float
) -> DataFrame:
    """Return the ``start`` of the best span for each ``text_hash`` and ``item`` that could reach the threshold.

    A sweep line adds a bigram's weight when it enters the span and subtracts it when it leaves. A repeated bigram
    enters only after its previous occurrence has left. Ties go to the start with the most exactly aligned bigrams.
    """
    shingles = _normalize_shingle_weights(items)
    candidates = _find_candidate_texts(texts, shingles, min_similarity)
    candidate_texts = join_by_size(
        texts,
        store(candidates.rows.select("text_hash").distinct()),
        "text_hash",
        "inner",
    )
    tokenized = with_word_pairs(candidate_texts.select("text_hash", "text").distinct())
    bigrams = tokenized.select(
        "text_hash", F.posexplode_outer("pairs").alias("place", "shingle")
    )
    matches = join_by_size(
        bigrams,
        store(join_by_size(candidates.rows, shingles, "item", "inner")),
        ["text_hash", "shingle"],
        "inner",
    )

    group_keys = ["text_hash", "item", "length"]
    matches = matches.withColumns(
        {
            "before": F.lag("place").over(
                Window.partitionBy(*group_keys, "shingle").orderBy("place")
            ),
            "units": F.ceil(F.col("share") / _WEIGHT_UNIT),
        }
    )
    enter_pos = (
        f"greatest(place - length - {_SLACK_BIGRAMS}, before + {_SLACK_BIGRAMS}) + 1"
    )
    exit_pos = f"place + {_SLACK_BIGRAMS} + 1"
    events = f"stack(3, {enter_pos}, units, 0, {exit_pos}, -units, 0, place - offset, 0L, 1) AS (start, change, in_place)"
    deltas = matches.selectExpr(*group_keys, events).groupBy(*group_keys, "start")
    deltas = deltas.agg(
        F.sum("change").alias("change"), F.sum("in_place").alias("in_place")
    )
    span_scores = deltas.withColumn(
        "held", F.sum("change").over(Window.partitionBy(*group_keys).orderBy("start"))
    )
    return span_scores.groupBy(*group_keys).agg(
        F.max_by("start", F.struct("held", "in_place", -F.col("start"))).alias("start")
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.6,
    radius: int = 7,
    blocks: int = 4,
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id``, with the ``similarity`` and ``first_word`` of the best match.

    Similarity is the IDF-weighted fraction of the item's bigrams found in a span of the item's length. Case and
    punctuation are ignored, and word positions are zero-based. Every item that reaches ``min_similarity`` is found,
    regardless of ``radius`` or how the item was edited.

    Items with fewer than two words have no bigrams and never match. Duplicate items count once. Items without an id
    are reported with a null ``item_id``. Texts that share an id are searched separately, and the best match is kept.

    With the defaults, each window is compared with about 0.1% of the item windows of the same size. A radius below
    ``blocks`` reduces the comparisons by a factor of 17, which is useful for very large benchmarks.
    """
    if not (2 <= blocks <= 64 and 0 <= radius < 3 * blocks):
        raise ValueError(
            "use 2 to 64 blocks, and a radius below three times their number"
        )
    texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    items = _build_weighted_items(benchmark)
    positions = F.collect_list(F.struct("item", "start", "length", "distance")).alias(
        "places"
    )
    best_spans = _find_best_spans(texts, items, min_similarity).withColumn(
        "distance", F.lit(radius + 1)
    )
    positions_by_text = store(
        _find_candidates(texts, items, radius, blocks)
        .unionByName(best_spans)
        .groupBy("text_hash")
        .agg(positions)
    )

    candidates = with_word_pairs(
        join_by_size(texts, positions_by_text, "text_hash", "inner")
    ).select("*", F.inline("places"))
    spans = candidates.withColumn(
        "stretch", F.explode(F.array(slice_with_margin(F.lit(_SLACK_BIGRAMS))))
    ).drop("pairs", "places")
    item_spans = join_by_size(
        spans, items.select("item", "item_id", "weighted"), "item", "inner"
    )
    matched_shingles = F.filter(
        "weighted", lambda shingle: F.array_contains("stretch", shingle["shingle"])
    )
    similarity = (
        _total_weight(matched_shingles) / _total_weight(F.col("weighted"))
    ).alias("similarity")
    best_match = F.max(
        F.struct(
            similarity,
            -F.col("distance"),
            (-F.greatest("start", F.lit(0))).alias("earliness"),
        )
    )
    return (
        item_spans.groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select(
            "doc_id",
            "item_id",
            "best.similarity",
            (-F.col("best.earliness")).cast("long").alias("first_word"),
        )
        .where(F.col("similarity") >= min_similarity)
    )


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``similarity`` (0 if unmatched) per document."""
    totals = store(
        matches.groupBy("doc_id").agg(
            F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
        )
    )
    report = join_by_size(select_texts(docs).select("doc_id"), totals, "doc_id").fillna(
        0
    )
    return report.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the documents with no benchmark match, unchanged."""
    return filter_by_doc_ids(
        docs, store(matches.select("doc_id").distinct()), listed=False
    )
