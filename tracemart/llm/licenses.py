"""License notice detection using MinHash LSH over sliding windows, without Python UDFs.

Texts are split into overlapping windows of word pairs (bigrams), and each window's MinHash signature is split into
bands. A band collision with a template window gives a candidate position for that template in the text. Candidates
are then verified by exact containment: the fraction of the template's word pairs that occur in the candidate span.

A verbatim notice contains a full window of its template, so it is always retrieved. The number of bands is chosen so
that a window at the minimum containment collides with the template's window with the requested probability.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemart.llm.license_templates import (
    COPYLEFT,
    PERMISSIVE,
    RESTRICTED,
    TEMPLATES,
    Template,
)
from tracemart.llm.tables import Stored, join_by_size, probe_index, store, select_texts
from tracemart.llm.word_pairs import (
    slice_with_margin,
    with_window_size,
    with_strided_windows,
    with_windows,
    with_word_pairs,
)
from tracemart.operators.joins import skew_join

# Window size (in word pairs) to stride. Each template uses the largest size for which every occurrence of the
# template contains a full window.
STRIDES = {1: 1, 2: 1, 5: 2}

ROWS_PER_BAND = 2

# Rows with equal values in these columns are duplicates of the same text.
_TEXT_KEY_COLUMNS = ("doc_id", "text_hash")


def compute_required_bands(
    window_size: int, min_containment: float, collision_probability: float
) -> int:
    """Return the fewest bands for which two windows at ``min_containment`` reach ``collision_probability``."""
    shared_pairs = math.ceil(round(min_containment * window_size, 9))
    band_match_prob = (shared_pairs / (2 * window_size - shared_pairs)) ** ROWS_PER_BAND
    return (
        1
        if shared_pairs == window_size
        else math.ceil(
            math.log1p(-collision_probability) / math.log1p(-band_match_prob)
        )
    )


def _with_band_keys(
    windows: DataFrame, bands_by_size: dict[int, int], *keep_columns: str
) -> DataFrame:
    """Return ``keep_columns`` and a ``key`` per band of ``window``. Short windows are padded with their first pair."""
    positions = range(max(STRIDES))
    pair_exprs = (
        f"coalesce(get(window, {pos}), window[0], 0) AS pair_{pos}" for pos in positions
    )
    pairs = windows.selectExpr(*keep_columns, "size", *pair_exprs)
    when_clauses = " ".join(
        f"WHEN {size} THEN sequence(0L, {count - 1})"
        for size, count in bands_by_size.items()
    )
    banded = pairs.selectExpr("*", f"explode(CASE size {when_clauses} END) AS band")
    minhashes = [
        F.least(
            *(
                F.expr(f"xxhash64(pair_{pos} ^ (band * {ROWS_PER_BAND} + {row}))")
                for pos in positions
            )
        )
        for row in range(ROWS_PER_BAND)
    ]
    return banded.select(*keep_columns, F.xxhash64("size", *minhashes).alias("key"))


def _build_template_table(spark: SparkSession, templates: Sequence[Template]) -> Stored:
    schema = "array<struct<license: string, category: string, text: string>>"
    template_array = F.array(
        *(F.struct(*map(F.lit, template)) for template in dict.fromkeys(templates))
    ).cast(schema)
    indexed = spark.range(1, numPartitions=1).select(
        F.posexplode(template_array).alias("template", "fields")
    )
    tokenized = with_word_pairs(indexed.select("template", "fields.*")).withColumn(
        "wanted", F.array_distinct("pairs")
    )
    return store(with_window_size(tokenized, STRIDES), sizes=F.collect_set("size"))


def _find_candidates(
    tokenized: DataFrame, templates: Stored, bands_by_size: dict[int, int]
) -> DataFrame:
    """Return a row per candidate match: the document, its word pairs, and the ``template``, ``start`` and ``length``."""
    template_windows = with_windows(
        templates.rows.withColumn("stride", F.lit(1))
    ).withColumnRenamed("start", "offset")
    index = store(
        _with_band_keys(template_windows, bands_by_size, "template", "length", "offset")
    )
    windows = with_strided_windows(
        tokenized, {size: STRIDES[size] for size in sorted(templates.measures["sizes"])}
    )
    hits = probe_index(
        _with_band_keys(windows, bands_by_size, *_TEXT_KEY_COLUMNS, "pairs", "start"),
        index,
        "key",
    )
    aligned = hits.selectExpr(
        *_TEXT_KEY_COLUMNS, "pairs", "template", "length", "start - offset AS start"
    )
    # Carrying the word pairs through a broadcast join is free. A shuffle would copy them once per band,
    # so in that case drop them and join them back afterwards.
    return (
        aligned
        if index.is_small_index
        else skew_join(
            tokenized, aligned.drop("pairs").distinct(), _TEXT_KEY_COLUMNS, "inner"
        )
    )


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches whose midpoint lies within a better match, such as a version 2 match on a version 3 notice."""
    rank_key = F.struct(
        "containment",
        F.expr("end - start AS length"),
        *matches.drop("containment").columns,
    )
    positions = matches.select(
        *_TEXT_KEY_COLUMNS,
        rank_key.alias("match"),
        F.expr("explode(sequence(start, end - 1))").alias("place"),
    )
    best_matches = positions.groupBy(*_TEXT_KEY_COLUMNS, "place").agg(
        F.max("match").alias("match")
    )
    return best_matches.where("place = (match.start + match.end - 1) div 2").select(
        "match.*"
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    collision_probability: float = 0.99,
) -> DataFrame:
    """Detect license notices and return one row per notice.

    The output columns are ``doc_id``, ``license``, ``category``, ``containment``, ``first_word`` and ``last_word``.

    Matching ignores case and punctuation, and word positions are zero-based. Overlapping matches are resolved by
    highest containment, then longest template, then the license name that sorts last. Duplicate rows are reported
    once. Different texts with the same id are scanned separately. Templates with fewer than two words never match.
    """
    if not (0 < min_containment <= 1 and 0 < collision_probability < 1):
        raise ValueError(
            "the containment and the collision probability must lie between 0 and 1"
        )
    template_table = _build_template_table(docs.sparkSession, templates)
    bands_by_size = {
        size: compute_required_bands(size, min_containment, collision_probability)
        for size in STRIDES
    }
    candidates = _find_candidates(
        with_word_pairs(select_texts(docs).withColumn("text_hash", F.xxhash64("text"))),
        template_table,
        bands_by_size,
    )

    # Inserted or deleted words shift the rest of the notice by at most the number of pairs allowed to be missing.
    margin = F.ceil(F.col("length") * (1 - min_containment)).cast("int")
    bounds = map(
        F.expr,
        ("greatest(start, 0) AS start", "least(start + length, size(pairs)) AS end"),
    )
    spans = candidates.select(
        *_TEXT_KEY_COLUMNS,
        "template",
        slice_with_margin(margin).alias("stretch"),
        *bounds,
    )
    joined = join_by_size(
        spans,
        template_table.select("template", "license", "category", "wanted"),
        "template",
        "inner",
    )
    containment = (
        F.size(F.array_intersect("wanted", "stretch")) / F.size("wanted")
    ).alias("containment")
    matches = joined.select(
        containment, "license", "category", *_TEXT_KEY_COLUMNS, "start", "end"
    )
    notices = _suppress_overlapping_matches(
        matches.where(F.col("containment") >= min_containment).distinct()
    ).selectExpr(
        "doc_id",
        "license",
        "category",
        "containment",
        "bigint(start) AS first_word",
        "bigint(end) AS last_word",
    )
    return notices.distinct()


def license_report(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``n_notices``, comma-separated ``licenses`` and strictest ``category``.

    Documents without notices get 0, an empty string and the category ``none``.
    """
    strictness = F.array_position(
        F.lit([PERMISSIVE, COPYLEFT, RESTRICTED]), F.col("category")
    )
    summary = notices.groupBy("doc_id").agg(
        F.count("*").alias("n_notices"),
        F.array_join(F.sort_array(F.collect_set("license")), ",").alias("licenses"),
        F.max(F.struct(strictness, "category"))["category"].alias("category"),
    )
    report = join_by_size(select_texts(docs).select("doc_id"), store(summary), "doc_id")
    return report.fillna({"n_notices": 0, "licenses": "", "category": "none"})
