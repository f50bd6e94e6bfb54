"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

If a source's target is 1.4 times its size, each document is included once, plus a second time with probability 0.4.
Independent Bernoulli sampling would miss the target due to variance. Instead, the *flight phase* runs a random walk on
the inclusion probabilities that preserves the expected word and document counts, until all but a few are 0 or 1.
The *landing phase* rounds the remaining ones jointly.

The flight phase runs on blocks of a source's documents, then repeatedly on the documents left undecided, so a task
holds at most one block regardless of source size. Block assignment and random draws are derived from hashes of the
ids, so results are deterministic and independent of partitioning.

Duplicate rows form a single sampling unit. For example, five duplicates at a rate of 1.3 have 6.5 expected copies in
total: six guaranteed, and one more with probability 0.5.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.functions.text import column
from tracemart.llm.tables import join_by_size, null_safe_key, store, select_texts
from tracemart.operators.reshaping import union_all
from tracemart.operators.sequences import with_position

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Number of documents left undecided by the flight phase. The landing phase enumerates all their possible roundings.
LANDING_SIZE = 12

# In the landing phase, a word count error of this fraction of the median document size is penalized as much as a
# document count error of one.
_WORD_TOLERANCE = 0.02

_PROBABILITY_TOLERANCE = 1e-9

# Rows with equal values in these columns are duplicates.
_IDENTITY = ("doc_id", "source_key", "text_hash")

# Groups with more duplicates than this are exploded back into rows across multiple tasks.
REPEATS_PER_RUN = 4096

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightingStrategy = Callable[[DataFrame], DataFrame]


def weight_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightingStrategy:
    """Return a strategy that looks up weights by source name. The key None matches a null source."""
    weight = F.when(F.lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(source), float(value))
    return lambda sources: sources.withColumn(
        "weight", weight.otherwise(float(default))
    )


def weight_round_robin(weights: Sequence[float]) -> WeightingStrategy:
    """Return a strategy that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_position(
            sources.withColumn("unnamed", F.isnull("source")), ["unnamed", "source"]
        )
        index = ((F.col("position") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.lit([float(weight) for weight in weights])[index].alias("weight"),
        )

    return assign_weights


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add a ``target`` word count proportional to each source's weight, redistributing the excess of capped sources."""
    stored = store(sources, words=F.sum("source_size"), lightest=F.min("weight"))
    if (stored.measures["lightest"] or 0) < 0:
        raise ValueError("weights must not be negative")
    budget = share * (stored.measures["words"] or 0)
    cap = F.col("source_size") * max_repeats
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        capped_words, uncapped_weight = stored.rows.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return stored.rows.withColumn(
                "target", F.least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = next_words_per_weight


def _is_fractional(chance: float) -> bool:
    return _PROBABILITY_TOLERANCE < chance < 1 - _PROBABILITY_TOLERANCE


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but two probabilities to 0 or 1, preserving their sum, size-weighted sum and individual expectations.

    Each step updates three documents. The null space of the two balancing constraints is spanned by the cross product
    of (1, 1, 1) and their sizes. The longest documents go first, while others of similar size remain to offset them.
    """
    probs, word_counts, active = probs.tolist(), sizes.tolist(), []
    for unit, draw in zip(
        np.argsort(-sizes, kind="stable").tolist(),
        rng.random(len(word_counts)).tolist(),
    ):
        active = [i for i in (*active, unit) if _is_fractional(probs[i])]
        if len(active) < 3:
            continue
        a, b, c = (word_counts[i] for i in active)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        updates = [(i, slope) for i, slope in zip(active, direction) if slope]
        max_forward = min(((slope > 0) - probs[i]) / slope for i, slope in updates)
        max_backward = min((probs[i] - (slope < 0)) / slope for i, slope in updates)
        step = (
            max_forward
            if draw < max_backward / (max_forward + max_backward)
            else -max_backward
        )
        for i, slope in updates:
            probs[i] += step * slope
    return np.array(
        [prob if _is_fractional(prob) else round(prob) for prob in probs], float
    )


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Jointly round a few fractional probabilities, sampling an outcome by its likelihood with an imbalance penalty."""
    roundings = (np.arange(2 ** len(probs))[:, None] >> np.arange(len(probs))) & 1
    errors = roundings - probs
    imbalance = (
        errors @ sizes / max(_WORD_TOLERANCE * np.median(sizes), 0.5)
    ) ** 2 + errors.sum(axis=1) ** 2
    log_probability = roundings @ np.log(probs) + (1 - roundings) @ np.log1p(-probs)
    return roundings[
        np.argmax(log_probability - imbalance + rng.gumbel(size=len(roundings)))
    ]


def _sample_block(block: pd.DataFrame) -> pd.DataFrame:
    """Run the flight phase on all but a few documents, then the landing phase if this is the source's only block."""
    block = block.sort_values(["draw", "doc_id", "size"], ignore_index=True)
    probs = block["chance"].to_numpy(copy=True)
    sizes = block["size"].to_numpy()
    rng = np.random.default_rng(
        [int(block["draw"][0]) % 2**64, int(block["blocks"][0])]
    )
    flight_slice = slice(LANDING_SIZE - 2, None)
    probs[flight_slice] = run_flight_phase(
        probs[flight_slice], sizes[flight_slice], rng
    )
    if block["blocks"][0] == 1 and (is_undecided := (probs > 0) & (probs < 1)).any():
        probs[is_undecided] = run_landing_phase(
            probs[is_undecided], sizes[is_undecided], rng
        )
    return block.assign(chance=probs)


def _decide(units: DataFrame, most_blocks: int, block_size: int) -> DataFrame:
    """Resolve every unit's ``chance`` to 0 or 1. Each pass merges the undecided units of several blocks into one."""
    fan_in = max(2, block_size // LANDING_SIZE)
    is_undecided = F.expr("chance > 0 AND chance < 1")
    decided = []
    while True:
        blocks = units.withColumn("block", F.pmod("draw", "blocks"))
        sampled = store(
            blocks.groupBy("source_key", "block").applyInPandas(
                _sample_block, blocks.schema
            )
        ).rows
        if most_blocks == 1:
            return union_all([*decided, sampled])
        decided.append(sampled.where(~is_undecided))
        updates = {
            "blocks": F.ceil(F.col("blocks") / fan_in),
            "draw": F.xxhash64("draw"),
        }
        units = sampled.where(is_undecided).withColumns(updates)
        most_blocks = math.ceil(most_blocks / fan_in)


def _explode_groups(groups: DataFrame, most_repeats: int) -> DataFrame:
    """Explode each group into ``repeats`` rows, splitting its ``total`` into integer ``copies`` as evenly as possible."""
    repeats = F.col("repeats")
    run_start = F.col("first")
    runs = groups.withColumn(
        "first", F.explode(F.sequence(F.lit(0), repeats - 1, F.lit(REPEATS_PER_RUN)))
    )
    if most_repeats > REPEATS_PER_RUN:
        is_large = repeats > REPEATS_PER_RUN
        n_partitions = groups.sparkSession.sparkContext.defaultParallelism
        runs = union_all(
            [
                runs.where(~is_large),
                runs.where(is_large).repartition(n_partitions, "doc_id", "first"),
            ]
        )
    exploded = runs.withColumn(
        "repeat",
        F.explode(
            F.sequence(run_start, F.least(run_start + REPEATS_PER_RUN, repeats) - 1)
        ),
    )
    return exploded.withColumn("copies", F.expr("(total + repeat) div repeats"))


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightingStrategy,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_size: int = 512,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``share`` times the total word count is allocated to sources by weight, with each source capped at
    ``max_repeats`` times its own size. The output columns are ``doc_id``, ``size`` (word count), the source's
    ``source_size`` and ``target``, ``taken`` (words sampled), ``copies``, ``source`` and ``text_hash``.

    Null is treated as a regular source. A source with no words or zero weight has a target of 0 and is not sampled.
    Duplicate rows are counted individually, and their copy counts differ by at most one.
    """
    source_key = null_safe_key("source").alias("source_key")
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
    doc_sizes = select_texts(docs, "source").select(
        "doc_id", "source", word_count, F.xxhash64("text").alias("text_hash")
    )
    groups = store(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("repeats")),
        most_repeats=F.max("repeats"),
    )

    source_size = F.sum(F.col("size") * F.col("repeats")).alias("source_size")
    source_totals = groups.rows.groupBy("source").agg(
        source_size, F.count("*").alias("documents")
    )
    targets = _with_targets(weight_fn(source_totals), share, max_repeats)
    block_count = F.ceil(F.col("documents") / block_size).alias("blocks")
    sources = store(
        targets.select(source_key, "source_size", "target", block_count),
        most_blocks=F.max("blocks"),
    )

    expected_copies = F.coalesce(
        F.try_divide("target", "source_size"), F.lit(0.0)
    ) * F.col("repeats")
    units = join_by_size(
        groups.rows.select("*", source_key), sources, "source_key"
    ).withColumns(
        {
            "whole": F.floor(expected_copies),
            "chance": expected_copies - F.floor(expected_copies),
            "draw": F.xxhash64(F.lit(seed), "doc_id", "text_hash"),
        }
    )
    decided = _decide(units, sources.measures["most_blocks"] or 1, block_size)
    group_totals = decided.withColumn(
        "total", F.col("whole") + F.col("chance").cast("long")
    )
    return _explode_groups(
        group_totals, groups.measures["most_repeats"] or 1
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
        "text_hash",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each document exactly as many times as ``plan`` specifies, numbered from 1 in a new ``copy`` column.

    Rows with the same id, source and text are duplicates. If they differ in other columns, one representative row
    is chosen deterministically.
    """
    source_key = null_safe_key("source").alias("source_key")
    planned = plan.select("*", source_key).groupBy(*_IDENTITY)
    planned = planned.agg(F.count("*").alias("repeats"), F.sum("copies").alias("total"))
    selected = store(planned.where("total > 0"), most_repeats=F.max("repeats"))
    most_repeats = selected.measures["most_repeats"] or 1

    # Alias the input columns by position to avoid name collisions with internal columns.
    input_columns = [name for name in docs.columns if name.lower() != "copy"]
    aliases = [f"column_{i}" for i in range(len(input_columns))]
    text_hash = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text_hash"
    )
    keyed = docs.select(
        F.col("doc_id").cast("long"), source_key, text_hash, *map(column, input_columns)
    )
    keyed = keyed.toDF(*_IDENTITY, *aliases)
    groups = join_by_size(keyed, selected.where("repeats = 1"), _IDENTITY, "inner")
    if most_repeats > 1:
        duplicates = join_by_size(
            keyed, store(selected.rows.where("repeats > 1")), _IDENTITY, "inner"
        )
        row = F.struct(*aliases)
        deduplicated = duplicates.groupBy(selected.rows.columns).agg(
            F.min_by(row, row.cast("string")).alias("row")
        )
        groups = union_all(
            [groups, deduplicated.select(*selected.rows.columns, "row.*")]
        )
    exploded = _explode_groups(groups, most_repeats).where("copies > 0")
    return exploded.select(*aliases, F.explode(F.sequence(F.lit(1), "copies"))).toDF(
        *input_columns, "copy"
    )
