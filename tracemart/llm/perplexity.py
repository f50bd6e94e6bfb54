"""Score text quality by perplexity under a language model trained on a reference corpus.

The model is a word trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998)::

    P(w | u v) = backoff(u v) * (P(w | v) + boost(u v w))

``backoff`` is the context's discount mass divided by its count, and ``boost`` is the trigram's discounted count divided
by that discount mass. Trigrams are sharded by their last two words, and contexts by their two words. A single shard can
therefore score a word given any context and also add the backoff weight needed by the *next* word. This makes scoring
a single join: each word of the corpus is routed to one shard, and the shards return partial sums per document.

The vocabulary is not pruned. Statistics for frequent words are broadcast. *Rare* words are identified by hash, and their
statistics are stored in the shards that hold their bigrams, plus a home shard that serves single-word lookups.
A fixed-size bitmap separates most out-of-vocabulary words from rare words, so the former are shuffled as a single id.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, starmap
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.llm import parcels
from tracemart.llm.tables import (
    Stored,
    join_by_size,
    sort_for_determinism,
    null_safe_key,
    small_batches,
    store,
    materialize_result,
    select_texts,
)
from tracemart.llm.text_arrays import (
    GOLDEN,
    TextBlock,
    lookup_sorted,
    mix64,
    run_ids,
    find_run_starts,
    find_runs,
    pad_between_texts,
    text_blocks,
    tokenize,
)
from tracemart.operators.distributions import build_frequency_table, quantiles
from tracemart.operators.joins import skew_join
from tracemart.operators.reshaping import union_all
from tracemart.sources.scratch import scratch_scope

# Three frequent-word ids fit into one int64. The first three ids are reserved for special tokens.
_ID_BITS = 21
_START, _END, _UNKNOWN, _FIRST_WORD = range(4)

# Rare words, and n-grams that contain one, are identified by their hash with the sign bit set.
_HASHED_FLAG = np.int64(-(2**63))

# Size of the rare-word bitmap. False positives increase as it fills: those words get hashed ids but still score as unseen.
_RARE_BITMAP_BITS = 2**26

_WORDS_PER_BATCH = 2**20
_SUMS_PER_PAYLOAD = 2**16

# Fixed-point unit for log probabilities, so that identical texts get identical scores regardless of summation order.
_LOG_UNIT = 2.0**-24

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_COUNT_OF_COUNTS_COLUMNS = ("ones", "twos", "threes", "fours")

_WORD_STAT_FIELDS = ("unigram", "backoff", "set_aside")

# Fraction of documents sampled to estimate shard load. It only affects replica counts, not scores.
_LOAD_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast index of frequent-word hashes, the number of ids, and the count and bitmap of rare words."""

    index: Broadcast
    size: int
    rare: int
    rare_bitmap: Broadcast

    @cached_property
    def _bitmap(self) -> np.ndarray:
        """Unpack the sparse bitmap. It is broadcast packed because every executor keeps a copy on disk."""
        return parcels.unpack(self.rare_bitmap.value)[0]

    def _ids(self, hashes: np.ndarray) -> np.ndarray:
        ids = self.index.value.get_indexer(hashes) + _FIRST_WORD
        if not self.rare:
            return ids.astype(np.int32)
        unmatched = np.flatnonzero(ids == _UNKNOWN)
        slots, bits = np.divmod(hashes[unmatched] % _RARE_BITMAP_BITS, 64)
        maybe_rare = unmatched[self._bitmap[slots] >> bits & 1 == 1]
        ids[maybe_rare] = hashes[maybe_rare] | _HASHED_FLAG
        return ids

    def trigrams(self, block: TextBlock) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the trigrams as three columns of word ids, and the trigram count per text (0 if it has no words).

        A text has one trigram per word, one for the end token, and one of three start tokens that predicts nothing.
        """
        words = tokenize(block)
        offsets = np.unique(words.offsets)
        lengths = np.diff(words.offsets)
        hashes = words.hashes.view(np.int64)
        ids, positions = pad_between_texts(self._ids(hashes), offsets, 4)
        ids[positions[offsets[1:] - 1] + 1] = _END
        first = ids[1:-5]
        second = ids[2:-4]
        third = ids[3:-3]
        within_text = (first != _END) & (second != _END)
        return [column[within_text] for column in (first, second, third)], (
            lengths + 2
        ) * (lengths > 0)

    def questions(self, block: TextBlock) -> list[np.ndarray]:
        """Return the trigrams to score and their text indices, plus an ``(_END, _END, word)`` lookup per rare word."""
        trigrams, counts = self.trigrams(block)
        text_indices = run_ids(counts)
        rare_indices = np.flatnonzero(trigrams[2] < 0)
        end_tokens = np.full(len(rare_indices), _END, trigrams[2].dtype)
        return parcels.joined(
            [
                [*trigrams, text_indices],
                [
                    end_tokens,
                    end_tokens,
                    trigrams[2][rare_indices],
                    text_indices[rare_indices],
                ],
            ]
        )


class _WordTables(NamedTuple):
    """Each frequent word's unigram probability and, as a bigram context, its backoff weight and discount mass."""

    unigram: np.ndarray
    backoff: np.ndarray
    set_aside: np.ndarray
    bigram_discounts: np.ndarray


@dataclass(frozen=True)
class TrigramModel:
    """The materialized shard payloads and the packed broadcast tables for frequent words.

    Each shard has a payload of trigrams, boosts, contexts and log backoffs, and optionally a rare-word payload
    flagged by ``of_words``.
    """

    shards: DataFrame
    shard_count: int
    vocabulary: Vocabulary
    word_tables: Broadcast


def compute_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if all(count_of_counts):
        scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = [
            count
            - (count + 1) * scale * count_of_counts[count] / count_of_counts[count - 1]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, *_FALLBACK_DISCOUNTS])


def _key(first: np.ndarray, *rest: np.ndarray) -> np.ndarray:
    """Return an int64 key per n-gram: its bit-packed word ids, or a hash if it contains a rare word."""
    keys = first.astype(np.int64, copy=False)
    for words in rest:
        hashed = np.flatnonzero((keys < 0) | (words < 0))
        prefix, last = (
            column[hashed].astype(np.int64).view(np.uint64) for column in (keys, words)
        )
        keys = keys << _ID_BITS | words
        keys[hashed] = (
            mix64(mix64(prefix) * GOLDEN + last).view(np.int64) | _HASHED_FLAG
        )
    return keys


def _assign_bigram_shards(
    previous: np.ndarray, word: np.ndarray, shard_count: int
) -> np.ndarray:
    """Return the shard id of each bigram."""
    return parcels.assign_shards(_key(previous, word), shard_count)


def _count_by_key(keys: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    return list(np.unique(keys, return_counts=True))


def _reorder_in_place(columns: list[np.ndarray], order: np.ndarray) -> None:
    """Reorder the columns one at a time, so that only one is ever duplicated in memory."""
    for i, column in enumerate(columns):
        columns[i] = column[order]


def _sum_batch_by_key(columns: list[np.ndarray], width: int = 1) -> list[np.ndarray]:
    """Aggregate a single batch like :func:`_sum_by_key`, replacing its columns in place one at a time."""
    columns.append(_key(*columns[:width]))
    _reorder_in_place(columns, np.argsort(columns[-1]))
    starts = find_run_starts(columns.pop())
    for i, column in enumerate(columns):
        columns[i] = (
            column[starts]
            if i < width
            else np.add.reduceat(column, starts, dtype=np.int64)
        )
    return columns


def _sum_by_key(chunks: Iterable[parcels.Columns], width: int = 1) -> list[np.ndarray]:
    """Group by the first ``width`` columns and sum the rest, merging chunks incrementally. Output is sorted by key."""
    totals = []
    for batch in parcels.coalesce_chunks(chunks, _WORDS_PER_BATCH):
        for i in range(len(totals)):
            batch[i] = np.concatenate([totals.pop(0), batch[i]])
        totals = _sum_batch_by_key(batch, width)
    return totals


def _build_word_bitmap(words: DataFrame) -> np.ndarray:
    """Build a bitmap of 64-bit slots with the bit for each ``word`` set."""
    bits = words.selectExpr(
        f"pmod(word, {_RARE_BITMAP_BITS}) div 64 AS slot",
        "shiftleft(1L, int(pmod(word, 64))) AS bit",
    )
    slot_masks = bits.groupBy("slot").agg(F.bit_or("bit")).toArrow()
    bitmap = np.zeros(_RARE_BITMAP_BITS // 64, np.int64)
    bitmap[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return bitmap


def _build_vocabulary(texts: DataFrame, max_words: int) -> tuple[Vocabulary, int]:
    """Return the vocabulary and the total token count."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            [tokenize(block).hashes.view(np.int64)] for _, block in text_blocks(batches)
        )
        for (hashes,) in parcels.coalesce_chunks(chunks, _WORDS_PER_BATCH):
            yield pa.record_batch(_count_by_key(hashes), ["word", "count"])

    word_counts = (
        texts.mapInArrow(count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    words = store(word_counts, running=F.sum("count"))
    frequent = (
        words.rows.orderBy(F.desc("count"), "word")
        .limit(min(max_words, words.row_count))
        .toArrow()
    )
    broadcast = texts.sparkSession.sparkContext.broadcast
    bitmap = np.empty(0, np.int64)
    if rare_count := words.row_count - len(frequent):
        cutoff_word = frequent["word"][-1].as_py()
        cutoff_count = frequent["count"][-1].as_py()
        bitmap = _build_word_bitmap(
            words.rows.where(
                f"count < {cutoff_count} OR count = {cutoff_count} AND word > {cutoff_word}"
            )
        )
    index = broadcast(pd.Index(frequent["word"].to_numpy()))
    packed_bitmap = broadcast(parcels.pack([bitmap]))
    return (
        Vocabulary(index, _FIRST_WORD + len(frequent), rare_count, packed_bitmap),
        words.measures["running"] or 0,
    )


def _count_trigrams(
    texts: DataFrame, vocabulary: Vocabulary, shard_count: int
) -> Stored:
    """Count trigrams into one payload per shard, sharded by context, with the count-of-counts as measures."""

    def extract_trigrams(block: TextBlock) -> parcels.Columns:
        trigrams, _ = vocabulary.trigrams(block)
        valid_indices = np.flatnonzero(trigrams[2] != _START)
        return [
            *(column[valid_indices] for column in trigrams),
            np.ones(len(valid_indices), np.int8),
        ]

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trigrams in parcels.coalesce_chunks(
            (extract_trigrams(block) for _, block in text_blocks(batches)),
            _WORDS_PER_BATCH,
        ):
            partial_counts = _sum_batch_by_key(trigrams, 3)
            yield parcels.build_shard_payloads(
                _assign_bigram_shards(*partial_counts[:2], shard_count),
                partial_counts,
                shard_count,
            )
            partial_counts.clear()

    def merge_counts(
        shard: int, chunks: Iterator[parcels.Columns]
    ) -> Iterator[pa.RecordBatch]:
        totals = _sum_by_key(chunks, 3)
        _reorder_in_place(totals, np.argsort(_key(*totals[:2]), kind="stable"))
        count_of_counts = [[int((totals[3] == count).sum()) for count in (1, 2, 3, 4)]]
        yield parcels.build_payload_batch([(shard, totals)]).append_column(
            "low_counts", pa.array(count_of_counts)
        )

    payloads = sort_for_determinism(texts).mapInArrow(
        partition_counts, parcels.PAYLOAD_SCHEMA
    )
    trigram_counts = parcels.map_shards(
        payloads,
        shard_count,
        merge_counts,
        f"{parcels.PAYLOAD_SCHEMA}, low_counts array<long>",
    )
    measures = {
        name: F.sum(F.col("low_counts")[i])
        for i, name in enumerate(_COUNT_OF_COUNTS_COLUMNS)
    }
    return store(trigram_counts, parcels.STORAGE_OPTIONS, **measures)


def _estimate_trigrams(
    texts: DataFrame, vocabulary: Vocabulary, shard_count: int
) -> DataFrame:
    """Discount the counts within each context shard, then reshard the trigrams by their last two words."""
    trigram_counts = _count_trigrams(texts, vocabulary, shard_count)
    discounts = compute_discounts(
        [trigram_counts.measures[name] for name in _COUNT_OF_COUNTS_COLUMNS]
    )

    def compute_weights(
        counts: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> parcels.Columns:
        applied_discounts = discounts[np.minimum(counts, 3)]
        discount_mass = np.add.reduceat(applied_discounts, starts)
        boosts = (
            (counts - applied_discounts) / np.repeat(discount_mass, sizes)
        ).astype(np.float32)
        return boosts, np.log(discount_mass / np.add.reduceat(counts, starts)).astype(
            np.float32
        )

    def partition_by_suffix(*columns: np.ndarray) -> pa.RecordBatch:
        return parcels.build_shard_payloads(
            _assign_bigram_shards(*columns[1:3], shard_count), columns, shard_count
        )

    def discount_shard(_: int, columns: parcels.Columns) -> Iterator[pa.RecordBatch]:
        first, second, third, counts = columns
        starts, sizes = find_runs(first, second)
        boosts, log_backoffs = compute_weights(counts, starts, sizes)
        yield partition_by_suffix(first, second, third, boosts)
        # Tag context rows with a leading end token, since no trigram starts with one.
        yield partition_by_suffix(
            np.full(len(starts), _END, first.dtype),
            first[starts],
            second[starts],
            log_backoffs,
        )

    def partition_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            starmap(discount_shard, parcels.unpack_payloads(batches))
        )

    def split_contexts(columns: parcels.Columns) -> parcels.Columns:
        is_context = columns[0] == _END
        *context, log_backoffs = (column[is_context] for column in columns[1:])
        return [
            *(column[~is_context] for column in columns),
            _key(*context),
            log_backoffs,
        ]

    def build_shard(
        shard: int, chunks: Iterator[parcels.Columns]
    ) -> Iterator[pa.RecordBatch]:
        trigrams = parcels.joined(map(split_contexts, chunks))
        trigrams, contexts = trigrams[:4], trigrams[4:]
        _reorder_in_place(trigrams, np.argsort(_key(*trigrams[1:3], trigrams[0])))
        _reorder_in_place(contexts, np.argsort(contexts[0]))
        yield parcels.build_payload_batch([(shard, trigrams + contexts)])

    return parcels.map_shards(
        trigram_counts.rows.mapInArrow(partition_weights, parcels.PAYLOAD_SCHEMA),
        shard_count,
        build_shard,
        parcels.PAYLOAD_SCHEMA,
    )


def _count_continuations(shards: DataFrame) -> DataFrame:
    """Aggregate continuation counts per ``shard`` and ``word``, for the bigrams the word starts and those it ends."""
    names = [
        "shard",
        "word",
        *_COUNT_OF_COUNTS_COLUMNS,
        "followers",
        "total",
        "predecessors",
    ]

    def aggregate_shard(shard: int, pairs: list[np.ndarray]) -> list[pa.RecordBatch]:
        pairs.append(np.ones(len(pairs[0]), np.int8))
        *bigrams, counts = _sum_batch_by_key(pairs, 2)
        codes, words = pd.factorize(np.concatenate(bigrams), sort=True, size_hint=1)
        (leading, trailing), sums = np.split(codes, 2), np.zeros(
            (len(names), len(words)), np.int64
        )
        sums[0], sums[1] = shard, words
        for row, increments in zip(
            sums[2:], [*(counts == count for count in (1, 2, 3, 4)), counts > 0, counts]
        ):
            np.add.at(row, leading, increments.astype(np.int64))
        np.add.at(sums[-1], trailing, 1)
        return pa.table(list(sums), names).to_batches(2**16)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            starmap(aggregate_shard, parcels.unpack_payloads(batches))
        )

    last_two_words = shards.withColumn("columns", F.slice("columns", 2, 2))
    return last_two_words.mapInArrow(
        aggregate_partition, ", ".join(f"{name} long" for name in names)
    )


def _estimate_lower_orders(
    shards: DataFrame, vocabulary: Vocabulary
) -> tuple[_WordTables, DataFrame]:
    """Return the frequent-word lookup tables and a DataFrame with the same statistics for each rare ``word``.

    Lower orders use continuation counts: the number of distinct words that precede a bigram or a word.
    """
    partial_counts = _count_continuations(shards).drop("shard")
    predecessors = F.col("predecessors")
    words = store(
        partial_counts.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
        ),
        **{name: F.sum(name) for name in (*_COUNT_OF_COUNTS_COLUMNS, "predecessors")},
        **{
            f"word_{name}": F.count_if(predecessors == count)
            for count, name in enumerate(_COUNT_OF_COUNTS_COLUMNS, 1)
        },
        word_rest=F.count_if(predecessors > 2),
    )
    discounts = compute_discounts(
        [words.measures[name] for name in _COUNT_OF_COUNTS_COLUMNS]
    )
    discount_mass = (
        F.col("ones") * discounts[1]
        + F.col("twos") * discounts[2]
        + F.expr("followers - ones - twos") * discounts[3]
    )

    count_of_counts = [
        words.measures[f"word_{name}"] for name in _COUNT_OF_COUNTS_COLUMNS
    ]
    bigram_count = words.measures["predecessors"]
    unigram_discounts = compute_discounts(count_of_counts)
    uniform_weight = (
        unigram_discounts[1:]
        @ [*count_of_counts[:2], words.measures["word_rest"]]
        / bigram_count
        if bigram_count
        else 1
    )
    unseen_prob = float(uniform_weight / (vocabulary.size + vocabulary.rare - 1))
    discounted_count = (
        predecessors
        - F.lit(unigram_discounts.tolist())[F.least(predecessors, F.lit(3))]
    )
    word_stats = words.rows.select(
        "word",
        (discounted_count / (bigram_count or 1) + unseen_prob)
        .cast("float")
        .alias("unigram"),
        F.when(F.col("total") > 0, discount_mass / F.col("total"))
        .otherwise(1)
        .cast("float")
        .alias("backoff"),
        F.when(F.col("total") > 0, discount_mass)
        .otherwise(1)
        .cast("float")
        .alias("set_aside"),
    )

    frequent = word_stats.where("word >= 0").toArrow()
    tables = [
        np.full(vocabulary.size, default, np.float32) for default in (unseen_prob, 1, 1)
    ]
    for table, name in zip(tables, _WORD_STAT_FIELDS):
        table[frequent["word"].to_numpy()] = frequent[name].to_numpy()
    return _WordTables(*tables, discounts), word_stats.where("word < 0")


def _shard_rare_words(
    shards: DataFrame, word_stats: DataFrame, shard_count: int
) -> DataFrame:
    """Build a sorted payload of rare-word statistics per shard. A word goes to its home shard and its bigrams' shards."""

    def partition_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            [batch[name].to_numpy() for name in ("shard", "word", *_WORD_STAT_FIELDS)]
            for batch in batches
        )
        for shard, words, *values in parcels.coalesce_chunks(chunks, _WORDS_PER_BATCH):
            home_shard = _assign_bigram_shards(
                np.full(len(words), _END), words, shard_count
            )
            yield parcels.build_shard_payloads(
                np.where(shard < 0, home_shard, shard), [words, *values], shard_count
            )

    def build_shard(
        shard: int, chunks: Iterator[parcels.Columns]
    ) -> Iterator[pa.RecordBatch]:
        columns = parcels.joined(chunks)
        _, unique_indices = np.unique(columns[0], return_index=True)
        yield parcels.build_payload_batch(
            [(shard, [column[unique_indices] for column in columns])]
        )

    bigram_word_stats = skew_join(
        _count_continuations(shards).where("word < 0").select("shard", "word"),
        word_stats,
        "word",
        "inner",
    )
    rows = bigram_word_stats.unionByName(
        word_stats.withColumn("shard", F.lit(-1))
    ).sortWithinPartitions("word", "shard")
    return parcels.map_shards(
        rows.mapInArrow(partition_stats, parcels.PAYLOAD_SCHEMA),
        shard_count,
        build_shard,
        parcels.PAYLOAD_SCHEMA,
    )


def train(
    reference_docs: DataFrame, max_words: int = 2**20, words_per_shard: int = 2**20
) -> TrigramModel:
    """Train a model on all reference documents, without pruning words or n-grams.

    Text is split on ASCII whitespace, A-Z is lowercased, and each document is one sequence. Rows are not deduplicated.
    The ``max_words`` most frequent words are broadcast and the rest are joined, with equivalent results.
    """
    if not 0 < max_words <= 2**_ID_BITS - _FIRST_WORD:
        raise ValueError(f"max_words must be from 1 to {2**_ID_BITS - _FIRST_WORD}")
    texts = select_texts(reference_docs)
    spark = reference_docs.sparkSession
    with small_batches(spark):
        with scratch_scope(spark):
            vocabulary, token_count = _build_vocabulary(texts, max_words)
        shard_count = token_count // words_per_shard + 1
        trigrams = materialize_result(
            spark,
            lambda: _estimate_trigrams(texts, vocabulary, shard_count),
            **parcels.STORAGE_OPTIONS,
        )
        word_tables, rare_stats = _estimate_lower_orders(trigrams, vocabulary)
        shards = trigrams.withColumn("of_words", F.lit(False))
        if vocabulary.rare:
            rare_words = store(
                _shard_rare_words(trigrams, rare_stats, shard_count),
                parcels.STORAGE_OPTIONS,
            ).rows
            shards = shards.union(rare_words.withColumn("of_words", F.lit(True)))
    return TrigramModel(
        shards,
        shard_count,
        vocabulary,
        spark.sparkContext.broadcast(parcels.pack(word_tables)),
    )


def _score_trigram_requests(
    shard: parcels.Columns,
    rare_words: parcels.Columns,
    requests: Iterable[parcels.Columns],
    tables: _WordTables,
) -> Iterator[parcels.Columns]:
    """Yield each requested trigram's document id, fixed-point log probability, and a flag that is 1 if it predicts a word.

    A rare word's unigram probability and backoff weight are divided out here and applied by its home shard instead.
    They cancel for an unseen bigram, so a shard only needs statistics for the words in its own bigrams.
    """

    def lookup_stat(name: str, words: np.ndarray) -> np.ndarray:
        table, is_rare = getattr(tables, name), words < 0
        values = table[np.maximum(words, 0)].astype(np.float64)
        values[is_rare] = lookup_sorted(
            rare_words[0], rare_stats[name], words[is_rare], table[_UNKNOWN]
        )
        return values

    *trigrams, boosts, contexts, log_backoffs = shard
    trigram_keys = _key(*trigrams[1:], trigrams[0])
    rare_stats = dict(zip(_WORD_STAT_FIELDS, rare_words[1:]))
    bigram_keys, continuations = _count_by_key(_key(*trigrams[1:]))
    discounted_counts = (
        continuations - tables.bigram_discounts[continuations.clip(0, 3)]
    )
    for first, previous, word, doc_ids in requests:
        lookup_keys = _key(previous, word)
        unigram = lookup_stat("unigram", word)
        backoff = lookup_stat("backoff", previous)
        bigram_prob = backoff * (
            unigram
            + lookup_sorted(bigram_keys, discounted_counts, lookup_keys, 0)
            / lookup_stat("set_aside", previous)
        )
        rare_factor = np.where(word < 0, unigram, 1) * np.where(
            previous < 0, backoff, 1
        )
        log_probs = np.log(
            (
                bigram_prob
                + lookup_sorted(trigram_keys, boosts, _key(lookup_keys, first), 0)
            )
            / rare_factor
        ) * (word != _START)
        log_probs += lookup_sorted(contexts, log_backoffs, lookup_keys, 0)
        is_rare_lookup = previous == _END
        log_probs[is_rare_lookup] = np.log(
            unigram[is_rare_lookup] * lookup_stat("backoff", word[is_rare_lookup])
        )
        is_word = (word != _START) & (word != _END) & ~is_rare_lookup
        yield doc_ids, np.rint(log_probs / _LOG_UNIT).astype(np.int64), is_word.astype(
            np.int64
        )


def _compute_shard_replicas(
    texts: DataFrame, model: TrigramModel, words_per_task: int
) -> Stored:
    """Estimate the ``copies`` each ``shard`` needs to stay within ``words_per_task``, omitting shards that need only one."""
    vocabulary = model.vocabulary
    shard_count = model.shard_count

    def count_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in text_blocks(batches):
            _, previous, word, _ = vocabulary.questions(block)
            yield pa.record_batch(
                _count_by_key(_assign_bigram_shards(previous, word, shard_count)),
                ["shard", "words"],
            )

    sampled_loads = texts.sample(fraction=_LOAD_SAMPLE_FRACTION, seed=0).mapInArrow(
        count_requests, "shard long, words long"
    )
    replica_count = F.ceil(
        F.sum("words") / _LOAD_SAMPLE_FRACTION / words_per_task
    ).alias("copies")
    return store(sampled_loads.groupBy("shard").agg(replica_count).where("copies > 1"))


def _score_against_shards(
    texts: DataFrame, model: TrigramModel, shard_range: range, replicas: Stored
) -> DataFrame:
    """Materialize per-document partial sums from each shard in the range, as payloads not yet sharded by document."""
    vocabulary = model.vocabulary
    word_tables = model.word_tables
    shard_count = model.shard_count

    def build_requests(doc_ids: np.ndarray, block: TextBlock) -> parcels.Columns:
        *trigrams, text_indices = vocabulary.questions(block)
        shard = _assign_bigram_shards(*trigrams[1:], shard_count)
        in_range = np.flatnonzero(
            (shard_range.start <= shard) & (shard < shard_range.stop)
        )
        return (
            shard[in_range],
            *(column[in_range] for column in trigrams),
            doc_ids[text_indices[in_range]],
        )

    def partition_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in parcels.coalesce_chunks(
            starmap(build_requests, text_blocks(batches)), _WORDS_PER_BATCH
        ):
            _reorder_in_place(columns, np.argsort(_key(*columns[2:4], columns[1])))
            yield parcels.build_shard_payloads(columns[0], columns[1:], shard_count)
            columns.clear()

    def score_shard(requests: pa.Table, model_payloads: pa.Table) -> pa.Table:
        def load_payload(
            is_rare_words: bool, default: parcels.Columns
        ) -> parcels.Columns:
            rows = model_payloads.filter(
                pc.equal(model_payloads["of_words"], is_rare_words)
            )
            return next(parcels.unpack_payloads(rows.to_batches()), (None, default))[1]

        empty_keys = np.empty(0, np.int64)
        empty_values = np.empty(0, np.float32)
        shard = load_payload(
            False, [empty_keys] * 3 + [empty_values, empty_keys, empty_values]
        )
        rare_words = load_payload(True, [empty_keys] + [empty_values] * 3)
        request_chunks = (
            columns for _, columns in parcels.unpack_payloads(requests.to_batches())
        )
        tables = _WordTables(*parcels.unpack(word_tables.value))
        partial_scores = (
            _sum_batch_by_key(list(columns))
            for columns in _score_trigram_requests(
                shard, rare_words, request_chunks, tables
            )
        )
        sums = _sum_by_key(partial_scores) or [empty_keys] * 3
        chunks = zip(
            *(
                np.array_split(column, len(column) // _SUMS_PER_PAYLOAD + 1)
                for column in sums
            )
        )
        return pa.Table.from_batches([parcels.build_payload_batch(enumerate(chunks))])

    replica_count = F.coalesce("copies", F.lit(1))
    request_payloads = sort_for_determinism(texts).mapInArrow(
        partition_requests, parcels.PAYLOAD_SCHEMA
    )
    requests = join_by_size(
        parcels.delivered(request_payloads, shard_count), replicas, "shard"
    )
    requests = requests.select(
        "shard", F.pmod(F.xxhash64("columns"), replica_count).alias("copy"), "columns"
    )
    model_payloads = join_by_size(
        model.shards.where(
            F.col("shard").between(shard_range.start, shard_range.stop - 1)
        ),
        replicas,
        "shard",
    )
    model_payloads = model_payloads.select(
        "shard",
        F.explode(F.sequence(F.lit(0), replica_count - 1)).alias("copy"),
        "columns",
        "of_words",
    )
    cogrouped = requests.groupBy("shard", "copy").cogroup(
        model_payloads.groupBy("shard", "copy")
    )
    return store(
        cogrouped.applyInArrow(score_shard, parcels.PAYLOAD_SCHEMA),
        parcels.STORAGE_OPTIONS,
    ).rows


def _sum_scores_by_document(partial_scores: DataFrame) -> DataFrame:
    """Sum the partial scores per document.

    A document has a partial score from nearly every shard, so each task pre-aggregates before the shuffle.
    """
    num_partitions = int(
        partial_scores.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def partition_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parcels.coalesce_chunks(
            (columns for _, columns in parcels.unpack_payloads(batches)),
            _WORDS_PER_BATCH,
        ):
            sums = _sum_batch_by_key(batch)
            yield parcels.build_shard_payloads(
                parcels.assign_shards(sums[0], num_partitions), sums, num_partitions
            )

    def merge_scores(
        _: int, chunks: Iterable[parcels.Columns]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(_sum_by_key(chunks), ["doc_id", "log_units", "n_words"])

    payloads = partial_scores.mapInArrow(partition_scores, parcels.PAYLOAD_SCHEMA)
    return parcels.map_shards(
        payloads,
        num_partitions,
        merge_scores,
        "doc_id long, log_units long, n_words long",
    )


def compute_perplexities(
    docs: DataFrame, model: TrigramModel, passes: int = 3, words_per_task: int = 2**24
) -> DataFrame:
    """Return one row per ``doc_id`` with ``lang``, ``n_words`` and the ``perplexity`` over its words and end token.

    Perplexity is null for a text with no words, and very low for a text in the training set.
    Rows that share an id are scored together, so duplicates do not change the result.

    The shards are joined in several ``passes`` over the corpus to reduce peak shuffle space.
    A shard that would receive more than ``words_per_task`` is replicated to spread frequent bigrams across tasks.
    """
    texts = select_texts(docs)
    shards_per_pass = -(-model.shard_count // passes)
    shard_ranges = [
        range(start, start + shards_per_pass)
        for start in range(0, model.shard_count, shards_per_pass)
    ]
    with small_batches(docs.sparkSession):
        replicas = _compute_shard_replicas(texts, model, words_per_task)
        sums = _sum_scores_by_document(
            union_all(
                _score_against_shards(texts, model, shard_range, replicas)
                for shard_range in shard_ranges
            )
        )
    doc_stats = (
        select_texts(docs, "lang")
        .groupBy("doc_id")
        .agg(F.min("lang").alias("lang"), F.count("*").alias("rows"))
    )
    return doc_stats.join(sums, "doc_id", "left").select(
        *(
            "doc_id",
            "lang",
            F.coalesce(F.expr("n_words div rows"), F.lit(0)).alias("n_words"),
        ),
        F.exp(-F.col("log_units") * _LOG_UNIT / F.expr("n_words + rows")).alias(
            "perplexity"
        ),
    )


def apply_thresholds(scored: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Add each language's exact perplexity ``quantile`` as ``threshold``, and set ``keep`` for rows at or below it.

    Documents with a null language form their own group. ``keep`` is false when perplexity is null.
    """
    rows = store(scored).rows.withColumn("language", null_safe_key("lang"))
    thresholds = quantiles(
        build_frequency_table(rows, F.col("perplexity"), ["language"]),
        [quantile],
        ["language"],
    )
    thresholds = thresholds.select("language", F.col("quantiles")[0].alias("threshold"))
    keep = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))
    return join_by_size(rows, store(thresholds), "language").select(
        *scored.columns, "threshold", keep.alias("keep")
    )
