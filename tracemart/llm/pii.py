"""Detect PII by bootstrapping from seed matches, based on Snowball (Agichtein and Gravano, 2000).

1. Rules find *seeds*: email and IP addresses, card and phone numbers, and credentials. Other identifier-like words are
   *candidates*. The words around each seed or candidate mention form its lexical *patterns*, such as ``reach me _``.
2. Patterns shared by several distinct values are counted across the whole corpus. This reveals that a pattern such as
   ``the _`` almost always matches ordinary words, no matter how many seeds it also matches.
3. Patterns and values form a bipartite graph that is scored iteratively. A pattern's confidence comes from the known
   PII values it matches. A confident pattern promotes its candidates to known values, which support more patterns in
   the next iteration.
"""

import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.llm import parcels
from tracemart.llm.pii_seeds import BASE_KINDS, SECRET, find_seeds
from tracemart.llm.tables import (
    Stored,
    join_by_size,
    filter_docs_with_id,
    store,
    select_texts,
)
from tracemart.llm.text_arrays import (
    GOLDEN,
    WHITESPACE,
    TextBlock,
    Words,
    split_batches,
    pad_between_texts,
    text_blocks,
    tokenize,
)
from tracemart.operators.joins import skew_join

IDENTIFIER = "identifier"
KINDS = (*BASE_KINDS, SECRET, IDENTIFIER)

_SEPARATORS = WHITESPACE + b"=:;,\"'<>()[]{}"

# Word offsets for each pattern: negative offsets are relative to a mention's first word, positive ones to its last.
_CONTEXT_OFFSETS = ((-1,), (-2, -1), (-1, 1), (1, 2))
_CONTEXT_WORDS = 2

# A word is a candidate if it contains a digit and a match for this regex.
_IDENTIFIER_PATTERN = re.compile(rb"[A-Za-z0-9][A-Za-z0-9_.@+/#-]{4,}[A-Za-z0-9]")

# Weight of an unconfirmed candidate as evidence against a pattern, relative to an ordinary word.
_UNCERTAINTY_FACTOR = 0.25

# Tasks only count patterns that pass a broadcast bitmap filter of 2**_FILTER_BITS bits.
_FILTER_BITS = 26

_MENTION_FIELDS = [
    ("doc_id", pa.int64()),
    ("text_hash", pa.int64()),
    ("kind", pa.string()),
    ("start", pa.int64()),
    ("end", pa.int64()),
    ("value", pa.string()),
    ("patterns", pa.list_(pa.int64())),
    ("wordings", pa.list_(pa.string())),
]
_MENTION_SCHEMA = """doc_id long, text_hash long, kind string, start long, end long, value string,
    patterns array<long>, wordings array<string>"""


class PiiFindings(NamedTuple):
    """Detected PII spans and the learned context patterns.

    ``spans``: ``doc_id``, ``text_hash``, ``kind``, ``start`` and exclusive ``end`` in code points, and ``confidence``.

    ``patterns``: the ``wording`` and ``confidence`` of each pattern accepted in the final iteration.
    """

    spans: DataFrame
    patterns: DataFrame


def _hash_context_patterns(
    padded_hashes: np.ndarray, first: np.ndarray, last: np.ndarray
) -> Iterator[np.ndarray]:
    """For each context window, yield the pattern hashes of the word spans from position ``first`` to ``last``."""
    for window_id, window in enumerate(_CONTEXT_OFFSETS, 1):
        hashes = np.full(len(first), window_id, np.uint64)
        for offset in window:
            hashes = (
                hashes + padded_hashes[(first if offset < 0 else last) + offset]
            ) * GOLDEN
        yield hashes


def _locate_mentions(
    block: TextBlock, words: Words
) -> list[tuple[int, str | None, int, int]]:
    """Return the text index, kind, and start and end offsets in the block for each seed and candidate.

    Candidates have a kind of ``None``. Words that overlap a seed are not candidates.
    """
    offsets = block.offsets.tolist()
    mentions = [
        (text_index, kind, text_start + start, text_start + end)
        for text_index, (text_start, text_end) in enumerate(zip(offsets, offsets[1:]))
        for kind, start, end in find_seeds(block.data[text_start:text_end])
    ]
    is_candidate = np.zeros(len(words.starts), bool)
    digit_positions = np.flatnonzero(
        np.frombuffer(block.data, np.uint8) - ord("0") < 10
    )
    is_candidate[np.searchsorted(words.ends, digit_positions, "right")] = True
    for _, _, start, end in mentions:
        is_candidate[
            words.ends.searchsorted(start, "right") : words.starts.searchsorted(end)
        ] = False
    candidates = np.flatnonzero(is_candidate)
    text_indices = np.searchsorted(words.offsets, candidates, "right") - 1
    for text_index, start, end in zip(
        text_indices.tolist(),
        words.starts[candidates].tolist(),
        words.ends[candidates].tolist(),
    ):
        if match := _IDENTIFIER_PATTERN.search(block.data, start, end):
            mentions.append((text_index, None, *match.span()))
    return mentions


def _format_patterns(
    block: TextBlock, words: Words, text_index: int, first: int, last: int
) -> list[str]:
    """Format a mention's patterns as readable strings. Long words are truncated, and ``|`` marks a text boundary."""

    def format_word(word_index: int) -> str:
        if not words.offsets[text_index] <= word_index < words.offsets[text_index + 1]:
            return "|"
        start = words.starts[word_index]
        return (
            block.data[start : min(words.ends[word_index], start + 40)]
            .lower()
            .decode(errors="ignore")
        )

    context = {
        offset: format_word((first if offset < 0 else last) + offset)
        for offset in (-2, -1, 1, 2)
    } | {0: "_"}
    return [
        " ".join(context[offset] for offset in sorted([0, *window]))
        for window in _CONTEXT_OFFSETS
    ]


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        block = TextBlock.of(batch["text"])
        words = tokenize(block, _SEPARATORS)
        if not (mentions := _locate_mentions(block, words)):
            continue
        text_indices, kinds, starts, ends = map(list, zip(*mentions))
        first, last = (
            np.searchsorted(words.ends, starts, "right"),
            np.searchsorted(words.starts, ends) - 1,
        )
        padded_hashes, positions = pad_between_texts(
            words.hashes, words.offsets, _CONTEXT_WORDS
        )
        utf8_continuations = np.flatnonzero(np.frombuffer(block.data, np.int8) < -64)
        text_start, start, end = (
            offsets - np.searchsorted(utf8_continuations, offsets)
            for offsets in (block.offsets[text_indices], starts, ends)
        )
        columns = [
            *(batch[name].take(text_indices) for name in ("doc_id", "text_hash")),
            *(
                kinds,
                start - text_start,
                end - text_start,
                [
                    block.data[byte_start:byte_end].decode()
                    for byte_start, byte_end in zip(starts, ends)
                ],
            ),
            np.stack(
                list(
                    _hash_context_patterns(
                        padded_hashes, positions[first], positions[last]
                    )
                ),
                axis=1,
            )
            .view(np.int64)
            .tolist(),
            [
                _format_patterns(block, words, *mention)
                for mention in zip(text_indices, first.tolist(), last.tolist())
            ],
        ]
        yield pa.record_batch(columns, pa.schema(_MENTION_FIELDS))


def _count_pattern_occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count each ``pattern`` around any word in the corpus, as ``slots``. The result may include bitmap false positives."""
    bit = F.shiftrightunsigned("pattern", 64 - _FILTER_BITS)
    bitmasks = patterns.select(bit.alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("word")
    )
    bitmasks = bitmasks.agg(
        F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(2**_FILTER_BITS // 64, np.int64)
    bitmap[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def filter_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[parcels.Columns]:
        for _, block in text_blocks(batches):
            words = tokenize(block, _SEPARATORS)
            padded_hashes, positions = pad_between_texts(
                words.hashes, words.offsets, _CONTEXT_WORDS
            )
            for hashes in _hash_context_patterns(padded_hashes, positions, positions):
                bits = (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
                yield [
                    hashes[
                        broadcast_bitmap.value[bits >> 6] >> (bits & 63) & 1 == 1
                    ].view(np.int64)
                ]

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (hashes,) in parcels.coalesce_chunks(filter_patterns(batches), 2**21):
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["pattern", "slots"]
            )

    return (
        texts.mapInArrow(count_patterns, "pattern long, slots long")
        .groupBy("pattern")
        .agg(F.sum("slots").alias("slots"))
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, min_support: int
) -> DataFrame:
    """Build ``pattern``-``value`` edges with a ``mentions`` count and the pattern's ``wording`` and ``ordinary`` word count."""
    mention_patterns = mentions.select(
        "value",
        F.inline(F.arrays_zip("patterns", "wordings")).alias("pattern", "wording"),
    )
    edges = store(
        mention_patterns.groupBy("pattern", "wording", "value").agg(
            F.count("*").alias("mentions")
        )
    ).rows
    frequent_patterns = edges.groupBy("pattern").agg(
        F.count("*").alias("values"), F.sum("mentions").alias("filled")
    )
    frequent_patterns = store(frequent_patterns.where(F.col("values") >= min_support))
    occurrences = join_by_size(
        _count_pattern_occurrences(texts, frequent_patterns.rows),
        frequent_patterns,
        "pattern",
        "inner",
    )
    ordinary_counts = occurrences.select(
        "pattern", (F.col("slots") - F.col("filled")).alias("ordinary")
    ).where("ordinary > 0")
    return store(
        skew_join(
            join_by_size(edges, frequent_patterns, "pattern", "inner"),
            ordinary_counts,
            "pattern",
        ).fillna(0)
    ).rows


def _select_confident_patterns(
    graph: DataFrame, known_values: Stored, min_support: int, min_confidence: float
) -> DataFrame:
    mentions = F.col("mentions")
    is_known = F.col("confidence").isNotNull()
    evidence = (
        F.sum(mentions * F.when(is_known, 1).otherwise(_UNCERTAINTY_FACTOR))
        + F.col("ordinary")
        + 1
    )
    scores = (
        join_by_size(graph, known_values, "value")
        .groupBy("pattern", "wording", "ordinary")
        .agg(
            F.round(F.sum(mentions * F.col("confidence")) / evidence, 9).alias(
                "confidence"
            ),
            F.count_if(is_known),
        )
        .toDF("pattern", "wording", "ordinary", "confidence", "support")
    )
    meets_thresholds = (F.col("support") >= min_support) & (
        F.col("confidence") >= min_confidence
    )
    return scores.where(meets_thresholds).select("pattern", "wording", "confidence")


def find_personal_data(
    docs: DataFrame,
    min_support: int = 3,
    min_confidence: float = 0.6,
    max_iterations: int | None = None,
) -> PiiFindings:
    """Find all seeds (with confidence 1) and every mention of a discovered value (with kind ``identifier``).

    A pattern is accepted when it matches at least ``min_support`` distinct known values and reaches ``min_confidence``.
    A value inherits the confidence of its best pattern, so confidence decays along a chain of discoveries.
    Iteration stops when no new values are found, which is guaranteed because the set of values is finite and known
    values are never removed. It stops earlier only if ``max_iterations`` is set.
    Spans from duplicate rows are deduplicated. Rows with the same id but different text are distinguished by ``text_hash``.
    """
    texts = select_texts(docs)
    mentions = store(
        texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
            _extract_mentions, _MENTION_SCHEMA
        )
    ).rows
    graph = _build_pattern_graph(texts, mentions, min_support)
    known_values = store(
        mentions.where("kind IS NOT NULL")
        .select("value", F.lit(1.0).alias("confidence"))
        .distinct()
    )
    for _ in (
        itertools.count() if max_iterations is None else range(max(max_iterations, 1))
    ):
        patterns = store(
            _select_confident_patterns(graph, known_values, min_support, min_confidence)
        )
        if not patterns.row_count:
            break
        matched_values = join_by_size(
            graph.select("pattern", "value"), patterns, "pattern", "inner"
        ).select("value", "confidence")
        previous_values = known_values
        known_values = store(
            known_values.rows.union(matched_values)
            .groupBy("value")
            .max()
            .toDF("value", "confidence")
        )
        if known_values.row_count == previous_values.row_count:
            break
    spans = join_by_size(mentions, known_values, "value", "inner").fillna(
        {"kind": IDENTIFIER}
    )
    spans = spans.select(
        "doc_id", "text_hash", "kind", "start", "end", "confidence"
    ).distinct()
    return PiiFindings(spans, patterns.rows.select("wording", "confidence"))


def _with_spans(
    df: DataFrame, doc_id: Column, text: Column, spans: DataFrame
) -> DataFrame:
    """Add a ``spans`` array column, sorted by start offset and then by :data:`KINDS` order."""
    span = F.struct(
        "start",
        F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("rank"),
        "kind",
        "end",
    )
    grouped_spans = store(
        spans.groupBy("doc_id", "text_hash").agg(
            F.sort_array(F.collect_list(span)).alias("spans")
        )
    )
    keyed = df.withColumns(
        {"doc_id": doc_id.cast("long"), "text_hash": F.xxhash64(text)}
    )
    return join_by_size(keyed, grouped_spans, ["doc_id", "text_hash"]).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def collect_spans_by_document(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans`` (possibly empty), sorted by start offset and :data:`KINDS` order."""
    return _with_spans(
        select_texts(docs), F.col("doc_id"), F.col("text"), spans
    ).select("doc_id", "spans")


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans share one placeholder.

    If present, ``n_chars`` is recomputed for redacted texts. All other values, including null texts, are unchanged.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        masked = [
            text and _mask_spans(text, spans)
            for text, spans in zip(texts.to_pylist(), span_lists.to_pylist())
        ]
        return pa.array(masked, pa.string())

    row = F.col("row")
    text = F.col("row.text").cast("string")
    df = _with_spans(
        filter_docs_with_id(docs).select(F.struct("*").alias("row")),
        row["doc_id"],
        text,
        spans,
    )
    df = df.withColumn("masked", mask(F.when(F.size("spans") > 0, text), "spans"))
    updates = {"text": F.col("masked"), "n_chars": F.char_length("masked")}
    return df.select(
        *(
            (
                F.coalesce(updates[name], row[name]) if name in updates else row[name]
            ).alias(name)
            for name in docs.columns
        )
    )
