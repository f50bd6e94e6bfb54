"""Exact substring deduplication across documents, using a distributed sparse suffix array.

A *window* is a ``length``-byte substring of one document. Its *anchor* is its minimizer: the position near its start
with the lowest hash, so identical windows have their anchors at the same offset. Only suffixes that start at an anchor
are sorted, about one in eighteen. Each is truncated to the bytes its windows cover and represents all those windows.
The result is exact: no match is missed, and matches are decided by comparing bytes rather than hashes.

1. Range-partition the suffixes by their leading bytes, using splitters drawn from a sample.
2. Sort each bucket with multikey quicksort, forwards and backwards from the anchor. Two windows are equal if the
   longest common prefixes (LCPs) in both directions cover them.
3. Handle suffixes that tie with a splitter, the only ones that can match on both sides of a bucket boundary. Very
   frequent text tends to become a splitter, so these ties are deduplicated map-side first. Their remaining windows
   are hash-partitioned across all buckets and compared individually.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.llm import parcels
from tracemart.llm.string_sort import common_prefix_lengths, multikey_quicksort
from tracemart.llm.tables import (
    sort_for_determinism,
    store,
    select_texts,
    find_text_variants,
)
from tracemart.llm.text_arrays import (
    BLOCK_BYTES,
    GOLDEN,
    TextBlock,
    sliding_uint64,
    run_offsets,
    split_batches,
    find_runs,
)
from tracemart.operators.joins import skew_join
from tracemart.operators.sequences import with_position

_SAMPLES_PER_BUCKET = 32

# Splitters are broadcast, so cap them at 128 MB. Beyond this limit, buckets grow instead.
_MAX_SPLITTERS = 2**23

_SUFFIXES_PER_SHUFFLE_BATCH = 2**18
_SUFFIXES_PER_SORT = 2**19

# A span is packed into one integer: its length in this many low bits, and its start in the high bits.
_LENGTH_BITS = 16


class Suffixes(NamedTuple):
    """Columnar suffixes. Each represents the windows starting ``nearest`` to ``farthest`` bytes before its anchor."""

    doc_id: np.ndarray
    variant: np.ndarray
    anchor: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    context: np.ndarray

    def pick(self, selection: np.ndarray) -> "Suffixes":
        return Suffixes(*(column[selection] for column in self))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.append(lcp[1:], -1))


@dataclass(frozen=True)
class _WindowProcessor:
    """Task-local operations on fixed-length windows."""

    length: int

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor in its window, and the number of context bytes before the anchor."""
        return min((2 * self.length + 2) // 3, self.length - 1, 63)

    @property
    def lead(self) -> int:
        """Length of the prefix, starting at an anchor, that all of that anchor's windows contain."""
        return self.length - self.reach

    def leads(self, suffixes: Suffixes) -> np.ndarray:
        return (
            np.ascontiguousarray(suffixes.context[:, self.reach : self.length])
            .view(f"S{self.lead}")
            .ravel()
        )

    def suffixes(self, batch: pa.RecordBatch) -> Iterator[Suffixes]:
        """Yield the batch's anchored suffixes in chunks of bounded size, zeroing bytes outside their windows."""
        block = TextBlock.of(batch["text"])
        ids = batch["doc_id"].to_numpy()
        variants = batch["variant"].to_numpy()
        reach = self.reach
        width = self.reach + self.length
        distances = np.arange(reach + 1)[:, None]
        columns = np.arange(width)
        start_masks = columns >= reach - distances
        end_masks = columns < width - distances
        for base in range(0, len(block.data) - self.length + 1, BLOCK_BYTES):
            data = block.data[base : base + BLOCK_BYTES + self.length - 1]
            keys = (
                sliding_uint64(data)[: len(data) - self.lead + 1]
                << np.uint64(8 * max(8 - self.lead, 0))
            ) * GOLDEN
            keys &= np.uint64(0xFFFFFFFF00000000)
            keys |= np.arange(len(keys), dtype=np.uint64)
            minimizers = _sliding_minimum(keys, reach + 1)
            run_starts, run_lengths = find_runs(minimizers)
            anchor = minimizers[run_starts].astype(np.uint32).astype(np.int64)

            text_idx = np.searchsorted(block.offsets, base + anchor, "right") - 1
            start = block.offsets[text_idx] - base
            end = block.offsets[text_idx + 1] - base
            nearest = anchor - np.minimum(
                run_starts + run_lengths - 1, end - self.length
            )
            farthest = anchor - np.maximum(run_starts, start)
            valid = nearest <= farthest
            anchor = anchor[valid]
            nearest = nearest[valid].astype(np.uint8)
            farthest = farthest[valid].astype(np.uint8)
            padded = np.frombuffer(bytes(reach) + data + bytes(reach), np.uint8)
            context = sliding_window_view(padded, width)[anchor]
            context *= (
                start_masks.take(farthest, axis=0) & end_masks.take(nearest, axis=0)
            ).view(np.uint8)
            text_idx = text_idx[valid]
            anchor = (anchor - start[valid]).astype(np.uint32)
            yield Suffixes(
                ids[text_idx], variants[text_idx], anchor, nearest, farthest, context
            )

    def repeated(self, suffixes: Suffixes) -> np.ndarray:
        """Return a mask, by suffix and distance from the anchor, of windows that also occur in a lower ``doc_id``."""
        is_duplicate = np.zeros((len(suffixes.doc_id), self.reach + 1), bool)
        if not len(is_duplicate):
            return is_duplicate
        fwd_bytes = suffixes.context[:, self.reach :]
        order = multikey_quicksort(fwd_bytes)
        fwd_lcp = common_prefix_lengths(fwd_bytes[order])
        is_candidate = _max_neighbour_lcp(fwd_lcp) >= self.lead
        if not is_candidate.any():
            return is_duplicate
        order = order[is_candidate]
        fwd_lcp = fwd_lcp[is_candidate]

        bwd_bytes = suffixes.context[order, : self.reach][:, ::-1]
        group_starts = np.flatnonzero(fwd_lcp < self.lead)
        bwd_order = multikey_quicksort(
            bwd_bytes, np.diff(group_starts, append=len(order))
        )
        bwd_lcp = common_prefix_lengths(bwd_bytes[bwd_order])
        bwd_lcp[group_starts] = -1
        bwd_rank = np.empty_like(bwd_order)
        bwd_rank[bwd_order] = np.arange(len(order))

        doc_id = suffixes.doc_id[order]
        nearest = np.maximum(
            suffixes.nearest[order], self.length - _max_neighbour_lcp(fwd_lcp)
        )
        farthest = np.minimum(
            suffixes.farthest[order], _max_neighbour_lcp(bwd_lcp)[bwd_rank]
        )
        for distance in range(self.reach + 1):
            if len(
                candidates := np.flatnonzero(
                    (nearest <= distance) & (distance <= farthest)
                )
            ):
                fwd_group = np.cumsum(fwd_lcp < self.length - distance)
                bwd_group = np.cumsum(bwd_lcp < distance)
                window_keys = (
                    fwd_group[candidates] << 32 | bwd_group[bwd_rank[candidates]]
                )
                key_order = np.argsort(window_keys)
                candidates, (starts, sizes) = candidates[key_order], find_runs(
                    window_keys[key_order]
                )
                min_doc_id = np.repeat(
                    np.minimum.reduceat(doc_id[candidates], starts), sizes
                )
                is_duplicate[order[candidates], distance] = (
                    doc_id[candidates] > min_doc_id
                )
        return is_duplicate

    def settle(self, suffixes: Suffixes) -> tuple[Suffixes, np.ndarray]:
        """Return the suffixes with duplicate windows, narrowed to those windows, and a mask of the other windows.

        The mask is indexed by suffix and distance. A suffix's windows overlap, so its two outermost duplicates
        cover every window between them.
        """
        is_dup = self.repeated(suffixes)
        distances = np.arange(self.reach + 1, dtype=np.uint8)
        has_dup = is_dup.any(axis=1)
        nearest = is_dup[has_dup].argmax(axis=1)
        farthest = self.reach - is_dup[has_dup, ::-1].argmax(axis=1)
        narrowed = suffixes.pick(has_dup)._replace(
            nearest=nearest.astype(np.uint8), farthest=farthest.astype(np.uint8)
        )
        in_range = (suffixes.nearest[:, None] <= distances) & (
            distances <= suffixes.farthest[:, None]
        )
        return narrowed, in_range & ~is_dup

    def spans(self, suffixes: Suffixes) -> np.ndarray:
        """Return the packed byte span covered by each suffix's windows."""
        farthest = suffixes.farthest.astype(np.int64)
        return (suffixes.anchor - farthest) << _LENGTH_BITS | (
            self.length + farthest - suffixes.nearest
        )

    def one_by_one(self, suffixes: Suffixes, window_mask: np.ndarray) -> Suffixes:
        """Expand each selected window into its own suffix, anchored at its first byte."""
        row, distance = np.nonzero(window_mask)
        context = np.zeros((len(row), self.reach + self.length), np.uint8)
        zeros = np.zeros(len(row), np.uint8)
        context[:, self.reach :] = sliding_window_view(
            suffixes.context, self.length, 1
        )[row, self.reach - distance]
        starts = (suffixes.anchor[row] - distance).astype(np.uint32)
        return Suffixes(
            suffixes.doc_id[row], suffixes.variant[row], starts, zeros, zeros, context
        )


def _compute_splitters(
    texts: DataFrame, processor: _WindowProcessor, bucket_bytes: int
) -> np.ndarray:
    """Return sorted prefixes that range-partition the suffixes into buckets of about ``bucket_bytes`` of text."""
    step = max(bucket_bytes // _SAMPLES_PER_BUCKET, 1)
    last = F.octet_length("text") - processor.length
    first = F.pmod(F.xxhash64("doc_id"), F.lit(step)).cast("int")
    starts = F.explode(
        F.when(first <= last, F.sequence(first, last, F.lit(step)))
    ).alias("start")
    sample = texts.select(
        "doc_id", "variant", F.col("text").cast("binary"), starts
    ).select(
        "doc_id",
        "variant",
        F.substring("text", F.col("start") + 1, processor.length).alias("text"),
    )

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for suffixes in processor.suffixes(batch):
                yield pa.record_batch(
                    {"lead": pa.array(processor.leads(suffixes).tolist(), pa.binary())}
                )

    prefixes = store(sample.mapInArrow(extract_prefixes, "lead binary"))
    stride = max(_SAMPLES_PER_BUCKET, -(-prefixes.row_count // _MAX_SPLITTERS))
    splitters = (
        with_position(prefixes.rows, ["lead"])
        .where(F.col("position") % stride == 0)
        .select("lead")
        .toArrow()
    )
    return np.unique(np.array(splitters["lead"].to_pylist(), f"S{processor.lead}"))


def _partition_suffixes(
    suffixes: Suffixes, processor: _WindowProcessor, splitters: np.ndarray
) -> Iterator[tuple[np.ndarray, Suffixes]]:
    """Yield shard ids and suffixes. There is one shard per bucket, then as many again for map-side duplicates."""
    prefixes = processor.leads(suffixes)
    n_buckets = len(splitters) + 1
    order = np.argsort(prefixes)
    prefixes = prefixes[order]
    bucket_ids = np.searchsorted(splitters, prefixes, "left")
    on_boundary = bucket_ids < np.searchsorted(splitters, prefixes, "right")
    yield bucket_ids[~on_boundary], suffixes.pick(order[~on_boundary])

    boundary_suffixes = suffixes.pick(order[on_boundary])
    dups, unresolved = processor.settle(boundary_suffixes)
    yield n_buckets + parcels.assign_shards(dups.doc_id, n_buckets), dups._replace(
        context=np.zeros_like(dups.context)
    )
    for start in range(
        0, len(unresolved), step := _SUFFIXES_PER_SHUFFLE_BATCH // (processor.reach + 1)
    ):
        chunk = np.s_[start : start + step]
        windows = processor.one_by_one(boundary_suffixes.pick(chunk), unresolved[chunk])
        hashes = np.zeros(len(windows.doc_id), np.uint64)
        for column in windows.context.T[processor.reach :]:
            hashes = hashes * GOLDEN + column
        yield parcels.assign_shards(hashes, n_buckets), windows


def _find_repeated_suffixes(
    processor: _WindowProcessor, chunks: Iterable[parcels.Columns]
) -> Iterator[Suffixes]:
    """Yield a bucket's duplicates. Large buckets are sorted in chunks, carrying over only unresolved suffixes."""
    pending = []
    for chunk in parcels.coalesce_chunks(chunks, _SUFFIXES_PER_SORT):
        suffixes = Suffixes(*(parcels.joined([*pending, chunk]) if pending else chunk))
        dups, unresolved = processor.settle(suffixes)
        yield dups
        pending = [suffixes.pick(unresolved.any(axis=1))]


def _find_repeated_spans(
    texts: DataFrame, processor: _WindowProcessor, bucket_bytes: int
) -> DataFrame:
    """Collect duplicate windows per ``doc_id`` and ``variant`` as ``found``: unsorted, possibly overlapping spans."""
    splitters = texts.sparkSession.sparkContext.broadcast(
        _compute_splitters(texts, processor, bucket_bytes)
    )
    n_buckets = len(splitters.value) + 1

    def map_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            suffixes
            for batch in split_batches(batches)
            for suffixes in processor.suffixes(batch)
        )
        for columns in parcels.coalesce_chunks(chunks, _SUFFIXES_PER_SHUFFLE_BATCH):
            for shards, partitioned in _partition_suffixes(
                Suffixes(*columns), processor, splitters.value
            ):
                yield parcels.build_shard_payloads(shards, partitioned, 2 * n_buckets)

    def reduce_shard(
        shard: int, chunks: Iterator[parcels.Columns]
    ) -> Iterator[pa.RecordBatch]:
        for dups in (
            _find_repeated_suffixes(processor, chunks)
            if shard < n_buckets
            else map(Suffixes._make, chunks)
        ):
            spans = processor.spans(dups)
            order = np.lexsort([spans, dups.variant, dups.doc_id])
            doc_id = dups.doc_id[order]
            variant = dups.variant[order]
            starts, sizes = find_runs(doc_id, variant)
            span_lists = pa.ListArray.from_arrays(run_offsets(sizes), spans[order])
            yield pa.record_batch(
                {
                    "doc_id": doc_id[starts],
                    "variant": variant[starts],
                    "found": span_lists,
                }
            )

    payloads = sort_for_determinism(texts).mapInArrow(
        map_to_shards, parcels.PAYLOAD_SCHEMA
    )
    spans_df = parcels.map_shards(
        payloads,
        2 * n_buckets,
        reduce_shard,
        "doc_id long, variant long, found array<long>",
    )
    by_text = spans_df.repartition("doc_id", "variant").groupBy("doc_id", "variant")
    return by_text.agg(F.flatten(F.collect_list("found")).alias("found"))


def _merged(spans: np.ndarray) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent packed spans and return their starts and ends. Requires at least one span."""
    spans = np.sort(spans)
    starts = spans >> _LENGTH_BITS
    ends = np.maximum.accumulate(starts + (spans & (2**_LENGTH_BITS - 1)))
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return [starts[0].item(), *starts[gaps + 1].tolist()], [
        *ends[gaps].tolist(),
        ends[-1].item(),
    ]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in split_batches(batches):
        sizes, removed, kept = [], [], []
        for text, spans in zip(
            batch["text"].cast(pa.large_binary()).to_pylist(), batch["found"]
        ):
            starts, ends = (
                _merged(spans.values.to_numpy()) if spans.is_valid else ([], [])
            )
            sizes.append(len(text))
            removed.append(list(zip(starts, ends)))
            kept.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *ends], [*starts, len(text)])
                )
            )
        columns = [
            batch["doc_id"],
            pa.array(sizes),
            pa.array(removed, spans_type),
            pa.array(kept, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_text(
    docs: DataFrame, length: int = 50, bucket_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs in a document with a lower ``doc_id``.

    Returns, per document: ``doc_id``, the UTF-8 size ``n_bytes``, the merged ``removed`` spans (``start``, exclusive
    ``end``) and the remaining bytes as ``kept``. ``kept`` is binary because a span can split a multibyte character.

    Substrings never cross document boundaries and are matched against the original input. Repeats within a document
    are preserved. Rows that share an id are each evaluated on their own text and not deduplicated against each other.
    Each task sorts the suffixes of about ``bucket_bytes`` of text at a time.
    """
    if not 0 < length <= 4096:
        raise ValueError("length must be from 1 to 4096 bytes")
    texts = find_text_variants(select_texts(docs))
    spans_df = store(
        _find_repeated_spans(texts.distinct, _WindowProcessor(length), bucket_bytes)
    ).rows
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return skew_join(texts.rows, spans_df, ["doc_id", "variant"]).mapInArrow(
        _remove_spans, schema
    )
