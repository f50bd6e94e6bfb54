"""Exact Jaccard self-join on word shingles, using parity sketches.

A parity sketch XORs each shingle into the slot selected by its hash. Shared shingles cancel out, so the number of
differing slots is at most the size of the sets' symmetric difference, which the threshold bounds by some ``d``.

1. Documents are grouped into bands by size. A band's sketches have ``2 (d + 1)`` blocks. By the pigeonhole principle,
   two matching documents share a block among the first ``d + 1`` of each, in any fixed block order (prefix filtering).
   Blocks are ordered rarest first, so boilerplate does not turn unrelated documents into candidates.
2. Documents that share such a block form a candidate *bucket* (the ``circle`` column). Every match shares a bucket.
3. Buckets are searched in *tiles* of bounded size: pairs are pruned by the Hamming distance of bit sketches, and the
   rest are verified on their shingle sets. Already connected pairs are skipped, so each tile yields a spanning forest.
4. A bucket too large for one tile is first searched in random tiles. Then only the documents outside its largest
   component are compared with all the others. The cost of a large near-duplicate cluster is therefore roughly linear.

Shingles are compared by 64-bit hashes. Documents with identical sets are deduplicated before comparison.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemart.llm import parcels
from tracemart.llm.components import find_connected_components
from tracemart.llm.tables import (
    Stored,
    join_by_size,
    sort_for_determinism,
    filter_by_doc_ids,
    store,
    select_texts,
    find_text_variants,
)
from tracemart.llm.text_arrays import (
    GOLDEN,
    TextBlock,
    mix64,
    run_offsets,
    run_ids,
    positions_in_runs,
    find_run_starts,
    find_runs,
    pad_between_texts,
    text_blocks,
    tokenize,
)
from tracemart.operators.reshaping import union_all

# Maximum set size of each band. Bounds grow by a factor of 1.5.
_BAND_UPPER_BOUNDS = np.ceil(4 * 1.5 ** np.arange(52)).astype(np.int64)

# Block frequencies are estimated from a sample of documents. This affects join performance only, never results.
_SAMPLE_SHARE = 0.02
_SAMPLE_SHINGLES = 200_000_000
_MAX_COMMON_BLOCKS = 2**21

_BLOCKS_PER_SHARD = 2**20

# Fixed overhead added to each document's shingle count, which caps the number of documents per tile.
_DOCUMENT_WEIGHT = 256


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of several texts, concatenated into one array."""

    hashes: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        offsets = run_offsets(self.sizes).tolist()
        return [self.hashes[start:end] for start, end in zip(offsets, offsets[1:])]


class _ParitySketches(NamedTuple):
    """Parity sketches whose blocks are wide enough to hold the XOR of full shingle hashes.

    Per sketch: the ``text`` index, the block count (``counts``), and the prefix length ``needed`` to find every match.
    Per block: a join key derived from band, position and content (``keys``), and the shingle count (``loads``).
    """

    text: np.ndarray
    counts: np.ndarray
    needed: np.ndarray
    keys: np.ndarray
    loads: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of ``percent`` or more."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the similarity is from 1 to 100 percent"
            )

    def sets(self, block: TextBlock) -> ShingleSets:
        """Build shingle sets, splitting on ASCII whitespace and lowercasing A-Z.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        words, width = tokenize(block), self.shingle_words
        padded, positions = pad_between_texts(words.hashes, words.offsets, width - 1)
        rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes + padded[shift : shift + len(rolling_hashes)]
            ) * GOLDEN
            rolling_hashes ^= rolling_hashes >> np.uint64(32)
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        text_idx = run_ids(counts)
        hashes = mix64(
            rolling_hashes[
                positions[words.offsets[text_idx] + positions_in_runs(counts)]
            ]
        )
        for shingles in ShingleSets(hashes, counts).each():
            shingles.sort()
        distinct = find_run_starts(text_idx, hashes)
        return ShingleSets(
            hashes[distinct], np.bincount(text_idx[distinct], minlength=block.size)
        )

    def blocks(self, sets: ShingleSets) -> _ParitySketches:
        """Build a parity sketch of each set for its own band and for every lower band that could contain a match."""
        own_band = np.searchsorted(_BAND_UPPER_BOUNDS, sets.sizes)
        band_counts = (
            own_band
            - np.searchsorted(_BAND_UPPER_BOUNDS, -(-sets.sizes * self.percent // 100))
            + 1
        ) * (sets.sizes > 0)
        text_idx = run_ids(band_counts)
        upper_bounds = _BAND_UPPER_BOUNDS[
            own_band[text_idx] - positions_in_runs(band_counts)
        ]
        sizes = sets.sizes[text_idx]
        counts = 2 * (upper_bounds * (100 - self.percent) // self.percent + 1)
        prefix_lengths = (
            np.minimum(upper_bounds, sizes) * (100 - self.percent) // self.percent + 1
        )

        hashes = sets.hashes[
            np.repeat(run_offsets(sets.sizes)[text_idx], sizes)
            + positions_in_runs(sizes)
        ]
        local_slots = (hashes >> np.uint64(40)).view(np.int64) * np.repeat(
            counts, sizes
        ) >> 24
        slots = np.repeat(run_offsets(counts)[:-1], sizes) + local_slots
        keys = mix64(
            (np.repeat(upper_bounds << 32, counts) + positions_in_runs(counts)).view(
                np.uint64
            )
        )
        np.bitwise_xor.at(keys, slots, hashes)
        return _ParitySketches(
            text_idx,
            counts,
            prefix_lengths,
            keys.view(np.int64),
            np.bincount(slots, minlength=len(keys)),
        )

    def forest(
        self, sets: list[np.ndarray], labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest of the match graph. Sets with the same label are already connected."""
        sizes = np.array([len(shingles) for shingles in sets])
        sketch_width = int(sizes.max()) // 16 + 1
        bits = (np.concatenate(sets) % np.uint64(64 * sketch_width)).view(np.int64)
        sketches = np.zeros(len(sets) * sketch_width, np.int64)
        np.bitwise_xor.at(
            sketches, run_ids(sizes) * sketch_width + (bits >> 6), 1 << (bits & 63)
        )
        sketches = sketches.view(np.uint64).reshape(len(sets), sketch_width)
        for i, shingles in enumerate(sets[:-1]):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            if not len(candidates):
                continue
            max_distances = (
                (sizes[candidates] + sizes[i])
                * (100 - self.percent)
                // (100 + self.percent)
            )
            within_distance = (
                np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
                <= max_distances
            )
            for j in candidates[within_distance].tolist():
                if labels[j] != labels[i]:
                    overlap = len(np.intersect1d(shingles, sets[j], assume_unique=True))
                    if 100 * overlap >= self.percent * (sizes[i] + sizes[j] - overlap):
                        labels = np.where(labels == labels[j], labels[i], labels)
                        yield i, j


def _deduplicate_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> Stored:
    """Return ``doc_id``, ``n_shingles`` and ``original``, the lowest id with the same set, for each row.

    Empty sets are not deduplicated.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in text_blocks(batches):
            sets = config.sets(block)
            digests = pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in sets.each()],
                pa.binary(),
            )
            yield pa.record_batch(
                {"doc_id": ids, "n_shingles": sets.sizes, "digest": digests}
            )

    set_digests = store(
        texts.mapInArrow(compute_digests, "doc_id long, n_shingles long, digest binary")
    ).rows
    digest_groups = (
        set_digests.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    joined = join_by_size(
        set_digests, store(digest_groups.where("n > 1").drop("n")), "digest"
    )
    canonical_id = F.coalesce("first", "doc_id").alias("original")
    return store(
        joined.select("doc_id", "n_shingles", canonical_id),
        shingles=F.sum("n_shingles"),
    )


def _find_common_blocks(
    texts: DataFrame, config: SimilarityConfig, total_shingles: int
) -> pd.DataFrame:
    """Return blocks that recur in a sample, indexed by key, with their ``count`` and lowest doc id as ``circle``."""

    def emit_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in text_blocks(batches):
            sketches = config.blocks(config.sets(block))
            yield pa.record_batch(
                {
                    "key": sketches.keys,
                    "doc_id": np.repeat(ids[sketches.text], sketches.counts),
                }
            )

    sample = texts.sample(
        fraction=min(_SAMPLE_SHARE, _SAMPLE_SHINGLES / max(total_shingles, 1)), seed=0
    )
    blocks_by_key = sample.mapInArrow(emit_block_keys, "key long, doc_id long").groupBy(
        "key"
    )
    common_blocks = blocks_by_key.agg(
        F.count("*").alias("count"), F.min("doc_id").alias("circle")
    ).where("count > 1")
    top_blocks = (
        store(common_blocks)
        .rows.orderBy(F.desc("count"), "key")
        .limit(_MAX_COMMON_BLOCKS)
    )
    return top_blocks.toArrow().to_pandas().set_index("key")


def _select_rarest_blocks(
    ids: np.ndarray, sketches: _ParitySketches, common_blocks: pd.DataFrame
) -> parcels.Columns:
    """Return the key (or bucket id, if common), document id and is-common flag of each sketch's prefix blocks."""
    common_idx = common_blocks.index.get_indexer(sketches.keys)
    is_common = common_idx >= 0
    log_frequency = np.zeros(len(common_idx), np.int64)
    log_frequency[is_common] = 4 * np.log2(
        common_blocks["count"].to_numpy()[common_idx[is_common]]
    )
    sketch_idx = run_ids(sketches.counts)
    order = np.argsort(
        sketch_idx << 11 | log_frequency << 3 | (7 - np.minimum(sketches.loads, 7)),
        kind="stable",
    )
    prefix_idx = order[positions_in_runs(sketches.counts) < sketches.needed[sketch_idx]]
    keys = sketches.keys[prefix_idx]
    is_common = is_common[prefix_idx]
    keys[is_common] = common_blocks["circle"].to_numpy()[
        common_idx[prefix_idx[is_common]]
    ]
    return keys, ids[sketches.text[sketch_idx[prefix_idx]]], is_common


def _deduplicate_members(buckets: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    order = np.lexsort([ids, buckets])
    distinct = order[find_run_starts(buckets[order], ids[order])]
    return [buckets[distinct], ids[distinct]]


def _build_bucket_members(chunks: Iterable[parcels.Columns]) -> list[np.ndarray]:
    """Use each shared block's lowest document id as its bucket id, so blocks with the same documents share a bucket."""
    keys, ids, is_common = parcels.joined(chunks)
    order = np.flatnonzero(~is_common)[np.argsort(keys[~is_common])]
    starts, sizes = find_runs(keys[order])
    keys[order] = np.repeat(np.minimum.reduceat(ids[order], starts), sizes)
    is_shared = is_common.copy()
    is_shared[order] = np.repeat(sizes > 1, sizes)
    return _deduplicate_members(keys[is_shared], ids[is_shared])


def _build_candidate_buckets(
    texts: DataFrame, config: SimilarityConfig, total_shingles: int
) -> DataFrame:
    """Return distinct (``circle``, ``doc_id``) pairs. Common blocks need no co-location and are sharded by doc id."""
    common_blocks = texts.sparkSession.sparkContext.broadcast(
        _find_common_blocks(texts, config, total_shingles)
    )
    num_shards = (
        2
        * total_shingles
        * (101 - config.percent)
        // config.percent
        // _BLOCKS_PER_SHARD
        + 1
    )

    def shard_by_hash(
        shard_keys: np.ndarray, columns: parcels.Columns
    ) -> pa.RecordBatch:
        return parcels.build_shard_payloads(
            parcels.assign_shards(shard_keys, num_shards), columns, num_shards
        )

    def emit_prefix_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sketch_batches = (
            (ids, config.blocks(config.sets(block)))
            for ids, block in text_blocks(batches)
        )
        prefix_blocks = (
            _select_rarest_blocks(ids, sketches, common_blocks.value)
            for ids, sketches in sketch_batches
        )
        for keys, ids, is_common in parcels.coalesce_chunks(
            prefix_blocks, _BLOCKS_PER_SHARD
        ):
            yield shard_by_hash(np.where(is_common, ids, keys), [keys, ids, is_common])

    def assign_buckets(
        _: int, chunks: Iterable[parcels.Columns]
    ) -> Iterator[pa.RecordBatch]:
        buckets, ids = _build_bucket_members(chunks)
        yield shard_by_hash(ids, [buckets, ids])

    # Near-duplicates share hundreds of blocks, so many shards emit the same bucket membership.
    def deduplicate_shard(
        _: int, chunks: Iterable[parcels.Columns]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            _deduplicate_members(*parcels.joined(chunks)), ["circle", "doc_id"]
        )

    members = parcels.map_shards(
        sort_for_determinism(texts).mapInArrow(
            emit_prefix_blocks, parcels.PAYLOAD_SCHEMA
        ),
        num_shards,
        assign_buckets,
        parcels.PAYLOAD_SCHEMA,
    )
    return parcels.map_shards(
        members, num_shards, deduplicate_shard, "circle long, doc_id long"
    )


def _search_tiles(
    texts: DataFrame, assignments: DataFrame, config: SimilarityConfig
) -> Stored:
    """Find the edges in each tile. ``assignments`` maps a ``doc_id`` and its ``label`` to a ``circle`` and ``tile``."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            sets = (
                shingles
                for _, block in text_blocks([batch])
                for shingles in config.sets(block).each()
            )
            yield from zip(
                *(
                    batch[name].to_pylist()
                    for name in ("circle", "tile", "doc_id", "label")
                ),
                sets,
            )

    def iter_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, tile in groupby(iter_members(batches), itemgetter(0, 1)):
            _, _, ids, labels, sets = zip(*tile)
            if edges := [
                (ids[i], ids[j]) for i, j in config.forest(list(sets), np.array(labels))
            ]:
                yield np.array(edges, np.int64).T

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source, target in parcels.coalesce_chunks(iter_tile_edges(batches), 10_000):
            yield pa.record_batch({"source": source, "target": target})

    tiles = join_by_size(texts, store(assignments), "doc_id", "inner").repartition(
        "circle", "tile"
    )
    return store(
        tiles.sortWithinPartitions("circle", "tile", "doc_id").mapInArrow(
            search_partition, "source long, target long"
        )
    )


def _hash_partition_id(num_partitions: Column | str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "doc_id"), num_partitions)


def _required_partition_count(
    tile_shingles: int, condition: Column | None = None
) -> Column:
    """Return an aggregate expression for the number of partitions needed for each to fit in a tile."""
    weight = (
        F.col("weight") if condition is None else F.when(condition, F.col("weight"))
    )
    return F.least(F.count(weight), F.ceil(F.sum(weight) / tile_shingles))


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each small bucket to one tile. Hash-partition large ones twice so components overlap across tiles."""
    salted_tiles = F.array(
        _hash_partition_id("parts"), F.col("parts") + _hash_partition_id("parts", 1)
    )
    tile = F.explode(
        F.when(F.col("parts") > 1, salted_tiles).otherwise(F.array(F.lit(0)))
    ).alias("tile")
    return members.select("circle", tile, "doc_id", F.col("doc_id").alias("label"))


def _assign_remaining_tiles(
    members: DataFrame, labels: Stored, tile_shingles: int
) -> DataFrame:
    """Assign tiles so each member outside its bucket's largest component is compared with every other member."""
    label = F.coalesce("component_id", "doc_id").alias("label")
    members = store(
        join_by_size(members, labels, "doc_id").select(
            "circle", "doc_id", "weight", label
        )
    ).rows
    component_sizes = members.groupBy("circle", "label").count()
    largest_components = store(
        component_sizes.groupBy("circle").agg(
            F.max(F.struct("count", "label"))["label"].alias("core")
        )
    )
    members = join_by_size(members, largest_components, "circle")
    outside_largest = F.col("label") != F.col("core")
    partition_counts = members.groupBy("circle").agg(
        _required_partition_count(tile_shingles // 2, outside_largest).alias("strays"),
        _required_partition_count(tile_shingles // 2, ~outside_largest).alias("others"),
    )
    partition_id = F.when(outside_largest, _hash_partition_id("strays")).otherwise(
        F.col("strays") + _hash_partition_id("others")
    )
    max_paired_partition = (
        F.col("strays") - 1 + F.when(outside_largest, F.col("others")).otherwise(0)
    )
    partition_pairs = join_by_size(
        members, store(partition_counts.where("strays > 0")), "circle", "inner"
    ).select(
        "*",
        partition_id.alias("part"),
        F.explode(F.sequence(F.lit(0), max_paired_partition)).alias("partner"),
    )
    tile = F.shiftleft(F.least("part", "partner"), 32) + F.greatest("part", "partner")
    return partition_pairs.select("circle", tile.alias("tile"), "doc_id", "label")


def _find_spanning_edges(
    texts: DataFrame, sets: Stored, config: SimilarityConfig, tile_shingles: int
) -> list[Stored]:
    weight = (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    canonical_docs = sets.rows.where("doc_id = original").select("doc_id", weight)
    members = store(
        _build_candidate_buckets(texts, config, sets.measures["shingles"] or 0).join(
            canonical_docs, "doc_id"
        )
    ).rows
    bucket_sizes = members.groupBy("circle").agg(
        _required_partition_count(tile_shingles).alias("parts"),
        F.count("*").alias("size"),
    )
    buckets = store(
        bucket_sizes.where("size > 1").drop("size"), most_parts=F.max("parts")
    )
    members = join_by_size(members, buckets, "circle", "inner")

    edges = _search_tiles(texts, _assign_initial_tiles(members), config)
    if (buckets.measures["most_parts"] or 0) <= 1:
        return [edges]
    labels = store(find_connected_components(edges.rows, edges.row_count))
    assignments = _assign_remaining_tiles(
        members.where("parts > 1"), labels, tile_shingles
    )
    return [edges, _search_tiles(texts, assignments, config)]


def _group_similar_texts(
    texts: DataFrame, config: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Implement :func:`find_near_duplicate_groups` for texts with unique ids."""
    sets = _deduplicate_shingle_sets(texts, config)
    edge_tables = _find_spanning_edges(texts, sets, config, tile_shingles)
    edges = union_all(table.rows for table in edge_tables)
    groups = store(
        find_connected_components(
            edges, sum(table.row_count for table in edge_tables)
        ).toDF("original", "lowest")
    )
    component_id = F.coalesce("lowest", "original").alias("component_id")
    return join_by_size(sets.rows, groups, "original").select(
        "doc_id", "n_shingles", component_id
    )


def _merge_groups_by_doc_id(members: DataFrame) -> DataFrame:
    """Merge groups that share a ``doc_id``, labeling each merged group with its lowest id."""
    min_ids = store(members.groupBy("group").agg(F.min("doc_id").alias("target")))
    raw_edges = join_by_size(members, min_ids, "group").selectExpr(
        "doc_id AS source", "target"
    )
    edges = store(raw_edges.where("source != target").distinct())
    merged = join_by_size(
        members, store(find_connected_components(edges.rows, edges.row_count)), "doc_id"
    )
    return merged.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 1_000_000,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Texts with no words have an empty set and match nothing. Rows with the same id share their matches, and duplicate
    rows are searched once. Each task holds about ``tile_shingles`` shingles in memory at a time.
    """
    texts = find_text_variants(select_texts(docs))
    if not texts.ids_recur:
        return _group_similar_texts(texts.rows.drop("variant"), config, tile_shingles)

    # Give texts that share an id their own surrogate keys, so the join does not pull them into each other's tiles.
    surrogate_key = F.expr("doc_id ^ variant")
    groups = _group_similar_texts(
        texts.distinct.select(surrogate_key.alias("doc_id"), "text"),
        config,
        tile_shingles,
    )
    groups = store(groups.toDF("stand_in", "n_shingles", "group"))
    members = join_by_size(
        texts.rows.select("doc_id", surrogate_key.alias("stand_in")), groups, "stand_in"
    )
    return _merge_groups_by_doc_id(store(members).rows)


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the lowest-id document of each group, unchanged. If several rows share that id, keep the first by text."""
    canonical_ids = store(
        groups.where("doc_id = component_id").groupBy("doc_id").count(),
        most_rows=F.max("count"),
    )
    unique_id_docs = filter_by_doc_ids(docs, canonical_ids.where("count = 1"))
    if (canonical_ids.measures["most_rows"] or 0) <= 1:
        return unique_id_docs
    duplicate_id_docs = filter_by_doc_ids(docs, canonical_ids.where("count > 1"))
    row_number = F.row_number().over(
        Window.partitionBy("row.doc_id").orderBy("row.text", F.to_json("row"))
    )
    ranked = duplicate_id_docs.select(F.struct("*").alias("row")).withColumn(
        "turn", row_number
    )
    return unique_id_docs.union(ranked.where("turn = 1").select("row.*"))
