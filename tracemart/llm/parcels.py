"""Shuffle billions of tiny records as *payloads*: compressed columnar batches of a task's records for one shard.

A Spark row costs tens of bytes and about a microsecond, which is too much overhead for a single n-gram or suffix.
Payloads are ordinary rows, so Spark still handles their partitioning, shuffling and fault recovery.

With very many shards, each payload would be nearly empty. A task therefore writes to at most ``FAN_OUT`` shard
ranges, which intermediate routing stages split further. Each routing stage adds one shuffle.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemart.llm.text_arrays import mix64, find_runs

PAYLOAD_SCHEMA = "shard long, columns array<binary>"

Columns = Sequence[np.ndarray]

FAN_OUT = 1024

# Parquet options for large payloads. By default a page holds 100 rows regardless of their size, and the codec keeps
# off-heap buffers of that size for the lifetime of the executor. Payloads are already compressed.
# Readers load a whole row group into memory, so row groups are flushed as soon as they reach 1 MiB.
STORAGE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#columns.list.element": "false",
}

# Header of a packed column: its dtype string and its width (0 for a one-dimensional array).
_COLUMN_HEADER = "<3sI"


def pack(columns: Columns) -> list[bytes]:
    """Serialize and compress the arrays, grouping bytes by position (byte shuffle) to improve compression."""
    packed = []
    compressor = zstandard.ZstdCompressor(level=1)
    for values in columns:
        stream = compressor.compressobj(values.nbytes)
        parts = [
            struct.pack(
                _COLUMN_HEADER,
                values.dtype.str.encode(),
                values.shape[1] if values.ndim > 1 else 0,
            )
        ]
        for plane in (
            np.ascontiguousarray(values)
            .reshape(-1)
            .view(np.uint8)
            .reshape(-1, values.itemsize)
            .T
        ):
            parts += [
                stream.compress(np.ascontiguousarray(plane)),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        packed.append(b"".join([*parts, stream.flush()]))
    return packed


def unpack(packed: Iterable[bytes]) -> list[np.ndarray]:
    """Decompress and deserialize arrays produced by :func:`pack`."""
    columns = []
    decompressor = zstandard.ZstdDecompressor()
    for data in packed:
        dtype_name, width = struct.unpack_from(_COLUMN_HEADER, data)
        dtype = np.dtype(dtype_name.decode())
        planes = np.frombuffer(
            decompressor.decompress(data[struct.calcsize(_COLUMN_HEADER) :]), np.uint8
        )
        values = (
            np.ascontiguousarray(planes.reshape(dtype.itemsize, -1).T)
            .reshape(-1)
            .view(dtype)
        )
        columns.append(values.reshape(-1, width) if width else values)
    return columns


def build_payload_batch(payloads: Iterable[tuple[int, Columns]]) -> pa.RecordBatch:
    """Build a record batch with one packed row per (shard, columns) pair."""
    rows = [(shard, pack(columns)) for shard, columns in payloads]
    shards = pa.array(map(itemgetter(0), rows), pa.int64())
    packed = list(map(itemgetter(1), rows))
    # Use the system pool because Arrow's default pool retains freed memory, which numpy then cannot reuse.
    values = pa.array(
        packed, pa.list_(pa.binary()), memory_pool=pa.system_memory_pool()
    )
    return pa.record_batch({"shard": shards, "columns": values})


def unpack_payloads(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Lazily yield the shard and unpacked columns of each payload."""
    for batch in batches:
        for shard, packed in zip(batch["shard"].to_pylist(), batch["columns"]):
            yield shard, unpack(packed.as_py())


def joined(chunks: Iterable[Columns]) -> list[np.ndarray]:
    """Concatenate each column across the chunks."""
    return [np.concatenate(column) for column in zip(*chunks)]


def coalesce_chunks(
    chunks: Iterable[Columns], records: int
) -> Iterator[list[np.ndarray]]:
    """Merge consecutive chunks until they have at least ``records`` records, to avoid sending tiny payloads."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= records:
            merged, buffer, count = joined(buffer), [], 0
            yield merged
    if count:
        yield joined(buffer)


def assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Hash-partition 64-bit keys evenly across the shards."""
    return (mix64(keys.view(np.uint64)) % np.uint64(shard_count)).view(np.int64)


def _shards_per_range(shard_count: int) -> int:
    """Return the number of consecutive shards that share a payload in the first shuffle."""
    return (
        1
        if shard_count <= FAN_OUT
        else FAN_OUT * _shards_per_range(-(-shard_count // FAN_OUT))
    )


def _split_by_shard_range(
    shards: np.ndarray, columns: Columns, width: int
) -> Iterator[tuple[int, Columns]]:
    range_ids, columns = shards // width, [shards, *columns] if width > 1 else columns
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    for start, size in zip(*find_runs(range_ids[order])):
        indices = order[start : start + size]
        yield int(range_ids[indices[0]]), [
            column.take(indices, axis=0) for column in columns
        ]


def build_shard_payloads(
    shards: np.ndarray, columns: Columns, shard_count: int
) -> pa.RecordBatch:
    """Pack records into payloads for :func:`delivered` to route to their shards, preserving record order."""
    return build_payload_batch(
        _split_by_shard_range(shards, columns, _shards_per_range(shard_count))
    )


def _reroute_payloads(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for shards, *columns in coalesce_chunks(
        map(itemgetter(1), unpack_payloads(batches)), 256 * FAN_OUT
    ):
        yield build_payload_batch(_split_by_shard_range(shards, columns, width))


def delivered(payloads: DataFrame, shard_count: int) -> DataFrame:
    """Route the output of :func:`build_shard_payloads` until each payload belongs to a single shard.

    Each shard range is salted into as many buckets as it has shards. The salt is a hash of the payload's content,
    so a retried upstream task must produce identical payloads.
    """
    width = _shards_per_range(shard_count)
    while width > 1:
        salted = payloads.repartition(
            "shard", F.pmod(F.xxhash64("columns"), F.lit(width))
        )
        width //= FAN_OUT
        payloads = salted.sortWithinPartitions("shard", "columns").mapInArrow(
            partial(_reroute_payloads, width=width), PAYLOAD_SCHEMA
        )
    return payloads


def map_shards(
    payloads: DataFrame,
    shard_count: int,
    shard_fn: Callable[[int, Iterator[Columns]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle each shard's payloads to a single task and stream them to ``shard_fn`` in a deterministic order."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, group in groupby(unpack_payloads(batches), itemgetter(0)):
            yield from shard_fn(shard, map(itemgetter(1), group))

    partitioned = delivered(payloads, shard_count).repartition("shard")
    return partitioned.sortWithinPartitions("shard", "columns").mapInArrow(
        process_partition, schema
    )
