"""Deduplicate a stream, regardless of how late a duplicate arrives.

``dropDuplicates`` would keep whole rows in state and shuffle every copy of a row to the same task.
This module uses a stateful aggregation instead, which combines duplicates before the shuffle and stores only a
SHA-256 digest per row with the timestamps of the first and last micro-batch that contained it. The data rows
bypass the state store and are unioned with a *marker* row for each digest seen in an earlier batch.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.text import column
from tracemart.operators.cleaning import nan_to_null
from tracemart.operators.reshaping import union_all
from tracemart.sources.scratch import materialize, materialize_measured

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Key digests are truncated to this length to distinguish them from row digests.
_KEY_DIGEST_BYTES = 16


class DeduplicatedBatch(NamedTuple):
    """A micro-batch's distinct ``new`` rows and its timestamp, ``time``, which is None for an empty batch.

    ``known`` holds the batch's keys that also appeared in earlier batches, each with the timestamp of the latest
    such batch as ``_seen_before``. It is None if there are no such keys.
    """

    new: DataFrame
    known: DataFrame | None
    time: int | None


def _hash_values(*values: Column) -> Column:
    return F.unhex(
        F.sha2(F.to_json(F.struct(*values), _MICROSECOND_TIMESTAMP_OPTIONS), 256)
    )


def _hash_key(key: str) -> Column:
    return F.substring(
        F.unhex(F.sha2(column(key).cast("string"), 256)), 1, _KEY_DIGEST_BYTES
    )


def _detect_seen_digests(df: DataFrame, digests: Column, has_keys: bool) -> DataFrame:
    """Return a stream of digests already seen in an earlier micro-batch, with the last-seen time for key digests."""
    batch_time = F.col("_batch_time")
    key_times = F.collect_set(
        F.when(F.octet_length("_digest") == _KEY_DIGEST_BYTES, batch_time)
    )
    last_seen_time = (
        F.get(F.sort_array(key_times, asc=False), 1)
        if has_keys
        else F.lit(None).cast("bigint")
    )
    return (
        df.select(F.explode(digests).alias("_digest"), batch_time)
        .where(F.col("_digest").isNotNull())
        .groupBy("_digest")
        .agg(
            (F.min(batch_time) != F.max(batch_time)).alias("_recurs"),
            last_seen_time.alias("_seen_before"),
        )
        .where("_recurs")
        .drop("_recurs")
    )


class StreamDeduplicator:
    """Finds the new rows in each micro-batch of ``updates``, a stream for update output mode. NaN is treated as null.

    If ``key`` is set, the state also tracks which batches contained each value of that column. Data rows are never
    retained beyond their batch.
    """

    def __init__(self, stream_df: DataFrame, key: str | None = None) -> None:
        self._key = key
        self._columns = list(map(column, stream_df.columns))
        # In a stream, current_timestamp() is the micro-batch timestamp, which stays the same on replay.
        timestamped_df = nan_to_null(stream_df).withColumn(
            "_batch_time", F.unix_micros(F.current_timestamp())
        )
        digests = F.array(
            _hash_values(*self._columns), *([_hash_key(key)] if key else [])
        )
        self.updates = union_all(
            [timestamped_df, _detect_seen_digests(timestamped_df, digests, bool(key))],
            pad=True,
        )

    def sort_out(self, batch_df: DataFrame) -> DeduplicatedBatch:
        """Deduplicate one micro-batch of ``updates``. The results are backed by the batch's scratch folders."""
        metric_exprs = {
            "notices": F.count("_digest"),
            "known": F.count("_seen_before"),
            "time": F.max("_batch_time"),
        }
        materialized_df, metrics = materialize_measured(
            batch_df.distinct(), **metric_exprs
        )
        data_df = materialized_df.where(F.col("_digest").isNull()).select(
            *self._columns
        )
        if not metrics["notices"]:
            return DeduplicatedBatch(data_df, None, metrics["time"])
        markers_df = materialized_df.where(F.col("_digest").isNotNull()).select(
            "_digest", "_seen_before"
        )
        new_df = (
            data_df.withColumn("_digest", _hash_values(*self._columns))
            .join(markers_df, "_digest", "left_anti")
            .drop("_digest")
        )
        if not metrics["known"]:
            return DeduplicatedBatch(new_df, None, metrics["time"])
        keys_df = (
            data_df.select(column(self._key))
            .distinct()
            .withColumn("_digest", _hash_key(self._key))
        )
        return DeduplicatedBatch(
            materialize(new_df),
            materialize(keys_df.join(markers_df, "_digest").drop("_digest")),
            metrics["time"],
        )
