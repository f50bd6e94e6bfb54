"""Per-key state for streaming jobs, bucketed so that a micro-batch reads little beyond the keys it contains."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemart.sources import storage
from tracemart.sources.scratch import materialize, materialize_measured
from tracemart.streaming.arrivals import DeduplicatedBatch

ROWS_PER_BUCKET = 2**14

# Bucket counts are powers of two up to this limit, so a hash modulo the limit determines the bucket in any batch.
_MAX_BUCKETS = 2**14


class BucketedSummaryStore:
    """Stores a few rows per key, partitioned by the last micro-batch containing the key and bucketed by key hash.

    The streaming state tracks that batch, so a lookup reads at most one bucket per key, regardless of the key's age
    or the length of the history. A batch never modifies another batch's files, so a replay reads the same data.
    """

    def __init__(self, spark: SparkSession, base_path: str, key: str) -> None:
        self._spark = spark
        self._folder = base_path
        self._key = key

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(num_buckets))

    def folders(self, known_keys: DataFrame) -> list[str]:
        """Return the paths of the buckets that hold the current rows for ``known_keys``."""
        bucket_paths = []
        for batch_time, hashes in (
            known_keys.groupBy("_seen_before")
            .agg(F.collect_set(self._bucket(_MAX_BUCKETS)))
            .collect()
        ):
            if bucket_names := storage.list_matching_names(
                self._spark,
                batch_path := f"{self._folder}/_seen_before={batch_time}",
                "_bucket=*",
            ):
                num_buckets = int(bucket_names[0].rpartition("-of-")[2])
                target_buckets = {
                    f"_bucket={key_hash % num_buckets}-of-{num_buckets}"
                    for key_hash in hashes
                }
                bucket_paths += [
                    f"{batch_path}/{name}"
                    for name in bucket_names
                    if name in target_buckets
                ]
        return bucket_paths

    def read(self, deduped_batch: DeduplicatedBatch) -> DataFrame | None:
        """Return the latest stored rows for the batch's keys, or None if there are no matching buckets."""
        if deduped_batch.known is None or not (
            bucket_paths := self.folders(deduped_batch.known)
        ):
            return None
        stored_df = self._spark.read.option("basePath", self._folder).parquet(
            *bucket_paths
        )
        current_df = stored_df.join(
            deduped_batch.known, [self._key, "_seen_before"], "left_semi"
        )
        return materialize(current_df.drop("_seen_before", "_bucket"))

    def write(self, deduped_batch: DeduplicatedBatch, df: DataFrame) -> DataFrame:
        """Write the batch's summary rows and return them materialized.

        ``df`` must hold the rows for *all* of the batch's keys, including unchanged ones. A key may have no rows.
        """
        materialized_df, metrics = materialize_measured(df)
        if metrics["row_count"]:
            num_buckets = min(
                2 ** (metrics["row_count"] // ROWS_PER_BUCKET).bit_length(),
                _MAX_BUCKETS,
            )
            bucketed_df = materialized_df.withColumn(
                "_bucket",
                F.concat(
                    self._bucket(num_buckets).cast("string"),
                    F.lit(f"-of-{num_buckets}"),
                ),
            )
            batch_path = f"{self._folder}/_seen_before={deduped_batch.time}"
            storage.overwrite_table(
                bucketed_df.repartition("_bucket"), batch_path, "parquet", "_bucket"
            )
        return materialized_df
