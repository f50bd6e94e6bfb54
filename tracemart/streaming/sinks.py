"""Idempotent file-based sinks for ``foreachBatch``.

After a restart, Spark replays the last micro-batch with the same batch ID. Each batch therefore writes only
to a directory named after that ID, so a replay overwrites its own output without creating duplicates.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracemart.sources import storage
from tracemart.sources.local_rows import create_local_df


class BatchPartitionedTable:
    """A table with one partition directory per micro-batch. Only committed batches are read.

    If ``schema`` is omitted, it is inferred from the files, and the table cannot be read until a batch is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._folder = base_path
        self._schema = schema
        self._format = file_format
        self._written_here: set[int] = set()

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/batch={batch_id}"

    def write(self, batch_id: int, df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Write one batch and return its ``row_count`` and the observed ``metrics``."""
        observed_df, observation = storage.observe_metrics(df, **metrics)
        storage.overwrite_table(observed_df, self._path(batch_id), self._format)
        self._written_here.add(batch_id)
        return observation.get

    def supersede(self, batch_id: int, df: DataFrame) -> None:
        """Write a full snapshot of the table, retaining the previous one for replays and active readers."""
        self.write(batch_id, df)
        self.discard(before=max(self.batch_ids(before=batch_id), default=0))

    def discard(self, before: int) -> None:
        """Delete batches with an ID below ``before``. Only batches written by this instance are deleted."""
        for batch_id in [
            batch_id for batch_id in self._written_here if batch_id < before
        ]:
            file_system, batch_path = storage.resolve_hadoop_path(
                self._spark, self._path(batch_id)
            )
            file_system.delete(batch_path, True)
            self._written_here.remove(batch_id)

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those below ``before``."""
        committed_ids = (
            int(name.removeprefix("batch="))
            for name in storage.list_committed_folders(self._spark, self._folder)
        )
        return sorted(
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        if batch_ids is None:
            batch_ids = self.batch_ids()
        if not batch_ids:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.load(
            list(map(self._path, batch_ids)), self._format, self._schema
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, optionally considering only IDs below ``before``."""
        return self.read(self.batch_ids(before)[-1:])


class UpsertTable:
    """A table with one row per key, into which each micro-batch upserts its changed rows.

    Most batches write only their changes, so their cost does not grow with the table. Every
    ``merge_every`` batches, the changes are compacted into a new snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        schema: StructType,
        keys: Sequence[str],
        merge_every: int = 32,
    ) -> None:
        self._snapshots = BatchPartitionedTable(spark, f"{base_path}/snapshots", schema)
        self._changes = BatchPartitionedTable(
            spark,
            f"{base_path}/changes",
            StructType([*schema.fields]).add("_batch_id", "long"),
        )
        self._key = F.struct(*keys).alias("_key")
        self._merge_every = merge_every

    def _live_batches(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot ID, if any, and the IDs of subsequent change batches."""
        snapshot_ids = self._snapshots.batch_ids(before)[-1:]
        last_compacted_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batch_ids(before)
            if batch_id > last_compacted_id
        ]

    def _merged(
        self, snapshot_ids: Sequence[int], change_ids: Sequence[int]
    ) -> DataFrame:
        """Return the snapshot with the changes applied. It is not shuffled if they are small enough to broadcast."""
        snapshot_df = self._snapshots.read(snapshot_ids)
        if not change_ids:
            return snapshot_df
        changes_df = self._changes.read(change_ids)
        latest_df = changes_df.groupBy(self._key).agg(
            F.max_by(F.struct(*snapshot_df.columns), "_batch_id").alias("row")
        )
        unchanged_df = (
            snapshot_df.select(self._key, "*")
            .join(latest_df, "_key", "left_anti")
            .drop("_key")
        )
        return unchanged_df.unionByName(latest_df.select("row.*"))

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert rows with new keys and replace rows with existing keys."""
        snapshot_ids, change_ids = self._live_batches(before=batch_id)
        if not snapshot_ids:
            self._snapshots.write(batch_id, df)
            return
        self._changes.write(
            batch_id, df.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
        )
        if len(change_ids) + 1 >= self._merge_every:
            self._snapshots.supersede(
                batch_id, self._merged(snapshot_ids, [*change_ids, batch_id])
            )
            self._changes.discard(before=snapshot_ids[0] + 1)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(*self._live_batches())
