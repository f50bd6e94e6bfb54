"""A warehouse of named Parquet tables, stored under one location with their event log and check results."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tracemart.sources import storage
from tracemart.sources.check_results import read_check_results, results_folder
from tracemart.sources.collector_client import Sender
from tracemart.sources.event_documents import DEFAULT_NAMESPACE, Metrics
from tracemart.sources.event_log import EventLog

DEFAULT_NAME = "wh"

# An empty marker file named with this prefix and a number publishes the data in its folder as that table version.
_VERSION_MARKER_PREFIX = "_VERSION-"

# Spark's default codec only compresses repeated sequences, so it does not shrink columns of unique IDs.
_COMPRESSION = "zstd"


class MissingTableError(LookupError):
    """Raised when the warehouse has no published table with the requested name."""


@dataclass(frozen=True)
class Warehouse:
    """Manages the tables under ``location``. In lineage events, table T is the dataset ``table://<name>/T``.

    Each table has two slots. A new version is written to the inactive slot and published once complete, so the
    table stays readable during an overwrite and a failed job leaves it unchanged.
    If ``send`` is set, job events are also forwarded to a lineage collector as they occur.
    """

    spark: SparkSession
    location: str
    name: str = DEFAULT_NAME
    namespace: str = DEFAULT_NAMESPACE
    send: Sender | None = None

    @property
    def events(self) -> EventLog:
        """The event log that records the warehouse's job runs."""
        return EventLog(
            self.spark, f"{self.location}/events", self.namespace, self.send
        )

    def check_results(self) -> DataFrame:
        """Return the results of the latest validation."""
        return read_check_results(self.spark, results_folder(self.location))

    def folder(self, table: str) -> str:
        """Return the table's storage path."""
        if not table.isidentifier():
            raise ValueError(
                f"a table name may hold only letters, digits and underscores, got {table!r}"
            )
        return f"{self.location}/tables/{table}"

    def dataset(self, table: str) -> str:
        """Return the table's dataset name in lineage events."""
        return f"table://{self.name}/{table}"

    def tables(self) -> list[str]:
        """Return the sorted names of all tables."""
        return storage.list_matching_names(
            self.spark, f"{self.location}/tables", f"*/slot-*/{_VERSION_MARKER_PREFIX}*"
        )

    def version(self, table: str) -> int:
        """Return the table's current version, which is the number of times it has been published."""
        markers = storage.list_matching_names(
            self.spark, self.folder(table), f"slot-*/{_VERSION_MARKER_PREFIX}*", step=1
        )
        return max(
            (int(marker.removeprefix(_VERSION_MARKER_PREFIX)) for marker in markers),
            default=0,
        )

    def _slot(self, table: str, version: int) -> str:
        return f"{self.folder(table)}/slot-{version % 2}"

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.version(table) > 0

    def preferred(self, table: str, fallback: str) -> str:
        """Return ``table`` if that table exists, otherwise ``fallback``."""
        return table if self.has(table) else fallback

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read the table's current or previous version. The previous one is available until the next write starts."""
        version = version or self.version(table)
        if not storage.exists(
            self.spark,
            f"{self._slot(table, version)}/{_VERSION_MARKER_PREFIX}{version}",
        ):
            raise MissingTableError(
                f"there is no table {table} in {self.location}, or not in that version"
            )
        return self.spark.read.parquet(self._slot(table, version))

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> int:
        """Create or replace the table from the DataFrame and return the number of rows written."""
        observed_df, observation = storage.observe_metrics(df)
        version = self.version(table) + 1
        storage.overwrite_table(
            observed_df,
            self._slot(table, version),
            "parquet",
            *partition_by,
            compression=_COMPRESSION,
        )
        storage.write_text(
            self.spark,
            self._slot(table, version),
            f"{_VERSION_MARKER_PREFIX}{version}",
            "",
        )
        return observation.get["row_count"]

    def record(
        self, job: str, inputs: Iterable[str], output: str
    ) -> AbstractContextManager[Metrics]:
        """Record a job run that reads and writes tables in this warehouse. See :meth:`EventLog.record`."""
        return self.events.record(
            job, [self.dataset(table) for table in inputs], [self.dataset(output)]
        )
