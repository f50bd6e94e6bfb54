"""Read and write lineage event logs."""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemart.functions.events import COMPLETE, FAIL, START
from tracemart.functions.json_values import to_single_line
from tracemart.sources import storage
from tracemart.sources.collector_client import (
    SUCCESS_STATUS_CODES,
    TIMEOUT_SECONDS,
    Sender,
)
from tracemart.sources.event_documents import (
    DEFAULT_NAMESPACE,
    DOCUMENT_SCHEMA,
    Dataset,
    Metrics,
    event_columns,
    build_event_json,
    parse_documents,
    to_event_json,
)
from tracemart.sources.extracts import SCHEMAS
from tracemart.sources.local_rows import create_local_df

logger = logging.getLogger(__name__)

# The trailing JSON field that RawEventLog adds to each posted event to preserve its ID.
_EVENT_ID_FIELD = "_eventId"


def _list_generations(spark: SparkSession, folder: str) -> list[int]:
    suffixes = (
        name.removeprefix("volume-")
        for name in storage.list_matching_names(spark, folder, "volume-*")
    )
    return [int(suffix) for suffix in suffixes if suffix.isdecimal()]


def _read_raw_events(
    spark: SparkSession, folder: str, one_per_file: bool = False
) -> DataFrame:
    """Read raw events as ``value``, with an ``event_id`` and the file modification time as ``received_at``.

    The ID is a hash of the file path plus the line number, so it stays stable as files are added. Lines are
    numbered per input split to avoid processing a large file in a single task.
    """
    modified_micros = F.unix_micros("_metadata.file_modification_time")
    lines_df = spark.read.text(
        folder, wholetext=one_per_file, recursiveFileLookup=True
    ).select(
        F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 2).alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.timestamp_add(
            "microsecond", modified_micros, F.lit("1970-01-01").cast("timestamp_ntz")
        ).alias("received_at"),
        "value",
    )
    line_offset = F.sum("count").over(
        Window.partitionBy("file").orderBy("split")
    ) - F.col("count")
    offsets_df = (
        lines_df.groupBy("file", "split")
        .count()
        .select("file", "split", line_offset.alias("earlier_lines"))
    )
    indexed_df = lines_df.withColumn("place", F.monotonically_increasing_id()).join(
        offsets_df, ["file", "split"], "left"
    )
    line_number = F.col("earlier_lines") + F.row_number().over(
        Window.partitionBy("file", "split").orderBy("place")
    )
    return indexed_df.select(
        (F.col("file") + line_number).alias("event_id"), "received_at", "value"
    )


def read_events(
    spark: SparkSession, folder: str, one_per_file: bool = False, archive: bool = False
) -> DataFrame:
    """Recursively read any producer's JSON events into an event table, skipping records that are not JSON objects.

    Files contain one event per line, or a single, possibly multiline event if ``one_per_file`` is set. For an
    :class:`EventLog`, only the current generation is read unless ``archive`` is set.
    """
    if not archive and (generations := _list_generations(spark, folder)):
        folder = f"{folder}/volume-{max(generations)}"
    embedded_id = F.regexp_extract(
        F.right("value", F.lit(40)), rf'"{_EVENT_ID_FIELD}":(-?[0-9]+)\}}\z', 1
    ).try_cast("bigint")
    raw_df = _read_raw_events(spark, folder, one_per_file).withColumn(
        "event_id", F.coalesce(embedded_id, "event_id")
    )
    return parse_documents(raw_df, "value").where("accepted").drop("value", "accepted")


@dataclass(frozen=True)
class EventLog:
    """An append-only log of lineage events, stored as JSON Lines files.

    Files are grouped into numbered *generations* (``volume-N`` subfolders), and the latest one is the active log.
    Resetting the log starts a new generation, so earlier events remain in storage as an archive.

    If ``send`` is set, each event from :meth:`record` is also forwarded to a collector as it occurs.
    """

    spark: SparkSession
    folder: str
    namespace: str = DEFAULT_NAMESPACE
    send: Sender | None = None

    def _volume(self, ahead: int = 0) -> str:
        return f"{self.folder}/volume-{max(_list_generations(self.spark, self.folder), default=0) + ahead}"

    def reset(self) -> None:
        """Rotate the log to a new, empty generation."""
        storage.make_folder(self.spark, self._volume(ahead=1))

    def append(self, events_df: DataFrame) -> None:
        """Append the rows of an event table to the log."""
        events_df.select(to_event_json()).write.mode("append").text(self._volume())

    def read(self) -> DataFrame:
        """Read the log as an event table.

        Only this class writes to the log, so Spark's faster, lenient JSON parser is sufficient.
        """
        generation_path = self._volume()
        if not storage.exists(self.spark, generation_path):
            return create_local_df(self.spark, [], SCHEMAS["lineage_events"])
        document = F.from_json("value", DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
        # Exploding a single-element array stops the optimizer from inlining the parse into every filter.
        documents_df = _read_raw_events(self.spark, generation_path).select(
            "event_id", "received_at", F.inline(F.array(document))
        )
        return documents_df.select(
            "event_id",
            "received_at",
            *(value.alias(name) for name, value in event_columns().items()),
        )

    @contextmanager
    def record(
        self, job: str, inputs: Sequence[Dataset], outputs: Sequence[Dataset]
    ) -> Iterator[Metrics]:
        """Record the enclosed block as one job run.

        Writes START before the block. On success, writes COMPLETE with any metrics the block added to the
        yielded dictionary. On error, writes FAIL with the error message and re-raises the exception.
        """
        if not (inputs and outputs):
            logger.warning(
                "%s lacks inputs or outputs, and will leave a hole in the lineage graph",
                job,
            )
        generation_path = self._volume()
        run_id = str(uuid.uuid4())
        datasets_by_direction = {"inputs": inputs, "outputs": outputs}

        def emit_event(event_type: str, **outcome: Metrics | str) -> None:
            document = build_event_json(
                event_type,
                run_id,
                job,
                datasets_by_direction,
                self.namespace,
                **outcome,
            )
            storage.write_text(
                self.spark,
                generation_path,
                f"{run_id}-{event_type.lower()}.json",
                document + "\n",
            )
            self._forward(document)

        metrics: Metrics = {}
        emit_event(START)
        try:
            yield metrics
        except BaseException as error:
            emit_event(FAIL, error_message=str(error) or type(error).__name__)
            raise
        emit_event(COMPLETE, metrics=metrics)

    def _forward(self, document: str) -> None:
        """Send the event to the collector. Errors never fail the job, as the stored event can be delivered later."""
        if self.send is None:
            return
        try:
            status = self.send(document, TIMEOUT_SECONDS)
        except Exception as error:
            logger.warning("an event did not reach the collector: %s", error)
            return
        if status not in SUCCESS_STATUS_CODES:
            logger.warning("the collector refused an event with status %s", status)


class RawEventLog(EventLog):
    """An event log that also accepts events from other producers, preserving their full payloads."""

    def append_posts(self, posts_df: DataFrame) -> None:
        """Append each ``body`` that is exactly one JSON object, embedding its ``post_id`` as the event ID."""
        unclosed_json = F.regexp_replace(to_single_line(F.col("body")), r"\}\s*\z", "")
        separator = F.when(unclosed_json.rlike(r"\A\s*\{\s*\z"), "").otherwise(",")
        line = F.concat(
            unclosed_json,
            separator,
            F.lit(f'"{_EVENT_ID_FIELD}":'),
            F.col("post_id").cast("string"),
            F.lit("}"),
        )
        parse_documents(posts_df, "body").where("accepted").select(line).write.mode(
            "append"
        ).text(self._volume())

    def read(self) -> DataFrame:
        """Read the log as an event table. Fields with the wrong JSON type are treated as missing."""
        return (
            read_events(self.spark, self.folder)
            if storage.exists(self.spark, self.folder)
            else super().read()
        )
