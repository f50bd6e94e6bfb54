"""Write WARC archives, convert them to a splittable layout, and read them in parallel.

A WARC file compressed as a single gzip stream is not splittable. :func:`normalize_archives` decompresses such a file
once, rewrites each record as a separate gzip member, and records the member offsets in a sidecar index.
:func:`read_records` can then split a single large file across many tasks, or fetch individual records.

Tasks open files through Arrow, which supports local, HDFS, S3 and GCS paths. Files are renamed into place only once
complete, and writes are idempotent, so tasks can be retried safely after executor loss.
"""

import base64
import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemart.llm import warc_format
from tracemart.llm.tables import join_by_size, store
from tracemart.llm.text_arrays import iter_block_slices
from tracemart.operators.joins import skew_join
from tracemart.sources import storage

INDEX_SUFFIX = ".index.jsonl"

# Maps index columns to the WARC header fields they are read from.
_INDEX_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
}
_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BUFFER_BYTES = 2**20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(path, safe="/:@"))


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so that tasks resolve it to the same location as Spark."""
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path).toString()


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, then rename it to ``path`` on success."""
    file_system, final_path = _resolve_filesystem(path)
    temp_path = posixpath.join(
        posixpath.dirname(final_path), f".{uuid.uuid4().hex}.draft"
    )
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, final_path)


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def _build_page_record(page: dict[str, Any], date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record without HTML if ``original`` is another page."""
    html = page["html"]
    is_revisit = page["original"] not in (None, page["page_id"])
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else html)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or f"urn:page:{page['page_id']}", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(html)}",
        **(
            {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": _record_id(page["original"]),
            }
            if is_revisit
            else {}
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + warc_format.RECORD_END


def archive_pages(
    pages: DataFrame,
    folder: str,
    date: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**24,
    level: int = 1,
) -> DataFrame:
    """Write one record per page to single-stream gzipped WARC files and return the ``path`` of each file.

    Identical HTML payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as a
    response and the others as revisits. Null HTML is treated as empty, a null ``url`` defaults to ``urn:page:<id>``,
    and rows with a null id are dropped. Each file holds about ``archive_bytes`` before compression. Duplicate rows
    are kept, and are salted by input partition so that they do not all land in one file.
    """
    folder = _qualify_path(pages.sparkSession, folder)
    storage.make_folder(pages.sparkSession, folder)
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html")
    )
    pages = pages.withColumn("digest", F.unhex(F.sha2("html", 256)))
    payloads = pages.groupBy("digest", F.octet_length("html").alias("size")).agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    )
    payloads = store(payloads, stored_bytes=F.sum(F.col("size") + 512 * F.col("pages")))
    original_id = F.when(F.col("size") >= min_revisit_bytes, F.col("original")).alias(
        "original"
    )
    duplicate_payloads = store(
        payloads.rows.where("pages > 1").select("digest", "pages", original_id)
    )
    num_files = (payloads.measures["stored_bytes"] or 0) // archive_bytes + 1

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for block in iter_block_slices(batch["html"])
            for row in batch[block].to_pylist()
        )
        for file_number, file_pages in groupby(rows, itemgetter("file")):
            with _atomic_write(
                path := f"{folder}/pages-{file_number:08d}.warc.gz"
            ) as stream:
                warc_format.write_member(
                    stream,
                    (_build_page_record(page, date) for page in file_pages),
                    level,
                )
            yield pa.record_batch({"path": [path]})

    records = join_by_size(
        pages.withColumn("origin", F.spark_partition_id()), duplicate_payloads, "digest"
    )
    file_id = F.pmod(
        F.xxhash64("page_id", "digest", F.when(F.col("pages") > 1, F.col("origin"))),
        F.lit(num_files),
    )
    partitioned = records.select(
        file_id.alias("file"), "page_id", "url", "html", "original"
    ).repartition("file")
    return store(
        partitioned.sortWithinPartitions("file", "page_id", "url", "html").mapInArrow(
            write_partition, "path string"
        )
    ).rows


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.warc`` and ``.warc.gz`` file in the folder."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return spark.read.load(folder, "binaryFile", **options).select("path")


def _rewrite_archive(source: str, target: str, level: int) -> dict[str, Any]:
    """Rewrite and index an archive with one gzip member per record, stopping at the first corrupt record."""
    file_system, resolved_path = _resolve_filesystem(source)
    result = {"source": source, "path": target, "records": 0, "damage": None}
    with (
        io.BufferedReader(
            file_system.open_input_stream(resolved_path, compression=None),
            _BUFFER_BYTES,
        ) as raw,
        _atomic_write(target + INDEX_SUFFIX) as index,
        _atomic_write(target) as archive,
    ):
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2).startswith(b"\x1f\x8b")
            else raw
        )
        try:
            while header := warc_format.read_header(stream):
                fields, offset = warc_format.parse_header_fields(header), archive.tell()
                chunks = chain(
                    [header],
                    warc_format.read_block(stream, fields),
                    [warc_format.RECORD_END],
                )
                warc_format.write_member(archive, chunks, level)
                entry = {
                    "archive": posixpath.basename(target),
                    "offset": offset,
                    "length": archive.tell() - offset,
                }
                entry |= {
                    column: fields.get(field)
                    for column, field in _INDEX_HEADER_FIELDS.items()
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                result["records"] += 1
        except (
            warc_format.CorruptArchiveError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as error:
            result["damage"] = str(error)
    return result


def normalize_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite each archive listed in ``path`` to the folder, with one gzip member per record and a sidecar index.

    Inputs may be uncompressed, single-stream gzip or multi-member gzip. Record bytes and order are preserved.
    Returns one row per distinct non-null path: ``source``, the output ``path``, the ``records`` count and ``damage``.
    ``damage`` is null unless the source is truncated or corrupt, in which case it holds the error message and only
    the records before the error are indexed.
    """
    spark = archives.sparkSession
    folder = _qualify_path(spark, folder)
    storage.make_folder(spark, folder)

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fields = [
            ("source", pa.string()),
            ("path", pa.string()),
            ("records", pa.int64()),
            ("damage", pa.string()),
        ]
        for source in (path for batch in batches for path in batch["path"].to_pylist()):
            stem = (
                posixpath.basename(source)
                .removesuffix(".gz")
                .removesuffix(".warc")
                .lstrip("._")
            )
            target = f"{folder}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
            yield pa.RecordBatch.from_pylist(
                [_rewrite_archive(source, target, level)], pa.schema(fields)
            )

    sources = store(archives.select("path").dropna().distinct())
    partitioned = sources.rows.repartition(max(sources.row_count, 1))
    return store(
        partitioned.mapInArrow(
            rewrite_partition, "source string, path string, records long, damage string"
        )
    ).rows


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalized archives.

    Returns one row per record: ``path``, ``offset``, ``length``, ``record_id``, ``record_type`` and ``url``.
    """
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    path = F.concat(F.lit(f"{_qualify_path(spark, folder)}/"), "archive")
    return entries.select(path.alias("path"), "*").drop("archive")


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    string_type = pa.string()
    columns = ("path", "offset", "fields", "payload", "payload_digest")
    schema = pa.schema(
        zip(
            columns,
            [
                string_type,
                pa.int64(),
                pa.map_(string_type, string_type),
                pa.binary(),
                string_type,
            ],
        )
    )
    buffer, buffered_bytes = [], 0
    for path, entries in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("path")
    ):
        file_system, resolved_path = _resolve_filesystem(path)
        with io.BufferedReader(
            file_system.open_input_file(resolved_path), _BUFFER_BYTES
        ) as archive:
            for entry in entries:
                archive.seek(entry["offset"])
                record = io.BytesIO(
                    warc_format.inflate_member(archive.read(entry["length"]))
                )
                fields = warc_format.parse_header_fields(
                    warc_format.read_header(record)
                )
                payload = warc_format.extract_payload(
                    fields, b"".join(warc_format.read_block(record, fields))
                )
                buffer.append(
                    dict(
                        zip(
                            columns,
                            (
                                path,
                                entry["offset"],
                                fields,
                                payload,
                                payload_digest(payload),
                            ),
                        )
                    )
                )
                buffered_bytes += record.tell()
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_records(index: DataFrame, split_bytes: int = 2**22) -> DataFrame:
    """Read the records listed in the index, in splits of about ``split_bytes``. The index may be pre-filtered.

    Returns one row per record: ``path``, ``offset``, ``fields`` (headers keyed by lowercase name), ``payload`` and
    ``payload_digest``.
    """
    entries = index.select("path", "offset", "length")
    num_splits = (entries.agg(F.sum("length")).first()[0] or 0) // split_bytes + 1
    num_partitions = min(
        num_splits,
        max(num_splits // 32, index.sparkSession.sparkContext.defaultParallelism),
    )
    partitioned = entries.repartition(
        num_partitions, "path", F.floor(F.col("offset") / split_bytes)
    )
    schema = "path string, offset long, fields map<string, string>, payload binary, payload_digest string"
    return partitioned.sortWithinPartitions("path", "offset").mapInArrow(
        _fetch_records, schema
    )


def _header_field(name: str) -> Column:
    return F.col("fields")[name]


def extract_page_captures(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per archived page.

    Revisits take their size and digest from the referenced response, whose ``page_id`` is given in ``refers_to``.
    """
    response_id = F.coalesce(
        _header_field("warc-refers-to"), _header_field("warc-record-id")
    )
    captures = records.select(
        _header_field("warc-page-id").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        _header_field("warc-type").alias("record_type"),
        F.concat(response_id, _header_field("warc-payload-digest")).alias("key"),
    )
    captures = store(captures).rows
    responses, revisits = (
        captures.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.selectExpr(
        "key", "payload_bytes", "payload_digest", "page_id AS refers_to"
    ).distinct()
    resolved_revisits = skew_join(
        revisits.select("page_id", "record_type", "key"), originals, "key"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "key"
    )
