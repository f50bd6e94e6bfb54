"""Streaming helpers for WARC records (ISO 28500) and gzip members that never load a whole file into memory."""

import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase field name.

    Continuation lines are unfolded, and duplicate fields keep their first value.
    """
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    fields = (line.partition(":") for line in reversed(lines) if ":" in line)
    return {name.strip().lower(): value.strip(" \t\r") for name, _, value in fields}


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
    header = bytearray(line)
    while header and line not in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a header does not end")
    return bytes(header)


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header, in chunks."""
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise CorruptArchiveError("a record has no valid Content-Length")
    remaining = int(fields["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            raise CorruptArchiveError("a record is cut off")
        remaining -= len(chunk)
        yield chunk


def write_member(stream: BinaryIO, chunks: Iterable[bytes], level: int) -> None:
    """Write the chunks as one gzip member, finalizing it even if ``chunks`` raises so the file stays valid gzip."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    try:
        for chunk in chunks:
            stream.write(compressor.compress(chunk))
    finally:
        stream.write(compressor.flush())


def inflate_member(member: bytes) -> bytes:
    return zlib.decompress(member, _GZIP_WBITS)


def extract_payload(fields: dict[str, str], block: bytes) -> bytes:
    """Return the body of an HTTP message, or the whole block for any other content type."""
    if not fields.get("content-type", "").startswith("application/http"):
        return block
    blank_line = re.search(rb"\r?\n\r?\n", block)
    return block[blank_line.end() :] if blank_line else b""
