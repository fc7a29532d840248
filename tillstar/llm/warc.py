"""Read plain or gzipped web archives (WARC, ISO 28500) into one row per record."""

import re
import zlib
from collections.abc import Iterator
from gzip import BadGzipFile, GzipFile
from io import BytesIO
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_to_timestamp

from tillstar.llm.tasks import CHUNK_BYTES, Batches, Columns, map_batches

UNREADABLE = "unreadable"

_RECORD_SCHEMA = (
    "warc_type string, record_id string, target_uri string, warc_date string, profile string, "
    "payload_digest string, truncated boolean, http_status int, "
    "http_headers array<struct<name: string, value: string>>, body binary"
)
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})\b[^\n]*\n?")
_RECORD_OVERHEAD_BYTES = 1024


class Record(NamedTuple):
    warc_type: str | None
    record_id: str | None = None
    target_uri: str | None = None
    warc_date: str | None = None
    profile: str | None = None
    payload_digest: str | None = None
    truncated: bool = True
    http_status: int | None = None
    http_headers: list[tuple[str, str]] | None = None
    body: bytes = b""


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC records from ``path``. Each file is read by one task and is limited to 2 GB."""
    return parse_archives(spark.read.format("binaryFile").load(path))


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse each archive's ``content`` into one row per record, with the fields of ``Record``.

    HTTP responses are split into status, headers and body; other blocks are stored whole in
    ``body``. Bytes between records are skipped, incomplete records are flagged as ``truncated``,
    and invalid dates become null. Corrupt gzip data produces one row of type ``unreadable``, and
    the rest of that file is skipped.
    """

    def parse(batches: Batches) -> Iterator[Columns]:
        buffer, buffered_bytes = [], 0
        for content in (cell.as_py() for batch in batches for cell in batch["content"]):
            for record in iter_records(content or b""):
                buffer.append(record)
                buffered_bytes += _RECORD_OVERHEAD_BYTES + len(record.body)
                if buffered_bytes > 4 * CHUNK_BYTES:
                    yield list(zip(*buffer))
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield list(zip(*buffer))

    records = map_batches(archives.select("content"), parse, _RECORD_SCHEMA)
    return records.withColumn("warc_date", try_to_timestamp("warc_date"))


def iter_records(content: bytes) -> Iterator[Record]:
    stream = BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
    except (EOFError, BadGzipFile, zlib.error):
        yield Record(UNREADABLE)


def _parse_record(stream: BinaryIO) -> Record:
    headers = {name.lower(): value for name, value in _parse_headers(stream)}
    length_header = headers.get("content-length", "")
    length = int(length_header) if re.fullmatch("[0-9]{1,18}", length_header) else -1
    block = _read_up_to(stream, length)
    return Record(
        headers.get("warc-type"),
        headers.get("warc-record-id"),
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        headers.get("warc-profile"),
        headers.get("warc-payload-digest"),
        "warc-truncated" in headers or len(block) != length,
        *_parse_final_response(block),
    )


def _parse_final_response(
    block: bytes,
) -> tuple[int | None, list[tuple[str, str]] | None, bytes]:
    """Return the status, headers and body, skipping interim responses such as "103 Early Hints"."""
    status = None
    headers = None
    message = BytesIO(block)
    while (status or 0) < 200 and (
        status_line := _STATUS_LINE.match(block, message.tell())
    ):
        message.seek(status_line.end())
        status = int(status_line[1])
        headers = _parse_headers(message)
    return status, headers, message.read()


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, since a corrupt length may exceed available memory."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Parse ``(name, value)`` pairs up to the first empty line, unfolding continuation lines."""
    headers = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and headers:
            name, value = headers.pop()
            headers.append((name, f"{value} {line.strip()}"))
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers
