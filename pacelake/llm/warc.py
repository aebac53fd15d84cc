"""WARC 1.1 (ISO 28500) support: serialize records and read a directory of archives into a DataFrame."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pacelake.llm.files import list_files, open_file
from pacelake.llm.tasks import map_rows

# Exceptions raised when reading corrupt or truncated compressed data.
CORRUPT_STREAM_ERRORS = (EOFError, zlib.error, gzip.BadGzipFile)

# Maps `read_warc` output columns to their WARC header fields.
_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_END_OF_HTTP_HEADERS = re.compile(rb"\n\r?\n|\Z")
_READ_BYTES = 1 << 24


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the `sha1:<base32>` format used by web archives."""
    return (
        "sha1:"
        + base64.b32encode(
            hashlib.sha1(content, usedforsecurity=False).digest()
        ).decode()
    )


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers (including the trailing blank line) and its raw payload."""
    header_end = _END_OF_HTTP_HEADERS.search(message).end()
    return message[:header_end], message[header_end:]


def compress_record(
    fields: Mapping[str, str | None], block: bytes, level: int
) -> bytes:
    """Serialize a record as its own gzip member, so readers can seek to it. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block), level, mtime=0
    )


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a plain or gzipped file as an uncompressed byte stream."""
    with open_file(uri) as file:
        yield (
            gzip.GzipFile(fileobj=file, mode="rb")
            if file.peek(2)[:2] == b"\x1f\x8b"
            else file
        )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, without preallocating, since a corrupt file can declare any length."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under a directory, one row per record. Tasks stream one record at a time.

    The output has `path`, the main header fields, `http_headers` (null for non-HTTP records), `payload` and `is_intact`
    (whether the block matches its declared length and SHA-1). Malformed record framing raises an error naming the file.
    """

    def read_partition(paths: Iterator[tuple[str]]) -> Iterator[tuple]:
        for (path,) in paths:
            with open_archive(path) as stream:
                try:
                    yield from (
                        (path, *_record_to_row(*record)) for record in _records(stream)
                    )
                except (*CORRUPT_STREAM_ERRORS, KeyError, ValueError) as error:
                    raise ValueError(f"{path} is no well-formed WARC file") from error

    string_columns_ddl = ", ".join(
        f"{name} string" for name in ("path", *_COLUMNS, "http_headers")
    )
    files = list_files(spark, directory, "*.{warc,warc.gz}")
    records = map_rows(
        files,
        read_partition,
        f"{string_columns_ddl}, payload binary, is_intact boolean",
    )
    return records.withColumn("captured_at", col("captured_at").try_cast("timestamp"))


def _records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"A record begins with {version_line[:40]!r}")
        fields, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        yield fields, read_up_to(stream, int(fields["content-length"]))


def _record_to_row(fields: dict[str, str], block: bytes) -> tuple:
    expected_digest = fields.get("warc-block-digest", "")
    is_intact = len(block) == int(fields["content-length"])
    if re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest):
        is_intact &= expected_digest == digest(block)
    is_http = fields.get("content-type", "").startswith("application/http")
    headers, payload = split_http(block) if is_http else (b"", block)
    return (
        *map(fields.get, _COLUMNS.values()),
        headers.decode("latin-1") if is_http else None,
        payload,
        is_intact,
    )
