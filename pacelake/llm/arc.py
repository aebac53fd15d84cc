"""Reader for legacy ARC web archives, versions 1 and 2.

Each record is a header line ending in the content length, followed by that many bytes. A file starts with a `filedesc:`
record declaring the format version, which determines the other header fields.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import BinaryIO

from pacelake.llm.warc import CORRUPT_STREAM_ERRORS, read_up_to

# Old crawlers left spaces in URLs and content types, so the patterns anchor on the date and numeric fields.
_COMMON_FIELDS_PATTERN = rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip_address>\S+) (?P<date>\d{14}|\d{12}) (?P<content_type>.*?)"
_V2_FIELDS_PATTERN = (
    rb" (?P<result_code>-|-?\d+) (?P<checksum>\S+) (?P<location>.+) (?:-|\d+) \S+"
)
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + rb" (?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + rb" (?P<length>\d{1,18})\r?\n"
    ),
}
_MAX_LINE_BYTES = 1 << 21


@dataclass(frozen=True)
class ArcRecord:
    """A record at `offset` in the uncompressed file. `fields` holds the other header values, omitting `-`."""

    offset: int
    url: bytes
    captured_at: datetime
    fields: dict[str, bytes]
    content: bytes
    is_truncated: bool


@dataclass
class ArcReader:
    """Iterates over the records of an uncompressed stream, tracking skipped bytes and truncation.

    Lines that fail to parse where a header is expected are skipped and counted, so an incorrect length only affects the
    records it overlaps. A truncated final record is yielded with partial content, unless its compression is corrupt.
    Concatenated files may use different versions.
    """

    stream: BinaryIO
    skipped_bytes: int = field(default=0, init=False)
    is_cut_off: bool = field(default=False, init=False)

    def __iter__(self) -> Iterator[ArcRecord]:
        try:
            yield from self._records()
        except CORRUPT_STREAM_ERRORS:
            self.is_cut_off = True

    def _records(self) -> Iterator[ArcRecord]:
        version, offset = 1, 0
        while line := self.stream.readline(_MAX_LINE_BYTES):
            is_file_header = line.startswith(b"filedesc:")
            # The version is still unknown at the file header, but the v1 pattern parses its length in both versions.
            header = _parse_header(line, 1 if is_file_header else version)
            if header is None:
                self.skipped_bytes += len(line) if line.strip() else 0
                offset += len(line)
                continue
            url, captured_at, length, fields = header
            content = read_up_to(self.stream, length)
            if is_file_header:
                version = 2 if content.startswith(b"2 ") else 1
            self.is_cut_off = len(content) < length
            yield ArcRecord(offset, url, captured_at, fields, content, self.is_cut_off)
            offset += len(line) + len(content)


def _parse_header(
    line: bytes, version: int
) -> tuple[bytes, datetime, int, dict[str, bytes]] | None:
    match = _HEADER_PATTERNS[version].fullmatch(line)
    if match is None:
        return None
    fields = {
        name: value
        for name, value in match.groupdict().items()
        if value not in (b"", b"-")
    }
    date_str = fields.pop("date").decode()
    try:
        captured_at = datetime.fromisoformat(f"{date_str[:8]}T{date_str[8:]}").replace(
            tzinfo=UTC
        )
    except ValueError:
        return None
    return fields.pop("url"), captured_at, int(fields.pop("length")), fields
