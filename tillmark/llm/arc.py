"""Reader for legacy ARC web archives, versions 1 and 2."""

import gzip
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple

from tillmark.llm.storage import open_file

# Record header line. Old crawlers left spaces in URLs and content types, so the pattern anchors
# on the date. Version 2 adds a result code, checksum, location, offset and file name.
_COMMON_HEADER_PATTERN = (
    rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<content_type>.+?) "
)
_HEADER_PATTERNS = {
    b"1": re.compile(_COMMON_HEADER_PATTERN + rb"(?P<length>\d+)\r?\n"),
    b"2": re.compile(
        _COMMON_HEADER_PATTERN
        + rb"(?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d+)\r?\n"
    ),
}
_VERSION_BLOCK = re.compile(rb"filedesc://.* (?P<length>\d+)\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"


class ArcRecord(NamedTuple):
    """A single capture. ``offset`` is in uncompressed bytes and ``date`` is ISO 8601 in UTC."""

    offset: int
    url: str
    ip: str
    date: str
    content_type: str
    body: bytes


@contextmanager
def open_archive(location: str) -> Iterator[BinaryIO]:
    """Open an archive on shared storage as a byte stream, decompressing it if gzipped."""
    with open_file(location) as file:
        stream = io.BufferedReader(file, 1 << 20)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == _GZIP_MAGIC
            else stream
        )


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the version block and then each record, holding one in memory at a time.

    Bodies are read by their declared lengths, so they may contain arbitrary bytes. An empty stream
    yields no records. Raises ``ValueError`` on an unknown version, a malformed header line or an
    incorrect length.
    """
    if not (line := stream.readline()):
        return
    body = _read_body(stream, _parse_header(_VERSION_BLOCK, line, 0), 0)
    if not (pattern := _HEADER_PATTERNS.get(body.partition(b" ")[0])):
        raise ValueError(f"unknown ARC version: {body[:20]!r}")
    yield _record(_parse_header(pattern, line, 0), 0, body)
    offset = len(line) + len(body)
    while line := stream.readline():
        if not line.isspace():
            header = _parse_header(pattern, line, offset)
            body = _read_body(stream, header, offset)
            yield _record(header, offset, body)
            offset += len(body)
        offset += len(line)


def _parse_header(pattern: re.Pattern, line: bytes, offset: int) -> re.Match:
    if not (header := pattern.fullmatch(line)):
        raise ValueError(f"malformed ARC header at byte {offset}: {line[:80]!r}")
    return header


def _read_body(stream: BinaryIO, header: re.Match, offset: int) -> bytes:
    length = int(header["length"])
    if len(body := stream.read(length)) < length:
        raise ValueError(
            f"the ARC record at byte {offset} is shorter than its declared length"
        )
    return body


def _record(header: re.Match, offset: int, body: bytes) -> ArcRecord:
    url, ip, date_digits, content_type = (
        header[name].decode(errors="replace")
        for name in ("url", "ip", "date", "content_type")
    )
    date_digits = date_digits.ljust(14, "0")
    date = datetime(
        int(date_digits[:4]), *(int(date_digits[i : i + 2]) for i in range(4, 14, 2))
    )
    return ArcRecord(offset, url, ip, f"{date.isoformat()}Z", content_type, body)
