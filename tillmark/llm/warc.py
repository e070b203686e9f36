"""Convert legacy ARC archives to WARC with payload deduplication.

The archives are read twice to avoid shuffling payloads. The first pass computes record digests,
Spark maps duplicates to their originals, and the second pass writes one WARC file per ARC file.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from pathlib import PurePosixPath
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, octet_length, struct

from tillmark.llm.arc import ArcRecord, open_archive, read_arc
from tillmark.llm.storage import commit_files, create_file, map_files, read_manifest
from tillmark.operators.core.grouping import join_salted
from tillmark.sources.files import Folder
from tillmark.sources.scratch import materialize

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
# The WARC 1.1 profile for revisit records with an identical payload digest.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_INVALID_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 31

_CAPTURE_SCHEMA = "path string, offset long, capture_id long, date string, url string, digest binary, size long"
_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, capture_id long, "
    "payload_digest string, refers_to_record string, payload binary"
)


def convert_arc(
    archives: DataFrame,
    folder: str,
    id_header: str | None = None,
    min_revisit_bytes: int = 1000,
    compression_level: int = 1,
) -> DataFrame:
    """Convert the ARC files in ``archives.path`` to WARC in a new folder and return its manifest.

    Version blocks become ``warcinfo`` records, HTTP and DNS captures become ``response`` records,
    and everything else becomes a ``resource`` record. Record IDs are derived from the file path
    and offset, so they are stable across reruns.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: one
    is stored in full and the rest become ``revisit`` records that keep their HTTP headers. The
    response stored in full has the largest integer in the HTTP header ``id_header``. Ties and
    missing IDs are resolved by date, file and offset, all descending.

    Null paths, duplicate paths and other columns are ignored. Empty input produces no files.
    Records are loaded fully into memory one at a time, regardless of size. A corrupt archive fails
    the job to avoid silent data loss.
    """
    output_folder = Folder(archives.sparkSession, folder)
    output_path = output_folder.path

    def list_captures(path: str) -> Iterator[dict]:
        for record in _read_arc_records(path):
            http_headers, payload = split_http(record.body)
            if http_headers and len(payload) >= min_revisit_bytes:
                yield {
                    "path": path,
                    "offset": record.offset,
                    "capture_id": _parse_capture_id(http_headers, id_header),
                    "date": record.date,
                    "url": record.url,
                    "digest": hashlib.sha1(payload).digest(),
                    "size": len(payload),
                }

    def convert_file(path: str, revisits: list[dict] | None) -> Iterator[dict]:
        originals = {
            revisit["offset"]: revisit["original"] for revisit in revisits or []
        }
        stem = PurePosixPath(path).name.removesuffix(".gz").removesuffix(".arc")
        name, stream = create_file(output_path, stem, ".warc.gz")
        record_count = 0
        with stream:
            for record_count, record in enumerate(_read_arc_records(path), 1):
                warc_record = _build_warc_record(
                    path, record, originals.get(record.offset)
                )
                stream.write(zlib.compress(warc_record, compression_level, _GZIP_WBITS))
        yield {
            "file": name,
            "source": path,
            "records": record_count,
            "revisits": len(originals),
        }

    paths = materialize(archives.select("path").dropna().distinct())
    revisits = _find_revisits_by_file(
        materialize(map_files(paths, list_captures, _CAPTURE_SCHEMA))
    )
    manifest_schema = "file string, source string, records long, revisits long"
    paths_with_revisits = paths.join(revisits, "path", "left")
    return commit_files(
        map_files(paths_with_revisits, convert_file, manifest_schema), output_folder
    )


def read_warc(
    spark: SparkSession, folder: str, id_header: str | None = None
) -> DataFrame:
    """Read a converted folder as one row per record, including payloads, and verify the digests.

    ``payload_digest`` is a hexadecimal SHA-1 without a prefix. A revisit has an empty ``payload``,
    the original record's payload digest, and the original record's ID in ``refers_to_record``.
    """
    folder_path = Folder(spark, folder).path

    def read_records(file: str) -> Iterator[dict]:
        with open_archive(f"{folder_path}/{file}") as stream:
            for fields, block in parse_warc(stream):
                http_headers, payload = split_http(block)
                digest = fields["WARC-Payload-Digest"]
                if fields["WARC-Type"] != "revisit" and digest != _labeled_digest(
                    payload
                ):
                    raise ValueError(
                        f"wrong payload digest in {fields['WARC-Record-ID']}"
                    )
                yield {
                    "record_id": fields["WARC-Record-ID"],
                    "record_type": fields["WARC-Type"],
                    "url": fields.get("WARC-Target-URI"),
                    "date": fields["WARC-Date"],
                    "capture_id": _parse_capture_id(http_headers, id_header),
                    "payload_digest": base64.b32decode(
                        digest.removeprefix("sha1:")
                    ).hex(),
                    "refers_to_record": fields.get("WARC-Refers-To"),
                    "payload": payload,
                }

    return map_files(
        read_manifest(spark, folder).select("file"), read_records, _RECORD_SCHEMA
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Index the captures from ``read_warc``, replacing ``payload`` with its size ``payload_bytes``.

    For a revisit, ``payload_bytes`` is the original record's payload size and ``refers_to`` is the
    original record's ``capture_id``.
    """
    with_sizes = records.withColumn(
        "stored_bytes", octet_length("payload").cast("long")
    )
    captures = materialize(
        with_sizes.drop("payload").filter(col("record_type") != "warcinfo")
    )
    originals = captures.filter(col("record_type") == "response").select(
        col("record_id").alias("refers_to_record"),
        col("stored_bytes").alias("payload_bytes"),
        col("capture_id").alias("refers_to"),
    )
    is_revisit = col("record_type") == "revisit"
    revisits = join_salted(
        captures.filter(is_revisit), originals, ["refers_to_record"], ["record_id"]
    )
    non_revisits = captures.filter(~is_revisit).withColumn(
        "payload_bytes", col("stored_bytes")
    )
    return revisits.unionByName(non_revisits, allowMissingColumns=True).drop(
        "stored_bytes"
    )


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each WARC record.

    Raises ``ValueError`` on a content length or block digest mismatch.
    """
    while line := stream.readline():
        if line != _VERSION_LINE:
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while line := stream.readline().removesuffix(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields.get("Content-Length", 0)))
        if (
            stream.read(4) != _BLANK_LINE
            or _labeled_digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"damaged WARC record {fields.get('WARC-Record-ID')}")
        yield fields, block


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. Non-HTTP content has empty headers."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    header_end = (
        match.end() if (match := _HEADER_END_PATTERN.search(body)) else len(body)
    )
    return body[:header_end], body[header_end:]


def _read_arc_records(path: str) -> Iterator[ArcRecord]:
    with open_archive(path) as stream:
        try:
            yield from read_arc(stream)
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error


def _find_revisits_by_file(captures: DataFrame) -> DataFrame:
    """Group duplicate captures by file into ``(path, revisits)`` rows.

    Each list is bounded by its file's record count, even for heavily duplicated payloads.
    """
    capture = struct("capture_id", "date", "path", "offset", "url")
    payloads = captures.groupBy("digest", "size").agg(
        F.max(capture).alias("original"), count("*").alias("copies")
    )
    duplicates = payloads.filter(col("copies") > 1)
    matched = join_salted(
        captures.drop("url"), duplicates, ["digest", "size"], ["path", "offset"]
    )
    revisits = matched.filter("path != original.path OR offset != original.offset")
    revisit_list = collect_list(struct("offset", "original")).alias("revisits")
    return revisits.groupBy("path").agg(revisit_list)


def _build_warc_record(path: str, record: ArcRecord, original: dict | None) -> bytes:
    http_headers, payload = split_http(record.body)
    block = http_headers if original else record.body
    fields = {
        "WARC-Type": "revisit" if original else _record_type(record, http_headers),
        "WARC-Record-ID": _record_id(path, record.offset),
        "WARC-Date": record.date,
    }
    if record.offset:
        fields["WARC-Target-URI"] = _escape_url(record.url)
        if record.ip not in ("-", "0.0.0.0"):
            fields["WARC-IP-Address"] = record.ip
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(original["path"], original["offset"])
        fields["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
        fields["WARC-Refers-To-Date"] = original["date"]
    fields["WARC-Block-Digest"] = _labeled_digest(block)
    fields["WARC-Payload-Digest"] = _labeled_digest(payload)
    fields["Content-Type"] = (
        "application/http; msgtype=response" if http_headers else record.content_type
    )
    fields["Content-Length"] = len(block)
    warc_header = "\r\n".join(f"{name}: {value}" for name, value in fields.items())
    return b"".join(
        [_VERSION_LINE, warc_header.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _record_type(record: ArcRecord, http_headers: bytes) -> str:
    if record.offset == 0:
        return "warcinfo"
    return "response" if http_headers or record.url.startswith("dns:") else "resource"


def _record_id(path: str, offset: int) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{path}#{offset}').urn}>"


def _labeled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _escape_url(url: str) -> str:
    return _INVALID_FIELD_CHARS.sub(lambda match: quote(match[0]), url)


def _parse_capture_id(http_headers: bytes, id_header: str | None) -> int | None:
    if id_header is None:
        return None
    match = re.search(
        rf"(?im)^{re.escape(id_header)}: *(-?\d{{1,19}})\s*$".encode(), http_headers
    )
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None
