"""Test ARC-to-WARC conversion on synthetic archives, including corrupt ones."""

import gzip
import hashlib
import io
import random

import pytest

from tests.comparison import rows
from tests.llm.corpus import documents
from tillmark.llm.arc import read_arc
from tillmark.llm.storage import batch_by_size
from tillmark.llm.warc import convert_arc, index_captures, parse_warc, read_warc

LARGE, SMALL = "é".encode() * 500, b"s" * 999
HEADER_LIKE_PAYLOAD = b"\n\nhttp://inner.example.org/ 0.0.0.0 20010203040506 text/html 3\r\n\r\nWARC/1.1\r\n\0"


def make_arc_archive(version: int, *captures: tuple[str, bytes]) -> bytes:
    extra_fields = "200 - - 0 old.arc " if version == 2 else ""
    records = [("filedesc://old.arc", b"%d 0 Nobody\nfields\n" % version), *captures]
    return b"\n".join(
        f"{url} 192.0.2.1 19970203040506 text/html; x=y {extra_fields}{len(body)}\n".encode()
        + body
        for url, body in records
    )


def make_http_capture(capture_id: int | None, payload: bytes) -> tuple[str, bytes]:
    headers = f"HTTP/1.0 200 OK\r\nx-id: {capture_id}\r\n\r\n"
    return f"http://example.org/a page/{capture_id}", headers.encode() + payload


@pytest.mark.parametrize("version", [1, 2])
def test_splits_records_by_declared_length(version):
    captures = [
        ("http://example.org/a b", HEADER_LIKE_PAYLOAD),
        ("dns:example.org", b""),
    ]
    data = make_arc_archive(version, *captures)
    _, *records = read_arc(io.BytesIO(data))
    assert [(record.url, record.body) for record in records] == captures
    assert records[0][2:5] == ("192.0.2.1", "1997-02-03T04:05:06Z", "text/html; x=y")
    assert data[records[1].offset :].startswith(b"dns:")


@pytest.mark.parametrize(
    ("data", "complaint"),
    [
        (
            make_arc_archive(1, make_http_capture(1, SMALL))[:-1],
            "shorter than its declared length",
        ),
        (
            make_arc_archive(1, make_http_capture(1, SMALL)) + b"surplus\n",
            "malformed ARC header",
        ),
        (
            make_arc_archive(2)
            + b"\nhttp://example.org/ - 19970203040506 text/html 0\n",
            "malformed ARC header",
        ),
        (make_arc_archive(3), "unknown ARC version"),
        (b"WARC/1.1\r\n", "malformed ARC header"),
    ],
    ids=range(5),
)
def test_rejects_corrupt_archives(data, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(read_arc(io.BytesIO(data)))


def test_conversion_round_trip_with_revisits_across_files(spark, tmp_path):
    payloads = {
        1: LARGE,
        30: LARGE,
        4: LARGE,
        None: LARGE,
        5: SMALL,
        6: SMALL,
        7: b"",
        -8: HEADER_LIKE_PAYLOAD,
    }
    payloads[9] = b"long " * 1_000_000
    captures = [make_http_capture(*capture) for capture in payloads.items()]
    (tmp_path / "one.arc").write_bytes(
        make_arc_archive(1, *captures[:2], captures[0], ("ftp://f", LARGE))
    )
    (tmp_path / "two.arc.gz").write_bytes(
        gzip.compress(make_arc_archive(2, *captures[2:]))
    )
    (tmp_path / "empty.arc").touch()
    names = ["one.arc", "one.arc", "two.arc.gz", "empty.arc"]
    paths = documents(
        spark, [(None,), *((f"{tmp_path}/{name}",) for name in names)], "path string"
    )
    manifest = convert_arc(paths, f"{tmp_path}/warc", "X-Id")
    assert rows(manifest, "records", "revisits") == [(0, 0), (5, 2), (8, 2)]

    records = read_warc(spark, f"{tmp_path}/warc", "X-Id")
    stored_payloads = dict(
        rows(records.filter("record_type = 'response'"), "capture_id", "payload")
    )
    assert stored_payloads == {
        capture_id: payloads[capture_id] for capture_id in (30, 5, 6, 7, -8, 9)
    }
    assert records.select("record_id").distinct().count() == 13
    non_response_df = index_captures(records).filter("record_type != 'response'")
    size_and_digest = (1000, hashlib.sha1(LARGE).hexdigest())
    columns = (
        "record_type",
        "capture_id",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    )
    assert rows(non_response_df, *columns) == [
        ("resource", None, None, *size_and_digest),
        *(
            ("revisit", capture_id, 30, *size_and_digest)
            for capture_id in (None, 1, 1, 4)
        ),
    ]

    [warc_path] = (tmp_path / "warc").glob("one-*.warc.gz")
    data = gzip.decompress(warc_path.read_bytes())
    (info, _), (revisit, block), (response, _), *_ = parse_warc(io.BytesIO(data))
    assert info["WARC-Type"] == "warcinfo" and block.endswith(b"x-id: 1\r\n\r\n")
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == "http://example.org/a%20page/30"
    assert revisit["WARC-Date"] == "1997-02-03T04:05:06Z"
    with pytest.raises(ValueError, match="damaged WARC record"):
        list(parse_warc(io.BytesIO(data.replace(b"200 OK", b"200 ok"))))


def test_revisits_match_pairwise_payload_comparison(spark, tmp_path):
    rng = random.Random(0)
    distinct_payloads = [
        b"",
        SMALL,
        LARGE,
        LARGE + b"!",
        *(rng.randbytes(1000) for _ in range(60)),
    ]
    payloads = dict(
        zip(rng.sample(range(-99, 999), 150), rng.choices(distinct_payloads, k=150))
    )
    captures = [make_http_capture(*capture) for capture in payloads.items()]
    for n in range(5):
        (tmp_path / f"{n}.arc").write_bytes(
            make_arc_archive(1 + n % 2, *captures[n::5])
        )
    paths = documents(
        spark, [(str(path),) for path in tmp_path.iterdir()], "path string"
    )
    convert_arc(paths, f"{tmp_path}/warc", "X-Id")
    expected = []
    for n, payload in sorted(payloads.items()):
        canonical_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        type_and_reference = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and canonical_id != n
            else ("response", None)
        )
        expected.append(
            (n, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_reference)
        )
    columns = (
        "capture_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert (
        rows(index_captures(read_warc(spark, f"{tmp_path}/warc", "X-Id")), *columns)
        == expected
    )


def test_batch_is_flushed_after_each_oversized_record():
    records = [{"payload": b"x" * size, "id": None} for size in (1, 1, 9000, 9000, 1)]
    assert [len(batch) for batch in batch_by_size(records, 8000)] == [3, 1, 1]


def test_empty_input_returns_no_records(spark, tmp_path):
    convert_arc(documents(spark, [], "path string"), str(tmp_path))
    assert index_captures(read_warc(spark, str(tmp_path))).collect() == []
