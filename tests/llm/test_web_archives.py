"""Test ARC-to-WARC conversion and WARC reading. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import desc

from pacelake.llm.arc_conversion import convert_arc_files
from pacelake.llm.files import create_file
from pacelake.llm.warc import read_warc
from tests.comparing import records, values

HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAGE = "<p>é\r\n\r\nWARC/1.1\nhttp://fake.example/ 1.2.3.4 19990101000000 text/html 5\n".encode().ljust(
    1000, b"."
)


def record(version, url, content, date="19961104142103", kind="text/html", length=None):
    v2_fields = (
        " 200 0123abcd http://moved.example/a b 77 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {length or len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_header(version):
    return record(
        version,
        "filedesc://old.arc",
        b"%d 0 Test Crawl\nURL IP-address\n" % version,
        kind="text/plain",
    )


def digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.fixture
def convert(spark, tmp_path):
    """Provide a function that converts `{name: content}` ARC files and returns the report and WARC records."""

    def run(files, **options):
        (tmp_path / "old archives").mkdir(exist_ok=True)
        for name, content in files.items():
            (tmp_path / "old archives" / name).parent.mkdir(exist_ok=True)
            (tmp_path / "old archives" / name).write_bytes(content)
        report = convert_arc_files(
            spark, f"{tmp_path}/old archives/", str(tmp_path / "new"), **options
        )
        return records(report), records(read_warc(spark, str(tmp_path / "new")))

    return run


@pytest.mark.parametrize("version", [1, 2])
def test_converts_each_arc_record_type_to_warc(convert, tmp_path, version):
    arc_records = [
        make_arc_header(version),
        record(
            version,
            "http://a.example/with space/é",
            HEADERS + PAGE,
            kind="text/html; charset=utf-8",
        ),
        record(
            version,
            "http://a.example/empty",
            b"HTTP/1.0 204 No Content\n\n",
            date="199611041421",
        ),
        record(version, "dns:a.example", b"a.example. IN A 192.0.2.7", kind="text/dns"),
        make_arc_header(3 - version),
        record(3 - version, "ftp://a.example/file", bytes(range(256)) * 9000, kind="-"),
    ]
    report, rows = convert({"crawl.arc.gz": b"".join(map(gzip.compress, arc_records))})
    assert values(report, "records", "revisits", "skipped_bytes", "is_cut_off") == [
        (6, 0, 0, False)
    ]
    assert [(row["record_type"], row["target_uri"]) for row in rows] == [
        ("warcinfo", None),
        ("response", "http://a.example/with%20space/%C3%A9"),
        ("response", "http://a.example/empty"),
        ("response", "dns:a.example"),
        ("warcinfo", None),
        ("resource", "ftp://a.example/file"),
    ]
    assert [rows[i]["payload"] for i in (1, 2, 5)] == [
        PAGE,
        b"",
        bytes(range(256)) * 9000,
    ]
    assert all(
        row["is_intact"] and row["payload_digest"] in (None, digest(row["payload"]))
        for row in rows
    )
    assert [rows[i]["captured_at"] for i in (1, 2)] == [
        datetime(1996, 11, 4, 14, 21, s, tzinfo=UTC) for s in (3, 0)
    ]
    assert len({row["record_id"] for row in rows}) == 6

    (warc_path,) = (tmp_path / "new").iterdir()
    first_member = zlib.decompressobj(31).decompress(warc_path.read_bytes())
    assert (
        first_member.startswith(b"WARC/1.1\r\n")
        and first_member.count(b"WARC-Record-ID: <urn:uuid:") == 1
    )
    assert b"ARC-Location: http://moved.example/a b\r\n" in gzip.decompress(
        warc_path.read_bytes()
    )


def test_duplicate_payloads_become_revisits_of_earliest_capture_across_files(
    convert, tmp_path
):
    def make_captures(year, payload, copies=1):
        return (
            record(
                1, f"http://a.example/{year}", HEADERS + payload, f"{year}0101000000"
            )
            * copies
        )

    files = {
        "a/crawl.arc": make_arc_header(1)
        + make_captures(1999, PAGE, 200)
        + make_captures(1999, PAGE[:-1], 2),
        "b/crawl.arc": make_arc_header(1)
        + make_captures(1998, PAGE[:-1] + b"!")
        + make_captures(1997, PAGE),
    }
    report, rows = convert(files)
    assert values(report, "arc_file", "revisits") == [
        ("a/crawl.arc", 200),
        ("b/crawl.arc", 0),
    ]
    (original,) = (row for row in rows if row["target_uri"] == "http://a.example/1997")
    revisits = [row for row in rows if row["record_type"] == "revisit"]
    assert set(
        values(revisits, "refers_to", "payload_digest", "http_headers", "payload")
    ) == {(original["record_id"], digest(PAGE), HEADERS.decode(), b"")}

    first_run_output = {
        path: path.read_bytes() for path in (tmp_path / "new").iterdir()
    }
    convert(files)
    assert {
        path: path.read_bytes() for path in (tmp_path / "new").iterdir()
    } == first_run_output
    report, _ = convert(files, precedence=[desc("captured_at")], min_revisit_bytes=999)
    assert values(report, "arc_file", "revisits") == [
        ("a/crawl.arc", 200),
        ("b/crawl.arc", 1),
    ]


def test_reports_corruption_and_preserves_valid_records(convert):
    valid_record = record(1, "http://a.example/", HEADERS + b"fine")
    invalid_date_record = record(1, "http://a.example/", b"lost", date="19961399000000")
    files = {
        "noise.arc": make_arc_header(1)
        + b"stray line\n"
        + invalid_date_record
        + valid_record,
        "short.arc": make_arc_header(1)
        + valid_record
        + record(1, "http://a.example/", HEADERS + b"half", length=10**15),
        "torn.arc.gz": gzip.compress(make_arc_header(1) + valid_record)
        + gzip.compress(valid_record)[:30],
    }
    report, rows = convert(files)
    assert values(report, "arc_file", "records", "skipped_bytes", "is_cut_off") == [
        ("noise.arc", 2, len(b"stray line\n" + invalid_date_record), False),
        ("short.arc", 3, 0, True),
        ("torn.arc.gz", 2, 0, True),
    ]
    assert sorted(
        row["payload"] for row in rows if row["record_type"] == "response"
    ) == [*[b"fine"] * 3, b"half\n"]


def test_reader_detects_modified_and_malformed_records(spark, convert, tmp_path):
    convert({"crawl.arc": record(1, "http://a.example/", HEADERS + b"fine")})
    (warc_path,) = (tmp_path / "new").iterdir()
    warc_path.write_bytes(
        gzip.decompress(warc_path.read_bytes()).replace(b"fine", b"fire")
    )
    assert values(read_warc(spark, str(warc_path.parent)), "payload", "is_intact") == [
        (b"fire", False)
    ]
    warc_path.write_bytes(b"no archive")
    with pytest.raises(Exception, match=f"{warc_path.name} is no well-formed"):
        read_warc(spark, str(warc_path.parent)).collect()


def test_interrupted_write_leaves_no_visible_file(tmp_path):
    with pytest.raises(InterruptedError), create_file(
        f"file:{tmp_path}/half.warc"
    ) as file:
        file.write(b"WARC/")
        raise InterruptedError
    assert all(path.name.startswith(".") for path in tmp_path.iterdir())


def test_empty_input_directory(convert):
    assert convert({}) == ([], [])
