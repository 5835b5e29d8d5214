"""Tests for WARC packages and the ZIP directory reader. Pages and corrupt files are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from arearisk.llm import queries, warc_records, zip_directory
from arearisk.llm.web_archives import (
    discover_packages,
    read_index,
    read_records,
    resolve_revisit_payloads,
    write_packages,
    list_written_packages,
)
from arearisk.runtime import create_literal_df
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", LARGE)
        for page_id in (3, 9, 9, -1, None)
    ),
    *((page_id, "http://example.org/small", SMALL) for page_id in (10, 11)),
    (12, None, None),
    (13, "", ""),
    (
        14,
        "http://example.org/a b\r\nWARC-Type: é",
        "\r\n\r\nWARC/1.1\r\n\r\nPK\x05\x06\x00",
    ),
    (15, "http://example.org/long", generate_text(0, 200_000)),
]


def reference_archive_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 1000 and canonical_id != page_id
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


def make_packages_df(spark, *paths):
    return create_literal_df(
        spark, [(path.as_uri(),) for path in paths], "package string"
    )


def test_sample_pages_match_reference(spark, tables):
    pages = read_table_rows(tables, "pages", "page_id", "url", "html")
    assert sort_rows(queries.archived_pages(spark, tables)) == sort_rows(
        reference_archive_records(pages)
    )


def test_edge_case_pages_round_trip_and_are_readable_by_standard_tools(
    spark, tmp_path, no_broadcasts
):
    pages = with_conflicting_columns(create_literal_df(spark, PAGES, PAGE_SCHEMA))
    output_dir = Path(write_packages(pages, str(tmp_path), package_bytes=1000))
    index = read_index(list_written_packages(spark, str(tmp_path)))
    records = read_records(index).checkpoint()
    metadata_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert sort_rows(records.select(*metadata_columns)) == sort_rows(
        reference_archive_records(PAGES)
    )
    payloads = resolve_revisit_payloads(records).select("page_id", "payload")
    assert sort_rows(payloads) == sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    filtered_records = read_records(index.filter("url LIKE '%small'"))
    assert sort_rows(filtered_records.select("page_id")) == [(10,), (11,)]

    archives = [zipfile.ZipFile(path) for path in output_dir.glob("*.wacz")]
    assert len(archives) > 2
    warc = b"".join(
        gzip.decompress(archive.read("archive/data.warc.gz")) for archive in archives
    )
    assert (warc.count(b"\r\nWARC-Type: "), warc.count(LARGE.encode())) == (
        len(PAGES),
        2,
    )

    write_packages(pages.limit(0), str(tmp_path))
    assert (
        read_records(read_index(list_written_packages(spark, str(tmp_path)))).collect()
        == []
    )


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 10])
def test_zip_directory_locates_every_member(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"a": b"first" * 9, "empty": b"", "é/b": b"PK\x05\x06" * 30}
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w") as archive:
        archive.comment = b"PK\x05\x06" + bytes(30)
        for name, content in contents.items():
            archive.writestr(name, content)
    data = stream.getvalue()
    assert (b"PK\x06\x06" in data) == (zip64_from == 10)
    members = zip_directory.read_members(pa.BufferReader(data))
    assert {
        name: data[m.offset : m.offset + m.size] for name, m in members.items()
    } == contents
    for truncated_length in (0, 10, len(data) - 1):
        with pytest.raises(ValueError, match="cut off"):
            zip_directory.read_members(pa.BufferReader(data[:truncated_length]))


def test_reads_third_party_package_and_rejects_truncated_package(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    )
    entry = {
        "url": "urn:x",
        "filename": "b.warc",
        "offset": "3",
        "length": str(len(record)),
    }
    index_line = gzip.compress(f"urn:x 20240101000000 {json.dumps(entry)}\n".encode())
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as archive:
        archive.writestr("indexes/index.cdx.gz", index_line * 2, zipfile.ZIP_DEFLATED)
        archive.writestr("archive/b.warc", b"..." + record)
    records = read_records(read_index(make_packages_df(spark, tmp_path / "other.wacz")))
    assert (
        sort_rows(records.select("record_type", "payload"))
        == [("resource", b"hello")] * 2
    )
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "other.wacz").read_bytes()[:-30])
    with pytest.raises(PythonException, match="Cannot read .*cut.wacz"):
        read_index(make_packages_df(spark, tmp_path / "cut.wacz")).collect()


def make_chunked_response_record(
    record_type: str, body: bytes, payload: bytes = b""
) -> bytes:
    """Build a WARC record for a chunked HTTP response, with no WARC-Refers-To header."""
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body
    headers = [
        f"WARC-Type: {record_type}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (
            b"2;note\r\nhe\r\nA\r\nllo\r\n0\r\nyo\r\n0\r\nLate: 1\r\n\r\n",
            b"hello\r\n0\r\nyo",
        ),
        (b"0\r\n\r\n", b""),
        (b"<p>joined</p>", b"<p>joined</p>"),
        (b"face\r\nvalue", b"face\r\nvalue"),
    ],
)
def test_chunked_body_is_decoded_only_once(body, payload):
    assert (
        warc_records.parse_record(make_chunked_response_record("response", body))[
            "payload"
        ]
        == payload
    )


def test_resolves_revisits_across_packages_in_crawl_directory(spark, tmp_path):
    for record_type, body in {
        "response": b"5\r\nhello\r\n0\r\n\r\n",
        "revisit": b"",
    }.items():
        record = make_chunked_response_record(record_type, body, b"hello")
        crawl_dir = tmp_path / f"a {record_type}"
        entry = {
            "url": "urn:x",
            "filename": "a.warc",
            "offset": 0,
            "length": len(record),
        }
        crawl_dir.mkdir()
        (crawl_dir / "crawl.log").write_text("not a package")
        with zipfile.ZipFile(crawl_dir / "crawl.wacz", "w") as archive:
            archive.writestr("archive/a.warc", record)
            archive.writestr(
                "indexes/index.cdxj", f"urn:x 20240101000000 {json.dumps(entry)}"
            )
    records = read_records(read_index(discover_packages(spark, str(tmp_path))))
    resolved = resolve_revisit_payloads(records).select("record_type", "payload")
    assert sort_rows(resolved) == [("response", b"hello"), ("revisit", b"hello")]


def test_corrupt_zip_directory_raises_only_value_error(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    with zipfile.ZipFile(stream := io.BytesIO(), "w") as archive:
        archive.writestr("a", b"first" * 9)
        archive.writestr("b", b"second" * 9)
    data = stream.getvalue()
    for offset in range(len(data)):
        for byte in (b"\x00", b"\xff"):
            with suppress(ValueError):
                zip_directory.read_members(
                    pa.BufferReader(data[:offset] + byte + data[offset + 1 :])
                )
