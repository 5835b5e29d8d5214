"""Serialize and parse individual WARC 1.1 response and revisit records.

Page ids are stored in two extension fields: ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID``.
"""

import base64
import hashlib
import re
import string
import uuid
import zlib
from urllib.parse import quote

GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters so the URL is valid in a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def serialize_record(
    page_id: int | None, uri: str, date: str, payload: bytes, refers_to: int | None
) -> bytes:
    """Return a response record as a gzip member, or a revisit record if ``refers_to`` is set."""
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}"
    ).encode() + _HEADER_TERMINATOR
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": digest,
        "WARC-Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(refers_to, digest)
        headers["WARC-Refers-To-Page-ID"] = refers_to
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR, 1, GZIP_WBITS
    )


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers after the start line, keyed by lowercase name, and the remaining bytes."""
    header_bytes, _, body = data.partition(_HEADER_TERMINATOR)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    value = headers.get(name, "")
    return int(value) if value.removeprefix("-").isdecimal() else None


def _parse_declared_sha1(headers: dict[str, str]) -> str | None:
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        digest.lower()
        if len(digest) == 40
        else base64.b32decode(digest, casefold=True).hex()
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Some crawlers store it already decoded; return that unchanged."""
    chunks, pos = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, pos):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : end])
        pos = end + 2
    return body


def parse_record(data: bytes) -> dict:
    """Parse a single record, which may be gzipped, into a dict of its fields.

    A revisit record has no payload, so its size and digest are taken from its headers.
    """
    data = zlib.decompress(data, GZIP_WBITS) if data.startswith(b"\x1f\x8b") else data
    headers, body = _parse_headers(data)
    length = _parse_int_header(headers, "content-length")
    if not data.startswith(b"WARC/") or length is None or len(body) < length:
        raise ValueError("The bytes are not a whole WARC record")
    http_headers, payload = {}, body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _parse_headers(payload)
    if http_headers.get("transfer-encoding", "").lower().endswith("chunked"):
        payload = _decode_chunked_body(payload)
    is_revisit = headers.get("warc-type") == "revisit"
    return {
        "page_id": _parse_int_header(headers, "warc-page-id"),
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": _parse_int_header(headers, "warc-refers-to-page-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": (
            _parse_int_header(http_headers, "content-length")
            if is_revisit
            else len(payload)
        ),
        "payload_digest": (
            _parse_declared_sha1(headers)
            if is_revisit
            else hashlib.sha1(payload).hexdigest()
        ),
        "payload": None if is_revisit else payload,
    }
