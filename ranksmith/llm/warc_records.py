"""Encode and decode individual WARC 1.1 records as gzip members. These ``warc`` helpers run on executors."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from ranksmith.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

RECORD_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, date string, url string, "
    "page_id long, refers_to long, refers_to_record string, payload binary, payload_bytes long, "
    "payload_digest string, problem string"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_page_member(page: Mapping, date: str) -> bytes:
    """Build a page's ``response`` record, or a ``revisit`` record without the payload if it has an ``original``."""
    payload = page["payload"]
    original = page["original"]
    digest = _encode_base32(hashlib.sha1(payload).digest())
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original is None:
        return _build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_gzip_member(fields | revisit_fields, http_header)


def build_empty_member(date: str) -> bytes:
    """Build a ``metadata`` record with an empty content block."""
    return _build_gzip_member(
        {
            "WARC-Type": "metadata",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": date,
        },
        b"",
    )


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield an archive's records in order, with ``RECORD_SCHEMA`` fields, holding one in memory at a time.

    A member that fails to decompress yields one row with a ``problem``, and reading resumes at the next valid member.
    """
    offset, buffer, is_resyncing = 0, b"", False
    while buffer := buffer or stream.read(_READ_BYTES):
        try:
            record, buffer = _decompress_member(stream, buffer)
        except zlib.error as error:
            if not is_resyncing:
                yield {"offset": offset, "problem": f"broken gzip member: {error}"}
            offset, buffer, is_resyncing = (
                _seek_next_member(stream, offset + 1),
                b"",
                True,
            )
            continue
        end = stream.tell() - len(buffer)
        yield {"offset": offset, "length": end - offset, **_parse_record(record)}
        offset, is_resyncing = end, False


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    block_fields = {
        "WARC-Block-Digest": f"sha1:{_encode_base32(hashlib.sha1(block).digest())}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, **block_fields}.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS)


def _decompress_member(stream: BinaryIO, data: bytes) -> tuple[bytes, bytes]:
    """Decompress the gzip member that starts with ``data``, returning its content and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = [decompressor.decompress(data)]
    while not decompressor.eof:
        if not (data := stream.read(_READ_BYTES)):
            raise zlib.error("the archive ends inside it")
        chunks.append(decompressor.decompress(data))
    return b"".join(chunks), decompressor.unused_data


def _seek_next_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the first gzip header at or after ``offset``, or to EOF if there is none, and return that position."""
    while True:
        stream.seek(offset)
        data = stream.read(_READ_BYTES)
        if _GZIP_MAGIC in data:
            return stream.seek(offset + data.index(_GZIP_MAGIC))
        if len(data) < _READ_BYTES:
            return offset + len(data)
        offset += len(data) - len(_GZIP_MAGIC) + 1


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    if not header.startswith(b"WARC/"):
        return {"problem": "not a WARC record"}
    fields = _parse_header_fields(header)
    row = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("page-id")),
        "refers_to": _parse_long(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
    }
    length = _parse_long(fields.get("content-length"))
    if length is None or length < 0 or body[length:] != _BLANK_LINE:
        return row | {"problem": "the content length does not frame the block"}
    payload = block = body[:length]
    http_header = b""
    expected_digest = fields.get("warc-payload-digest")
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    if not _digest_matches(fields.get("warc-block-digest"), block):
        return row | {"problem": "the block digest does not match"}
    if row["record_type"] == "revisit":
        payload_bytes = _parse_long(
            _parse_header_fields(http_header).get("content-length")
        )
        return row | {
            "payload_bytes": payload_bytes,
            "payload_digest": expected_digest and expected_digest.rpartition(":")[2],
        }
    if not _digest_matches(expected_digest, payload):
        return row | {"problem": "the payload digest does not match"}
    digest = _encode_base32(hashlib.sha1(payload).digest())
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict keyed by lowercase name, joining folded lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _digest_matches(expected_digest: str | None, content: bytes) -> bool:
    """Check ``content`` against a base32 or hex digest such as ``sha1:...``. Return True if no digest is given."""
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        _encode_base32(digest).lower().rstrip("="),
        digest.hex(),
    )


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _parse_long(text: str | None) -> int | None:
    is_long = (
        text is not None
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_long else None


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _escape_uri(url: str | None) -> str | None:
    """Percent-encode control characters and spaces, which could otherwise terminate the header field."""
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
