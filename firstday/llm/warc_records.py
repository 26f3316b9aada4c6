"""Parse and serialize individual WARC records (ISO 28500), and decode the HTTP responses they contain."""

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

RECORD_END = b"\r\n\r\n"

# Bodies that decompress beyond this size are rejected as decompression bombs.
MAX_BODY_BYTES = 256 << 20

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FIELD_PATTERN = re.compile(r"^([^:\s]+):[ \t]*(.*(?:\n[ \t].*)*)", re.MULTILINE)
_CHUNK_HEADER_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: b"utf-8-sig",
    codecs.BOM_UTF16_LE: b"utf-16",
    codecs.BOM_UTF16_BE: b"utf-16",
}


class RecordError(ValueError):
    """Raised when a WARC record or its HTTP response cannot be parsed or decoded."""


class Message(NamedTuple):
    """A parsed message: start line, ordered header fields, first value per lowercase header name, and body."""

    first_line: str
    fields: list[tuple[str, str]]
    values: dict[str, str]
    body: bytes


def parse_message(data: bytes, protocol: str) -> Message:
    """Parse a WARC record or an HTTP response, unfolding multiline header fields."""
    header, *body = _HEADER_END_PATTERN.split(data, maxsplit=1)
    first_line, _, field_lines = (
        header.decode(errors="replace").replace("\r", "").partition("\n")
    )
    if not first_line.startswith(f"{protocol}/"):
        raise RecordError(f"no {protocol} header")
    fields = [
        (name, value.replace("\n", "").strip())
        for name, value in _HEADER_FIELD_PATTERN.findall(field_lines)
    ]
    return Message(
        first_line,
        fields,
        {name.lower(): value for name, value in reversed(fields)},
        b"".join(body),
    )


def parse_record(data: bytes) -> Message:
    """Parse a WARC record and trim its body to the declared Content-Length."""
    record = parse_message(data, "WARC")
    if len(record.body) < (length := block_length(record)):
        raise RecordError("truncated block")
    return record._replace(body=record.body[:length])


def block_length(record: Message) -> int:
    if not re.fullmatch(
        "[0-9]{1,15}", length := record.values.get("content-length", "")
    ):
        raise RecordError("no Content-Length")
    return int(length)


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a complete WARC record, adding Content-Length and omitting empty fields."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"".join(
        [
            f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            RECORD_END,
        ]
    )


def compute_digest(data: bytes) -> str:
    """Compute the conventional WARC digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(expected: str | None, data: bytes) -> bool | None:
    """Check a hex or Base32 digest against the data. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def entity_body(response: Message) -> bytes:
    """Return the body with any chunked transfer encoding removed.

    Crawlers often store a dechunked body but keep the Transfer-Encoding header; such bodies are returned as is.
    """
    if "chunked" not in response.values.get("transfer-encoding", "").lower():
        return response.body
    chunks, position = [], 0
    while (chunk_header := _CHUNK_HEADER_PATTERN.match(response.body, position)) and (
        size := int(chunk_header[1], 16)
    ):
        position = chunk_header.end() + size
        chunks.append(response.body[chunk_header.end() : position])
    return b"".join(chunks) if chunk_header else response.body


def decode_body(response: Message, body: bytes) -> str:
    """Decompress and decode the body, taking the charset from its BOM, header or meta tag and defaulting to UTF-8."""
    content_encoding = response.values.get("content-encoding", "").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        body = _decompress(body)
    elif content_encoding not in ("", "identity"):
        raise RecordError(f"unknown Content-Encoding {content_encoding}")
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for charset in bom_charsets or _CHARSET_PATTERN.findall(
        response.values.get("content-type", "").encode() + b" " + body[:1024]
    ):
        try:
            return body.decode(charset.decode(), "replace")
        except (LookupError, ValueError):
            continue
    return body.decode(errors="replace")


def _decompress(body: bytes) -> bytes:
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            decompressed = zlib.decompressobj(window_bits).decompress(
                body, MAX_BODY_BYTES + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > MAX_BODY_BYTES:
            raise RecordError("compression bomb")
        return decompressed
    raise RecordError("broken compression")
