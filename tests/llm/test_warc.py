"""Test WARC derivatives of hand-built response records using an independent parser. All pages are synthetic."""

import base64
import gzip
import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstday.llm import warc_records
from firstday.llm.html_text import parse_html
from firstday.llm.warc import build_derivatives, read_archive, write_archive

HTML_PAGE = """<!DOCTYPE html><html><head><title>Caf&eacute; news</title><meta name=robots content="no, x">
<style>p {margin: 0}</style><script>var t = "</p>";</script></head><body><!-- <p>hidden</p> -->
<h1>Größe</h1><p>One  <b>bo</b>ld
line<br>1 < 2 &amp; <a title="a > b" HREF='/x?a=1&amp;b'>the <i>link</i></a><img src=i.png><p>Unclosed"""
EXPECTED_TEXT = "Café news\nGröße\nOne bold line\n1 < 2 & the link\nUnclosed"


def sha1_digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(
    name, body, headers="Content-Type: text/html", kind="response", entity=None
):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Date: 2020-02-02T02:02:02Z\r\n"
        f"WARC-Target-URI: http://example.com/{name}\r\nWARC-Block-Digest: {sha1_digest(block)}\r\n"
        f"WARC-Payload-Digest: {sha1_digest(body if entity is None else entity)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_record(record):
    warc_header, rest = bytes(record).split(b"\r\n\r\n", 1)
    version, *lines = warc_header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest[:-4]
    assert version == "WARC/1.1" and rest.endswith(b"\r\n\r\n")
    assert (int(fields["Content-Length"]), fields["WARC-Block-Digest"]) == (
        len(block),
        sha1_digest(block),
    )
    return fields, block


def create_derivatives(spark, records):
    records_df = spark.createDataFrame(
        [(record, 1, 2) for record in records],
        "record binary, fault int, warc_type int",
    )
    return build_derivatives(records_df.coalesce(2))


def test_derivatives_reference_source_response_and_preserve_headers(spark):
    headers = "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b\r\nX-Long: one\r\n two"
    rows_by_type = {
        row.warc_type: row
        for row in create_derivatives(
            spark, [make_response_record("a", HTML_PAGE.encode(), headers)]
        ).collect()
    }
    (text_fields, text), (metadata_fields, metadata_block) = parse_record(
        rows_by_type["conversion"].record
    ), parse_record(rows_by_type["metadata"].record)
    assert text.decode() == EXPECTED_TEXT
    for fields in (text_fields, metadata_fields):
        assert (fields["WARC-Refers-To"], fields["WARC-Target-URI"]) == (
            "<urn:a>",
            "http://example.com/a",
        )
        assert (fields["WARC-Date"], fields["WARC-Source-Payload-Digest"]) == (
            "2020-02-02T02:02:02Z",
            sha1_digest(HTML_PAGE.encode()),
        )
    assert (
        metadata_fields["WARC-Concurrent-To"]
        == text_fields["WARC-Record-ID"]
        != metadata_fields["WARC-Record-ID"]
    )
    envelope = json.loads(metadata_block)["Envelope"]
    payload = envelope["Payload-Metadata"]
    http = payload["HTTP-Response-Metadata"]
    assert len(envelope["WARC-Header-Metadata"]) == 7
    assert payload["Block-Digest-Holds"] and payload["Payload-Digest-Holds"]
    assert http["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b"],
        "X-Long": "one two",
    }
    assert http["HTML-Metadata"] == {
        "Head": {
            "Title": "Café news",
            "Metas": [{"name": "robots", "content": "no, x"}],
        },
        "Links": [
            {"path": "A@/href", "url": "/x?a=1&b", "text": "the link"},
            {"path": "IMG@/src", "url": "i.png"},
        ],
    }


def test_bodies_are_dechunked_decompressed_and_decoded(spark):
    compressed = gzip.compress(HTML_PAGE.encode())
    chunked_body = b"a;x=y\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:10],
        len(compressed) - 10,
        compressed[10:],
    )
    records = [
        make_response_record(
            "chunked",
            chunked_body,
            "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
            entity=compressed,
        ),
        make_response_record(
            "stored-unchunked", HTML_PAGE.encode(), "Transfer-Encoding: chunked"
        ),
        make_response_record(
            "latin",
            HTML_PAGE.encode("latin-1"),
            "Content-Type: text/html; charset=ISO-8859-1",
        ),
        make_response_record(
            "meta",
            b"<meta charset=cp1252>" + HTML_PAGE.encode("cp1252"),
            "Content-Type: text/html; charset=base64",
        ),
        make_response_record("marked", HTML_PAGE.encode("utf-16")),
        make_response_record(
            "plain", EXPECTED_TEXT.encode(), "Content-Type: text/plain"
        ),
    ]
    blocks = [
        (row.warc_type, parse_record(row.record)[1])
        for row in create_derivatives(spark, records).collect()
    ]
    assert [block.decode() for kind, block in blocks if kind == "conversion"] == [
        EXPECTED_TEXT
    ] * len(records)
    assert all(
        b'"Payload-Digest-Holds":true' in block
        for kind, block in blocks
        if kind == "metadata"
    )


def test_handles_malformed_and_edge_case_records(spark):
    duplicate = make_response_record("twice", b"")
    records = [
        *(
            None,
            b"junk",
            duplicate[:-20],
            duplicate.replace(b"WARC-Record-ID", b"X"),
            duplicate,
            duplicate,
        ),
        make_response_record("request", b"", kind="request"),
        make_response_record("image", b"\xff\xd8", "Content-Type: image/jpeg"),
        make_response_record("broken", b"not gzip", "Content-Encoding: gzip"),
        make_response_record("altered", b"<p>true").replace(b"true", b"fake"),
        make_response_record("long", b"<p>word</p>" * 200_000),
    ]
    rows = create_derivatives(spark, records).collect()
    blocks = {
        (row.refers_to[5:-1], row.warc_type): parse_record(row.record)[1]
        for row in rows
        if row.record
    }
    expected_errors = [
        "broken compression",
        "no WARC header",
        "no WARC header",
        "no WARC-Record-ID",
        "truncated block",
    ]
    assert (
        sorted(row.fault for row in rows if row.fault) == expected_errors
        and len(rows) == 14
    )
    assert {name for name, kind in blocks if kind == "conversion"} == {
        "twice",
        "altered",
        "long",
    }
    assert (
        len({bytes(row.record) for row in rows if row.refers_to == "<urn:twice>"}) == 2
    )
    assert blocks["twice", "conversion"] == b"" and blocks[
        "long", "conversion"
    ] == b"\n".join([b"word"] * 200_000)
    assert blocks["altered", "metadata"].count(b'Digest-Holds":false') == 2
    assert create_derivatives(spark, []).collect() == []


def test_rejects_decompression_bomb(monkeypatch):
    monkeypatch.setattr(warc_records, "MAX_BODY_BYTES", 1000)
    http = warc_records.parse_message(
        b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n", "HTTP"
    )
    with pytest.raises(warc_records.RecordError, match="bomb"):
        warc_records.decode_body(http, gzip.compress(bytes(1001)))


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<!--", "<script>", "<script></scrip", "&#1", "1"]
)
def test_pathological_html_parses_in_linear_time(unit):
    assert parse_html("start &#" + unit * 200_000).text.startswith("start")


@given(st.text("<>/=\"' &#;!-apscriptx1\n", max_size=60))
@settings(max_examples=300, deadline=None, database=None)
def test_parse_html_handles_arbitrary_markup(html):
    assert "\n\n" not in parse_html(html).text


def test_archive_read_write_round_trip(spark, tmp_path):
    nested_record = make_response_record(
        "nested",
        make_response_record("inner", b"\xff\x00") * 3,
        "Content-Type: application/warc",
    )
    records = [make_response_record(str(n), HTML_PAGE.encode()) for n in range(40)] + [
        nested_record
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(
        b"".join([*records[:10], nested_record, *records[10:20]])
    )
    (tmp_path / "in" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[20:]))
    )
    archive_df = read_archive(spark, str(tmp_path / "in"))
    assert sorted(bytes(row.record) for row in archive_df.collect()) == sorted(
        [*records, nested_record]
    )

    derivatives_df = build_derivatives(archive_df)
    write_archive(derivatives_df, str(tmp_path / "out"))
    for kind in ("metadata", "conversion"):
        partition_dir = tmp_path / "out" / f"warc_type={kind}"
        expected = sorted(
            bytes(row.record)
            for row in derivatives_df.collect()
            if row.warc_type == kind
        )
        assert (
            sorted(
                bytes(row.record)
                for row in read_archive(spark, str(partition_dir)).collect()
            )
            == expected
        )
        assert sum(
            len(gzip.decompress(part_file.read_bytes()))
            for part_file in partition_dir.glob("*.gz")
        ) == sum(map(len, expected))
