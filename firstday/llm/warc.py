"""Generate WAT (metadata) and WET (plain-text) records from the response records of a WARC archive.

Both reference the source response in `WARC-Refers-To`, and the WAT record references the WET record in
`WARC-Concurrent-To`. The WAT record preserves all WARC and HTTP headers of the response, including digests, and
reports whether those digests are valid. Record IDs are hashes of the response, so a retried task produces
byte-identical output. No shuffle is required.
"""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firstday.llm.arrays import map_arrow_batches
from firstday.llm.html_text import parse_html
from firstday.llm.warc_records import (
    RECORD_END,
    Message,
    RecordError,
    block_length,
    decode_body,
    verify_digest,
    compute_digest,
    entity_body,
    format_record,
    parse_message,
    parse_record,
)

_TEXT_COLUMNS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "source_digest",
    "block_digest",
    "fault",
)
_SCHEMA = pa.schema(dict.fromkeys(_TEXT_COLUMNS, pa.string()) | {"record": pa.binary()})

_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
_RECORD_START = b"WARC/1."
_BATCH_BYTES = 2 << 20


def build_derivatives(records_df: DataFrame) -> DataFrame:
    """Build a `metadata` and a `conversion` record for each complete WARC response in the `record` column.

    Returns `warc_type`, `record_id`, `refers_to`, `target_uri`, `source_digest` (the response's declared payload
    digest, computed if absent), `block_digest`, `fault` and the new `record`. Other record types are skipped.
    Non-text responses produce only a metadata record, as do responses whose body cannot be decoded, which report
    the error in `fault`. A record that is null, malformed or missing an ID produces one row with only `fault` set.

    An empty page produces an empty conversion record, duplicate records produce identical derivatives, and other
    columns are ignored. Empty input returns an empty DataFrame.
    """

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            derived_rows = [
                row
                for data in batch["record"].to_pylist()
                for row in _derive_records(data or b"")
            ]
            yield pa.RecordBatch.from_pylist(derived_rows, _SCHEMA)

    binary_df = records_df.select(F.col("record").cast("binary"))
    return map_arrow_batches(
        binary_df,
        convert_partition,
        from_arrow_schema(_SCHEMA),
        _BATCH_BYTES,
        column="record",
    )


def _derive_records(data: bytes) -> list[dict]:
    try:
        source = parse_record(data)
    except RecordError as error:
        return [{"fault": str(error)}]
    headers = source.values
    if headers.get("warc-type") != "response":
        return []
    if not (source_id := headers.get("warc-record-id")):
        return [{"fault": "no WARC-Record-ID"}]

    payload, text = _read_payload(source)
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _headers_to_dict(source),
        "Payload-Metadata": payload,
    }
    blocks = {
        "metadata": (
            "application/json",
            json.dumps({"Envelope": envelope}, separators=(",", ":")).encode(),
        )
    }
    if text is not None:
        blocks["conversion"] = (
            "text/plain; charset=utf-8",
            text.encode(errors="replace"),
        )
    source_digest = headers.get("warc-payload-digest") or payload["Entity-Digest"]
    ids = {
        kind: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {source_digest} {kind}').urn}>"
        for kind in blocks
    }
    uri = headers.get("warc-target-uri")
    date = headers.get("warc-date")
    base_row = {
        "refers_to": source_id,
        "target_uri": uri,
        "source_digest": source_digest,
        "fault": payload.get("Fault"),
    }

    rows = []
    for kind, (content_type, block) in blocks.items():
        digest = compute_digest(block)
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": ids[kind],
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": ids.get("conversion") if kind == "metadata" else None,
            "WARC-Source-Payload-Digest": source_digest,
            "WARC-Block-Digest": digest,
            "Content-Type": content_type,
        }
        record = format_record(fields, block)
        rows.append(
            base_row
            | {
                "warc_type": kind,
                "record_id": ids[kind],
                "block_digest": digest,
                "record": record,
            }
        )
    return rows


def _read_payload(source: Message) -> tuple[dict, str | None]:
    """Return a response record's payload metadata and its extracted plain text, if any."""
    metadata = {
        "Actual-Content-Length": len(source.body),
        "Block-Digest-Holds": verify_digest(
            source.values.get("warc-block-digest"), source.body
        ),
    }
    body, text = source.body, None
    try:
        response = parse_message(source.body, "HTTP")
        status = dict(
            zip(("Version", "Status", "Reason"), response.first_line.split(maxsplit=2))
        )
        http = metadata["HTTP-Response-Metadata"] = {
            "Response-Message": status,
            "Headers": _headers_to_dict(response),
        }
        body = entity_body(response)
        media_type = (
            response.values.get("content-type", "").partition(";")[0].strip().lower()
        )
        if media_type in _HTML_TYPES:
            text, title, metas, links = parse_html(decode_body(response, body))
            http["HTML-Metadata"] = {
                "Head": {"Title": title, "Metas": metas},
                "Links": links,
            }
        elif media_type == "text/plain":
            text = decode_body(response, body)
    except RecordError as error:
        metadata["Fault"] = str(error)
    is_valid = verify_digest(source.values.get("warc-payload-digest"), body)
    return (
        metadata
        | {
            "Entity-Length": len(body),
            "Entity-Digest": compute_digest(body),
            "Payload-Digest-Holds": is_valid,
        },
        text,
    )


def _headers_to_dict(message: Message) -> dict[str, str | list[str]]:
    """Return the headers as a dict, preserving name case. Repeated headers map to a list of values."""
    grouped: dict[str, list[str]] = {}
    for name, value in message.fields:
        grouped.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in grouped.items()
    }


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a `record` column without loading whole files into memory.

    Spark splits the files on the record delimiter. If the delimiter occurs inside a block, the fragments are
    reassembled using Content-Length. If such a split falls on a partition boundary, or the length is wrong, the
    fragments remain separate and `build_derivatives` reports a truncated block.
    """

    def reassemble_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, remaining_bytes = [], 0
        for batch in batches:
            records = []
            for fragment in filter(None, batch["value"].to_pylist()):
                fragment = (
                    (b"" if fragment.startswith(_RECORD_START) else _RECORD_START)
                    + fragment
                    + RECORD_END
                )
                remaining_bytes = (
                    remaining_bytes - len(fragment)
                    if buffer
                    else _missing_bytes(fragment)
                )
                # The last record in a file still has its terminator, so drop the one just appended.
                buffer.append(
                    fragment.removesuffix(RECORD_END)
                    if remaining_bytes == -len(RECORD_END)
                    else fragment
                )
                if remaining_bytes <= 0:
                    records += (
                        [b"".join(buffer)]
                        if remaining_bytes in (0, -len(RECORD_END))
                        else buffer
                    )
                    buffer = []
            yield pa.record_batch({"record": pa.array(records, pa.binary())})
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    fragments_df = spark.read.text(path, lineSep=(RECORD_END + _RECORD_START).decode())
    return map_arrow_batches(
        fragments_df.select(F.col("value").cast("binary")),
        reassemble_records,
        "record binary",
        column="value",
    )


def _missing_bytes(fragment: bytes) -> int:
    try:
        record = parse_message(fragment, "WARC")
        return block_length(record) + len(RECORD_END) - len(record.body)
    except RecordError:
        return 0


def write_archive(
    derivatives_df: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Write derivatives as WARC files to a new directory, partitioned by `warc_type`."""
    strip_terminator_expr = (
        f"CAST(substring(record, 1, length(record) - {len(RECORD_END)}) AS STRING)"
    )
    output_df = derivatives_df.where("record IS NOT NULL").selectExpr(
        "warc_type", strip_terminator_expr
    )
    output_df.write.partitionBy("warc_type").text(
        path, compression=compression, lineSep=RECORD_END.decode()
    )
