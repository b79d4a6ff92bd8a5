"""Metadata and plain-text records derived from the responses of a web archive.

Every response record gives two new records in the WARC 1.1 format: a
``metadata`` record with the response's HTTP status, headers and digest, and a
``conversion`` record with the page's visible text. Both name the response in
WARC-Refers-To, so they can be stored apart from it. Record ids derive from the
response's id, so a task that runs again writes the same records.

Chunked bodies are joined and gzip or deflate is undone before the text is read;
a body in another encoding, without content, or null, gives an empty text. A
response without an id gets record ids from its address, date and digest, one
without a date the date of its HTTP headers or, failing that, 1970. Rows are
converted one by one: repeated responses give repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import timezone
from email.utils import parsedate_to_datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.page_text import blocks

_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)
_CHUNK = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r?\n")
RECORDS = "record_id string, warc_type string, refers_to string, target_uri string, content_length long, block_digest string, record string"


def digest(content: bytes) -> str:
    """A WARC digest: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def header(headers: bytes, name: str) -> str:
    """The value of an HTTP header in lower case, empty if it is missing."""
    found = re.search(rb"^" + name.encode() + rb"[ \t]*:([^\r\n]*)", headers, re.IGNORECASE | re.MULTILINE)
    return found[1].decode("latin-1").strip().lower() if found else ""


def joined_chunks(body: bytes) -> bytes:
    """The payload of a chunked body; a body that was joined before is returned as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length
        at += 2 if body[at : at + 2] == b"\r\n" else 1 if body[at : at + 1] == b"\n" else 0
    return b"".join(parts) if parts and at >= len(body) else body


def decompressed(payload: bytes, encoding: str) -> bytes:
    """The payload without gzip or deflate, up to the first fault; empty for other encodings."""
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return b""
    for window in (47, -15):  # with a gzip or zlib header, then without
        reader, parts = zlib.decompressobj(window), []
        try:
            for i in range(0, len(payload), 1 << 16):
                parts.append(reader.decompress(payload[i : i + (1 << 16)]))
        except zlib.error:
            if not any(parts):
                continue
        return b"".join(parts)
    return payload  # crawlers keep the header of bodies that they have decompressed


def fetch_date(headers: bytes) -> str:
    try:
        return parsedate_to_datetime(header(headers, "date")).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def decoded(body: bytes, headers: bytes) -> str:
    """The body as text, in the character set that the HTTP headers or the page's first bytes name."""
    named = _CHARSET.search(headers) or _CHARSET.search(body[:1024])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def record(kind: str, source: dict, content_type: str, content: str, extra: dict[str, str]) -> dict:
    block = content.encode()
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source['key']} {kind}')}>"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Date": source["date"],
        "WARC-Target-URI": source["target_uri"],
        "WARC-Refers-To": source["record_id"],
        **extra,
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields.items() if value)
    return {
        "record_id": record_id,
        "warc_type": kind,
        "refers_to": source["record_id"],
        "target_uri": source["target_uri"],
        "content_length": len(block),
        "block_digest": fields["WARC-Block-Digest"],
        "record": f"WARC/1.1\r\n{head}\r\n{content}\r\n\r\n",
    }


def derived(source: dict) -> list[dict]:
    """The metadata and the conversion record of one response."""
    headers, _, body = (source["content"] or b"").partition(b"\r\n\r\n")
    status, *lines = headers.decode("latin-1").split("\r\n")
    if header(headers, "transfer-encoding").endswith("chunked"):
        body = joined_chunks(body)
    payload = digest(body)
    source = source | {"date": source["date"] or fetch_date(headers)}
    source["key"] = source["record_id"] or f"{source['target_uri']} {source['date']} {payload}"
    fields = [f"http-status: {status}", *(f"http-header: {line}" for line in lines if line), f"payload-digest: {payload}", f"payload-length: {len(body)}"]
    text = "\n".join(block[0] for block in blocks(decoded(decompressed(body, header(headers, "content-encoding")), headers)))
    return [
        record("metadata", source, "application/warc-fields", "\r\n".join(fields) + "\r\n", {}),
        record("conversion", source, "text/plain; charset=utf-8", text, {"WARC-Source-Payload-Digest": payload}),
    ]


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records per response; responses needs record_id, target_uri, date (strings) and content (the HTTP message)."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                rows = [made for source in batch.slice(i, 256).to_pylist() for made in derived(source)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    names = [part.split(" ") for part in RECORDS.split(", ")]
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in names])
    columns = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("record_id", "target_uri", "date")]
    return responses.select(*columns, F.col("content").cast("binary").alias("content")).mapInArrow(convert, RECORDS)


def write_records(records: DataFrame, folder: str) -> None:
    """Write the records as WARC files, one per partition."""
    without_end = F.expr("substring(record, 1, length(record) - 1)")  # the writer adds the last line feed
    records.select(without_end.alias("value")).write.option("lineSep", "\n").text(folder)
