"""Metadata and plain-text records derived from archived web responses.

Input and output are WARC 1.1 records, one per row.  Every response gives a ``metadata`` record (JSON:
the source's WARC and HTTP headers, title and links) and a ``conversion`` record (the page's text).
Both name the response in WARC-Refers-To and keep its target URI, date and payload digest; each has
a digest of its own block.  Record ids are derived from the response's id, so a rerun gives the same.

A response without a payload gives an empty text.  Rows that are null or no response record give
nothing, nor does an empty table.  A response without an id gets one from its content.  Repeated records give
repeated derivatives.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CAPTURED = "1970-01-01T00:00:00Z"
# What is never closed reaches to the end of the page, and a tag ends before the next one begins.  Each pattern
# therefore reads a page once, whatever it holds.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
TITLE = re.compile(r"<title\b[^<>]*>(.*?)(?:</title|\Z)", re.I | re.S)
LINK = re.compile(r"""<a\s[^<>]*?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|footer|header|blockquote|pre|title)\b[^<>]*>", re.I)
TAG = re.compile(r"""</?[a-z!?](?:[^<>"']|"[^"]*"|'[^']*')*+>|</?[a-z!?][^<>]*>""", re.I)
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)
DERIVED = "record_id string, record_type string, refers_to string, target_uri string, source_digest string, block_digest string, block string, record binary"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def write_record(headers: dict[str, str], block: bytes) -> bytes:
    """A WARC record; line breaks inside header values become spaces."""
    lines = [f"{name}: {' '.join(value.split())}" for name, value in headers.items()]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def read_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """The first line, the named fields, and what follows the blank line."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, {name.strip(): value.strip() for name, _, value in (line.partition(":") for line in lines)}, rest


def field(headers: dict[str, str], name: str, default: str = "") -> str:
    """The value of a header, whose name may be written in any case."""
    return next((value for known, value in headers.items() if known.lower() == name.lower()), default)


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    _, headers, rest = read_headers(record)
    return headers, rest[: int(field(headers, "Content-Length", "0"))]


def page_text(page: str) -> str:
    """The visible text of a page, one line per block element."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", page))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def derived(record: bytes) -> list[dict[str, object]]:
    """The metadata and the conversion record of a response; nothing for other records."""
    source, block = read_record(record)
    if field(source, "WARC-Type") != "response":
        return []
    status, http, payload = read_headers(block)
    charset = CHARSET.search(field(http, "Content-Type"))
    try:
        page = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = payload.decode("utf-8", "replace")
    visible = HIDDEN.sub(" ", page)
    title = TITLE.search(visible)
    links = [html.unescape("".join(found)) for found in LINK.findall(visible)]
    about = {"warc": source, "status": status, "http": http, "title": html.unescape(title[1]).strip() if title else None, "links": links}
    payload_digest = field(source, "WARC-Payload-Digest") or digest(payload)
    source_id = field(source, "WARC-Record-ID") or record_id("response", digest(record))
    rows = []
    for kind, content_type, text in (
        ("metadata", "application/json", json.dumps(about, ensure_ascii=False)),
        ("conversion", "text/plain; charset=utf-8", page_text(page)),
    ):
        own, data = record_id(kind, source_id), text.encode("utf-8", "replace")
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": own,
            "WARC-Refers-To": source_id,
            "WARC-Target-URI": field(source, "WARC-Target-URI"),
            "WARC-Date": field(source, "WARC-Date", CAPTURED),
            "WARC-Payload-Digest": payload_digest,
            "WARC-Block-Digest": digest(data),
            "Content-Type": content_type,
        }
        rows.append(
            {
                "record_id": own,
                "record_type": kind,
                "refers_to": headers["WARC-Refers-To"],
                "target_uri": headers["WARC-Target-URI"],
                "source_digest": payload_digest,
                "block_digest": headers["WARC-Block-Digest"],
                "block": data.decode(),
                "record": write_record(headers, data),
            }
        )
    return rows


def derivatives(responses: DataFrame) -> DataFrame:
    """Both derived records of every response in ``record``, with ``page_id`` carried along."""
    names = [field.split()[0] for field in DERIVED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch[low : low + 256]
                rows = [
                    {"page_id": page} | row
                    for page, record in zip(part["page_id"].to_pylist(), part["record"], strict=True)
                    if record.is_valid
                    for row in derived(record.as_py())
                ]
                kinds = [("page_id", pa.int64()), *((n, pa.binary() if n == "record" else pa.string()) for n in names)]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    return responses.select("page_id", "record").mapInArrow(run, "page_id long, " + DERIVED)


def page_responses(pages: DataFrame, captured: str = CAPTURED) -> DataFrame:
    """Pages as WARC response records in ``record``; a null page has no payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for page, url, text in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html")), strict=True):
                payload = (text or "").encode()
                headers = {
                    "WARC-Type": "response",
                    "WARC-Record-ID": record_id("response", str(page), url or ""),
                    "WARC-Target-URI": url or "",
                    "WARC-Date": captured,
                    "WARC-Payload-Digest": digest(payload),
                    "Content-Type": "application/http; msgtype=response",
                }
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
                records.append(write_record(headers, http.encode() + payload))
            yield pa.record_batch([batch["page_id"], pa.array(records, pa.binary())], ["page_id", "record"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, record binary")


def page_derivatives(spark: SparkSession, tables: str) -> DataFrame:
    """Metadata and plain text of every page of the ``pages`` table, as rows and as WARC records."""
    return derivatives(page_responses(spark.read.parquet(f"{tables}/pages.parquet")))
