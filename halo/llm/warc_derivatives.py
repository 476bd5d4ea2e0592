"""Metadata and plain-text records derived from WARC response records.

Every response gives two records, as web archives publish them: a ``metadata``
record describing the response and its page, and a ``conversion`` record with
the page's text.  Both name their source in ``WARC-Refers-To`` and keep its
target, date and payload digest, and the metadata holds all source headers.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARSED = "metadata string, text string"

HIDDEN = re.compile(r"<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.I | re.S)
BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|li|main"
                    r"|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>", re.I)
TAGS = re.compile(r"</?[A-Za-z!?][^<>]*>")
TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
LINK = re.compile(r"<a\b[^<>]*?\shref\s*=\s*[\"']?([^\"'\s<>]+)", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)

CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


def join_chunks(body: bytes) -> bytes:
    """A body without its chunk sizes; one that was stored without them stays as it is."""
    out, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(out)
        out.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(out) + body[at:]


def decompress(body: bytes, coding: str) -> bytes:
    """A gzip or deflate body's content, as far as it was stored; other bodies stay as they are."""
    for window in (47, -15) if coding == "deflate" else (47,):  # with a gzip or zlib header, or with none
        out, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(window)
                out.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            pass  # no such stream, or other bytes after its end
        if any(out):
            return b"".join(out)
    return body


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields in order, and body of an HTTP response, with its transfer and content codings undone."""
    head, parted, body = block.partition(b"\r\n\r\n")
    if not parted or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)]
    codings = {kind: [c.strip().lower() for name, value in fields if name.lower() == kind for c in value.split(",")]
               for kind in ("transfer-encoding", "content-encoding")}
    for coding in codings["transfer-encoding"][::-1] + codings["content-encoding"][::-1]:
        if coding == "chunked":
            body = join_chunks(body)
        elif coding in ("gzip", "x-gzip", "deflate"):
            body = decompress(body, coding)
    return status, fields, body


def decode_body(fields: list[tuple[str, str]], body: bytes) -> str:
    """The body as text, in the declared charset if it is a known one."""
    declared = next((CHARSET.search(value) for name, value in fields if name.lower() == "content-type"), None)
    try:
        return body.decode(declared[1] if declared else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def page_text(page: str) -> str:
    """Visible text of an HTML page, one line per block element."""
    bare = html.unescape(TAGS.sub("", BREAKS.sub("\n", HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(raw.split()) for raw in bare.split("\n")) if line)


def describe_response(headers: dict[str, str], block: bytes) -> tuple[str, str]:
    """Metadata as JSON, and plain text, of one response."""
    status, fields, body = split_response(block)
    page = decode_body(fields, body)
    visible = HIDDEN.sub(" ", page)
    title = TITLE.search(visible)
    metadata = {
        "warc_headers": headers, "status": status, "http_headers": fields,
        "title": " ".join(html.unescape(title[1]).split()) if title else None,
        "links": [html.unescape(link) for link in LINK.findall(visible)],
    }
    return json.dumps(metadata, ensure_ascii=False), page_text(visible)


def _parsed(headers: Column, block: Column) -> Column:
    @F.pandas_udf(PARSED)
    def run(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for fields, blocks in parts:
            yield pd.DataFrame([describe_response(dict(h) if h is not None else {}, bytes(b) if b is not None else b"")
                                for h, b in zip(fields, blocks, strict=True)], columns=["metadata", "text"])

    return run(headers, block)


def _digest(data: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(data, 256))


def _record_id(source: Column, kind: str) -> Column:
    """A record id that depends only on the source record and the kind."""
    h = F.sha2(F.concat_ws(" ", source, F.lit(kind)), 256)
    parts = [F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two rows per response: its ``metadata`` and its ``conversion`` record.

    ``responses`` holds ``warc_headers map<string,string>`` and ``block binary``
    (the HTTP response).  Other columns are left out.  Missing headers give null
    fields, a missing block counts as empty, and a repeated response gives repeated records.
    """
    source = responses.select("warc_headers", _parsed(F.col("warc_headers"), F.col("block")).alias("parsed"))
    header = F.col("warc_headers")

    def record(kind: str, content: str, content_type: str) -> Column:
        data = F.encode(F.col(content), "UTF-8")
        return F.struct(
            _record_id(F.coalesce(header["WARC-Record-ID"], F.lit("")), kind).alias("record_id"),
            F.lit(kind).alias("warc_type"),
            header["WARC-Record-ID"].alias("refers_to"), header["WARC-Target-URI"].alias("target_uri"),
            header["WARC-Date"].alias("warc_date"), header["WARC-Payload-Digest"].alias("source_payload_digest"),
            F.lit(content_type).alias("content_type"), F.octet_length(data).cast("bigint").alias("content_length"),
            _digest(data).alias("block_digest"), F.col(content).alias("content"))

    return source.select(F.inline(F.array(
        record("metadata", "parsed.metadata", "application/json"),
        record("conversion", "parsed.text", "text/plain"))))


def serialize_records(records: DataFrame) -> DataFrame:
    """``(record_id, bytes)``: each derived record in WARC 1.0 form, ready to be joined into files."""
    def line(name: str, value: Column) -> Column:
        return F.when(value.isNull(), F.lit("")).otherwise(F.concat(F.lit(name + ": "), value.cast("string"), F.lit("\r\n")))

    named = [("WARC-Type", "warc_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
             ("WARC-Target-URI", "target_uri"), ("WARC-Date", "warc_date"), ("WARC-Block-Digest", "block_digest"),
             ("WARC-Payload-Digest", "source_payload_digest"), ("Content-Type", "content_type"),
             ("Content-Length", "content_length")]
    written = F.concat(F.lit("WARC/1.0\r\n"), *[line(name, F.col(column)) for name, column in named],
                       F.lit("\r\n"), F.col("content"), F.lit("\r\n\r\n"))
    return records.select("record_id", F.encode(written, "UTF-8").alias("bytes"))
