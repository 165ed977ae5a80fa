"""Derive metadata and plain-text records from archived web responses.

Each response gives two records that refer to it: its metadata as header fields, and
its content converted to plain text. Records follow the WARC/1.1 format and can be written as WARC files.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# A tag that is never closed runs to the end of the page. So every pattern reads each part of a page once.
SKIPPED = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b[^>]*(?:>|\Z).*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|title|blockquote|pre)\b"
                    r"[^>]*(?:>|\Z)", re.I)
TAGS = re.compile(r"</?[A-Za-z!][^>]*(?:>|\Z)")
BLANKS = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")
TITLE = re.compile(r"<title\b[^>]*(?:>|\Z)", re.I)
TITLE_END = re.compile(r"</title", re.I)
ANCHOR = re.compile(r"<a\s([^>]*)", re.I)
TARGET = re.compile(r"""href\s*=\s*["']?([^"'\s>]+)""", re.I)

COLUMNS = ["record_id", "record_type", "refers_to", "target_uri", "date", "content_type", "block_digest",
           "payload_digest", "content_length", "block"]


def plain_text(page: str) -> str:
    """The visible text: block elements end lines, scripts, styles and comments vanish."""
    text = TAGS.sub("", BREAKS.sub("\n", SKIPPED.sub(" ", page)))
    return LINES.sub("\n", BLANKS.sub(" ", html.unescape(text))).strip()


def digest(block: bytes) -> str:
    """A SHA-1 digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def on_one_line(value: str) -> str:
    return " ".join(value.split())


def title_of(page: str) -> str | None:
    begin = TITLE.search(page)
    end = begin and TITLE_END.search(page, begin.end())
    return on_one_line(html.unescape(page[begin.end():end.start()])) if end else None


def metadata_fields(page: str, http_headers: str, max_links: int | None) -> str:
    """The title, the response's own headers and the outgoing links, as header fields."""
    title = title_of(page)
    fields = [("title", title)] if title is not None else []
    fields += [("http-" + name.strip().lower(), on_one_line(value)) for line in http_headers.splitlines()
               for name, colon, value in [line.partition(":")] if colon]
    links = [link[1] for anchor in ANCHOR.finditer(page) if (link := TARGET.search(anchor[1]))]
    fields += [("outlink", on_one_line(html.unescape(link))) for link in links[:max_links]]
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def derive_records(responses: DataFrame, max_links: int | None = None) -> DataFrame:
    """A metadata and a conversion record for each response.

    Takes (record_id, target_uri, date, http_headers, body) and ignores other columns.
    Record ids follow from the response's id and the record type, so a repeated run gives the same
    records, and repeated responses give repeated ones. The payload digest is that of the response body.
    Nulls count as empty strings; an empty body gives an empty conversion. A response without id has
    nothing to refer to and is left out.
    """
    schema = ", ".join(f"{c} {'long' if c == 'content_length' else 'string'}" for c in COLUMNS)

    def derive(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out = []
                for source, uri, date, headers, body in zip(*(c.slice(at, 500).to_pylist() for c in batch.columns)):
                    own = digest(body.encode())
                    for kind, content_type, text in (
                            ("metadata", "application/warc-fields", metadata_fields(body, headers, max_links)),
                            ("conversion", "text/plain; charset=utf-8", plain_text(body))):
                        block = text.encode("utf-8", "replace")
                        out.append((f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>", kind, source, uri,
                                    date, content_type, digest(block), own, len(block), block.decode()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if n == "content_length" else pa.string()) for n, c in zip(COLUMNS, zip(*out))],
                    COLUMNS)

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("target_uri", "date", "http_headers", "body")]
    return responses.where("record_id is not null").select("record_id", *text).mapInArrow(derive, schema)


def write_archive(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one per partition."""
    headers = [("WARC-Type", "record_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
               ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("WARC-Block-Digest", "block_digest"),
               ("WARC-Payload-Digest", "payload_digest"), ("Content-Type", "content_type"),
               ("Content-Length", "content_length")]
    # An empty URI or date is an absent header.
    lines = [F.when(F.col(c).cast("string") != "", F.concat(F.lit(f"{name}: "), F.col(c).cast("string"), F.lit("\r\n")))
             for name, c in headers]
    record = F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("", *lines), F.lit("\r\n"), "block")
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
