"""Metadata and plain-text records derived from WARC responses.

Every response gives a ``metadata`` record (status, all HTTP headers and source WARC
fields, title, language, links) and, where its payload is text, a ``conversion`` record
with the plain text, after chunked transfer and compression are undone.  Both
name the response in WARC-Refers-To, keep its target address and date, and carry
digests of their own block and of the source's payload.  Record ids are derived from
the source's id, so a repeated or restarted run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = ("array<struct<warc_type: string, record_id: string, refers_to: string, target_uri: string, "
           "warc_date: string, source_digest: string, block_digest: string, block: binary, record: binary>>")
FIELDS = ["warc_type", "record_id", "refers_to", "target_uri", "warc_date", "source_digest", "block_digest", "block",
          "record"]
UNSEEN = re.compile(r"<!--.*?-->|<(script|style|template|noscript)\b.*?</\1\s*>", re.DOTALL | re.IGNORECASE)
BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|div|dd|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main"
                   r"|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>", re.IGNORECASE)
TAG = re.compile(r"</?[a-z!?][^>]*>", re.IGNORECASE)
SPACES = re.compile(r"[^\S\n]+")
BLANK_LINES = re.compile(r" ?\n\s*")
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.DOTALL | re.IGNORECASE)
LANGUAGE = re.compile(r"<html[^>]*\slang=[\"']?([\w-]+)", re.IGNORECASE)
LINK = re.compile(r"<a\s[^>]*?href=[\"']?([^\"'\s>]+)", re.IGNORECASE)
CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
# Browsers look for a page's charset in so many bytes.
META_BYTES = 1024
META_CHARSET = re.compile(r"<meta[^>]*charset=[\"']?([\w-]+)", re.IGNORECASE)
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.IGNORECASE)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def parse_headers(head: bytes) -> tuple[str, list[tuple[str, str]]]:
    """The first line, and all header fields in order with lower-case names."""
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = (line.partition(":") for line in lines if ":" in line)
    return first, [(name.strip().lower(), value.strip()) for name, _, value in fields]


def joined_chunks(payload: bytes) -> bytes:
    """The payload without its chunk sizes; as it is if it has none, as where the crawler removed them."""
    parts, at = [], 0
    while chunk := CHUNK.match(payload, at):
        size = int(chunk[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(payload[chunk.end():chunk.end() + size])
        at = chunk.end() + size + (2 if payload.startswith(b"\r\n", chunk.end() + size) else 0)
    return b"".join(parts) if parts and at >= len(payload) else payload


def inflated(payload: bytes) -> bytes:
    """The payload without gzip or deflate compression; as it is if it has none.  Of a cut payload, the part that is there."""
    for window in (47, -15):
        parts, rest = [], payload
        try:
            while rest:
                stream = zlib.decompressobj(window)
                parts.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            if not any(parts):
                continue
        return b"".join(parts)
    return payload


def transferred(payload: bytes, headers: list[tuple[str, str]]) -> bytes | None:
    """The payload as it was before its transfer; None if it has an encoding that cannot be undone here."""
    codings = [coding.strip().lower() for field in ("content-encoding", "transfer-encoding")
               for name, value in headers if name == field for coding in value.split(",")]
    for coding in reversed(codings):
        if coding == "chunked":
            payload = joined_chunks(payload)
        elif coding in ("gzip", "x-gzip", "deflate"):
            payload = inflated(payload)
        elif coding not in ("", "identity"):
            return None
    return payload


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block element."""
    text = TAG.sub("", BREAK.sub("\n", UNSEEN.sub(" ", page)))
    return BLANK_LINES.sub("\n", SPACES.sub(" ", html.unescape(text))).strip()


def decoded(payload: bytes, content_type: str) -> str:
    """The payload as text, by the charset of the header or else of a page's own <meta> tag."""
    start = payload[:META_BYTES].decode("latin-1") if "html" in content_type else ""
    charset = CHARSET.search(content_type) or META_CHARSET.search(start)
    try:
        return payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def write_record(kind: str, source: dict[str, str], source_digest: str, content_type: str, block: bytes) -> dict:
    """A record of ``kind`` that refers to the source response."""
    refers_to = source["warc-record-id"]
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {refers_to}')}>"
    own_digest = digest(block)
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": source.get("warc-date", ""),
              "WARC-Target-URI": source.get("warc-target-uri", ""), "WARC-Refers-To": refers_to,
              "WARC-Block-Digest": own_digest, "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "WARC/1.0\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    values = [kind, record_id, refers_to, source.get("warc-target-uri"), source.get("warc-date"), source_digest,
              own_digest, block, head.encode() + b"\r\n" + block + b"\r\n\r\n"]
    return dict(zip(FIELDS, values))


def derive(record: bytes | None) -> Iterator[dict]:
    """The records derived from one WARC record; none from anything but a response with an id."""
    head, _, rest = (record or b"").partition(b"\r\n\r\n")
    version, source_fields = parse_headers(head)
    source = dict(source_fields)
    if not version.startswith("WARC/") or source.get("warc-type") != "response" or "warc-record-id" not in source:
        return
    size = source.get("content-length", "")
    block = rest[:int(size)] if size.isdigit() else rest.removesuffix(b"\r\n\r\n")
    http, _, payload = block.partition(b"\r\n\r\n")
    status, headers = parse_headers(http)
    content_type = dict(headers).get("content-type", "text/html").lower()
    source_digest = source.get("warc-payload-digest") or digest(payload)
    is_html = "html" in content_type
    content = transferred(payload, headers) if is_html or content_type.startswith("text/") else None
    text = None if content is None else decoded(content, content_type)
    lines = [f"http-status: {' '.join(status.split()[1:2])}", f"source-payload-digest: {source_digest}",
             *[f"source-{name}: {value}" for name, value in source_fields],
             *[f"http-{name}: {value}" for name, value in headers]]
    if text is not None and is_html:
        title, language = TITLE.search(text), LANGUAGE.search(text)
        lines += [f"title: {' '.join(plain_text(title[1]).split())}"] if title else []
        lines += [f"language: {language[1]}"] if language else []
        lines += [f"outlink: {html.unescape(link)}" for link in LINK.findall(text)]
    yield write_record("metadata", source, source_digest, "application/warc-fields",
                       "".join(f"{line}\r\n" for line in lines).encode())
    if text is not None:
        yield write_record("conversion", source, source_digest, "text/plain; charset=utf-8",
                           (plain_text(text) if is_html else text).encode())


def derivatives(responses: DataFrame) -> DataFrame:
    """The metadata and conversion records of all responses, one row each.

    ``responses`` has a binary column ``record`` with one whole WARC record a
    row.  ``record`` of the result is a whole WARC record, ready to be written
    one after the other into a file; the other columns repeat its main fields.
    NULLs, malformed records and records that are not responses give no rows;
    a payload that is not text, or compressed by another method than gzip and
    deflate, gives metadata only; repeated rows repeat.
    """

    @F.pandas_udf(RECORDS)
    def derived(records: pd.Series) -> pd.Series:
        return pd.Series([list(derive(record)) for record in records])

    return responses.select(F.inline(derived("record")))
