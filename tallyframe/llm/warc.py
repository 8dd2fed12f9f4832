"""Metadata and plain-text records derived from web-archive responses.

Every response record gives two new WARC records:

* ``metadata``: the source's WARC and HTTP headers, digests and page title.
* ``conversion``: the visible text of an HTML page, or a text body as it is.

Both name the response in ``WARC-Refers-To`` and repeat its target and date, and
the metadata names its conversion, so the three can be joined again. Record ids
are derived from the response's id: a rerun writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tasks import map_batches

Headers = list[tuple[str, str]]

#: A head has no text outside these elements. It isn't matched whole, as its end tag can be left out.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|footer|header|blockquote|pre)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.I | re.S)
CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)
#: A page can name its own charset near its beginning.
META = re.compile(rb"<meta\b[^>]*?charset=[\"']?([\w.:-]+)", re.I)
META_WITHIN = 4096
#: The size line of a chunk, and the end of the chunk before.
CHUNK = re.compile(rb"(?:\r\n)?([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")


def split_headers(data: bytes) -> tuple[str, Headers, bytes]:
    """First line, header fields and the rest of a WARC record or an HTTP message.

    Lines that continue a field are joined to it; lines without a colon are skipped.
    A line may end in a bare line feed.
    """
    blank = re.search(rb"\r?\n\r?\n", data)
    head, rest = (data[:blank.start()], data[blank.end():]) if blank else (data, b"")
    first, *lines = re.split(r"\r?\n", re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")))
    return first, [(n.strip(), v.strip()) for n, colon, v in (line.partition(":") for line in lines) if colon], rest


def field(headers: Headers, name: str) -> str | None:
    """First value of a header field, whatever the case of its name."""
    return next((v for n, v in headers if n.lower() == name.lower()), None)


def join_chunks(data: bytes) -> bytes:
    """The body of a chunked message; from where it is not chunked, it stays as it is."""
    out, at = [], 0
    while line := CHUNK.match(data, at):
        at = line.end() + int(line[1], 16)
        if at == line.end():
            return b"".join(out)
        out.append(data[line.end():at])
    return b"".join([*out, data[at:]])


def _expanded(data: bytes, coding: str) -> Iterator[bytes]:
    """Small pieces of the expanded data, so that little is lost before an error."""
    if coding in ("br", "zstd"):
        source = pa.CompressedInputStream(pa.BufferReader(data), "brotli" if coding == "br" else coding)
        yield from iter(lambda: source.read(256), b"")
        return
    # Some servers send deflated data without the header that it should have.
    bare = coding == "deflate" and data[:1] and data[0] & 15 != 8 and data[:2] != b"\x1f\x8b"
    while data:
        stream = zlib.decompressobj(-15 if bare else 47)
        while data and not stream.eof:
            yield stream.decompress(data, 4096)
            data = stream.unconsumed_tail
        yield stream.flush()
        data = stream.unused_data


def decoded_body(headers: Headers, body: bytes) -> bytes:
    """An HTTP body without its transfer and content codings.

    A damaged body is expanded up to the damage. One that is not coded as its
    headers say, or by a coding other than gzip, deflate, br and zstd, stays.
    """
    codings = [c.strip().lower() for name in ("content-encoding", "transfer-encoding")
               for n, v in headers if n.lower() == name for c in v.split(",")]
    for coding in reversed(codings):
        if coding == "chunked":
            body = join_chunks(body)
        elif coding in ("gzip", "x-gzip", "deflate", "br", "zstd"):
            out = []
            try:
                for piece in _expanded(body, coding):
                    out.append(piece)
            except (OSError, zlib.error):
                out = out if any(out) else [body]
            body = b"".join(out)
    return body


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(headers: Headers, block: bytes) -> bytes:
    """A WARC record with its length and block digest."""
    fields = [*headers, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    head = "".join(f"{n}: {v}\r\n" for n, v in fields)
    return b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def visible_text(page: str) -> str:
    """Text of an HTML page: one line for each block, without markup, scripts and comments."""
    page = TAG.sub("", BREAKS.sub("\n", HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def derive_records(record: bytes) -> list[dict]:
    """The metadata and the conversion of one response record; none for other records."""
    version, source, rest = split_headers(record)
    if not version.startswith("WARC/") or (field(source, "WARC-Type") or "").lower() != "response":
        return []
    length = field(source, "Content-Length") or ""
    block = rest[:int(length)] if length.isdigit() else rest
    status, http, body = split_headers(block)
    kind = (field(http, "Content-Type") or "text/html").lower()
    payload = field(source, "WARC-Payload-Digest") or digest(body)
    content = decoded_body(http, body)
    charset = CHARSET.search(kind)
    named = META.search(content[:META_WITHIN]) if "html" in kind and not charset else None
    try:
        text = content.decode(charset[1] if charset else named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        text = content.decode("utf-8", "replace")
    title = TITLE.search(text) if "html" in kind else None
    plain = visible_text(text) if "html" in kind else text if kind.startswith("text/") else ""

    refers = field(source, "WARC-Record-ID") or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, payload)}>"
    ids = {t: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, refers + t)}>" for t in ("metadata", "conversion")}
    kept = [(n, v) for n in ("WARC-Target-URI", "WARC-Date") if (v := field(source, n)) is not None]
    about = json.dumps({
        "response": refers, "conversion": ids["conversion"], "warc_headers": source, "http_status": status,
        "http_headers": http, "payload_digest": payload, "payload_length": len(body),
        "title": html.unescape(" ".join(title[1].split())) if title else None}, ensure_ascii=False).encode()
    out = []
    for name, content_type, new in (("metadata", "application/json", about), ("conversion", "text/plain; charset=utf-8", plain.encode())):
        headers = [("WARC-Type", name), ("WARC-Record-ID", ids[name]), ("WARC-Refers-To", refers), *kept,
                   ("Content-Type", content_type)]
        out.append({"type": name, "record_id": ids[name], "refers_to": refers, "target_uri": field(source, "WARC-Target-URI"),
                    "source_digest": payload, "block_digest": digest(new), "record": write_record(headers, new)})
    return out


COLUMNS = ("type", "record_id", "refers_to", "target_uri", "source_digest", "block_digest")


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # A few pages at a time, as their records are about as large as they are.
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            rows = [(i, r) for i, raw in enumerate(part.column(1)) if raw.is_valid for r in derive_records(raw.as_py())]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array([i for i, _ in rows], pa.int64())),
                 *(pa.array([r[c] for _, r in rows], pa.string()) for c in COLUMNS),
                 pa.array([r["record"] for _, r in rows], pa.binary())], ["id", *COLUMNS, "record"])


def derivatives(responses: DataFrame, id_col: str, record_col: str = "record") -> DataFrame:
    """Two new WARC records for each response record in ``record_col`` (binary).

    Returns ``id, type, record_id, refers_to, target_uri, source_digest,
    block_digest, record``. Null and malformed records and records of other
    types give no rows. A response without an id is named by its payload digest.
    An empty body gives an empty conversion. Repeated rows give repeated records.
    """
    rows = responses.select(F.col(id_col).alias("id"), F.col(record_col).cast("binary").alias("record"))
    columns = ", ".join(f"{c} string" for c in COLUMNS)
    return map_batches(rows, _derive, f"id {rows.schema['id'].dataType.simpleString()}, {columns}, record binary")
