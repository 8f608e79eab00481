"""Derivatives of web archive responses: metadata and plain-text conversion records.

Each HTTP response record gives a ``metadata`` record (status, title, links and sizes) and,
if it holds text, a ``conversion`` record with the readable text. Both name the response
they refer to and keep its address, date, payload digest and HTTP headers; the metadata
record also names the conversion and lists the HTTP headers among its fields.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import slices

# Comments, scripts and styles go with their content; an unclosed one reaches to the end.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)|<(/?[a-z][a-z0-9]*)[^<>]*>"
                    r"|<[!?/][^<>]*>", re.I | re.S)
BLOCKS = frozenset("""address article aside blockquote body br dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 head
header hr html li main nav ol option p pre section table td th title tr ul""".split())
TITLE, TITLE_END = re.compile(r"<title\b[^<>]*>", re.I), re.compile(r"</title\s*>", re.I)
LINK = re.compile(r"""<a\b[^<>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s<>"']+))""", re.I)
CHARSET = re.compile(r"charset\s*=\s*\"?([\w.:-]+)", re.I)
CHUNK = re.compile(rb"([0-9a-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n", re.I)
GZIP, ZSTANDARD = b"\x1f\x8b", b"\x28\xb5\x2f\xfd"  # first bytes

RECORD = ("record_id string, type string, refers_to string, concurrent_to string, target_uri string, date string, "
          "content_type string, payload_digest string, block_digest string, content_length long, "
          "source_headers map<string,string>, content string")


def readable_text(page: str) -> str:
    """Text of an HTML page: one line per block, single spaces, entities decoded."""
    def replace(match: re.Match) -> str:
        name = match[2]
        return "\n" if name and name.strip("/").lower() in BLOCKS else "" if name else " "

    text = html.unescape(MARKUP.sub(replace, page))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(page: str) -> str | None:
    """What stands between the first title tag and the next closing one; null if either is missing."""
    opened = TITLE.search(page)
    closed = TITLE_END.search(page, opened.end()) if opened else None
    return page[opened.end():closed.start()] if closed else None


def split_http(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Status, headers (lower-case names) and body of an HTTP response; a bare body has neither."""
    if not block.startswith(b"HTTP/"):
        return None, {}, block
    head, _, body = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("latin-1").split("\r\n")
    status = re.match(r"HTTP/\S+ (\d{3})", first)
    pairs = (line.partition(":") for line in lines if ":" in line)
    return (int(status[1]) if status else None), {k.strip().lower(): v.strip() for k, _, v in pairs}, body


def unchunked(body: bytes) -> bytes:
    """The chunks of a body as one; from where no chunk begins, the rest is taken as it stands."""
    parts, at = [], 0
    while at < len(body):
        head = CHUNK.match(body, at)
        if not head:
            parts.append(body[at:])
            break
        if not (size := int(head[1], 16)):
            break
        at = head.end() + size
        parts.append(body[head.end():at])
        at += 2 * (body[at:at + 2] == b"\r\n")
    return b"".join(parts)


def inflated(data: bytes, window: int) -> tuple[bytes, bool]:
    """What zlib can read of the data, and whether it met their end."""
    parts = []
    while True:
        stream = zlib.decompressobj(window)
        try:
            parts.append(stream.decompress(data))
        except zlib.error:  # again in single bytes, to keep all that comes before the fault
            stream = zlib.decompressobj(window)
            try:
                for i in range(len(data)):
                    parts.append(stream.decompress(data[i:i + 1]))
            except zlib.error:
                return b"".join(parts), False
        data = stream.unused_data
        if not data.startswith(GZIP):  # gzip data can have several members
            return b"".join(parts), stream.eof


def uncompressed(body: bytes, coding: str) -> bytes:
    """The body without a gzip, deflate, Brotli or Zstandard coding, up to where it is broken.

    Archives may keep the header of a coding that they have undone, so a body that does not
    begin as compressed data is taken as it stands.
    """
    if coding in ("gzip", "x-gzip", "deflate"):
        if body.startswith(GZIP):
            return inflated(body, 31)[0]
        if coding != "deflate":
            return body
        out = inflated(body, 15)[0]
        if not out:  # some servers leave out the zlib header
            out, ended = inflated(body, -15)
            out = out if ended or len(out) > len(body) else b""
        return out or body
    if coding in ("br", "zstd"):
        parts = []
        try:
            with pa.CompressedInputStream(pa.BufferReader(body), {"br": "brotli"}.get(coding, coding)) as stream:
                while part := stream.read(1024):
                    parts.append(part)
        except OSError:
            pass
        return b"".join(parts) or (b"" if body.startswith(ZSTANDARD) else body)
    return body


def plain_body(body: bytes, headers: dict[str, str]) -> bytes:
    """The body as it was before transfer and content codings, the last of which is undone first."""
    for name in ("transfer-encoding", "content-encoding"):
        for coding in reversed(headers.get(name, "").lower().split(",")):
            body = unchunked(body) if coding.strip() == "chunked" else uncompressed(body, coding.strip())
    return body


def decoded(body: bytes, content_type: str) -> str:
    """The body as text in its declared character set, or UTF-8; wrong bytes are marked."""
    charset = CHARSET.search(content_type)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived_id(source: str | None, kind: str) -> str:
    """A record id fixed by the response's id, so that a repeated run names the same records."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>"


def derivatives_of(row: dict) -> Iterator[dict]:
    block = row["content"] or b""
    status, headers, body = split_http(block)
    kind = headers.get("content-type", "text/html")
    text = decoded(plain_body(body, headers), kind) if kind.lower().startswith(("text/", "application/xhtml")) else None
    is_html = "html" in kind.lower()
    source = {"refers_to": row["record_id"], "target_uri": row["target_uri"], "date": row["date"],
              "payload_digest": row["payload_digest"] or digest(body), "source_headers": headers}
    conversion = derived_id(row["record_id"], "conversion") if text is not None else None
    fields = [("http-status", status), ("http-content-type", kind), ("payload-length", len(body))]
    fields += [(f"http-header-{name}", " ".join(value.split())) for name, value in headers.items()]
    if text is not None and is_html:
        title = page_title(text)
        fields.append(("title", None if title is None else " ".join(html.unescape(title).split())))
        fields += [("outlink", html.unescape("".join(m.groups(default="")))) for m in LINK.finditer(text)]
    written = [(derived_id(row["record_id"], "metadata"), "metadata", conversion, "application/warc-fields",
                "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None))]
    if text is not None:
        written.append((conversion, "conversion", None, "text/plain", readable_text(text) if is_html else text))
    for record_id, record_type, concurrent, content_type, content in written:
        data = content.encode("utf-8", "replace")
        yield source | {"record_id": record_id, "type": record_type, "concurrent_to": concurrent,
                        "content_type": content_type, "block_digest": digest(data),
                        "content_length": len(data), "content": content}


def derivatives(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of responses.

    ``responses`` has (record_id, target_uri, date, payload_digest, content), the content being
    the HTTP response as bytes. Null content is an empty response; a missing digest is computed.
    Digest and length of the payload are those of the body as received; its text is read without
    chunks and compression. A response without a text type gets a metadata record alone. Repeated responses give
    repeated records.
    """
    columns = ["record_id", "target_uri", "date", "payload_digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "content"):
            yield pa.RecordBatch.from_pylist([r for row in batch.to_pylist() for r in derivatives_of(row)], schema)

    text = pa.string()
    schema = pa.schema([("record_id", text), ("type", text), ("refers_to", text), ("concurrent_to", text),
                        ("target_uri", text), ("date", text), ("content_type", text), ("payload_digest", text),
                        ("block_digest", text), ("content_length", pa.int64()),
                        ("source_headers", pa.map_(text, text)), ("content", text)])
    return responses.select(*columns, F.col("content").cast("binary")).mapInArrow(run, RECORD)


def warc_text(records: DataFrame) -> DataFrame:
    """(record_id, record): derived records as they stand in an archive file, headers included."""
    names = {"type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To",
             "concurrent_to": "WARC-Concurrent-To", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
             "payload_digest": "WARC-Payload-Digest", "block_digest": "WARC-Block-Digest",
             "content_type": "Content-Type", "content_length": "Content-Length"}
    lines = [F.concat(F.lit(f"{name}: "), F.col(c).cast("string"), F.lit("\r\n")) for c, name in names.items()]
    head = F.concat(F.lit("WARC/1.0\r\n"), *[F.coalesce(line, F.lit("")) for line in lines], F.lit("\r\n"))
    return records.select("record_id", F.concat(head, "content", F.lit("\r\n\r\n")).alias("record"))
