"""Web pages in WARC 1.1 archives: written with one gzip member a record, and read back.

Pages with equal content are stored once.  The page with the smallest id is
a ``response``, the others are ``revisit`` records that refer to it and hold
HTTP headers only.  Archives are rows (``path``, ``content``), the shape in
which Spark's ``binaryFile`` source gives existing ``.warc.gz`` files, so the
reader takes both.

Defined cases: a null page has empty content.  A page without an address gets
``about:blank``.  Pages without an id keep a null id and are never referred
to.  Repeated rows are stored alike.  A record that is cut short or whose
digest differs is returned with ``intact`` false; what follows a torn gzip
member in that archive can't be read.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 16 << 20
READ_BYTES = 1 << 16
DATE = "1970-01-01T00:00:00Z"
_NAME = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One record, as a gzip member of its own."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = sha1(payload)
    if not revisit:
        block += payload
    address = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_NAME}{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {address}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{sha1(block)}", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Refers-To: <{_NAME}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n") + pack.flush()


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, refers_to); ``refers_to`` is set where an earlier page has the same content."""
    found = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    found = found.withColumn("digest", F.sha1("payload"))
    first = found.where("page_id is not null").groupBy("digest").agg(F.min("page_id").alias("first"))
    repeats = (F.col("first") != F.col("page_id")) & (F.octet_length("payload") >= min_bytes)
    return (found.join(first, "digest", "left")
            .select("page_id", "url", "payload", F.when(F.coalesce(repeats, F.lit(False)), F.col("first")).alias("refers_to")))


def archives(marked: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Rows (path, content): gzipped archives of about ``archive_bytes`` from the rows of ``mark_revisits``."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held = TaskContext.get().partitionId(), 0, bytearray()
        row = lambda: pa.RecordBatch.from_pydict({"path": [f"pages-{part:06d}-{number:04d}.warc.gz"], "content": [bytes(held)]})
        for batch in batches:
            for i in range(batch.num_rows):
                held += record(*[column[i].as_py() for column in batch.columns])
                if len(held) >= archive_bytes:
                    yield row()
                    number, held = number + 1, bytearray()
        if held:
            yield row()

    return marked.mapInArrow(write, "path string, content binary")


def _members(content: memoryview) -> Iterator[tuple[bytes, bool]]:
    """The decompressed members one after the other, and whether each is complete."""
    at = 0
    while at < len(content):
        unpack, parts = zlib.decompressobj(31), []
        try:
            while not unpack.eof and at < len(content):
                parts.append(unpack.decompress(content[at : at + READ_BYTES]))
                at += READ_BYTES
        except zlib.error:
            yield b"".join(parts), False
            return
        at = min(at, len(content)) - len(unpack.unused_data)
        yield b"".join(parts), unpack.eof


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _number(name: str | None) -> int | None:
    found = re.fullmatch(rf"<{_NAME}(-?\d+)>", name or "")
    return int(found[1]) if found else None


def records(content: bytes) -> Iterator[dict]:
    """The records of an archive that hold pages, in order."""
    for data, complete in _members(memoryview(content)):
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = _fields(head)
        kind = fields.get("warc-type")
        if complete and kind not in ("response", "revisit"):
            continue
        length = int(fields.get("content-length", "-1")) if fields.get("content-length", "").isdigit() else -1
        block = rest[: max(length, 0)]
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        intact = complete and len(block) == length and rest[length:] == b"\r\n\r\n"
        intact = intact and fields.get("warc-block-digest", "sha1:" + sha1(block)) == "sha1:" + sha1(block)
        if kind == "revisit":
            size, text = int(_fields(http).get("content-length", "0")), None
        else:
            size, text = len(payload), payload.decode("utf-8", "replace")
            intact = intact and digest in ("", sha1(payload))
        yield {"page_id": _number(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest or sha1(payload),
               "record_type": kind, "refers_to": _number(fields.get("warc-refers-to")), "intact": intact, "html": text}


def read_archives(files: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row for each page record of the archives in ``files`` (column ``content``)."""
    types = {"page_id": "long", "url": "string", "payload_bytes": "long", "payload_digest": "string", "record_type": "string",
             "refers_to": "long", "intact": "boolean", "html": "string"}
    columns = columns or list(types)
    arrow = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    schema = pa.schema([(name, arrow[types[name]]) for name in columns])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in records(content.as_py() or b""):
                    rows.append({name: row[name] for name in columns})
                    size += row["payload_bytes"]
                    if size > ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("content").mapInArrow(read, ", ".join(f"{name} {types[name]}" for name in columns))
