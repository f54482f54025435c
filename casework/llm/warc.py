"""WARC archives: pages written as records, and read back from their segments.

Of pages with equal payloads one is archived as a response; the others become revisit
records that refer to it.  Responses are HTTP messages in chunked transfer framing.  A
message longer than ``SEGMENT`` bytes is cut into a first record and continuation
records, as the WARC standard has it, so every record and, with a fixed number of
records per file, every file is of bounded size.

Reading takes any WARC archive.  It parses each file on its own, groups the continuation
records by the record they continue, orders them by segment number, checks their number and
total length, removes transfer framing where the message has it and checks the payload's
digest.  A damaged archive raises ``ValueError``.

NULL html is an empty payload; a NULL page id is kept and never referred to, unless the
whole group has none, when all its pages are responses.  Repeated rows give repeated records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.arrow import in_batches
from casework.llm.skew import with_group_facts

SEGMENT = 32_768
RECORDS_PER_FILE = 1500
FRAME = 4096
END = b"\r\n"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")
CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
LENGTH = re.compile(rb"(?im)^content-length:\s*(\d+)\s*$")
PAGE_ID = re.compile(r"<urn:page:(-?\d+)(?:#\d+)?>")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def framed(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[at:at + FRAME] for at in range(0, len(payload), FRAME)]
    return b"".join([*(b"%x\r\n%b\r\n" % (len(part), part) for part in parts), b"0\r\n\r\n"])


def unframed(message: bytes) -> bytes:
    """The payload of a message in chunked transfer framing."""
    parts, at = [], 0
    while True:
        line = message.index(END, at)
        size = int(message[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(message[line + 2:line + 2 + size])
        at = line + 2 + size + 2
        if message[at - 2:at] != END:
            raise ValueError("a chunk does not end where its size says")


def record(kind: str, fields: dict[str, str | int | None], block: bytes) -> bytes:
    """One WARC record without the two line ends that follow it."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", f"WARC-Type: {kind}", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(page: int | None, copy: int, url: str | None, html: str | None, original: int | None,
                 revisit: bool, date: str) -> Iterator[bytes]:
    """The records that archive one page."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    name = "" if page is None else page
    fields = {"WARC-Record-ID": f"<urn:page:{name}#{copy}>", "WARC-Date": date,
              "WARC-Target-URI": url and UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<urn:page:{original}>"}
        yield record("revisit", fields, status + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    message = status + b"Transfer-Encoding: chunked\r\n\r\n" + framed(payload)
    if len(message) <= SEGMENT:
        yield record("response", fields, message)
        return
    yield record("response", fields | {"WARC-Segment-Number": 1}, message[:SEGMENT])
    for number, at in enumerate(range(SEGMENT, len(message), SEGMENT), 2):
        last = at + SEGMENT >= len(message)
        yield record("continuation", {
            "WARC-Record-ID": f"<urn:page:{name}#{copy}:{number}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"], "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(message) if last else None}, message[at:at + SEGMENT])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write (page_id, url, html) as gzipped WARC files below ``path``, a new folder."""
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    groups = rows.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    shared = groups.filter("copies > 1 and original is not null")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        return in_batches(((part,) for page in pages for part in page_records(*page, date)), pa.schema([("record", pa.binary())]))

    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    (with_group_facts(rows, shared, "digest", "copies")
     .select("page_id", F.monotonically_increasing_id().alias("copy"), "url", "html", "original", revisit.alias("revisit"))
     .mapInArrow(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parsed(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields by lower-case name, block) of each record of an archive, gzipped or not, one at a time."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.open(stream), 1 << 18)
    while line := stream.readline():
        if line == END:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record where one should start")
        fields, name = {}, None
        while (line := stream.readline()).strip():
            if name and line[:1] in b" \t":
                fields[name] += " " + line.decode("utf-8", "replace").strip()
                continue
            name, _, value = line.decode("utf-8", "replace").partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
        size = int(fields.get("content-length", -1))
        block = stream.read(max(0, size))
        if len(block) != size or stream.read(4) != 2 * END:
            raise ValueError(f"record {fields.get('warc-record-id')} does not end where its length says")
        yield fields, block


FIELDS = ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to", "warc-payload-digest", "content-type")


def is_page(kind: str | None, content: str | None) -> bool:
    """Whether a record holds a web server's answer, or stands for an earlier one."""
    return kind == "revisit" or kind == "response" and (content or "").lower().startswith("application/http")


def records_of(files: DataFrame, cut: bool) -> DataFrame:
    """Records of the archives: those cut into segments, or the other pages; (origin, fields, segment)."""
    shape = pa.schema([("origin", pa.string()), ("fields", pa.list_(pa.string())), ("number", pa.int64()),
                       ("total", pa.int64()), ("block", pa.binary())])

    def found(archive: bytes) -> Iterator[tuple]:
        for fields, block in parsed(archive):
            number, total = (fields.get(f"warc-segment-{name}") for name in ("number", "total-length"))
            if (number is not None) == cut and (cut or is_page(fields.get("warc-type"), fields.get("content-type"))):
                yield (fields.get("warc-segment-origin-id", fields.get("warc-record-id")), [fields.get(name) for name in FIELDS],
                       number and int(number), total and int(total), block)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (archive.as_py() for batch in batches for archive in batch.column(0))
        return in_batches((row for archive in archives for row in found(archive)), shape)

    return files.mapInArrow(parse, "origin string, fields array<string>, number bigint, total bigint, block binary")


def payload_of(head: bytes, body: bytes, digest: str | None) -> tuple[bytes, str]:
    """The payload of an HTTP message, without transfer framing if its header names any, and its digest.

    Some archives keep that header but store the body unframed, and some digests cover the
    framed body, so a SHA-1 digest decides where there is one; it must match either form.
    """
    forms = [body]
    if CHUNKED.search(head):
        try:
            forms.insert(0, unframed(body))
        except ValueError:
            if not digest:
                raise
    kind, _, expected = (digest or "").partition(":")
    found = payload_digest(forms[0])
    if kind.lower() == "sha1" and expected.upper() != found and expected.upper() not in map(payload_digest, forms[1:]):
        raise ValueError("payload does not match its digest")
    return forms[0], found


def page_number(name: str | None) -> int | None:
    """The page id in a record id that :func:`write_archives` gave; None for other records."""
    known = PAGE_ID.fullmatch(name or "")
    return known and int(known[1])


def page_of(fields: list[str | None] | None, segments: list[dict]) -> tuple | None:
    """A row of :func:`read_archives` from a record's segments; None if it holds no page."""
    if fields is None:
        raise ValueError("a record lacks its first segment")
    kind, name, url, refers_to, digest, content = fields
    if not is_page(kind, content):
        return None
    message = b"".join(segment["block"] for segment in segments)
    if segments[0]["number"] is not None:
        if [s["number"] for s in segments] != list(range(1, len(segments) + 1)) or segments[-1]["total"] != len(message):
            raise ValueError(f"record {name} lacks segments")
    head, _, body = message.partition(2 * END)
    if kind == "revisit":
        length = LENGTH.search(head)
        payload, size, digest = None, length and int(length[1]), digest and digest.partition(":")[2]
    else:
        payload, digest = payload_of(head, body, digest)
        size = len(payload)
    return page_number(name), url, payload, size, digest, kind, page_number(refers_to), name, refers_to


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: its id, url, payload (NULL for revisits), size, digest, record type and original.

    Reads every ``.warc`` and ``.gz`` file below ``path``, whoever wrote it.  ``record_id`` and
    ``refers_to_record`` are the ids as archived; ``page_id`` and ``refers_to`` are the page ids in
    them, NULL in other people's archives.  Records that hold no page (requests, metadata) are left out.
    Each file passes through one task, so it should be of the usual size of an archive, 1 GB at most.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,warc}").option("recursiveFileLookup", "true")
             .load(path).select("content"))
    segment = F.struct("number", "total", "block")
    whole = records_of(files, cut=False).select("fields", F.array(segment).alias("segments"))
    cut = (records_of(files, cut=True).groupBy("origin")
           .agg(F.min(F.when(F.col("number") == 1, F.col("fields"))).alias("fields"),
                F.array_sort(F.collect_list(segment)).alias("segments")).select("fields", "segments"))
    shape = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("record_id", pa.string()), ("refers_to_record", pa.string())])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in zip(batch.column(0), batch.column(1)))
        pages = (page_of(fields.as_py(), segments.as_py()) for fields, segments in records)
        return in_batches((page for page in pages if page), shape)

    return whole.unionByName(cut).mapInArrow(
        assemble, "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
                  "record_id string, refers_to_record string")
