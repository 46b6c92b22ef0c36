"""Web archives: writing WARC files, and reading them back with segmented records put together.

A record too long for one segment is continued in further records that name
the first one as their origin.  Reading groups such records by their origin,
orders them by segment number, checks the total length, and decodes the chunked
transfer framing of the HTTP response inside.  A payload that occurs again is
not stored again: a revisit record refers to the response that has it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.components import join_hot

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
#: Smaller payloads are stored each time: a revisit record would save nothing.
LEAST_REVISIT_BYTES = 100
_END = "\r\n\r\n"
_DATE = "2024-01-01T00:00:00Z"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_ID = "<urn:page:{}>"


def _pieces(data: bytes, size: int) -> Iterator[bytes]:
    """Cut UTF-8 bytes into pieces of about ``size`` that end between characters."""
    at = 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[at:end]
        at = end


def _record(fields: list[tuple[str, object]], block: bytes) -> str:
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", len(block))] if value is not None)
    return f"WARC/1.1\r\n{head}\r\n{block.decode('utf-8')}"


def _page_records(page: int, url: str | None, digest: str, first: int | None, html: bytes | None) -> Iterator[str]:
    name = _ID.format(page)
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None
    common = [("WARC-Date", _DATE), ("WARC-Target-URI", uri)]
    kind, payload = ("Content-Type", "application/http;msgtype=response"), ("WARC-Payload-Digest", f"sha256:{digest}")
    if first is not None:
        profile = ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        yield _record([("WARC-Type", "revisit"), ("WARC-Record-ID", name), *common, profile, ("WARC-Refers-To", _ID.format(first)), payload, kind], _HTTP + b"\r\n")
        return
    chunks = b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in _pieces(html or b"", CHUNK_BYTES))
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunks + b"0\r\n\r\n"
    segments = list(_pieces(block, SEGMENT_BYTES))
    if len(segments) == 1:
        yield _record([("WARC-Type", "response"), ("WARC-Record-ID", name), *common, payload, kind], block)
        return
    for number, segment in enumerate(segments, 1):
        last = ("WARC-Segment-Total-Length", len(block) if number == len(segments) else None)
        if number == 1:
            fields = [("WARC-Type", "response"), ("WARC-Record-ID", name), *common, payload, kind]
        else:
            fields = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"{name[:-1]}:{number}>"), *common, ("WARC-Segment-Origin-ID", name)]
        yield _record([*fields, ("WARC-Segment-Number", number), last], segment)


def _write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held, size = [], 0
        for row in zip(*(batch[c] for c in ("id", "url", "digest", "first", "html")), strict=True):
            for record in _page_records(*(v.as_py() for v in row)):
                held.append(record)
                size += len(record)
            if size > 8 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.string())], ["value"])
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.string())], ["value"])


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", compression: str = "gzip"
) -> None:
    """Write one record, or one run of segments, for each page with an id, as WARC files under ``path``.

    Ids are whole numbers, unique among the pages.  Of equal payloads of at least
    ``LEAST_REVISIT_BYTES`` bytes, the page with the smallest id is the response and the
    others revisit it.  Null pages count as empty.
    """
    text = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    read = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), text.alias("html")).filter("id is not null")
    read = read.withColumn("digest", F.sha2("html", 256))
    first = read.filter(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first"))
    known = join_hot(read, first, "digest", "left").withColumn("first", F.when(F.col("first") != F.col("id"), F.col("first")))
    records = known.withColumn("html", F.when(F.col("first").isNull(), F.col("html"))).mapInArrow(_write_records, "value string")
    records.write.option("lineSep", _END).option("compression", compression).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of a WARC file, plain or compressed."""
    if data[:2] == b"\x1f\x8b":
        plain, rest = [], data
        while rest:
            member = zlib.decompressobj(31)
            plain.append(member.decompress(rest))
            rest = member.unused_data
        data = b"".join(plain)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        head_end = data.find(b"\r\n\r\n", at)
        if head_end < 0:
            return
        lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {n.strip().lower(): v.strip() for n, _, v in (line.partition(":") for line in lines)}
        begin = head_end + 4
        size = int(fields["content-length"]) if fields.get("content-length", "").isdigit() else 0
        yield fields, data[begin : begin + size]
        at = begin + size


RECORD = "id string, type string, uri string, refers_to string, digest string, origin string, segment int, total bigint, block binary"


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to", "warc-payload-digest", "warc-segment-origin-id")
    kinds = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
    columns = [c.split()[0] for c in RECORD.split(", ")]
    number = lambda text: int(text) if text and text.isdigit() else None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], columns)

    for batch in batches:
        for content in batch["content"]:
            rows, size = [], 0
            for fields, block in parse_records(content.as_buffer().to_pybytes()):
                rows.append((*map(fields.get, names), number(fields.get("warc-segment-number")), number(fields.get("warc-segment-total-length")), block))
                size += len(block)
                if size > 8 << 20:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path``, as stored: one row for each segment."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read_records, RECORD)


def dechunk(body: bytes) -> bytes | None:
    """The content of a chunked HTTP body; null if its framing is broken."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = re.fullmatch(rb"\s*([0-9a-fA-F]+)\s*(?:;.*)?", body[at:line], re.S) if line >= 0 else None
        if not size:
            return None
        count = int(size[1], 16)
        if not count:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + count])
        at = line + 2 + count
        if len(parts[-1]) != count or body[at : at + 2] != b"\r\n":
            return None
        at += 2


def _payload(segments: list[tuple[int | None, int | None, bytes]]) -> bytes | None:
    """Payload of the HTTP response in a record's segments; null if one is missing or the length is wrong."""
    parts = dict((number or 1, (total, block)) for number, total, block in segments)
    if sorted(parts) != list(range(1, len(parts) + 1)):
        return None
    whole = b"".join(parts[n][1] for n in sorted(parts))
    total = parts[len(parts)][0]
    if total is None and segments[0][0] is not None or total is not None and total != len(whole):
        return None
    head, gap, body = whole.partition(b"\r\n\r\n")
    if not gap:
        return None
    return dechunk(body) if re.search(rb"^transfer-encoding:\s*chunked\s*$", head, re.I | re.M) else body


def _payloads(segments: pa.Array) -> pa.Array:
    return pa.array([_payload([(s["segment"], s["total"], s["block"]) for s in row.as_py()]) for row in segments], pa.binary())


def reassemble(records: DataFrame) -> DataFrame:
    """(id, type, uri, refers_to, digest, payload) of every response and revisit record.

    Continuation records are grouped by the record they continue; only
    segmented records are shuffled, and a group is one payload.  Segments written twice count
    once.  The payload is null for revisits, and where segments are missing, the total length does not fit, or the chunked framing is broken.
    """
    payload = F.arrow_udf(_payloads, "binary")
    part = F.struct("segment", "total", "block")
    names = ["type", "uri", "refers_to", "digest"]
    whole = records.filter("segment is null and type in ('response', 'revisit')").select("id", *names, F.array(part).alias("parts"))
    split = (
        records.filter("segment is not null")
        .groupBy(F.coalesce("origin", "id").alias("id"))
        .agg(*[F.max(F.when(F.col("origin").isNull(), F.col(n))).alias(n) for n in names], F.collect_list(part).alias("parts"))
        .filter("type is not null")
    )
    return whole.unionByName(split).select("id", *names, F.when(F.col("type") == "response", payload("parts")).alias("payload"))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of the archive of ``write_archive`` under ``path``.

    Length and digest are those of the full payload as read back; a revisit has those of the response it refers to.
    """
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).cast("long")
    read = reassemble(read_archive(spark, path)).select(
        number("id").alias("page_id"), "type", F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
    ).checkpoint()
    responses = read.filter("type = 'response'").select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")
    stored = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = join_hot(read.filter("type = 'revisit'").select("page_id", "refers_to"), stored, "refers_to", "left")
    return responses.unionByName(revisits.withColumn("record_type", F.lit("revisit")).select(responses.columns))
