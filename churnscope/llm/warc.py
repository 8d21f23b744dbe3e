"""Write web pages to WARC archives and read archives in parallel from any byte on.

Archives are gzip files with one member per record, as usual for WARC.
"""

from __future__ import annotations

import gzip
import re
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
LEAST_SHARED = 100  # payload bytes from which an equal payload is stored once
READ_SIZE = 1 << 20
RECORDS = "record_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"
FIELD = re.compile(rb"([!-9;-~]+):[ \t]*([^\r\n]*)")


def record(kind: str, record_id: str, uri: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record as a gzip member that ends in a zero byte.

    A revisit has no payload of its own and states the size of the one it refers to.
    """
    own = b"" if kind == "revisit" else payload
    fields = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
              "WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", uri), f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}",
              "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(own)}"]
    if refers_to:
        fields.append(f"WARC-Refers-To: <{refers_to}>")
    member = gzip.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + own + b"\r\n\r\n", compresslevel=6, mtime=0)
    return member if member[-1] == 0 else member + EMPTY_MEMBER  # only records of 16 MB or more end otherwise


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a record for every page (``page_id``, ``url``, ``html``) to a new folder of archives.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest page_id becomes a response and the others revisits of it; repeated
    rows of that page are all responses. Null html is an empty payload. Other
    columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                        F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = (rows.where(F.length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("many"))
              .where("many > 1").select("digest", "first"))
    typed = rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", F.when(F.col("first") != F.coalesce("page_id", F.lit(-1)), F.col("first")).alias("first"))

    def compress(batches):
        for batch in batches:
            for start in range(0, len(batch), 200):
                members = [record("response" if r["first"] is None else "revisit", f"urn:page:{'' if r['page_id'] is None else r['page_id']}", r["url"],
                                  r["payload"], r["digest"], None if r["first"] is None else f"urn:page:{r['first']}")[:-1]
                           for r in batch.slice(start, 200).to_pylist()]
                yield pa.record_batch([pa.array(members, pa.binary())], ["member"])

    # Spark's text writer copies the bytes of each row and ends it with the separator. Each member's own last byte,
    # a zero, serves as that separator, so the files hold gzip members and nothing else.
    members = typed.mapInArrow(compress, "member binary").select(F.col("member").cast("string").alias("value"))
    members.write.option("lineSep", "\0").text(path)


class ByteWindow:
    """Reads a file forward in blocks and keeps only what is still needed."""

    def __init__(self, file, at: int) -> None:
        self.file, self.at, self.data = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        block = self.file.read(READ_SIZE)
        self.data += block
        return bool(block)

    def skip(self, count: int) -> None:
        self.at, self.data = self.at + count, self.data[count:]


def read_member(window: ByteWindow) -> bytes | None:
    """Decode the gzip member at the window's start and move behind it; None, without moving, if there is no WARC record."""
    unpack, parts, used = zlib.decompressobj(wbits=31), [], 0
    while not unpack.eof:
        if used == len(window.data) and not window.more():
            return None
        try:
            parts.append(unpack.decompress(window.data[used:]))
        except zlib.error:
            return None
        used = len(window.data) - len(unpack.unused_data)
        if sum(map(len, parts[:2])) >= 5 and not b"".join(parts[:2]).startswith(b"WARC/"):
            return None
    content = b"".join(parts)
    if not content.startswith(b"WARC/"):
        return None
    window.skip(used)
    return content


def records_from(file, start: int, end: int):
    """Contents of all records whose gzip member begins in bytes ``start`` to ``end`` of an archive."""
    window = ByteWindow(file, start)
    while window.at < end:
        found = window.data.find(MAGIC)
        if found < 0:
            window.skip(max(0, len(window.data) - len(MAGIC) + 1))
            if not window.more():
                return
            continue
        window.skip(found)
        if window.at >= end:
            return
        content = read_member(window)
        if content is None:
            window.skip(1)  # the magic bytes occurred by chance
        else:
            yield content


def parse_record(content: bytes) -> tuple:
    """A record's row, in the order of ``RECORDS``."""
    head, _, body = content.partition(b"\r\n\r\n")
    fields = {k.lower().decode(): v.decode(errors="replace").strip() for k, v in FIELD.findall(head.partition(b"\r\n")[2])}
    payload = body[:int(fields.get("content-length", 0))]
    return (fields.get("warc-type"), fields.get("warc-record-id", "").strip("<>"), fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            fields.get("warc-target-uri"), fields.get("warc-payload-digest", "").rpartition(":")[2] or None, int(fields.get("x-payload-length", len(payload))), payload)


def read_archive(spark: SparkSession, path: str, range_bytes: int = 32 << 20) -> DataFrame:
    """All records of the archives in a folder, one row each (``RECORDS``).

    Files are cut into byte ranges, and every range is a row that any task can
    take. A task looks for gzip members from the start of its range, accepts
    those that decode to a WARC record, and reads the last one to its end even
    beyond the range, so each record is read once however the cuts fall.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    cuts = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))

    def read(batches):
        for batch in batches:
            for cut in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(cut["path"])
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for content in records_from(file, cut["start"], cut["start"] + range_bytes):
                        rows.append(parse_record(content))
                        held += len(content)
                        if held > 4_000_000:
                            yield as_batch(rows)
                            rows, held = [], 0
                yield as_batch(rows)

    def as_batch(rows):
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        names = [c.split()[0] for c in RECORDS.split(", ")]
        return pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    # A number given outright keeps Spark from merging these few small rows, and the reading behind them, into one task.
    return cuts.repartition(max(1, cuts.count())).mapInArrow(read, RECORDS)
