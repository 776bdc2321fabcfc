"""Web archives (WARC 1.1): one gzip member for each record, written and read by Spark.

Records of equal payload are stored once: the last page is the response, the others are
revisits that refer to it. Archives are written through Spark's own text writer and read
as binary files, so any storage that Spark reaches will do.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allelescope.functions.shipping import ship_by_value

#: Shorter payloads are always stored.
LEAST_REVISIT = 1000
#: Payload bytes of an archive, about; a reader holds one compressed archive at a time.
ARCHIVE_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2000-01-01T00:00:00Z"


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = DATE) -> bytes:
    """One record as a gzip member of its own. A revisit has the HTTP headers alone; its
    Content-Length there still tells the size of the full payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    target = "".join(c for c in url or "about:blank" if c > " ")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>", "WARC-Date": date,
        "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(archive: bytes, chunk: int = 1 << 16) -> Iterator[bytes]:
    """The content of each gzip member, unpacked piece by piece. Zero bytes between members are padding."""
    at = 0
    while at < len(archive):
        if archive[at] == 0:
            at += 1
            continue
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if at >= len(archive):
                raise ValueError("archive ends inside a record")
            piece = archive[at : at + chunk]
            parts.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        yield b"".join(parts)


def fields_of(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def read_records(archive: bytes) -> Iterator[dict]:
    """Records of an archive in order. Fails on a wrong length or digest."""
    for content in members(archive):
        head, _, rest = content.partition(b"\r\n\r\n")
        fields = fields_of(head)
        length = int(fields["content-length"])
        block = rest[:length]
        if not head.startswith(b"WARC/") or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is not {length} bytes long")
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
        wrong = hashlib.sha1(block).hexdigest() != fields["warc-block-digest"].removeprefix("sha1:")
        if wrong or not revisit and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
        named = {name: fields.get(name, "").strip("<>").rpartition(":")[2] for name in ("warc-record-id", "warc-refers-to")}
        number = lambda name: int(named[name]) if named[name] else None
        yield {
            "page_id": number("warc-record-id"), "url": fields["warc-target-uri"], "record_type": fields["warc-type"],
            "refers_to": number("warc-refers-to"), "payload_digest": digest,
            "payload_bytes": int(fields_of(http)["content-length"]), "payload": None if revisit else payload,
        }


def write_archives(pages: DataFrame, path: str, least_revisit: int = LEAST_REVISIT, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for each row of `pages` to archives in the new folder `path`.

    Null html is an empty payload, a null url `about:blank`. Of equal payloads of at least
    `least_revisit` bytes the row with the largest id is the response. Ids must be whole
    numbers; a row without one is stored as a response without a number. An empty table gives a folder without records.
    """
    ship_by_value(__name__)
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    own = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), html.alias("payload"), F.sha1(html).alias("digest"))
    keys = own.where(F.octet_length("payload") >= least_revisit).select("page", "digest")
    last = keys.groupBy("digest").agg(F.max("page").alias("refers_to"))
    revisits = keys.join(last, "digest").where("page < refers_to").distinct()
    total = pages.agg(F.sum(F.octet_length(html))).first()[0] or 0

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [record(r["page"], r["url"], r["payload"], r["digest"], r["refers_to"]) for r in batch.to_pylist()]
            # The writer ends every row with a zero byte. That is the last byte of a member
            # whose record is under 16 MiB, and padding after a larger one.
            yield pa.RecordBatch.from_pydict({"member": pa.array([r.removesuffix(b"\0") for r in rows], pa.binary())})

    # Both sides are dealt alike, so the join moves each payload once, to its archive.
    deal = (max(1, -(-total // ARCHIVE_BYTES)), "page", "digest")
    linked = own.repartition(*deal).join(revisits.repartition(*deal), ["page", "digest"], "left")
    packed = linked.mapInArrow(pack, "member binary")
    packed.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder: page_id, url, record_type, refers_to,
    payload_digest, payload_bytes (of the full payload) and payload (null for revisits)."""
    ship_by_value(__name__)
    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for row in read_records(archive.as_py()):
                    rows.append(row)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, types)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(unpack, schema)
