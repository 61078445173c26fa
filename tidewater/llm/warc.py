"""Write page archives as WARC records in Zstandard frames, and read such archives.

An archive starts with a skippable frame that holds the compression dictionary;
every record is a frame of its own. Pages with equal content are stored once:
one record has the payload, the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Magic numbers of the formats: a dictionary frame, an empty frame to skip, a data frame.
DICTIONARY_MAGIC, SKIP_MAGIC, FRAME_MAGIC = 0x184D2A5D, 0x184D2A50, 0xFD2FB528
# Eight ASCII bytes that readers skip: they end an archive, as Spark's text writer asks for a separator.
EMPTY_FRAME = struct.pack("<II", SKIP_MAGIC, 0)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Compressed records that fill an archive; it is longer by at most its dictionary and last record.
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES, SAMPLE_PAGES, SAMPLE_PAGE_BYTES = 64 << 10, 400, 64 << 10


def train_dictionary(pages: DataFrame, html_column: str = "html") -> bytes:
    """A compression dictionary from at most SAMPLE_PAGES pages of up to SAMPLE_PAGE_BYTES; empty if too few."""
    rows = pages.where(F.octet_length(html_column).between(64, SAMPLE_PAGE_BYTES)).select(html_column)
    samples = [r[0].encode() for r in rows.limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 10 else b""
    except zstandard.ZstdError:
        return b""


def _record(kind: str, name: str, url: str, when: str, digest: bytes, payload: bytes, size: int,
            original: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{name}>"), ("WARC-Date", when),
              ("WARC-Target-URI", re.sub(r"\s", "%20", url)),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(digest).decode())]
    if original is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{original}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, dictionary: bytes = b"", least_bytes: int = 1000,
                   id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write archives of about ``archive_bytes`` bytes or less below ``path``, a record for each page.

    Of pages with the same content of at least ``least_bytes`` bytes, the one
    with the largest id has the payload. A null page is empty, a null url is
    an empty one.
    """
    when = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    source = pages.select(F.col(id_column).cast("long").alias("id"), F.coalesce(url_column, F.lit("")).alias("url"),
                          F.coalesce(html_column, F.lit("")).alias("html"))
    source = source.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    large = F.octet_length("html") >= least_bytes
    repeated = (source.where(large).groupBy(F.col("digest").alias("key"))
                .agg(F.max("id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
        head = b""
        if dictionary:
            stored = zstandard.ZstdCompressor(level=19).compress(dictionary)
            head = struct.pack("<II", DICTIONARY_MAGIC, len(stored)) + stored
        frames, size = [head], 0

        def archive() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], ["archive"])

        for batch in batches:
            for row in batch.to_pylist():
                payload, original = row["html"].encode(), row["original"]
                revisit = original is not None and original != row["id"]
                frames.append(packer.compress(_record(
                    "revisit" if revisit else "response", "" if row["id"] is None else row["id"], row["url"], when,
                    bytes.fromhex(row["digest"]), b"" if revisit else payload, len(payload),
                    original if revisit else None)))
                size += len(frames[-1])
                if size >= archive_bytes:
                    yield archive()
                    frames, size = [head], 0
        if size:
            yield archive()

    # Small pages have no original: each gets a key of its own, so that the many empty ones do not meet in one task.
    keyed = source.withColumn("key", F.when(large, F.col("digest")).otherwise(F.monotonically_increasing_id().cast("string")))
    (keyed.join(repeated, "key", "left").drop("key").mapInArrow(run, "archive binary")
     .select(F.col("archive").cast("string")).write.option("lineSep", EMPTY_FRAME.decode("latin-1"))
     .option("maxRecordsPerFile", 1).option("compression", "none").text(path))


def _frame_end(data: memoryview, at: int) -> int:
    """Where the compressed frame at ``at`` ends, from the sizes of its blocks."""
    head = bytes(data[at:at + 18])
    end = at + zstandard.frame_header_size(head)
    last = False
    while not last:
        block = int.from_bytes(data[end:end + 3], "little")
        last, kind, size = bool(block & 1), block >> 1 & 3, block >> 3
        end += 3 + (1 if kind == 1 else size)
    return end + 4 * zstandard.get_frame_parameters(head).has_checksum


def frames(data: bytes) -> Iterator[bytes]:
    """The decoded content of every data frame of an archive.

    The dictionary comes from a leading skippable frame, itself compressed or
    not. Raises ``ValueError`` where the archive is damaged or cut short.
    """
    view, at = memoryview(data), 0
    unpacker = zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack("<II", bytes(view[at:at + 8]).ljust(8, b"\0"))
        if magic >> 4 == SKIP_MAGIC >> 4:
            if at == 0 and magic == DICTIONARY_MAGIC:
                stored = bytes(view[8:8 + size])
                if stored[:4] == FRAME_MAGIC.to_bytes(4, "little"):
                    stored = zstandard.ZstdDecompressor().decompress(stored)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stored))
            at += 8 + size
            continue
        try:
            end = _frame_end(view, at)
            if end > len(view):
                raise ValueError(f"the frame at byte {at} is cut short")
            yield unpacker.decompressobj().decompress(view[at:end])
        except zstandard.ZstdError as error:
            raise ValueError(f"no valid frame at byte {at}: {error}") from error
        at = end


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}


def parse_record(record: bytes) -> dict:
    """A record's fields; ``ValueError`` if its version, lengths or payload digest are wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found or not re.match(rb"WARC/1\.[01]\r\n", head):
        raise ValueError("no WARC header")
    fields = _headers(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"header without {', '.join(sorted(missing))}")
    if rest[-4:] != b"\r\n\r\n" or len(rest) - 4 != int(fields["content-length"]):
        raise ValueError(f"block of {len(rest) - 4} bytes, header says {fields['content-length']}")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    kind, size = fields["warc-type"], len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    digest = base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()
    if kind == "revisit":
        size = int(_headers(http).get("content-length", 0))
    elif kind == "response" and digest and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError("the payload does not match its digest")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "date": fields["warc-date"],
            "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest or None, "payload_bytes": size,
            "payload": None if kind == "revisit" else payload, "error": None}


SCHEMA = ("record_id string, record_type string, date string, url string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary, error string")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record of all archives below ``path``.

    ``payload`` is null for revisits, whose size and digest are those of the
    record they refer to. A damaged record gives a row with ``error`` alone; a
    damaged frame also ends its archive there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]

        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r.get(n) for r in rows], k) for n, k in zip(names, kinds, strict=True)], names)

        for batch in batches:
            for content in batch.column("content"):
                rows, found = [], frames(content.as_py())
                while True:
                    try:
                        record = next(found, None)
                        if record is None:
                            break
                        rows.append(parse_record(record))
                    except ValueError as error:
                        rows.append({"error": str(error)})
                    if len(rows) >= 500:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, SCHEMA)
