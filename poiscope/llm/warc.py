"""WARC archives as seekable Zstandard bundles.

Records are grouped into independently compressed frames.  A bundle ends with
two skippable frames, which any Zstandard decoder passes over: an index from
record identifiers to (frame, offset in the frame, length), and the seek table
of the frames' sizes.  One record is then read by decompressing one frame.

Bundles are written and read by Spark's own file sources, so they can lie in
any store that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscope.session import work_dir

#: Frame magics of the Zstandard format: skippable frame 0 (the index) and 14 (the seek table), and the table's end mark.
INDEX_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def warc_record(page_id, url, payload: bytes, refers_to, date: str) -> bytes:
    """One record; a revisit (``refers_to`` given) carries the digest and length of its payload only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"" if refers_to is not None else _HTTP + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {len(payload)}",
             f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}"]
    if url is not None:
        lines.insert(3, "WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines.insert(3, f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(frame: bytes) -> Iterator[dict]:
    """The records of a decompressed frame, in order."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        head = dict(x.split(": ", 1) for x in frame[at:end].decode().split("\r\n")[1:])
        block = frame[end + 4:end + 4 + int(head["Content-Length"])]
        number = lambda x: None if x in (None, "<urn:page:None>") else int(x[10:-1])
        yield {"page_id": number(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"),
               "payload_bytes": int(head["WARC-Payload-Length"]), "payload_digest": head["WARC-Payload-Digest"][5:],
               "record_type": head["WARC-Type"], "refers_to": number(head.get("WARC-Refers-To")),
               "payload": block.partition(b"\r\n\r\n")[2] if block else None}
        at = end + 4 + len(block) + 4


class Bundle:
    """Collects records into frames of about ``frame_bytes``."""

    def __init__(self, frame_bytes: int, level: int):
        self.frame_bytes, self.compressor = frame_bytes, zstandard.ZstdCompressor(level=level)
        self.done, self.table, self.index, self.open = [], [], [], bytearray()
        self.size = 0

    def add(self, name: str, record: bytes) -> None:
        self.index.append((name, len(self.table), len(self.open), len(record)))
        self.open += record
        if len(self.open) >= self.frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.done.append(self.compressor.compress(bytes(self.open)))
            self.table.append((len(self.done[-1]), len(self.open)))
            self.size += len(self.done[-1])
            self.open = bytearray()

    def finish(self) -> bytes:
        self.close_frame()
        index = self.compressor.compress(json.dumps(self.index).encode())
        table = b"".join(struct.pack("<II", *x) for x in self.table) + struct.pack("<IBI", len(self.table), 0, SEEKABLE_MAGIC)
        return b"".join([*self.done, struct.pack("<II", INDEX_MAGIC, len(index)), index,
                         struct.pack("<II", TABLE_MAGIC, len(table)), table])


def seek_table(bundle: bytes) -> list[tuple[int, int]]:
    """Where each frame starts and its compressed size, from the bundle's last bytes."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    at, out = 0, []
    for size, _ in struct.iter_unpack("<II", bundle[-9 - 8 * count:-9]):
        out.append((at, size))
        at += size
    return out


def read_record(bundle: bytes, record_id: str) -> dict:
    """One record by its identifier, decompressing only the frame that holds it."""
    frames = seek_table(bundle)
    at = sum(frames[-1]) if frames else 0
    size = struct.unpack("<I", bundle[at + 4:at + 8])[0]
    index = json.loads(zstandard.ZstdDecompressor().decompress(bundle[at + 8:at + 8 + size]))
    frame, offset, length = next(x[1:] for x in index if x[0] == record_id)
    start, size = frames[frame]
    return next(parse_records(zstandard.ZstdDecompressor().decompress(bundle[start:start + size])[offset:offset + length]))


def write_archives(pages: DataFrame, path: str, smallest_revisit: int = 0, date: str = "1970-01-01T00:00:00Z",
                   frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 22, level: int = 3) -> None:
    """Write ``pages`` (page_id, url, html) as bundles of about ``bundle_bytes`` each into the folder ``path``.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one
    with the largest page_id is stored and the others refer to it; rows that
    repeat that page_id are stored too.  A null html is an empty payload; a page
    without page_id refers to another but is never referred to.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    keyed = pages.withColumn("sha1", F.sha1("payload"))
    stored = (keyed.where(F.octet_length("payload") >= smallest_revisit).groupBy("sha1")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))
    records = (keyed.join(stored, "sha1", "left")
               .select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to")))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = Bundle(frame_bytes, level)
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch[c].astype(object) for c in ("page_id", "url", "payload", "refers_to"))):
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                bundle.add(f"<urn:page:{page_id}>", warc_record(page_id, url, payload, refers_to, date))
                if bundle.size >= bundle_bytes:
                    yield pd.DataFrame({"value": [bundle.finish()[:-4]]})
                    bundle = Bundle(frame_bytes, level)
        if bundle.index:
            yield pd.DataFrame({"value": [bundle.finish()[:-4]]})

    # The text writer puts a row's bytes into the file as they are and then the line separator: here one
    # row is one file, and the separator is the four bytes that end a seek table.
    (records.mapInPandas(pack, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", struct.pack("<I", SEEKABLE_MAGIC).decode("latin-1")).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the bundles in ``path``; a revisit has no payload of its own."""
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bundle in batch["content"]:
                for start, size in seek_table(bundle) if len(bundle) else []:
                    rows = parse_records(zstandard.ZstdDecompressor().decompress(bundle[start:start + size]))
                    yield pd.DataFrame(list(rows)).astype({"page_id": "Int64", "refers_to": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(unpack, _RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds."""
    path = work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path).drop("payload", "url")
