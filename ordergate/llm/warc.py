"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A bundle ends with an index
frame, which maps record identifiers to a frame and an offset in it, and with the seek table
of the seekable Zstandard format, which gives every frame's size.  A reader fetches the end
of the file, then the one frame that holds a record.  Any Zstandard tool can unpack a bundle
from front to back: it skips both extra frames.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm.storage import stored

#: Magic numbers of the Zstandard formats: skippable frames for the index and the seek
#: table, and the seek table's last four bytes.
INDEX_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, b"\xb1\xea\x92\x8f"
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 16 << 20
NAME = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *[f"{k}: {v}" for k, v in fields.items() if v is not None], "", ""]).encode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record of another page's equal payload."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{NAME}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<{NAME}{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


@dataclass
class Record:
    """One record read back; payload_bytes is the full payload's size, of a revisit too."""

    page_id: int | None
    record_type: str
    refers_to: int | None
    digest: str
    payload_bytes: int
    payload: bytes


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page(name: str | None) -> int | None:
    number = name[len(NAME) + 1 : -1] if name else ""
    return int(number) if number else None


def parse_record(data: bytes, at: int = 0) -> tuple[Record, int]:
    """The record that starts at an offset, and the offset after it."""
    body = data.index(b"\r\n\r\n", at) + 4
    fields = _fields(data[at : body - 4])
    end = body + int(fields["Content-Length"])
    payload = data.index(b"\r\n\r\n", body) + 4
    size = int(_fields(data[body : payload - 4])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    record = Record(_page(fields["WARC-Record-ID"]), fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), digest, size, data[payload:end])
    return record, end + 4


class BundleWriter:
    """Collects records into frames; ``close`` gives the bundle without its last four bytes."""

    def __init__(self) -> None:
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[bytes, int]] = []
        self.index: list[tuple[int | None, int, int]] = []
        self.open = bytearray()
        self.raw_bytes = 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.index.append((page_id, len(self.frames), len(self.open)))
        self.open += record
        self.raw_bytes += len(record)
        if len(self.open) >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        if self.open:
            self.frames.append((self.compressor.compress(bytes(self.open)), len(self.open)))
            self.open = bytearray()

    def close(self) -> bytes:
        self._end_frame()
        index = self.compressor.compress(json.dumps(self.index).encode())
        self.frames.append((struct.pack("<II", INDEX_MAGIC, len(index)) + index, 0))
        sizes = b"".join(struct.pack("<II", len(data), raw) for data, raw in self.frames)
        table = struct.pack("<II", TABLE_MAGIC, len(sizes) + 9) + sizes + struct.pack("<IB", len(self.frames), 0)
        return b"".join([data for data, _ in self.frames]) + table


class BundleReader:
    """Reads a bundle through ``read(offset, length)``, so that only the needed parts are fetched."""

    def __init__(self, read: Callable[[int, int], bytes], size: int):
        count, _, magic = struct.unpack("<IB4s", read(size - 9, 9))
        if magic != FOOTER_MAGIC:
            raise ValueError("no seek table at the end of the file")
        table = read(size - 9 - 8 * count, 8 * count)
        self.read, self.frames, at = read, [], 0
        for i in range(count):
            length, raw = struct.unpack_from("<II", table, 8 * i)
            self.frames.append((at, length, raw))
            at += length

    def frame(self, number: int) -> bytes:
        at, length, raw = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.read(at, length), max_output_size=raw)

    def index(self) -> list[tuple[int | None, int, int]]:
        """(record identifier, frame, offset in the frame) of every record."""
        at, length, _ = self.frames[-1]
        return [tuple(x) for x in json.loads(zstandard.ZstdDecompressor().decompress(self.read(at, length)[8:]))]

    def record(self, page_id: int | None) -> Record:
        """The first record of a page; only its frame is decompressed."""
        for name, frame, offset in self.index():
            if name == page_id:
                return parse_record(self.frame(frame), offset)[0]
        raise KeyError(page_id)

    def records(self) -> Iterator[Record]:
        for number in range(len(self.frames) - 1):
            data, at = self.frame(number), 0
            while at < len(data):
                record, at = parse_record(data, at)
                yield record


def bundles(pages: Iterable[tuple[int | None, str | None, bytes, int | None]], date: str) -> Iterator[bytes]:
    """Bundles of records, each of about BUNDLE_BYTES before compression."""
    writer = BundleWriter()
    for page_id, url, payload, refers_to in pages:
        writer.add(page_id, make_record(page_id, url, payload, refers_to, date))
        if writer.raw_bytes >= BUNDLE_BYTES:
            yield writer.close()
            writer = BundleWriter()
    if writer.index:
        yield writer.close()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: datetime | None = None) -> None:
    """Archive pages (page_id, url, html) as bundles in a new folder.

    Of equal payloads with at least ``least_bytes`` bytes, the one with the smallest page_id is
    stored as a response and the others as revisits that refer to it; all smaller ones are
    responses.  Null html is an empty payload.  Rows that repeat that smallest page_id are
    responses too, and so are rows without a page_id.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    repeated = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Stored, so that Spark may send it to every task if it is small, and split hot payloads if not.
    repeated = stored(repeated.where("n > 1").select("digest", "first"), "repeated-payloads")
    sources = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))

    def archive(batches):
        pages = (
            (None if pd.isna(page_id) else int(page_id), url, payload, None if pd.isna(first) else int(first))
            for batch in batches
            for page_id, url, payload, first in batch.itertuples(index=False)
        )
        for bundle in bundles(pages, stamp):
            yield pd.DataFrame({"bundle": [bundle]})

    # The text writer puts bytes through unchanged to any file system Spark knows.  It ends each
    # line with the separator, here the seek table's magic number; one line makes one file.
    lines = sources.mapInPandas(archive, "bundle binary").select(F.col("bundle").cast("string").alias("value"))
    magic = FOOTER_MAGIC.decode("latin-1")
    lines.write.option("lineSep", magic).option("encoding", "ISO-8859-1").option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the bundles in a folder; a response's digest is computed from its payload."""

    def read(batches):
        for batch in batches:
            for content in batch["content"]:
                if not content:
                    continue
                reader = BundleReader(lambda at, length, content=content: content[at : at + length], len(content))
                rows = [
                    (r.page_id, r.payload_bytes, payload_digest(r.payload) if r.record_type == "response" else r.digest, r.record_type, r.refers_to, r.payload)
                    for r in reader.records()
                ]
                frame = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, schema)
