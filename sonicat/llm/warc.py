"""WARC archives as seekable Zstandard bundles.

Each archive is a row of independent Zstandard frames, every one holding whole
WARC records, and ends in a seek table in a skippable frame. An index maps each
record to its archive, its frame and its place within the frame, so one record
is read by decompressing one frame. Any Zstandard tool reads the file as a
plain WARC stream.

Payloads that repeat are stored once: the other captures become revisit
records that name the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.llm.words import text_slices
from sonicat.session import StepTables, new_run_id, ship_package

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 64 << 20
#: Smaller payloads are always stored in full.
LEAST_SHARED_BYTES = 1000
#: A task reads about so many bytes of records back.
READ_BYTES = 16 << 20
LEVEL = 3

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, archive string, frame int, start int, bytes int"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, stored: int | None,
                written: str) -> bytes:
    """A response record, or a revisit of the page ``stored``; both carry the HTTP head of the full payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if stored is not None else head + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if stored is None else 'revisit'}",
             f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {written}",
             "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(url.replace("\r", "%0D").replace("\n", "%0A")))
    if stored is not None:
        lines += [f"WARC-Refers-To: {_record_id(stored)}", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload (empty for a revisit); header names in lower case."""
    head, _, rest = record.partition(b"\r\n\r\n")
    named = lambda lines: {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    headers = named(head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["content-length"])].partition(b"\r\n\r\n")
    return headers, named(http.decode().split("\r\n")[1:]), payload


class ArchiveWriter:
    """Writes one archive; ``add`` returns the frame of a record and its place there."""

    def __init__(self, target):
        self.target, self.waiting, self.size, self.table = target, [], 0, []
        self.packer = zstandard.ZstdCompressor(level=LEVEL)
        self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        if self.size and self.size + len(record) > FRAME_BYTES:
            self.end_frame()
        place = len(self.table), self.size
        self.waiting.append(record)
        self.size += len(record)
        return place

    def end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.waiting))
        self.target.write(packed)
        self.table.append((len(packed), self.size))
        self.written += len(packed)
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self.end_frame()
        body = b"".join(struct.pack("<II", *sizes) for sizes in self.table)
        body += struct.pack("<IBI", len(self.table), 0, _SEEKABLE)
        self.target.write(struct.pack("<II", _SKIPPABLE, len(body)) + body)
        self.target.close()


class ArchiveReader:
    """Reads single frames of an archive through its seek table."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        count, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError("the archive has no seek table")
        table = struct.iter_unpack("<II", source.read_at(8 * count, size - 9 - 8 * count))
        self.frames, at = [], 0
        for packed, full in table:
            self.frames.append((at, packed, full))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, full = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.source.read_at(packed, at), max_output_size=full)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record; returns the record index.

    The index has page_id, archive (a path under ``folder``), frame, start and
    bytes. ``folder`` must be storage that all executors share. The payload is
    the html in UTF-8, empty for NULL. Of equal payloads of at least
    LEAST_SHARED_BYTES, the one with the largest page_id is stored and the
    others revisit it, among them any page without an id; smaller ones are all
    stored.
    A task that runs twice writes other files; the index names those that count.
    """
    spark = pages.sparkSession
    ship_package(spark)
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root, recursive=True)
        archive = None
        for batch in text_slices(batches, "payload"):
            rows = []
            for page_id, url, payload, digest, stored in zip(*(c.to_pylist() for c in batch.columns)):
                if archive is None:
                    name = f"pages-{new_run_id()}.warc.zst"
                    archive = ArchiveWriter(store.open_output_stream(f"{root}/{name}", compression=None))
                record = warc_record(page_id, url, payload, digest, stored, written)
                rows.append((page_id, name, *archive.add(record), len(record)))
                if archive.written >= ARCHIVE_BYTES:
                    archive.close()
                    archive = None
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()))],
                ["page_id", "archive", "frame", "start", "bytes"])
        if archive is not None:
            archive.close()

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    placed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
                          F.sha1(payload).alias("digest"))
    stored = (placed.filter((F.length("payload") >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.max("page_id").alias("_stored"), F.count(F.lit(1)).alias("_times"))
              .filter("_times > 1").select("digest", "_stored"))
    other = F.when(~F.col("page_id").eqNullSafe(F.col("_stored")), F.col("_stored"))
    return placed.join(stored, "digest", "left").select(
        "page_id", "url", "payload", "digest", other.alias("stored")).mapInArrow(write, INDEX)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, read back from the archives in ``folder``.

    Returns page_id, url, record_type, refers_to (of a revisit: the page that
    holds the payload), payload_bytes and payload_digest (hexadecimal SHA-1,
    both of the full payload) and payload (NULL for a revisit).
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        for batch in batches:
            for archive, frames in zip(batch["archive"].to_pylist(), batch["frames"].to_pylist()):
                with store.open_input_file(f"{root}/{archive}") as source:
                    reader = ArchiveReader(source)
                    for frame in frames:
                        data = reader.frame(frame["frame"])
                        rows = [_row(data[r["start"]:r["start"] + r["bytes"]]) for r in frame["records"]]
                        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    ship_package(index.sparkSession)
    # The index is tiny next to the archives, so the number of tasks follows from what they read.
    size = index.agg(F.sum("bytes")).first()[0] or 0
    frames = (index.repartition(-(-size // READ_BYTES) or 1, "archive", "frame").groupBy("archive", "frame")
              .agg(F.collect_list(F.struct("start", "bytes")).alias("records"))
              .select("archive", F.array(F.struct("frame", "records")).alias("frames")))
    return frames.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                                   "payload_digest string, payload binary")


def _row(record: bytes) -> dict:
    headers, http, payload = parse_record(record)
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    revisit = headers["warc-type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {headers['warc-record-id']} doesn't match its digest")
    return {"page_id": _page_of(headers["warc-record-id"]), "url": headers.get("warc-target-uri"),
            "record_type": headers["warc-type"], "refers_to": _page_of(headers.get("warc-refers-to")),
            "payload_bytes": int(http["content-length"]), "payload_digest": digest, "payload": None if revisit else payload}


def archive_pages(pages: DataFrame, payloads: bool = True) -> DataFrame:
    """Write the pages to archives in the shared checkpoint folder, read every record back, and remove the archives.

    Returns the columns of :func:`read_archives`, with ``payloads`` or without.
    """
    steps = StepTables(pages.sparkSession)
    folder = steps.folder("archives")
    read = read_archives(steps.save(write_archives(pages, folder), "index"), folder)
    records = steps.save(read if payloads else read.drop("payload"), "records")
    steps.drop("archives")
    steps.drop("index")
    return records
