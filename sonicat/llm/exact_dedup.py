"""Documents of equal text, found through counting quotient filters.

Texts are equal when they are the same bytes after lower-casing A-Z. Every
text gets a 64-bit fingerprint. Each partition counts its fingerprints in
quotient filters, one per range of the fingerprint space; the filters of a
range merge without loss, since each keeps whole fingerprints in sorted order.
What is left of a merged range is a bitmap of the fingerprints that were
counted more than once. Only texts that hit it are compared byte by byte, by
grouping them: each task first collapses its own copies, so a text that a third
of all documents share moves once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.llm.words import text_slices
from sonicat.session import StepTables, ship_package

RANGE_ROWS = 1 << 20
LEAST_RANGE_BITS = 8
MOST_BITMAP_BITS = 29

_TEXTS = "doc_id long, fingerprint long, text_sha256 string"
_FILTERS = "range int, size long, quotient_bits int, occupied binary, run_ends binary, remainders binary, counts binary"


class QuotientFilter:
    """Counts 64-bit fingerprints that share their ``range_bits`` highest bits.

    The bits after these are split in two. The quotient is not stored: a bit in
    ``occupied`` says that it has a run of remainders, and a bit in ``run_ends``
    where that run stops. Remainders are sorted within a run, so the slots read
    from first to last give the fingerprints in ascending order.
    """

    def __init__(self, range_bits: int, quotient_bits: int, occupied: np.ndarray, run_ends: np.ndarray,
                 remainders: np.ndarray, counts: np.ndarray):
        self.range_bits, self.quotient_bits = range_bits, quotient_bits
        self.occupied, self.run_ends, self.remainders, self.counts = occupied, run_ends, remainders, counts

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray, range_bits: int) -> QuotientFilter:
        """A filter of distinct, ascending fingerprints of one range, with about one slot per quotient."""
        quotient_bits = max(1, int(len(fingerprints)).bit_length())
        body = fingerprints << np.uint64(range_bits)
        quotients = body >> np.uint64(64 - quotient_bits)
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        run_ends = np.ones(len(fingerprints), bool)
        run_ends[:-1] = quotients[1:] != quotients[:-1]
        remainders = (body << np.uint64(quotient_bits)) >> np.uint64(quotient_bits + range_bits)
        return cls(range_bits, quotient_bits, occupied, run_ends, remainders, counts)

    def fingerprints(self, number: int) -> np.ndarray:
        """All fingerprints, ascending; ``number`` is the range they belong to."""
        runs = np.cumsum(self.run_ends) - self.run_ends
        quotients = np.flatnonzero(self.occupied).astype(np.uint64)[runs]
        high = np.uint64(number << (64 - self.range_bits)) if self.range_bits else np.uint64(0)
        return high | (quotients << np.uint64(64 - self.range_bits - self.quotient_bits)) | self.remainders

    def pack(self) -> tuple[int, int, bytes, bytes, bytes, bytes]:
        """Size, quotient bits and the four arrays; remainders and counts keep only the bytes that they need."""
        wide = -(-(64 - self.range_bits - self.quotient_bits) // 8)
        slots = self.remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :wide]
        counts = self.counts.astype(np.min_scalar_type(int(self.counts.max(initial=0))))
        return (len(self.remainders), self.quotient_bits, np.packbits(self.occupied).tobytes(),
                np.packbits(self.run_ends).tobytes(), slots.tobytes(), counts.tobytes())

    @classmethod
    def unpack(cls, range_bits: int, size: int, quotient_bits: int, occupied: bytes, run_ends: bytes,
               remainders: bytes, counts: bytes) -> QuotientFilter:
        slots = np.zeros((size, 8), np.uint8)
        slots[:, :len(remainders) // size] = np.frombuffer(remainders, np.uint8).reshape(size, -1)
        return cls(range_bits, quotient_bits,
                   np.unpackbits(np.frombuffer(occupied, np.uint8), count=1 << quotient_bits).astype(bool),
                   np.unpackbits(np.frombuffer(run_ends, np.uint8), count=size).astype(bool),
                   slots.view("<u8").ravel(),
                   np.frombuffer(counts, f"u{len(counts) // size}").astype(np.int64))


def merge_counts(fingerprints: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted lists of fingerprints as one, each once, with the sum of its counts."""
    together, numbers = np.concatenate(fingerprints), np.concatenate(counts)
    order = np.argsort(together, kind="stable")
    together = together[order]
    first = np.flatnonzero(np.concatenate([[True], together[1:] != together[:-1]]))
    return together[first], np.add.reduceat(numbers[order], first)


def _normalised(text: pa.Scalar) -> bytes:
    return text.as_py().lower() if text.is_valid else b""


def _fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = [_normalised(t) for t in batch["text"]]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(hashes.view(np.int64)), pa.array([hashlib.sha256(t).hexdigest() for t in texts])],
            ["doc_id", "fingerprint", "text_sha256"])


def _count(range_bits: int, most: int = 4 * RANGE_ROWS) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the fingerprints of a partition; a filter per range is written for every ``most`` rows or so."""

    def filters(hashes: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(hashes), return_counts=True)
        numbers = found >> np.uint64(64 - range_bits)
        starts = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]]))
        rows = [(int(numbers[a]), *QuotientFilter.of(found[a:b], counts[a:b], range_bits).pack())
                for a, b in zip(starts, [*starts[1:], len(found)])]
        kinds = [pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          [c.split()[0] for c in _FILTERS.split(", ")])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64))
            size += len(held[-1])
            if size >= most:
                yield filters(held)
                held, size = [], 0
        if size:
            yield filters(held)

    return count


def _merge(range_bits: int, bitmap_bits: int) -> Callable[[pa.Table], pa.Table]:
    """All filters of one range as the piece of the bitmap that marks its repeated fingerprints."""

    def merge(filters: pa.Table) -> pa.Table:
        number = filters["range"][0].as_py()
        unpacked = [QuotientFilter.unpack(range_bits, *row.values()) for row in filters.drop(["range"]).to_pylist()]
        found, counts = merge_counts([f.fingerprints(number) for f in unpacked], [f.counts for f in unpacked])
        piece = np.zeros(1 << (bitmap_bits - range_bits), bool)
        piece[((found[counts > 1] << np.uint64(range_bits)) >> np.uint64(range_bits + 64 - bitmap_bits))] = True
        return pa.table({"range": pa.array([number], pa.int32()), "bits": [np.packbits(piece).tobytes()]})

    return merge


class RepeatedPrints:
    """The bitmap of repeated fingerprints, as every task holds it."""

    def __init__(self, bitmap: Broadcast, bits: int):
        self.bitmap, self.bits = bitmap, bits

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - self.bits)
        return (self.bitmap.value[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 > 0

    def mark(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Say of each row whether its fingerprint is marked."""
        for batch in batches:
            hits = self.hold(batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hits)], [*batch.schema.names, "marked"])

    def texts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The marked texts, each once per slice of a batch, with their number and largest id."""
        for batch in text_slices(batches):
            rows = [_normalised(t) for t in batch["text"]]
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, rows), np.uint64, len(rows))
            groups: dict[bytes, tuple[int | None, int]] = {}
            for k in np.flatnonzero(self.hold(hashes)).tolist():
                doc, (top, size) = batch["doc_id"][k].as_py(), groups.get(rows[k], (None, 0))
                groups[rows[k]] = max((d for d in (doc, top) if d is not None), default=None), size + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(groups), pa.binary()), pa.array([g[0] for g in groups.values()], pa.int64()),
                 pa.array([g[1] for g in groups.values()], pa.int64())], ["text", "keep_id", "group_size"])


def group_copies(documents: DataFrame) -> DataFrame:
    """The group of equal texts that each row of ``documents`` (doc_id, text) belongs to.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size (its
    rows), kept (this row has that id) and text_sha256 (lower-case hex digest
    of the lower-cased text). A missing text counts as an empty one. A row
    without an id is never kept while another row of its group has one.
    Repeated rows count each time and give equal results. Other columns play
    no part. An empty table gives an empty result.

    The bitmap has 16 bits per document, 2^29 (64 MB) at most. Beyond that, more
    texts that stand alone are compared; the result is the same.
    """
    spark = documents.sparkSession
    ship_package(spark)
    steps = StepTables(spark)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    prints = steps.save(rows.mapInArrow(_fingerprint, _TEXTS), "fingerprints")
    size = max(1, prints.count())
    range_bits = max(LEAST_RANGE_BITS, (size // RANGE_ROWS).bit_length())
    bitmap_bits = max(range_bits + 3, min(MOST_BITMAP_BITS, size.bit_length() + 4))
    filters = prints.select("fingerprint").mapInArrow(_count(range_bits), _FILTERS)
    pieces = filters.groupBy("range").applyInArrow(_merge(range_bits, bitmap_bits), "range int, bits binary")
    bits = np.zeros((1 << range_bits, 1 << (bitmap_bits - range_bits - 3)), np.uint8)
    for number, piece in pieces.toLocalIterator():
        bits[number] = np.frombuffer(piece, np.uint8)
    repeated = RepeatedPrints(spark.sparkContext.broadcast(bits.ravel()), bitmap_bits)

    copies = (rows.mapInArrow(repeated.texts, "text binary, keep_id long, group_size long")
              .groupBy("text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    groups = steps.save(copies.filter("group_size > 1").select(
        F.sha2("text", 256).alias("_digest"), "keep_id", "group_size"), "groups")
    marked = prints.mapInArrow(repeated.mark, _TEXTS + ", marked boolean")
    grouped = marked.filter("marked").join(groups, F.col("text_sha256") == F.col("_digest"), "left")
    alone = marked.filter("NOT marked").select("*", F.lit(None).cast("long").alias("keep_id"),
                                               F.lit(None).cast("long").alias("group_size"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return grouped.drop("_digest").unionByName(alone).select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
