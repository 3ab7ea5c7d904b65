"""Finding benchmark text in training documents, and removing it.

Every run of ``width`` words of a benchmark item is a window. A document word
is hit when it lies inside an occurrence of a window. The windows form a hash
set that every task holds; documents are read once and never shuffled. A
benchmark larger than ``BLOCK_BYTES`` is split into blocks of that size, each
of which passes over the documents in turn, so what is broadcast stays bounded.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.llm.jaccard_join import shingle_hashes
from sonicat.llm.words import plain_words, text_slices, without_ids
from sonicat.session import StepTables, ship_package

WINDOW_WORDS = 13
LEAST_PERCENT = 5
BLOCK_BYTES = 4 << 20

_FOUND = "doc_id long, n_words long, spans array<struct<start:int,end:int>>, items array<string>"
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class _Vocabulary(dict):
    """Numbers the words of the benchmark from 1; every other word is 0."""

    def __missing__(self, word: bytes) -> int:
        return 0

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class WindowSet:
    """The windows of some benchmark items, by length, with the items that hold each."""

    FILTER_BITS = 20

    def __init__(self, items: Iterable[tuple[str, bytes | None]], width: int):
        self.vocabulary, holders = _Vocabulary(), {}
        for item, text in items:
            words = plain_words(text)
            for word in words:
                self.vocabulary.setdefault(word, len(self.vocabulary) + 1)
            numbers = self.vocabulary.of(words).tolist()
            size = min(len(numbers), width)
            for k in range(len(numbers) - size + 1 if size else 0):
                holders.setdefault(size, {}).setdefault(tuple(numbers[k:k + size]), set()).add(item)
        self.by_size = {}
        for size, found in holders.items():
            windows = np.array(list(found), np.uint64)
            hashes = np.array([shingle_hashes(row, size)[0] for row in windows], np.uint64)
            order = np.argsort(hashes)
            seen = np.zeros(1 << self.FILTER_BITS, bool)
            seen[hashes >> np.uint64(64 - self.FILTER_BITS)] = True
            names = list(found.values())
            self.by_size[size] = (hashes[order], windows[order], [names[k] for k in order], seen)

    def occurrences(self, numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[set[str]]]]:
        """For each window length: the places where a window stands, which one, and the holders of all windows."""
        for size, (hashes, windows, names, seen) in self.by_size.items():
            if len(numbers) < size:
                continue
            here = shingle_hashes(numbers, size)
            at = np.flatnonzero(seen[here >> np.uint64(64 - self.FILTER_BITS)])
            which = np.minimum(np.searchsorted(hashes, here[at]), len(hashes) - 1)
            same = (numbers[at[:, None] + np.arange(size)] == windows[which]).all(axis=1)
            yield size, at[same], which[same], names


def _search(windows, carry_text: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the occurrences of one block of windows to the spans and items found so far."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: WindowSet = windows.value
        for batch in text_slices(batches):
            rows = [known.vocabulary.of(plain_words(t.as_py())) for t in batch["text"]]
            sizes = np.array([len(r) for r in rows], np.int64)
            starts = np.cumsum(sizes + 1) - sizes - 1
            numbers = np.zeros(int((sizes + 1).sum()), np.uint64)
            for start, row in zip(starts, rows):
                numbers[start:start + len(row)] = row
            edges = np.zeros(len(numbers) + 1, np.int32)
            items = [set(x.as_py() or ()) for x in batch["items"]]
            for start, spans in zip(starts, batch["spans"].to_pylist()):
                for span in spans or ():
                    edges[start + span["start"]] += 1
                    edges[start + span["end"]] -= 1
            for size, at, which, names in known.occurrences(numbers):
                np.add.at(edges, at, 1)
                np.add.at(edges, at + size, -1)
                owners = np.searchsorted(starts, at, "right") - 1
                for owner, window in {*zip(owners.tolist(), which.tolist())}:
                    items[owner] |= names[window]
            hit = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
            first, last = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
            owners = np.searchsorted(starts, first, "right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array((first - starts[owners]).astype(np.int32)), pa.array((last - starts[owners]).astype(np.int32))],
                ["start", "end"])
            offsets = pa.array(np.searchsorted(owners, np.arange(len(rows) + 1)).astype(np.int32))
            out = [batch["doc_id"], pa.array(sizes), pa.ListArray.from_arrays(offsets, spans),
                   pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
            names = ["doc_id", "n_words", "spans", "items"]
            yield pa.RecordBatch.from_arrays(out + [batch["text"]] * carry_text, names + ["text"] * carry_text)

    return search


def find_contamination(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                       least_percent: int = LEAST_PERCENT) -> DataFrame:
    """What each row of ``documents`` (doc_id, text) shares with ``benchmark`` (item_id, text).

    Returns doc_id, n_words, spans (hit words, as [start, end) of word numbers
    from 0), items (sorted ids of the items with occurring windows), n_hit and
    contaminated (some word is hit, and at least ``least_percent`` of all).
    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased. An item with fewer words than ``width`` is one window; one
    without words, or without an id, is ignored. A NULL or empty document has
    no words and is clean. Repeated documents give repeated rows; repeated
    items count once.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             F.col("text").cast("binary").alias("text")).filter("item_id IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    found = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"),
                             F.lit(None).cast("array<struct<start:int,end:int>>").alias("spans"),
                             F.lit(None).cast("array<string>").alias("items"))
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        windows = spark.sparkContext.broadcast(
            WindowSet(((r.item_id, None if r.text is None else bytes(r.text)) for r in block), width))
        last = k == blocks - 1
        found = found.mapInArrow(_search(windows, not last), _FOUND + ("" if last else ", text binary"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * least_percent))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                      least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    bad = find_contamination(documents, benchmark, width, least_percent).filter("contaminated")
    return without_ids(documents, StepTables(documents.sparkSession).save(bad.select("doc_id"), "contaminated"))


def cut_contaminated_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """A text without the words of the given spans; what stands between kept words stays."""
    words = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, text[at:]])
