"""Ranking documents for short texts by the words they share, with dense matrix products.

A term's weight falls with the number of documents that hold it; a document's
impact for a term grows with the term's count there and falls with the
document's length. All scores are integers. Items are cut into tiles with a
vocabulary of their own, documents into tiles of impacts for that vocabulary,
and one BLAS product scores a tile of items against a tile of documents. It
runs in float64 and stays exact, since no sum in it can reach 2^53.

Documents are read twice, once for the statistics and once for the scores, and
never shuffled: each task returns the best documents that it saw for each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sonicat.llm.words import plain_words, text_slices
from sonicat.session import ship_package

BEST = 20
BLOCK_BYTES = 512 << 10
TILE_CELLS = 1 << 18
TILE_DOCUMENTS = 1024
MOST_IMPACT = 10**6
MOST_WEIGHT = (2**53 - 1) // MOST_IMPACT

_DOCUMENTS, _TERMS = -1, -2


class Vocabulary(dict):
    """Numbers the words of some items from 0; every other word is -1."""

    def __missing__(self, word: bytes) -> int:
        return -1

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def postings(self, texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of words in each text; then text, word and count of each known word in each text."""
        rows = [self.of(plain_words(t)) for t in texts]
        sizes = np.array([len(r) for r in rows], np.int64)
        words = np.concatenate([*rows, np.zeros(0, np.int64)])
        owners = np.repeat(np.arange(len(rows)), sizes)
        keys, counts = np.unique((owners * len(self) + words)[words >= 0], return_counts=True)
        return sizes, keys // max(1, len(self)), keys % max(1, len(self)), counts


class ItemTile:
    """Some items, the words they hold, and the weight of each word in each item."""

    def __init__(self, items: list[int], terms: list[Counter], weight: np.ndarray):
        self.items = np.array(items)
        self.words = np.array(sorted(set().union(*terms)), np.int64)
        column = {word: k for k, word in enumerate(self.words.tolist())}
        left = np.zeros((len(items), len(self.words)), np.int64)
        for row, counts in enumerate(terms):
            for word, n in counts.items():
                left[row, column[word]] = n * weight[word]
        self.parts = []
        while not self.parts or left.any():
            part = np.clip(MOST_WEIGHT - (np.cumsum(left, axis=1) - left), 0, left)
            self.parts.append(part.astype(np.float64))
            left -= part

    def scores(self, impacts: np.ndarray) -> np.ndarray:
        """Items by documents, from impacts of documents by words. Each part's sums stay below 2^53."""
        return sum((part @ impacts.T).astype(np.int64) for part in self.parts)


def item_tiles(items: list[Counter], weight: np.ndarray) -> list[ItemTile]:
    """Tiles of neighbouring items, with ``TILE_CELLS`` weights at most or a single item."""
    tiles, start, words = [], 0, set()
    for k, terms in enumerate(items):
        words |= terms.keys()
        if k > start and (k + 1 - start) * len(words) > TILE_CELLS:
            tiles.append((start, k))
            start, words = k, set(terms)
    tiles.append((start, len(items)))
    return [ItemTile(list(range(a, b)), items[a:b], weight) for a, b in tiles]


def merge_best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by ascending id. All that tie with the last place are compared."""
    if len(scores) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[scores >= floor], ids[scores >= floor]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _statistics(vocabulary: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many documents of a partition have words, how many words they have, and how many hold each known word."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Vocabulary = vocabulary.value
        held, documents, terms = np.zeros(len(known), np.int64), 0, 0
        for batch in text_slices(batches):
            sizes, _, words, _ = known.postings(t.as_py() for t in batch["text"])
            held += np.bincount(words, minlength=len(known))
            documents, terms = documents + int((sizes > 0).sum()), terms + int(sizes.sum())
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, [_DOCUMENTS, _TERMS])),
                                          pa.array(np.append(held[found], [documents, terms]))], ["word", "n"])

    return count


def _rank(vocabulary: Broadcast, tiles: Broadcast, names: pa.Array, documents: int, terms: int,
          k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of a partition for each item."""

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Vocabulary = vocabulary.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(names)
        column = np.full((len(tiles.value), len(known)), -1)
        for number, tile in enumerate(tiles.value):
            column[number, tile.words] = np.arange(len(tile.words))
        for piece in text_slices(batches):
            for start in range(0, len(piece), TILE_DOCUMENTS):
                batch = piece.slice(start, TILE_DOCUMENTS)
                sizes, owners, words, counts = known.postings(t.as_py() for t in batch["text"])
                length = np.array([75 + 25 * n * documents // terms for n in sizes.tolist()], np.int64)
                impact = 1000 * MOST_IMPACT * counts // (1000 * counts + 12 * length[owners])
                ids = batch["doc_id"].to_numpy(zero_copy_only=False)
                for number, tile in enumerate(tiles.value):
                    at = column[number, words]
                    impacts = np.zeros((len(batch), len(tile.words)))
                    impacts[owners[at >= 0], at[at >= 0]] = impact[at >= 0]
                    for item, row in zip(tile.items.tolist(), tile.scores(impacts)):
                        scores, held = best[item]
                        found = np.flatnonzero(row >= (scores[-1] if len(scores) == k else 1))
                        if len(found):
                            best[item] = merge_best(np.append(scores, row[found]), np.append(held, ids[found]), k)
        items = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(items)), pa.array(np.concatenate([b[1] for b in best])),
             pa.array(np.concatenate([b[0] for b in best]))], ["item_id", "doc_id", "score"])

    return rank


def rank_documents(documents: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best rows of ``documents`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, for scores above 0 only;
    equal scores come by ascending doc_id. Words are runs of letters, digits
    and non-ASCII characters, A-Z lower-cased. A missing text has no words, and
    a document without words plays no part. One without an id counts in the
    statistics and is not ranked. Repeated documents rank one by one. Items
    without an id or words get no rows; different texts of one item_id are read
    as one text, equal ones once. Other columns play no part.

    Items beyond ``BLOCK_BYTES`` of text are taken in blocks, each of which
    reads the documents twice, so what a task holds stays bounded.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    kind = items.schema["item_id"].dataType
    texts = items.select("item_id", F.col("text").cast("binary").alias("text")).dropna().distinct()
    blocks = -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES)
    found = spark.createDataFrame([], f"item_id {kind.simpleString()}, doc_id long, score long")
    for number in range(blocks):
        block = texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).sort("item_id", "text").collect()
        counts: dict = {}
        for row in block:
            counts.setdefault(row.item_id, Counter()).update(plain_words(bytes(row.text)))
        known = Vocabulary((word, n) for n, word in enumerate(sorted(set().union(*counts.values()))))
        if not known:
            continue
        vocabulary = spark.sparkContext.broadcast(known)
        held = dict(rows.select("text").mapInArrow(_statistics(vocabulary), "word long, n long")
                    .groupBy("word").agg(F.sum("n")).collect())
        total = held.get(_DOCUMENTS, 0)
        if not total:
            continue
        weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * held.get(n, 0) + 1)))
                           for n in range(len(known))], np.int64)
        numbered = [Counter({known[word]: n for word, n in terms.items()}) for terms in counts.values()]
        tiles = spark.sparkContext.broadcast(item_tiles(numbered, weight))
        names = pa.array(list(counts), to_arrow_type(kind))
        ranked = rows.filter("doc_id IS NOT NULL").mapInArrow(
            _rank(vocabulary, tiles, names, total, held[_TERMS], k), found.schema)
        found = found.unionByName(ranked)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
