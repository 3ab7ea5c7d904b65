"""Word splitting and hashing shared by the text operators, on UTF-8 bytes.

Working on bytes keeps every rule exact: only A-Z are lower-cased, and every
non-ASCII character is part of a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_PLAIN = bytes.maketrans(
    bytes(range(ord("A"), ord("Z") + 1)) + _SEPARATORS,
    bytes(range(ord("a"), ord("z") + 1)) + b" " * len(_SEPARATORS),
)


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words between ASCII white space; none for a missing text."""
    return text.lower().split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters; none for a missing text."""
    return text.translate(_PLAIN).split() if text else []


class WordHashes(dict):
    """64-bit hash of each word, remembered while the table stays small."""

    LIMIT = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the values of one column stay near ``most_bytes`` per piece."""
    sizes = np.array([len(v.as_buffer()) if v.is_valid else 0 for v in batch.column(column)], dtype=np.int64)
    if not len(sizes):
        return
    piece = np.cumsum(sizes) // most_bytes
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slices(batch, column, most_bytes)


def free_name(documents: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``documents`` has a column of that name."""
    taken = {c.lower() for c in documents.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose doc_id isn't in the only column of ``ids``, with all their columns."""
    name = free_name(documents, "excluded")
    return documents.join(ids.toDF(name), F.col("doc_id") == F.col(name), "left_anti")
