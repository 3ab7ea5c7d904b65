"""Licence notices in documents, found through their rarest words.

Every notice is a template with mandatory key phrases. A text that holds a
notice holds all words of these phrases, so the words of a text that fewest
documents of the corpus hold lead to the notices worth a look. For those, the
rarest word of every phrase gives the places where the phrase may start. Places
are kept if they lie as far apart as the template says, give or take a few
words, and only there are the phrases compared word by word.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.llm.licence_notices import NAMES, NOTICES, Notice
from sonicat.llm.words import plain_words, text_slices
from sonicat.session import ship_package

#: Words that a notice may have gained or lost between two key phrases that follow each other.
SLACK_WORDS = 10


def phrase_places(notice: Notice) -> list[tuple[int, list[bytes]]]:
    """Each key phrase as words, and the word of the notice at which it starts."""
    words, placed, start = plain_words(notice.text.encode()), [], 0
    for phrase in (plain_words(p.encode()) for p in notice.phrases):
        start = next((i for i in range(start, len(words)) if words[i:i + len(phrase)] == phrase), None)
        if start is None:
            raise ValueError(f"{notice.label}: {b' '.join(phrase).decode()!r} isn't part of the notice, or not in this order")
        placed.append((start, phrase))
    return placed


class NoticeIndex:
    """Notices by the rarest word of their key phrases, and the places of all phrase words.

    ``holders`` tells how many documents hold a word.
    """

    def __init__(self, notices: Iterable[Notice], holders: dict[str, int]):
        def rarity(word: bytes) -> tuple[int, int, bytes]:
            return holders.get(word.decode(), 0), -len(word), word

        self.notices = tuple(notices)
        self.words = [plain_words(n.text.encode()) for n in self.notices]
        self.phrases = [phrase_places(n) for n in self.notices]
        self.needed = [frozenset(w for _, phrase in placed for w in phrase) for placed in self.phrases]
        self.vocabulary = frozenset().union(*self.needed)
        self.by_rarest: dict[bytes, list[int]] = {}
        for k, needed in enumerate(self.needed):
            self.by_rarest.setdefault(min(needed, key=rarity), []).append(k)
        self.anchors = [[(rarest := min(phrase, key=rarity), phrase.index(rarest)) for _, phrase in placed]
                        for placed in self.phrases]

    def _in_step(self, k: int, starts: list[list[int]]) -> list[list[int]]:
        """Of the sorted starts of each key phrase, those from which the next phrases follow at about their distance."""
        kept = [starts[-1]]
        for p in range(len(starts) - 2, -1, -1):
            apart, later = self.phrases[k][p + 1][0] - self.phrases[k][p][0], kept[0]
            firsts = ((s, bisect_left(later, s + max(1, apart - SLACK_WORDS))) for s in starts[p])
            kept.insert(0, [s for s, i in firsts if i < len(later) and later[i] <= s + apart + SLACK_WORDS])
        return kept

    def places(self, words: list[bytes]) -> dict[int, list[int]]:
        """For each notice that stands in the text: the words at which its first key phrase starts."""
        present = self.vocabulary.intersection(words)
        sought = sorted(k for word in present & self.by_rarest.keys() for k in self.by_rarest[word] if self.needed[k] <= present)
        if not sought:
            return {}
        at: dict[bytes, list[int]] = {word: [] for k in sought for word, _ in self.anchors[k]}
        for i, word in enumerate(words):
            if word in at:
                at[word].append(i)
        out = {}
        for k in sought:
            starts = self._in_step(k, [[i - before for i in at[word] if i >= before] for word, before in self.anchors[k]])
            verified = [[s for s in found if words[s:s + len(phrase)] == phrase]
                        for found, (_, phrase) in zip(starts, self.phrases[k])]
            if found := self._in_step(k, verified)[0]:
                out[k] = found
        return out

    def likeness(self, k: int, start: int, words: list[bytes]) -> float:
        """Share of the notice's words that stand near their place around a found first phrase."""
        start -= self.phrases[k][0][0]
        near = (words[max(0, start + i - SLACK_WORDS):max(0, start + i + SLACK_WORDS + 1)] for i in range(len(self.words[k])))
        return sum(word in here for word, here in zip(self.words[k], near)) / len(self.words[k])


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))


def word_holders(documents: DataFrame, words: Iterable[str]) -> dict[str, int]:
    """For each of a fixed list of words: how many documents hold it."""
    wanted = {w.encode() for w in words}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in text_slices(batches):
            for text in batch["text"]:
                total.update(wanted.intersection(plain_words(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array([w.decode() for w in total], pa.string()), pa.array(list(total.values()), pa.int64())],
            ["word", "holders"])

    counted = _texts(documents).mapInArrow(count, "word string, holders long").groupBy("word").agg(F.sum("holders"))
    return {r[0]: r[1] for r in counted.collect()}


def find_licences(documents: DataFrame, names: Iterable[Notice] = NAMES,
                  notices: Iterable[Notice] = NOTICES) -> DataFrame:
    """The licences that each row of ``documents`` (doc_id, text) mentions.

    Returns doc_id, n_words; n_named, first_named and last_named: how often
    licence names stand in the text, and at which words the first and last one
    start (NULL without any); named and found: the labels of the names, and
    those of names and notices together; score: the largest share of a found
    notice's words that stand near their place, 0 without any. Words are runs of
    letters, digits and non-ASCII characters, A-Z lower-cased. A NULL or empty
    text has none. Repeated rows give repeated results.
    """
    spark = documents.sparkSession
    ship_package(spark)
    names, every = tuple(names), (*names, *notices)
    holders = word_holders(documents, {w.decode() for n in every for _, phrase in phrase_places(n) for w in phrase})
    shared = spark.sparkContext.broadcast(NoticeIndex(every, holders))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = plain_words(text.as_py())
                places = index.places(words)
                named = sorted(s for k, starts in places.items() if k < len(names) for s in starts)
                score = max((index.likeness(k, s, words) for k, starts in places.items() for s in starts), default=0.0)
                rows.append({
                    "doc_id": doc_id, "n_words": len(words), "n_named": len(named),
                    "first_named": named[0] if named else None, "last_named": named[-1] if named else None,
                    "named": sorted({index.notices[k].label for k in places if k < len(names)}),
                    "found": sorted({index.notices[k].label for k in places}), "score": score})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_named", pa.int64()),
                        ("first_named", pa.int64()), ("last_named", pa.int64()), ("named", pa.list_(pa.string())),
                        ("found", pa.list_(pa.string())), ("score", pa.float64())])
    return _texts(documents).mapInArrow(
        find, "doc_id long, n_words long, n_named long, first_named long, last_named long, named array<string>, "
              "found array<string>, score double")
