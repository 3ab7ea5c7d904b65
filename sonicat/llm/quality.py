"""Document quality on graded ratings: ordinal regression over hashed text.

One weight per hashed feature gives a document a score; ordered thresholds cut
the scores into grades. The chance of a grade above k is the logistic function
of score minus threshold k. Features are the words, their shapes (``Ab1!``),
and how often a word repeats the one before it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.llm.words import plain_words, text_slices
from sonicat.session import ship_package

#: The model is fitted on at most so many rated documents, those of the smallest hashed ids.
MOST_RATED = 8192
FEATURE_BITS = 18
#: Features below this number are words, those from it on shapes.
SHAPES = (1 << FEATURE_BITS) - (1 << 12)
#: Value of a word that occurs, however often; shapes count by their share of the text.
PRESENT = 0.3
#: A feature takes part if it is so many standard errors more frequent on one side of a threshold than on the other.
LEAST_SIGNIFICANCE = 4.0
STEPS = 120
#: Fitting goes through the features in pieces of this length, so that it needs little memory beside them.
PIECE = 1 << 18
LEAST_CHANCE = 0.7

_CLASSES = bytes.maketrans(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)),
                           b"0" * 10 + b"A" * 26 + b"a" * (26 + 128))
_RUN = re.compile(rb"(.)\1+", re.S)


class _Features(dict):
    """Each written word as three hashed features: its plain form, its first four bytes and its shape."""

    def __missing__(self, word: bytes) -> tuple[int, int, int]:
        if len(self) > 1_000_000:
            self.clear()
        plain = b" ".join(plain_words(word))
        shape = _RUN.sub(rb"\1", word.translate(_CLASSES))[:12]
        value = self[word] = (xxhash.xxh3_64_intdigest(plain) % SHAPES,
                              xxhash.xxh3_64_intdigest(plain[:4], 1) % SHAPES,
                              SHAPES + xxhash.xxh3_64_intdigest(shape) % ((1 << FEATURE_BITS) - 2 - SHAPES))
        return value

    def of(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers and values; the last feature is present in every text, the one before counts repeats."""
        words = text.split() if text else []
        last = (1 << FEATURE_BITS) - 1
        if not words:
            return np.array([last], np.int32), np.ones(1, np.float32)
        both = np.array([self[w] for w in words], np.int64)
        slots, counts = np.unique(both, return_counts=True)
        repeats = sum(a == b for a, b in zip(words, words[1:]))
        shares = np.sqrt(np.array([*counts, repeats, len(words)]) / len(words))
        shares[:-2] = np.where(slots < SHAPES, PRESENT, shares[:-2])
        return np.array([*slots, last - 1, last], np.int32), shares.astype(np.float32)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class OrdinalModel:
    """weights of the features; thresholds between grades, in rising order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each document and threshold k: the chance of a grade above k."""
        scores = np.add.reduceat(self.weights[slots] * values, starts)
        return _logistic(scores[:, None] - self.thresholds)


def _pieces(length: int) -> list[slice]:
    return [slice(k, k + PIECE) for k in range(0, length, PIECE)]


def _times_seen(slots: np.ndarray, taken: np.ndarray | None = None) -> np.ndarray:
    """How often each feature occurs, in all of ``slots`` or where ``taken`` is true."""
    seen = np.zeros(1 << FEATURE_BITS, np.int64)
    for piece in _pieces(len(slots)):
        seen += np.bincount(slots[piece] if taken is None else slots[piece][taken[piece]], minlength=len(seen))
    return seen


def telling_features(slots: np.ndarray, owners: np.ndarray, grades: np.ndarray, n_grades: int) -> np.ndarray:
    """Which features occur with clearly different frequency below and above some threshold."""
    total, everywhere = _times_seen(slots), len(grades)
    telling = total == everywhere
    telling[SHAPES:] = total[SHAPES:] > 0
    for k in range(n_grades - 1):
        above = grades > k
        n, seen = above.sum(), _times_seen(slots, above[owners])
        share = total / everywhere
        error = np.sqrt(np.maximum(share * (1 - share), 1 / everywhere) * n * (everywhere - n) / everywhere)
        telling |= (total > 0) & (np.abs(seen - share * n) >= LEAST_SIGNIFICANCE * np.maximum(error, 1e-9))
    return telling


def fit_ordinal(slots: np.ndarray, values: np.ndarray, starts: np.ndarray, grades: np.ndarray, n_grades: int,
                steps: int = STEPS, rate: float = 0.2, decay: float = 1e-4) -> OrdinalModel:
    """Fit by gradient steps on the likelihood of all given grades (0 to n_grades - 1)."""
    owners = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff([*starts, len(slots)]))
    useful = telling_features(slots, owners, grades, n_grades)[slots]
    slots, values, owners = slots[useful], values[useful], owners[useful]
    cuts = n_grades - 1
    # The first threshold, then the logarithms of the gaps to the next ones.
    params = np.concatenate([np.zeros(1 << FEATURE_BITS), [-1.0], np.zeros(cuts - 1)])
    first, second = np.zeros_like(params), np.zeros_like(params)
    size = 1 << FEATURE_BITS
    rows = np.arange(len(grades))
    pieces = _pieces(len(slots))
    for step in range(1, steps + 1):
        gaps = np.exp(params[size + 1:])
        thresholds = params[size] + np.concatenate([[0.0], np.cumsum(gaps)])
        scores = np.zeros(len(starts))
        for piece in pieces:
            np.add.at(scores, owners[piece], params[slots[piece]] * values[piece])
        below = np.concatenate([np.zeros((len(grades), 1)), _logistic(thresholds - scores[:, None]),
                                np.ones((len(grades), 1))], axis=1)
        slope = below * (1 - below)
        upper, lower = slope[rows, grades + 1], slope[rows, grades]
        chance = np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-12)
        by_cut = np.zeros(cuts + 2)
        np.add.at(by_cut, grades + 1, upper / chance)
        np.add.at(by_cut, grades, -lower / chance)
        by_cut = by_cut[1:-1]
        tail = np.cumsum(by_cut[::-1])[::-1]
        weights, pull = np.zeros(size), (lower - upper) / chance
        for piece in pieces:
            np.add.at(weights, slots[piece], values[piece] * pull[owners[piece]])
        up = np.concatenate([weights, [tail[0]], tail[1:] * gaps]) / len(grades)
        up[:size] -= decay * params[:size]
        first = 0.9 * first + 0.1 * up
        second = 0.999 * second + 0.001 * up * up
        params += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    thresholds = params[size] + np.concatenate([[0.0], np.cumsum(np.exp(params[size + 1:]))])
    return OrdinalModel(params[:size].astype(np.float32), thresholds)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))


def fit_quality(documents: DataFrame, ratings: DataFrame, most_rated: int = MOST_RATED) -> OrdinalModel | None:
    """Fit a model on rated documents; None if fewer than two grades occur.

    ``ratings`` has doc_id and grade (integers from 0, the best last); rows with
    a NULL are ignored. At most ``most_rated`` ratings are used.
    """

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Features()
        for batch in text_slices(batches):
            found = [known.of(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x for x, _ in found], pa.list_(pa.int32())),
                 pa.array([x for _, x in found], pa.list_(pa.float32()))],
                ["doc_id", "slots", "values"])

    ship_package(documents.sparkSession)
    rated = (ratings.select(F.col("doc_id").cast("long").alias("rated"), F.col("grade").cast("int"))
             .dropna().orderBy(F.xxhash64("rated"), "rated", "grade").limit(most_rated))
    grades = {r.rated: r.grade for r in rated.collect()}
    n_grades = max(grades.values(), default=0) + 1
    if len(set(grades.values())) < 2:
        return None
    chosen = documents.sparkSession.createDataFrame([(k,) for k in grades], "rated long")
    texts = _texts(documents)
    rows = (texts.join(F.broadcast(chosen), texts["doc_id"] == chosen["rated"], "left_semi")
            .mapInArrow(features, "doc_id long, slots array<int>, values array<float>").toArrow())
    if not rows.num_rows:
        return None
    slots, values, starts, order = _by_document(rows)
    given = np.array([grades[k] for k in rows["doc_id"].to_numpy()[order].tolist()])
    del rows
    _give_back_memory()
    model = fit_ordinal(slots, values, starts, given, n_grades)
    del slots, values
    _give_back_memory()
    return model


def _by_document(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All slots and values in order of doc_id, where each document's begin, and the order of the rows."""
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    ends = np.cumsum(pc.list_value_length(rows["slots"]).to_numpy()[order])
    starts = np.concatenate([[0], ends[:-1]])
    slots, values = np.empty(ends[-1], np.int32), np.empty(ends[-1], np.float32)
    place = np.argsort(order)
    for start, end, found, worth in zip(starts[place], ends[place], rows["slots"], rows["values"]):
        slots[start:end], values[start:end] = found.values.to_numpy(), worth.values.to_numpy()
    return slots, values, starts, order


def _give_back_memory() -> None:
    """Return freed memory to the system; else this process keeps what it once needed for as long as it runs."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _scorer(spark: SparkSession, model: OrdinalModel) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function for tasks: expected grade and chance of the best grade for each of some texts."""
    ship_package(spark)
    shared, known = spark.sparkContext.broadcast(model), _Features()

    def score(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [known.of(t.as_py()) for t in texts]
        if not found:
            return np.zeros(0), np.zeros(0)
        starts = np.cumsum([0, *(len(x) for x, _ in found)])[:-1]
        above = shared.value.chances(np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found]), starts)
        return above.sum(axis=1), above[:, -1]

    return score


def score_quality(documents: DataFrame, model: OrdinalModel | None, least_chance: float = LEAST_CHANCE) -> DataFrame:
    """doc_id, expected_grade, top_chance and selected for every row of ``documents`` (doc_id, text).

    top_chance is the chance of the best grade; a document is selected when it
    reaches ``least_chance``. A text without words, empty or NULL, is judged by
    what all texts have in common. Without a model both figures are NULL and
    everything is selected. Repeated rows give repeated results.
    """
    if model is None:
        unknown = F.lit(None).cast("double")
        scored = _texts(documents).select("doc_id", unknown.alias("expected_grade"), unknown.alias("top_chance"))
    else:
        score = _scorer(documents.sparkSession, model)

        def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, score(batch["text"]))],
                                                 ["doc_id", "expected_grade", "top_chance"])

        scored = _texts(documents).mapInArrow(rows, "doc_id long, expected_grade double, top_chance double")
    return scored.withColumn("selected", F.coalesce(F.col("top_chance") >= least_chance, F.lit(True)))


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """doc_id and grade: 0 for text of low quality, 1 for well-formed toxic text, 2 for good text.

    Rows in which a label is missing are left out.
    """
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    return labels.filter("quality IS NOT NULL AND toxic IS NOT NULL").select("doc_id", grade.alias("grade"))
