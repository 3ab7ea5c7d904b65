"""Removing lines that repeat an earlier line, exactly or up to one word.

Two lines are near copies when one word replaced, inserted or left out turns
one into the other. Leaving out one word of each then gives equal texts, so a
line gives one hashed variant per word, and near copies share a variant. Each
variant keeps its earliest line only: whoever shares a variant with an earlier
line is compared with that line, and dropped if it is a near copy. Work and
rows grow with the text, not with the square of a group of copies.

One changed word leaves the first or second half of a line as it was. Lines
that share neither half with another line have no near copy and give no variants.

Lines of all lengths are treated alike. A caller may let short lines, such as
headings, stay in documents that are otherwise new; in a document whose longer
lines all repeat they go as well, so nothing is left of a copy.

Rows are told apart by doc_id and text, so an id may come with several texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.llm.words import WordHashes, free_name, text_slices
from sonicat.session import StepTables, ship_package

#: One word in so many may differ between near copies; shorter lines must be equal.
WORDS_PER_EDIT = 10

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = "struct<doc_id:long,text_key:long,line:int>"


def _placed(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hashes of words at their places in a line; their sum stands for the sequence."""
    mixed = hashes ^ ((places + 1).astype(np.uint64) * _STEP)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def line_keys(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of many lines at once, given the hashes of all their words and their numbers of words.

    The first result stands for the whole line; the second has four keys per
    line: of its first and second half, as it is and as if one word were inserted in it.
    """
    ends = np.cumsum(sizes)
    starts = ends - sizes
    place = np.arange(len(hashes)) - np.repeat(starts, sizes)
    forward = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_placed(hashes, place))])
    backward = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_placed(hashes, np.repeat(sizes, sizes) - 1 - place))])
    keys = []
    for size in (sizes, sizes - 1):
        first, second = size // 2, size - size // 2
        keys.append(_placed(forward[starts + first] - forward[starts], 2 * size))
        keys.append(_placed(backward[ends] - backward[ends - second], 2 * size + 1))
    return forward[ends] - forward[starts], np.stack(keys, axis=1)


def variants(hashes: np.ndarray) -> np.ndarray:
    """The hash of the line without its k-th word, for every k."""
    places = np.arange(len(hashes))
    kept, moved = _placed(hashes, places), _placed(hashes, places - 1)
    before = np.cumsum(kept) - kept
    after = moved.sum() - np.cumsum(moved)
    return before + after


def near_copy(a: list[bytes], b: list[bytes]) -> bool:
    """Whether at most one word is replaced, inserted or left out between two lines."""
    if len(a) < len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return len(a) - len(b) <= 1 and a[same + 1:] == b[same + (len(a) == len(b)):]


def _lines(least_words: int, words_per_edit: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every line that has words, with its keys and whether it is shorter than ``least_words``."""

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in text_slices(batches):
            rows, numbers, words, sizes = [], [], [], []
            for row, text in enumerate(batch["text"]):
                for number, line in enumerate((text.as_py() or b"").split(b"\n")):
                    found = line.split()
                    if found:
                        rows.append(row)
                        numbers.append(number)
                        words += found
                        sizes.append(len(found))
            sizes = np.array(sizes, np.int64)
            whole, halves = line_keys(known.of(words), sizes)
            near = sizes >= words_per_edit
            offsets = pa.array(np.concatenate([[0], np.cumsum(near * halves.shape[1])]).astype(np.int32))
            at = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(at), batch["text_key"].take(at), pa.array(numbers, pa.int32()), pa.array(whole.view(np.int64)),
                 pa.ListArray.from_arrays(offsets, pa.array(halves[near].ravel().view(np.int64))), pa.array(sizes < least_words)],
                ["doc_id", "text_key", "line", "whole", "halves", "short"])

    return lines


def _variant_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the wanted lines and their keys: the whole line, then its variants, then variants by place."""
    known = WordHashes()
    for batch in text_slices(batches):
        rows = []
        for doc_id, key, text, wanted in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_key", "text", "wanted"))):
            lines = text.split(b"\n")
            for number in wanted:
                hashes = known.of(lines[number].split())
                places, cut = np.arange(len(hashes)), variants(hashes)
                rows.append({"place": {"doc_id": doc_id, "text_key": key, "line": number}, "text": lines[number],
                             "whole": int(_placed(hashes, places).sum().view(np.int64)), "cut": cut.view(np.int64).tolist(),
                             "replaced": _placed(cut, places).view(np.int64).tolist()})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("place", pa.struct([("doc_id", pa.int64()), ("text_key", pa.int64()), ("line", pa.int32())])), ("text", pa.binary()),
            ("whole", pa.int64()), ("cut", pa.list_(pa.int64())), ("replaced", pa.list_(pa.int64()))]))


def _verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = [near_copy(a.split(), b.split()) for a, b in zip(batch["text"].to_pylist(), batch["other"].to_pylist())]
        yield batch.select(["doc_id", "text_key", "line"]).filter(pa.array(same, pa.bool_()))


def _repeated_ids(documents: DataFrame) -> DataFrame:
    """Ids that several rows share, if there are any."""
    ids = documents.select(F.col("doc_id").cast("long").alias("repeated_id")).dropna()
    repeated = ids.groupBy("repeated_id").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("repeated_id")
    return StepTables(documents.sparkSession).save(repeated, "ids")


def _with_text_key(documents: DataFrame, repeated_ids: DataFrame, name: str) -> DataFrame:
    """``documents`` and a key that tells the texts of one id apart: 0, or a hash if its id has several rows."""
    shared = free_name(documents, "repeated_id")
    key = F.when(F.col(shared).isNull(), 0).otherwise(F.xxhash64(F.col("text").cast("binary")))
    return documents.join(repeated_ids.toDF(shared), F.col("doc_id") == F.col(shared), "left").withColumn(name, key).drop(shared)


def repeated_lines(texts: DataFrame, least_words: int = 1, words_per_edit: int = WORDS_PER_EDIT) -> DataFrame:
    """doc_id, text_key, line (from 0) and short of every line of ``texts`` that repeats an earlier one.

    ``texts`` has doc_id, text_key and text (binary). Earlier means a smaller
    doc_id, or the same one and a smaller text_key or line number. Short lines have fewer than ``least_words``
    words; lines without words are left out.
    """
    spark = texts.sparkSession
    ship_package(spark)
    steps = StepTables(spark)
    known = texts.filter("doc_id IS NOT NULL")
    lines = steps.save(known.mapInArrow(_lines(least_words, words_per_edit), (
        "doc_id long, text_key long, line int, whole long, halves array<long>, short boolean")), "lines")
    firsts = steps.save(lines.groupBy("whole").agg(
        F.min(F.struct("doc_id", "text_key", "line")).alias("first"), F.count(F.lit(1)).alias("times"),
        F.first("halves").alias("halves")), "firsts")
    exact = (lines.join(firsts.filter("times > 1").select("whole", "first"), "whole")
             .filter(F.struct("doc_id", "text_key", "line") > F.col("first")).select("doc_id", "text_key", "line", "short"))

    parts = firsts.select("first", F.explode(F.array_distinct("halves")).alias("half"))
    shared = parts.groupBy("half").agg(F.count(F.lit(1)).alias("lines")).filter("lines > 1")
    wanted = steps.save(parts.join(shared, "half", "left_semi").select("first.*").distinct()
                        .groupBy("doc_id", "text_key").agg(F.collect_list("line").alias("wanted")), "wanted")
    sought = steps.save(known.join(wanted, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "wanted").mapInArrow(
        _variant_rows, f"place {_PLACE}, text binary, whole long, cut array<long>, replaced array<long>"), "sought")
    # A key meets the same kind of key, except that a whole line meets variants of longer lines.
    keys = sought.select("place", F.explode(F.concat(
        F.array(F.struct(F.col("whole").alias("key"), F.lit(0).alias("kind"), F.lit(1).alias("meets"))),
        F.transform("cut", lambda k: F.struct(k.alias("key"), F.lit(1).alias("kind"), F.lit(0).alias("meets"))),
        F.transform("replaced", lambda k: F.struct(k.alias("key"), F.lit(2).alias("kind"), F.lit(2).alias("meets"))),
    )).alias("k")).select("place", "k.*")
    earliest = keys.groupBy("key", F.col("kind").alias("meets")).agg(F.min("place").alias("earlier"))
    pairs = keys.join(earliest, ["key", "meets"]).filter(F.col("earlier") < F.col("place")).select(
        "place", "earlier").distinct()
    near = (pairs.join(sought.select("place", "text"), "place")
            .join(sought.select(F.col("place").alias("earlier"), F.col("text").alias("other")), "earlier")
            .select("place.*", "text", "other").mapInArrow(_verified, "doc_id long, text_key long, line int"))
    return exact.unionByName(near.withColumn("short", F.lit(False))).distinct()


def kept_lines(text: bytes, repeats: Iterable[int], short_repeats: Iterable[int], least_words: int) -> list[bytes]:
    """The lines of ``text`` without its repeats; short ones go only if nothing longer, or nothing at all, is new."""
    lines, repeats, short = text.split(b"\n"), set(repeats), set(short_repeats)
    if short:
        new = [len(line.split()) for k, line in enumerate(lines) if k not in repeats and k not in short]
        if max(new, default=0) < (least_words if repeats else 1):
            repeats |= short
    return [line for k, line in enumerate(lines) if k not in repeats]


def drop_repeated_lines(documents: DataFrame, least_words: int = 1, words_per_edit: int = WORDS_PER_EDIT) -> DataFrame:
    """``documents`` without the lines that repeat an earlier line, and n_lines and n_dropped.

    Earlier means a smaller doc_id, or the same one and a smaller line number;
    different texts of one doc_id come in a fixed order, and rows that share
    both get the same result. Lines are copies if their words are equal, or, from
    ``words_per_edit`` words on, if one word was replaced, inserted or left out.
    Lines of fewer than ``least_words`` words stay while their document has a
    new longer line; in a document of such lines only, they go if all of them
    repeat. A NULL text stays NULL, with no lines; an empty one has one empty
    line. A text of which every line repeats becomes empty. Rows without a
    doc_id stay as they are. All other columns are kept; n_lines and n_dropped
    get an underscore at their end if such a column is there.
    """
    def cut(texts: pa.Array, repeats: pa.Array, short_repeats: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), repeats.to_pylist(), short_repeats.to_pylist())
        kept = [None if text is None else kept_lines(text, lines, short, least_words) for text, lines, short in rows]
        return pa.StructArray.from_arrays([pa.array([None if k is None else b"\n".join(k) for k in kept], pa.binary()),
                                           pa.array([None if k is None else len(k) for k in kept], pa.int32())], ["text", "n"])

    key = free_name(documents, "text_key")
    keyed = _with_text_key(documents, _repeated_ids(documents), key)
    texts = keyed.select(F.col("doc_id").cast("long"), F.col(key).alias("text_key"), F.col("text").cast("binary").alias("text"))
    repeats = repeated_lines(texts, least_words, words_per_edit).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.when(~F.col("short"), F.col("line"))).alias("lines"),
        F.collect_list(F.when(F.col("short"), F.col("line"))).alias("short"))
    found, result = free_name(documents, "found"), free_name(documents, "result")
    repeats = repeats.select(F.struct("*").alias(found))
    marked = keyed.join(repeats, (F.col("doc_id") == F.col(f"{found}.doc_id")) & (F.col(key) == F.col(f"{found}.text_key")), "left")
    text = F.when(F.col(found).isNotNull(), F.col("text").cast("binary"))
    cut_lines = F.arrow_udf(cut, "struct<text:binary,n:int>")
    marked = marked.withColumn(result, cut_lines(text, F.col(f"{found}.lines"), F.col(f"{found}.short")))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    columns = [F.coalesce(F.col(f"{result}.text").cast("string"), F.col("text")).alias("text") if c == "text" else F.col(c)
               for c in documents.columns]
    return marked.select(*columns, n_lines.alias(free_name(documents, "n_lines")),
                         F.coalesce(n_lines - F.col(f"{result}.n"), F.lit(0)).alias(free_name(documents, "n_dropped")))
