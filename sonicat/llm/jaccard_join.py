"""Near-duplicate documents: an exact Jaccard join on word shingles.

Every document is a set of hashed word shingles in one order for the whole
corpus, rare ones first. Two sets that are similar enough must share at least
``m`` of the first ``size - ceil(threshold * size) + m`` shingles, for every
``m``. Each document picks its own ``m``: a longer prefix costs more rows but
demands more shared shingles before a pair is verified. A pair must share the
smaller of its two demands.

The order comes from a fixed-size table of hashed shingle counts over all
documents. Its errors change only how much work is done, never the result.

Groups of copies don't multiply into pairs. Equal sets collapse into one
representative first. Then each shingle links its documents to the shortest of
them only, and then each document to one neighbour; after these links are
verified, the documents that are already connected need no further comparison,
and what remains are pairs between different components. No pair that could
connect two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonicat.llm.words import WordHashes, spaced_words, text_slices
from sonicat.operators.graph import component_roots
from sonicat.session import StepTables, ship_package

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
COUNTER_BITS = 20
COUNTER_PIECE = 1 << 16
ADDED_PARTS = 64
LARGEST_DEMAND = 16
#: Partners that a shingle is expected to have beyond those that the counters can tell from noise.
UNSEEN_PARTNERS = 0.05
HOT_SHARE = 500
HOT_PARTS = 32
PROFILE_BITS = 8

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                 0x85EBCA77C2B2AE63, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _ODD[0]
    return values ^ (values >> np.uint64(29))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` words; a shorter sequence is one shingle of its own length."""
    size = min(len(hashes), width)
    if size == 0:
        return np.empty(0, np.uint64)
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        out = _mixed(out + hashes[k:len(hashes) - size + 1 + k] * _ODD[k % len(_ODD)])
    return out


def _shingles_of(texts: pa.Array, width: int, known: WordHashes) -> list[np.ndarray]:
    """The shingle hashes of each text, computed for all texts at once."""
    words = [known.of(spaced_words(text.as_py())) for text in texts]
    ends = np.cumsum([0, *map(len, words)])
    every = shingle_hashes(np.concatenate([np.empty(0, np.uint64), *words]), width)
    return [every[start:end - width + 1] if end - start >= width else shingle_hashes(own, width)
            for own, start, end in zip(words, ends, ends[1:])]


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))


def _added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counters of each piece."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, hits in zip(batch["piece"].to_pylist(), batch["hits"].to_pylist()):
            total[piece] = total.get(piece, 0) + np.frombuffer(hits, np.int64)
    for piece, hits in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([hits.tobytes()])], ["piece", "hits"])


def shingle_counts(documents: DataFrame, width: int = SHINGLE_WORDS, bits: int = COUNTER_BITS) -> np.ndarray:
    """How many shingles of the corpus fall on each of ``2**bits`` hashed counters.

    Every task counts its own documents. The tables are added up in pieces,
    first within ADDED_PARTS groups of tasks, then over all of them.
    """
    size = min(1 << bits, COUNTER_PIECE)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = WordHashes(), np.zeros(1 << bits, np.int64)
        for batch in text_slices(batches):
            found = np.concatenate([np.empty(0, np.uint64), *_shingles_of(batch["text"], width, known)])
            total += np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        for piece in range(len(total) // size):
            hits = total[piece * size:(piece + 1) * size]
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([hits.tobytes()])], ["piece", "hits"])

    shape = "piece int, hits binary"
    counted = (_texts(documents).mapInArrow(count, shape)
               .repartition("piece", F.pmod(F.spark_partition_id(), F.lit(ADDED_PARTS))).mapInArrow(_added, shape)
               .repartition("piece").mapInArrow(_added, shape).toArrow())
    table = np.zeros(1 << bits, np.int64)
    for piece, hits in zip(counted["piece"].to_pylist(), counted["hits"].to_pylist()):
        table[piece * size:(piece + 1) * size] = np.frombuffer(hits, np.int64)
    return table


def _profile(found: np.ndarray) -> tuple[bytes, np.ndarray]:
    """How many shingles fall in each of 256 classes, up to 255; and one bit per class, set where the number is odd."""
    classes = (found >> np.uint64(20)).astype(np.int64) & ((1 << PROFILE_BITS) - 1)
    sizes = np.bincount(classes, minlength=1 << PROFILE_BITS)
    return np.minimum(sizes, 255).astype(np.uint8).tobytes(), np.packbits((sizes & 1).astype(np.uint8)).view(np.int64)


def _plausible(percent: int):
    """Keep pairs whose profiles allow enough common shingles: no class can share more than its smaller count."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(len(batch), -1).astype(np.int32)
                    for c in ("profile_a", "profile_b"))
            most = np.minimum(x, y).sum(axis=1)
            total = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            full = np.minimum(x, y).max(axis=1, initial=0) == 255
            yield batch.select(["a", "b"]).filter(pa.array(full | (most * 100 >= (total - most) * percent)))

    return keep


def _chosen_prefix(found: np.ndarray, counts: np.ndarray, usual: float, hot: float, bits: int,
                   percent: int) -> tuple[int, np.ndarray]:
    """The demand of one document and the shingles of its prefix; the last bit of a shingle marks a hot one."""
    hits = counts[(found >> np.uint64(64 - bits)).astype(np.int64)]
    order = np.lexsort((found, hits))
    size = len(found)
    must = -(-percent * size // 100)
    demands = np.arange(1, min(LARGEST_DEMAND, must) + 1)
    partners = np.cumsum(np.maximum(hits[order] - usual, 0) + UNSEEN_PARTNERS)
    lengths = size - must + demands
    cost = lengths + partners[lengths - 1] * (1 + size / 16 / demands)
    demand = int(demands[np.argmin(cost)])
    taken = order[:size - must + demand]
    marked = (found[taken] & ~np.uint64(1)) | (hits[taken] > hot).astype(np.uint64)
    return demand, marked.view(np.int64)


def _prefixes(documents: DataFrame, counts: np.ndarray, n_docs: int, width: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, digest, profile and odd classes of the set, demand and the prefix shingles."""
    bits = int(len(counts)).bit_length() - 1
    usual = float(counts.mean() + 4 * np.sqrt(counts.mean()))
    hot = usual + max(1000, n_docs / HOT_SHARE)
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in text_slices(batches):
            sizes, digests, profiles, odds, demands, prefixes = [], [], [], [], [], []
            for hashes in _shingles_of(batch["text"], width, known):
                found = np.unique(hashes)
                demand, prefix = (_chosen_prefix(found, shared.value, usual, hot, bits, percent)
                                  if len(found) else (0, found.view(np.int64)))
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                profile, odd = _profile(found)
                profiles.append(profile)
                odds.append(odd)
                demands.append(demand)
                prefixes.append(prefix)
            offsets = np.cumsum([0, *map(len, prefixes)])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(prefixes)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(profiles, pa.binary()), pa.array(odds, pa.list_(pa.int64())), pa.array(demands, pa.int32()), lists],
                ["doc_id", "n_shingles", "digest", "profile", "odd", "demand", "prefix"])

    return _texts(documents).mapInArrow(
        cut, "doc_id long, n_shingles long, digest binary, profile binary, odd array<long>, demand int, prefix array<long>")


def _linked(pairs: DataFrame, documents: DataFrame, cut: DataFrame, width: int, percent: int, steps: StepTables,
            name: str) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough, with ``shared`` and ``together`` sizes.

    Pairs that their profiles rule out go first; texts are read for the others only.
    """

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in text_slices(batches):
            sets = [np.unique(x).view(np.int64) for x in _shingles_of(batch["text"], width, known)]
            offsets = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets)))], ["id", "found"])

    known = cut.filter(F.col("n_shingles") > 0)
    for end in ("a", "b"):
        pairs = pairs.join(known.select(F.col("doc_id").alias(end), F.col("n_shingles").alias(f"n_{end}"),
                                        F.col("profile").alias(f"profile_{end}")), end)
    pairs = steps.save(pairs.mapInArrow(_plausible(percent), "a long, b long").distinct(), f"{name}-pairs")
    wanted = steps.save(pairs.select(F.col("a").alias("doc_id")).unionByName(
        pairs.select(F.col("b").alias("doc_id"))).distinct(), f"{name}-ids")
    sets = steps.save(_texts(documents).join(wanted, "doc_id", "left_semi").mapInArrow(
        whole, "id long, found array<long>"), f"{name}-sets")
    left = sets.select(F.col("id").alias("a"), F.col("found").alias("found_a"))
    right = sets.select(F.col("id").alias("b"), F.col("found").alias("found_b"))
    sized = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size(F.array_intersect("found_a", "found_b")).alias("shared"),
        (F.size("found_a") + F.size("found_b")).alias("_sum"))
    return sized.select("a", "b", "shared", (F.col("_sum") - F.col("shared")).alias("together")).filter(
        F.col("shared") * 100 >= F.col("together") * percent)


def similar_documents(documents: DataFrame, width: int = SHINGLE_WORDS,
                      threshold_percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id for every row of ``documents`` (doc_id, text).

    A document's set holds its distinct runs of ``width`` white-space words,
    A-Z lower-cased; a text with fewer words is one shingle, and one without
    words (empty or NULL) has none and is linked to nothing. Documents link
    when their sets' Jaccard similarity reaches ``threshold_percent``;
    component_id is the smallest doc_id reachable over links, its own for an
    unlinked document. Repeated rows give repeated results. Rows that share a
    doc_id count as one document. A NULL doc_id never names a component.
    """
    spark = documents.sparkSession
    ship_package(spark)
    steps = StepTables(spark)
    counts = shingle_counts(documents, width)
    cut = steps.save(_prefixes(documents, counts, documents.count(), width, threshold_percent), "prefixes")
    full = cut.filter(F.col("n_shingles") > 0)
    kinds = steps.save(full.groupBy("digest").agg(F.min("doc_id").alias("id")), "kinds")
    placed = full.join(kinds, (full["digest"] == kinds["digest"]) & (full["doc_id"] == kinds["id"]), "left_semi").select(
        F.col("doc_id").alias("id"), "n_shingles", "demand", F.explode("prefix").alias("shingle"))
    hot = F.col("shingle").bitwiseAND(F.lit(1)) == 1
    placed = placed.withColumn("part", F.when(hot, F.pmod(F.col("id"), F.lit(HOT_PARTS))).otherwise(0).cast("int"))
    alike = Window.partitionBy("shingle", "part").orderBy("n_shingles", "id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    met = steps.save(
        placed.withColumns({"lead": F.first("id").over(alike), "lead_shingles": F.first("n_shingles").over(alike),
                            "_rows": F.count(F.lit(1)).over(alike)})
        .filter((F.col("_rows") > 1) | hot)
        .withColumn("holders", F.when(hot, F.lit((1 << 63) - 1)).otherwise(F.col("_rows"))).drop("_rows", "part"), "met")

    firsts = met.filter(hot & (F.col("id") == F.col("lead")))
    first = firsts.groupBy("shingle").agg(F.min(F.struct("n_shingles", "id")).alias("_first"))
    tops = firsts.join(first, "shingle").select(
        "id", F.col("_first.id").alias("lead"), "n_shingles", F.col("_first.n_shingles").alias("lead_shingles"))
    stars = (met.select(tops.columns).unionByName(tops)
             .filter((F.col("id") != F.col("lead"))
                     & _sizes_fit("n_shingles", "lead_shingles", threshold_percent))
             .select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct())
    links = steps.save(_linked(stars, documents, cut, width, threshold_percent, steps, "stars").select("a", "b"), "links")

    for name, pairs_of in (("chains", _neighbours), ("rest", _pairs_between_components)):
        roots = component_roots(links)
        mixed = steps.save(_meetings_of_components(met, cut, roots), f"{name}-mixed")
        more = _linked(pairs_of(mixed, threshold_percent), documents, cut, width, threshold_percent, steps, name)
        # Each document's link to its root connects the same documents as the links so far.
        links = roots.toDF("a", "b").unionByName(steps.save(more.select("a", "b"), f"{name}-links"))
    roots = component_roots(links)
    named = kinds.join(roots, F.col("id") == F.col("node"), "left").select(
        "digest", F.coalesce("root", "id").alias("component_id"))
    return (cut.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
            .join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _sizes_fit(a: str, b: str, percent: int) -> Column:
    """Sets can only be similar enough if their sizes are."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _few_differ(a: str, b: str, sizes: tuple[str, str], percent: int) -> Column:
    """Whether two sets can be similar enough, given the classes in which each holds an odd number of shingles.

    A class that is odd in one set only holds a shingle that the other set lacks.
    """
    apart = sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range((1 << PROFILE_BITS) // 64)), F.lit(0))
    return apart * (100 + percent) <= (F.col(sizes[0]) + F.col(sizes[1])) * (100 - percent)


def _meetings_of_components(met: DataFrame, cut: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of shingles that occur in several components, with the one that holds most of their documents."""
    commoner = Window.partitionBy("id").orderBy(F.desc("holders"), "shingle")
    met = met.withColumn("above", F.row_number().over(commoner) - 1)
    here = met.join(roots, F.col("id") == F.col("node"), "left").select(
        "shingle", "id", "demand", "n_shingles", "above", F.coalesce("root", "id").alias("root"))
    largest = (here.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("shingle").agg(F.max_by("root", "_n").alias("largest"), F.count(F.lit(1)).alias("_roots"))
               .filter(F.col("_roots") > 1).select("shingle", "largest"))
    return here.join(largest, "shingle").join(cut.select(F.col("doc_id").alias("id"), "odd"), "id")


def _neighbours(mixed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents next to each other in a shingle, in an order of its own.

    There are no more pairs than rows, yet they connect most of a large group whose
    members are too far from its shortest one.
    """
    hot = F.col("shingle").bitwiseAND(F.lit(1)) == 1
    shuffled = Window.partitionBy("shingle", F.when(hot, F.pmod(F.col("id"), F.lit(HOT_PARTS))).otherwise(0)).orderBy(
        F.xxhash64("id", "shingle"), "id")
    before = F.lag(F.struct("id", "root", "n_shingles", "odd")).over(shuffled)
    near = mixed.withColumn("x", before).select(
        F.col("x.id").alias("x"), F.col("x.root").alias("x_root"), F.col("x.n_shingles").alias("x_shingles"),
        F.col("x.odd").alias("x_odd"), "id", "root", "n_shingles", "odd")
    return near.filter((F.col("x_root") != F.col("root")) & _sizes_fit("x_shingles", "n_shingles", percent)
                       & _few_differ("x_odd", "odd", ("x_shingles", "n_shingles"), percent)).select(
        F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct()


def _pairs_between_components(mixed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share enough prefix shingles and are not yet connected.

    Of the components that meet in a shingle, one is the largest; every pair
    between components has a member outside it, so only those look for partners.

    A pair must share so many shingles in all. Of the prefix that ends first, only
    as many may be missing from the other set as its size allows; the other ones, m
    in number, stand in both prefixes. The rarest of them, by the true number of
    holders, has m - 1 commoner ones in each. Meetings in more frequent shingles
    than that are not needed to find the pair.
    """
    spare = F.col("demand") - F.ceil(F.col("n_shingles") * percent / 100)
    mixed = mixed.withColumn("spare", spare)
    x = mixed.filter(F.col("root") != F.col("largest")).select(
        "shingle", F.col("id").alias("x"), F.col("root").alias("x_root"), F.col("spare").alias("x_spare"),
        F.col("n_shingles").alias("x_shingles"), F.col("above").alias("x_above"), F.col("odd").alias("x_odd"))
    y = mixed.select("shingle", F.col("id").alias("y"), F.col("root").alias("y_root"),
                     F.col("spare").alias("y_spare"), F.col("n_shingles").alias("y_shingles"),
                     F.col("above").alias("y_above"), F.col("odd").alias("y_odd"), (F.col("root") == F.col("largest")).alias("_in"))
    in_common = F.ceil((F.col("x_shingles") + F.col("y_shingles")) * percent / (100 + percent))
    return (x.join(y, "shingle").filter(
                (F.col("x_root") != F.col("y_root")) & (F.col("_in") | (F.col("x") < F.col("y")))
                & _sizes_fit("x_shingles", "y_shingles", percent)
                & _few_differ("x_odd", "y_odd", ("x_shingles", "y_shingles"), percent)
                & (F.least("x_above", "y_above") >= in_common + F.least("x_spare", "y_spare") - 1))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
