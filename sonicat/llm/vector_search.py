"""Exact nearest vectors by inner product, with a pair of cover trees.

Vectors are packed into blocks of similar ones and each block becomes a cover
tree: every node has a centre and a radius that covers all vectors below it.
Queries are packed the same way. No vector below a node r can score higher with
a query below a node q than

    <q, r> + |r| * radius(q) + |q| * radius(r) + radius(q) * radius(r)

(centres in place of nodes), so a pair of nodes is skipped once this is less
than the worst k-th score that the queries below q have so far. Each task holds
the trees of one part of the vectors; the queries pass by, packed, and keep
their best scores from tree to tree. Nothing but counts goes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonicat.session import StepTables, ship_package

BLOCK_VECTORS = 4096
QUERY_VECTORS = 1024
LEAF_VECTORS = 128
QUERY_LEAF = 64
#: Vectors that one task holds, as doubles. Every part gets a copy of the queries, so fewer parts move less.
PART_BYTES = 128 << 20
#: Products of this size and more don't fit a float exactly; they are computed as whole numbers.
_EXACT = float(1 << 53)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, held to the range of a long."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= _EXACT:
        whole = a.astype(object) @ b.astype(object).T
        return np.clip(whole, -(1 << 63), (1 << 63) - 1).astype(np.int64)
    return (a @ b.T).astype(np.int64)


class CoverTree:
    """A cover tree over the rows of an array, which it reorders so that every node holds a slice.

    Node n covers rows ``starts[n]:ends[n]`` within ``radii[n]`` of ``centres[n]``.
    The children of a node cover half its distance, and no child's centre lies
    within that distance of another one's. A node of few or equal rows is a leaf.
    """

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF_VECTORS):
        self.order = np.arange(len(vectors))
        self.starts, self.ends, self.centres, self.radii, self.children = [], [], [], [], []
        centre = vectors[0]
        far = np.sqrt(((vectors - centre) ** 2).sum(axis=1))
        waiting = [(self._node(0, len(vectors), centre, far.max()), far.max())]
        while waiting:
            node, reach = waiting.pop()
            start, end = self.starts[node], self.ends[node]
            if end - start <= leaf or reach == 0:
                continue
            rest, at, reach = self.order[start:end].copy(), start, reach / 2
            while len(rest):
                centre = vectors[rest[0]] if at > start else self.centres[node]
                far = np.sqrt(((vectors[rest] - centre) ** 2).sum(axis=1))
                near = far <= reach
                near[0] |= at > start
                if near.any():
                    own = rest[near]
                    self.order[at:at + len(own)] = own
                    child = self._node(at, at + len(own), centre, far[near].max())
                    self.children[node].append(child)
                    waiting.append((child, min(reach, self.radii[child])))
                    at += len(own)
                    rest = rest[~near]
                if len(self.children[node]) >= leaf and len(rest):
                    # Far-apart rows: one leaf for the rest costs less than a node for each.
                    centre = vectors[rest].mean(axis=0)
                    far = np.sqrt(((vectors[rest] - centre) ** 2).sum(axis=1))
                    self.order[at:at + len(rest)] = rest
                    self.children[node].append(self._node(at, at + len(rest), centre, far.max()))
                    break
        self.vectors = vectors[self.order]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)
        self.norms = np.sqrt((self.centres ** 2).sum(axis=1))

    def _node(self, start: int, end: int, centre: np.ndarray, radius: float) -> int:
        self.starts.append(start)
        self.ends.append(end)
        self.centres.append(centre)
        self.radii.append(radius)
        self.children.append([])
        return len(self.starts) - 1


class BestRows:
    """The ids and scores of the k best rows so far for each query, in the order of the queries' tree."""

    def __init__(self, queries: CoverTree, query_ids: np.ndarray, k: int):
        n = len(query_ids)
        self.query_ids = query_ids[queries.order]
        self.scores = np.full((n, k), np.iinfo(np.int64).min)
        self.found = np.full((n, k), np.iinfo(np.int64).max)
        self.filled = np.zeros((n, k), bool)


def search_trees(queries: CoverTree, rows: CoverTree, row_ids: np.ndarray, best: BestRows) -> None:
    """Enter the rows that are among the best of a query, itself left out.

    A shorter vector counts as if it ended in zeros.
    """
    row_ids, query_ids, k = row_ids[rows.order], best.query_ids, best.scores.shape[1]
    scores, found, filled = best.scores, best.found, best.filled
    width = min(queries.vectors.shape[1], rows.vectors.shape[1])

    def bounds(q: int, nodes: list[int]) -> np.ndarray:
        centre, radius = queries.centres[q], queries.radii[q]
        reach = (rows.norms[nodes] + rows.radii[nodes]) * (queries.norms[q] + radius)
        most = (rows.centres[nodes, :width] @ centre[:width] + rows.norms[nodes] * radius + queries.norms[q] * rows.radii[nodes]
                + radius * rows.radii[nodes])
        return most + 1e-9 * reach + 1e-3  # more than rounding can take away

    waiting = [(0, 0, np.inf)]
    while waiting:
        q, r, bound = waiting.pop()
        here = slice(queries.starts[q], queries.ends[q])
        if filled[here, -1].all() and bound < scores[here, -1].min():
            continue
        if queries.children[q] and (queries.radii[q] >= rows.radii[r] or not rows.children[r]):
            waiting += [(c, r, bounds(c, [r])[0]) for c in queries.children[q]]
        elif rows.children[r]:
            nodes = rows.children[r]
            reach = bounds(q, nodes)
            waiting += [(q, nodes[i], reach[i]) for i in np.argsort(reach)]
        else:
            there = slice(rows.starts[r], rows.ends[r])
            new = inner_products(queries.vectors[here, :width], rows.vectors[there, :width])
            ids = row_ids[there]
            if filled[here, -1].all():
                good = (new >= scores[here, -1:]).any(axis=0)
                if not good.any():
                    continue
                new, ids = new[:, good], ids[good]
            ids = np.broadcast_to(ids, new.shape)
            every = np.concatenate([scores[here], new], axis=1)
            names = np.concatenate([found[here], ids], axis=1)
            valid = np.concatenate([filled[here], ids != query_ids[here, None]], axis=1)
            # Best first: valid ones, high scores, small ids.
            order = np.lexsort((names, -np.maximum(every, np.iinfo(np.int64).min + 1), ~valid), axis=1)[:, :k]
            for kept, values in ((scores, every), (found, names), (filled, valid)):
                kept[here] = np.take_along_axis(values, order, axis=1)


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and vector: each component times ``scale``, rounded down.

    Rows without an id, and vectors that are NULL or hold a NULL or a value
    that isn't finite, are left out.
    """
    plain = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return plain.filter(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite).select(
        "vec_id", F.transform("v", lambda x: F.floor(x * F.lit(float(scale))).cast("double")).alias("vector"))


def _packed(vectors: DataFrame, most: int) -> DataFrame:
    """Each partition as blocks of up to ``most`` vectors: ids, and components row by row.

    Components take two bytes each where all of a block fit, else eight.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []

        def block() -> pa.RecordBatch:
            width = max(map(len, rows))
            padded = np.zeros((len(rows), width))
            for k, row in enumerate(rows):
                padded[k, :len(row)] = row
            if np.abs(padded).max(initial=0) < 1 << 15:
                padded = padded.astype(np.int16)
            return pa.RecordBatch.from_arrays(
                [pa.array([np.array(ids, np.int64).tobytes()]), pa.array([padded.tobytes()]), pa.array([width], pa.int32())],
                ["ids", "rows", "width"])

        for batch in batches:
            for number, row in zip(batch["vec_id"].to_pylist(), batch["vector"]):
                ids.append(number)
                rows.append(row.values.to_numpy())
                if len(ids) == most:
                    yield block()
                    ids, rows = [], []
        if ids:
            yield block()

    return vectors.sortWithinPartitions("_lead", "vec_id").select("vec_id", "vector").mapInArrow(
        pack, "ids binary, rows binary, width int")


def _unpacked(ids: bytes, rows: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    kind = np.int16 if len(rows) == 2 * len(numbers) * width else np.float64
    return numbers, np.frombuffer(rows, kind).reshape(len(numbers), width).astype(np.float64)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` best partners of every query among all other vectors.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id.
    The score is the inner product of the whole-number vectors (see
    whole_vectors); ties go to the smaller vec_id. Fewer partners than ``k``
    give fewer rows. A shorter vector counts as if it ended in zeros. Of rows
    that repeat a vec_id, the one of the largest vector counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    steps = StepTables(spark)
    # Vectors that point the same way in their leading components share a block.
    lead = F.array_join(F.transform(F.slice("vector", 1, 8), lambda x: F.when(x >= 0, "1").otherwise("0")), "")
    whole = steps.save(whole_vectors(vectors, scale).groupBy("vec_id").agg(F.max("vector").alias("vector"))
                       .withColumn("_lead", lead), "whole")
    asked = whole.filter(is_query)
    n_rows, n_values = whole.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()
    # Small inputs are spread over all cores, large ones by what a task can hold.
    n_parts = max(1, -(-8 * n_values // PART_BYTES), min(-(-n_rows // BLOCK_VECTORS), 4 * spark.sparkContext.defaultParallelism))
    rows = steps.save(_packed(whole.repartitionByRange(n_parts, "_lead", "vec_id"), BLOCK_VECTORS)
                      .withColumn("part", F.spark_partition_id()), "blocks")
    queries = steps.save(_packed(asked.coalesce(max(1, -(-asked.count() // QUERY_VECTORS))), QUERY_VECTORS), "groups")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, held = [], None
        for batch in batches:
            for part, asks, *packed in zip(*(batch[c] for c in ("part", "asks", "ids", "rows", "width"))):
                ids, vectors = _unpacked(*(x.as_py() for x in packed))
                if part.as_py() != held:
                    trees, held = [], part.as_py()
                if not asks.as_py():
                    trees.append((CoverTree(vectors), ids))
                    continue
                group = CoverTree(vectors, QUERY_LEAF)
                best = BestRows(group, ids, k)
                for tree, row_ids in trees:
                    search_trees(group, tree, row_ids, best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(best.query_ids, best.filled.sum(axis=1))), pa.array(best.found[best.filled]),
                     pa.array(best.scores[best.filled])], ["query_id", "vec_id", "score"])

    # Every part of the vectors, and after it a copy of every query group.
    copies = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
    met = (rows.withColumn("asks", F.lit(False)).unionByName(copies.withColumn("asks", F.lit(True)))
           .repartitionById(n_parts, "part").sortWithinPartitions("part", "asks"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
