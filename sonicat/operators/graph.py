"""Walks over the two catalogue graphs: label hierarchies and artist/band clusters.

Both are iterative joins of a node table with itself, one shuffle join per
round, with the state written to the shared checkpoint folder after every
round so lineage stays short and a lost executor recomputes one round only.
No graph is ever gathered in one task or on the driver; the driver only reads
one value per round to decide whether to stop.

Hot nodes (a parent with a third of all labels as children, a band with a
third of all artists as members) make one join key heavy on one side only;
the other side holds each node once, which is the shape adaptive execution's
skew-join splitting handles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.session import StepTables


def root_ancestors(nodes: DataFrame, id_col: str = "label_id", parent_col: str = "par_id",
                   max_rounds: int = 64) -> DataFrame:
    """For every node: the root reached by following parent links, and the number of steps.

    The root is the first node on the way whose parent is NULL or names no
    node. A node whose way returns to a node already visited (a cycle,
    including a node that is its own parent) gets NULL root and depth.

    Pointer doubling: each round every unfinished node jumps to its target's
    target, doubling the distance covered, so the rounds grow with the log of
    the deepest chain. All unfinished nodes jump the same distance in a round,
    so a chain of finite depth finishes at least one node per round; a round
    that finishes no node proves the rest lead into cycles. ``max_rounds``
    doublings cover chains of 2**max_rounds steps; should a walk ever need
    more, the job fails rather than report a partial walk.
    """
    ids = nodes.select(F.col(id_col).alias("_pid")).distinct()
    links = nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("parent"))
    linked = links.join(ids, links["parent"] == ids["_pid"], "left")
    state = linked.select(
        "node",
        F.coalesce(F.col("_pid"), F.col("node")).alias("target"),
        F.when(F.col("_pid").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.col("_pid").isNull().alias("done"),
        F.lit(0).alias("done_round"),
    )
    steps = StepTables(nodes.sparkSession)
    state = steps.save(state, "walk-0")
    for round_no in range(1, max_rounds + 2):
        if state.filter(~F.col("done")).isEmpty():
            break
        ahead = state.select(F.col("node").alias("t_node"), F.col("target").alias("t_target"),
                             F.col("dist").alias("t_dist"), F.col("done").alias("t_done"))
        open_nodes = state.filter(~F.col("done"))
        stepped = open_nodes.join(ahead, open_nodes["target"] == ahead["t_node"]).select(
            "node", F.col("t_target").alias("target"), (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_done").alias("done"), F.lit(round_no).alias("done_round"))
        state = steps.save(state.filter(F.col("done")).unionByName(stepped), f"walk-{round_no}")
        steps.drop(f"walk-{round_no - 1}")
        if state.filter(F.col("done") & (F.col("done_round") == F.lit(round_no))).isEmpty():
            break
    else:
        raise RuntimeError(f"parent walk did not settle within {max_rounds} doubling rounds")
    return state.select(
        F.col("node").alias(id_col),
        F.when(F.col("done"), F.col("target")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("low").alias("high"), F.col("high").alias("low"))


def _link_larger_neighbours(edges: DataFrame) -> DataFrame:
    """Every node hangs its larger neighbours on the smallest node it knows."""
    both = edges.unionByName(_turned(edges))
    least = both.groupBy("high").agg(F.min("low").alias("_min")).select(
        F.col("high").alias("_node"), F.least("_min", "high").alias("_least"))
    return (edges.join(least, edges["low"] == least["_node"])
            .select("high", F.col("_least").alias("low")).distinct())


def _link_smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Every node hangs itself and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("_least")).withColumnRenamed("high", "_node")
    moved = edges.join(least, edges["high"] == least["_node"]).select(F.col("low").alias("high"), "_least")
    return (moved.filter(F.col("high") != F.col("_least"))
            .unionByName(least.select(F.col("_node").alias("high"), "_least"))
            .withColumnRenamed("_least", "low").distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether every ``high`` has one edge only and is no other node's ``low``."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    counted = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not counted.agg(F.bool_or((F.col("up") > 0) & (F.col("up") + F.col("down") > 1))).first()[0]


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge; root is the smallest node of its component.

    ``edges`` has two columns; NULL endpoints and self loops are ignored.
    Alternates the two linking steps above until every component is a star
    around its smallest node. Each step keeps components connected and the
    pair roughly halves the longest way to the smallest node, so the rounds
    grow with the logarithm of the longest chain, whatever the order of ids.
    Edges that form such stars from the start, as earlier results of this
    function do, take no round at all.
    The edges are written to shared storage after every round, so the plan
    and its size estimates don't grow; the round before is then removed.
    """
    a, b = edges.columns[:2]
    steps = StepTables(edges.sparkSession)
    pairs = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    state, turn = steps.save(pairs.distinct(), "edges-0"), 0
    while not _all_stars(state):
        turn += 1
        state = steps.save(_link_smaller_neighbours(_link_larger_neighbours(state)), f"edges-{turn}")
        steps.drop(f"edges-{turn - 1}")
    stars = state.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """node_id, component_id (smallest node id of its component), component_size.

    ``edges`` has two columns (undirected edge endpoints, NULLs ignored);
    ``nodes`` optionally adds isolated nodes.
    """
    a, b = edges.columns[:2]
    roots = component_roots(edges)
    every = edges.select(F.col(a).alias("node_id")).unionByName(edges.select(F.col(b).alias("node_id")))
    if nodes is not None:
        every = every.unionByName(nodes.select(F.col(nodes.columns[0]).alias("node_id")))
    every = every.filter(F.col("node_id").isNotNull()).distinct()
    labels = every.join(roots, every["node_id"] == roots["node"], "left").select(
        "node_id", F.coalesce("root", "node_id").alias("component_id"))
    sizes = labels.groupBy(F.col("component_id").alias("_c")).agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, labels["component_id"] == sizes["_c"]).select(
        "node_id", "component_id", "component_size")
