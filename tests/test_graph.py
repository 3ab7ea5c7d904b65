"""Label hierarchy walks and artist/band clusters."""

from __future__ import annotations

import random

import pytest

from sonicat.operators import graph
from sonicat.operators.graph import connected_components, root_ancestors
from sonicat.plans import graph_jobs
from tests.conftest import assert_same_as_oracle

GRAPH = {
    "label_root_ancestors": graph_jobs.run_label_root_ancestors,
    "artist_band_components": graph_jobs.run_artist_band_components,
}


@pytest.mark.parametrize("name", sorted(GRAPH))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert_same_as_oracle(GRAPH[name](spark, root), root, name)


def test_roots_with_cycles_and_dangling(spark):
    # Made-up hierarchy: chain 1<-2<-3<-4<-5, a dangling parent, a self loop, a two-cycle and a tail into it.
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 999), (7, 6), (8, 8), (9, 10), (10, 9), (11, 9)]
    df = spark.createDataFrame(rows, "label_id long, par_id long")
    got = {r.label_id: (r.root_id, r.depth) for r in root_ancestors(df).collect()}
    assert got[1] == (1, 0) and got[5] == (1, 4) and got[3] == (1, 2)
    assert got[6] == (6, 0) and got[7] == (6, 1)
    for node in (8, 9, 10, 11):
        assert got[node] == (None, None)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(7, 500 + i) for i in range(30)]
    edges = spark.createDataFrame(path + star + [(3, None)], "a long, b long")
    nodes = spark.createDataFrame([(3,), (4,)], "id long")
    got = {r.node_id: (r.component_id, r.component_size) for r in connected_components(edges, nodes).collect()}
    assert got[139] == (100, 41) and got[100] == (100, 41)
    assert got[529] == (7, 31) and got[3] == (3, 1) and got[4] == (4, 1)
    assert len(got) == 41 + 31 + 2


def test_shuffled_path_and_star_settle_in_few_rounds(spark, monkeypatch):
    # A path whose ids come in no order is the hard case for label passing; the star is one hot node.
    ids = list(range(5_000))
    random.Random(5).shuffle(ids)
    path = list(zip(ids, ids[1:]))
    star = spark.range(100_001, 200_001).selectExpr("100000L AS a", "id AS b")
    rounds = []
    save = graph.StepTables.save
    monkeypatch.setattr(graph.StepTables, "save", lambda self, df, name: rounds.append(name) or save(self, df, name))
    got = connected_components(spark.createDataFrame(path, "a long, b long").unionByName(star))
    sizes = {(r.component_id, r.component_size) for r in got.select("component_id", "component_size").distinct().collect()}
    assert sizes == {(0, 5_000), (100_000, 100_001)}
    assert len(rounds) < 25


def test_finished_components_take_no_further_round(spark, monkeypatch):
    roots = graph.component_roots(spark.createDataFrame([(4, 3), (2, 3), (9, 8), (9, 7)], "a long, b long"))
    expected = [(2, 2), (3, 2), (4, 2), (7, 7), (8, 7), (9, 7)]
    assert sorted(map(tuple, roots.collect())) == expected
    rounds = []
    save = graph.StepTables.save
    monkeypatch.setattr(graph.StepTables, "save", lambda self, df, name: rounds.append(name) or save(self, df, name))
    assert sorted(map(tuple, graph.component_roots(roots).collect())) == expected
    assert rounds == ["edges-0"]
