"""Changes between two loads, against a comparison of both loads row by row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sonicat.operators.changes import apply_changes, compare_documents, find_changes
from sonicat.plans import refresh_jobs
from sonicat.sources.publish import published_folders, read_published
from sonicat.sources.tables import Catalogue


def rows_by_id(df, key):
    clean = lambda v: None if v == "\\N" else v
    return {r[key]: {c: clean(r[c]) for c in df.columns if c != key} for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_refresh_equals_brute_force(spark, request, folder, scratch):
    source = request.getfixturevalue(folder)
    cat = Catalogue(spark, source)
    out = str(scratch / f"refresh-{folder}")
    loads = {name: refresh_jobs.two_loads(cat, name) for name in refresh_jobs.EARLIER_LOADS}
    got = {(r.table_name, r.id): (r.change, r.changed_columns)
           for r in refresh_jobs.refresh_catalogue(spark, loads, out).collect()}
    expected = {}
    for name, prev in refresh_jobs.EARLIER_LOADS.items():
        today = cat.table(name)
        new = rows_by_id(today, today.columns[0])
        old = rows_by_id(cat.table(prev).filter(F.col("table_name") == name).select("id", *today.columns[1:]), "id")
        for key in new.keys() | old.keys():
            if key not in old or key not in new:
                expected[name, key] = ("added" if key in new else "removed", None)
            elif old[key] != new[key]:
                expected[name, key] = ("changed", ",".join(c for c in new[key] if old[key][c] != new[key][c]))
        assert rows_by_id(read_published(spark, f"{out}/tables", name), today.columns[0]) == new
    assert got == expected and {c for c, _ in got.values()} == {"added", "removed", "changed"}


def test_edge_rows_and_reapplying(spark):
    kind = "k long, b string, s struct<x:int,y:array<string>>"
    old = spark.createDataFrame([(1, None, (1, ["a"])), (2, "x", (None, None)), (3, "x", (1, ["a", "b"])), (4, "", None)], kind)
    new = spark.createDataFrame([(1, None, (1, ["a"])), (2, "X", (None, [])), (3, "x", (1, ["b", "a"])), (5, None, None)], kind)
    changes = find_changes(old, new, "k")
    assert sorted(tuple(r)[:3] for r in changes.collect()) == [
        (2, "changed", "b,s"), (3, "changed", "s"), (4, "removed", None), (5, "added", None)]
    updated = apply_changes(old, changes, "k")
    assert find_changes(updated, new, "k").count() == 0
    assert apply_changes(new, find_changes(new, new, "k"), "k").exceptAll(new).count() == 0


def test_a_wrong_update_is_not_published(spark, sf001, scratch, monkeypatch):
    out = str(scratch / "refresh-wrong")
    cat = Catalogue(spark, sf001)
    monkeypatch.setattr(refresh_jobs, "apply_changes", lambda earlier, changes, key: earlier)
    with pytest.raises(ValueError, match="label_dump"):
        refresh_jobs.refresh_catalogue(spark, {"label_dump": refresh_jobs.two_loads(cat, "label_dump")}, out)
    assert published_folders(spark, f"{out}/tables") == {}


def test_documents_are_compared_as_multisets(spark):
    a = spark.createDataFrame([(1, ("x", 1), ["p", None]), (1, ("x", 1), ["p", None]), (2, None, []), (3, (None, None), None), (4, ("é", 1), None)],
                              "id long, s struct<v:string,w:int>, l array<string>")
    b = spark.createDataFrame([(["p", None], (1, "x"), 1), ([], None, 2), (None, None, 3), (None, (1, "e"), 4), (None, None, 5)],
                              "l array<string>, s struct<w:int,v:string>, id long")
    assert sorted(map(tuple, compare_documents(a, b).collect())) == [(1, 2, 1, 1), (3, 1, 1, 0), (4, 1, 1, 0), (5, 0, 1, 0)]
    assert sorted(map(tuple, compare_documents(b, a).collect())) == [(1, 1, 2, 1), (3, 1, 1, 0), (4, 1, 1, 0), (5, 1, 0, 0)]
    assert compare_documents(a, a).count() == 0
