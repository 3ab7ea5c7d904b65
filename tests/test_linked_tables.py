"""Works, links between the catalogues, the wide artist table and changed overlap classes."""

from __future__ import annotations

import pytest

from sonicat.operators.linking import class_changes, plain_name
from sonicat.plans import linked_tables
from tests.conftest import canon, duck_rows, sql_file


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", ["work_model", "label_area_places", "artist_identity_matches", "catalogue_link_build",
                                  "artist_summary_build"])
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    got = getattr(linked_tables, f"run_{name}")(spark, root)
    columns, expected = duck_rows(root, sql_file(name))
    assert got.columns == columns and canon(map(tuple, got.collect())) == canon(expected)


def test_repair_leaves_no_named_parent_missing(spark):
    documents = "id long, name struct<Val:string>, profile struct<Val:string>, data_quality struct<Val:string>, "
    labels = spark.createDataFrame(
        [(1, ("a",), None, None, None, ("b", 2), (([("http://a.example",), ("http://b.example",)]),)),
         (2, ("b",), None, None, None, ("gone", 9), None), (3, ("c",), None, None, None, None, None)],
        documents + "contactinfo struct<Val:string>, parentLabel struct<Val:string,Zid:long>, "
                    "urls struct<url:array<struct<Val:string>>>")
    artists = spark.createDataFrame(
        [(5, ("x",), None, None, None, ([("band", 6), ("lost", 7)],), ([("y", 8)],), None), (6, ("band",), *[None] * 6)],
        documents + "realname struct<Val:string>, groups struct<name:array<struct<Val:string,Zid:long>>>, "
                    "aliases struct<name:array<struct<Val:string,Zid:long>>>, urls struct<url:array<struct<Val:string>>>")
    found = {(r.child, r.parent): (r.n_rows, r.n_null_fk, r.n_orphans)
             for r in linked_tables.nested_reference_audit(artists, labels).collect()}
    assert found == {
        ("Label_URL.label_id", "Label.label_id"): (2, 0, 0),
        ("Label_URL.label_id", "Repaired_Label.label_id"): (2, 0, 0),
        ("Label.par_id", "Label.label_id"): (3, 1, 1),
        ("Repaired_Label.par_id", "Repaired_Label.label_id"): (4, 2, 0),
        ("Artist_URL.artist_id", "Artist.id"): (0, 0, 0),
        ("Artist.band_id", "Band.id"): (2, 0, 0),
        ("Band.id", "Artist_Document.id"): (2, 0, 1),
        ("Aliases.alias_id", "Artist_Document.id"): (2, 0, 2),
    }


def test_only_changed_classes_are_listed(spark):
    old = spark.createDataFrame([("a", "x"), ("b", "x"), (None, "x"), ("gone", "x")], "name string, domain string")
    new = spark.createDataFrame([("a", "y"), ("b", "x"), (None, "y"), ("new", "x")], "name string, domain string")
    assert [tuple(r) for r in class_changes("artist", old, new).collect()] == [("artist", "a", "x", "y")]


def test_classes_of_two_loads_differ(spark, sf01):
    rows = linked_tables.run_overlap_class_changes(spark, sf01).collect()
    assert rows and all(r.old_domain != r.new_domain and r.name is not None for r in rows)
    assert len({(r.entity, r.name) for r in rows}) == len(rows)


def test_plain_names(spark):
    names = spark.createDataFrame([(" The\t\nBAND ",), (" \n",), (None,), ("ÉTÉ",)], "n string")
    assert [r[0] for r in names.select(plain_name("n")).collect()] == ["the band", None, None, "été"]
