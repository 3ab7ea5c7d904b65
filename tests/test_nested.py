"""Nested-catalogue models and label repair."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sonicat.operators import nested
from sonicat.operators.numbering import number_rows
from sonicat.operators.repair import allocate_parent_ids, append_missing_parents, missing_parents
from sonicat.plans import nested_models
from tests.conftest import assert_same_as_oracle, canon, duck_rows, sql_file

WITH_SQL = {
    "label_model": nested_models.run_label_model,
    "sublabel_model": nested_models.run_sublabel_model,
    "band_model": nested_models.run_band_model,
    "label_parent_pairs": nested_models.run_label_parent_pairs,
    "missing_parent_labels": nested_models.run_missing_parent_labels,
    "parent_id_allocation": nested_models.run_parent_id_allocation,
    "label_parent_repair": nested_models.run_label_parent_repair,
}

WITH_KEY = {
    "label_url_model": nested_models.run_label_url_model,
    "artist_url_model": nested_models.run_artist_url_model,
    "artist_model": nested_models.run_artist_model,
    "alias_model": nested_models.run_alias_model,
    "variation_model": nested_models.run_variation_model,
}


@pytest.mark.parametrize("name", sorted(WITH_SQL))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert_same_as_oracle(WITH_SQL[name](spark, root), root, name)


@pytest.mark.parametrize("name", sorted(WITH_KEY))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_keyed_models(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    df = WITH_KEY[name](spark, root)
    first = [tuple(r) for r in df.collect()]
    again = [tuple(r) for r in WITH_KEY[name](spark, root).collect()]
    assert sorted(first) == sorted(again), "surrogate keys must repeat on a rerun"
    keys = [r[0] for r in first]
    assert None not in keys and len(set(keys)) == len(keys)
    cols, expected = duck_rows(root, sql_file(f"{name}_rows"))
    assert df.columns[1:] == cols
    assert canon([r[1:] for r in first]) == canon(expected)


def test_repair_law_every_named_parent_exists(spark, odd):
    repaired = nested_models.run_label_parent_repair(spark, odd)
    ids = repaired.select(F.col("label_id").alias("_id"))
    dangling = repaired.filter(F.col("par_name").isNotNull()).join(ids, F.col("par_id") == F.col("_id"), "left_anti")
    assert dangling.count() == 0
    assert repaired.count() == repaired.select("label_id").distinct().count()


def test_repair_edge_rows(spark):
    # Made-up labels: two spellings of one missing parent id, a parent with no name, a NULL id.
    labels = spark.createDataFrame(
        [(1, None, "P", 90, "one", None), (2, None, "Q", 90, "two", None), (5, None, None, 91, "five", None),
         (3, None, "R", None, "three", None), (4, None, "one", 1, "four", None)],
        "label_id long, label_contact string, par_name string, par_id long, label_name string, label_profile string")
    missing = missing_parents(labels)
    allocated = {(r.old_id, r.par_name): r.new_id for r in allocate_parent_ids(missing, labels).collect()}
    assert allocated == {(None, "R"): 6, (90, "P"): 7, (90, "Q"): 8}
    out = {r.label_id: r for r in append_missing_parents(labels, allocate_parent_ids(missing, labels)).collect()}
    assert out[1].par_id == 7 and out[2].par_id == 8 and out[3].par_id == 6 and out[5].par_id == 91
    assert out[4].par_id == 1 and out[6].label_name == "R" and out[7].label_name == "P"
    assert out[8].par_id is None and out[8].label_contact is None


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    numbered = number_rows(df, [F.asc("k")], "n", partitions=7).collect()
    assert sorted((r.k, r.n) for r in numbered) == [(k, k + 1) for k in range(1000)]


def test_cross_product_grain(spark):
    # Made-up artist documents: two groups and three URLs; URLs but no group; a flagged one.
    docs = spark.createDataFrame(
        [(1, ("Correct",), ([("B1", 10), ("B2", 11)],), ([("u1",), ("u2",), ("u3",)],)),
         (2, (None,), (None,), ([("u4",)],)),
         (3, ("Entirely Incorrect",), ([("B3", 12)],), ([("u5",)],)),
         (1, ("Correct",), ([("B1", 10), ("B2", 11)],), ([("u1",), ("u2",), ("u3",)],))],
        "id long, data_quality struct<Val:string>, groups struct<name:array<struct<Val:string,Zid:long>>>, "
        "urls struct<url:array<struct<Val:string>>>")
    kept = nested.kept_documents(docs)
    assert kept.count() == 2
    assert nested.artist_url_model(kept).count() == 6
    assert sorted(tuple(r) for r in nested.band_model(kept).collect()) == [("B1", 10), ("B2", 11)]


def test_repair_with_no_missing_parent(spark):
    labels = spark.createDataFrame([(1, None, None, None, "one", None), (2, None, "one", 1, "two", None)],
                                   "label_id long, label_contact string, par_name string, par_id long, "
                                   "label_name string, label_profile string")
    missing = missing_parents(labels)
    assert missing.count() == 0
    assert allocate_parent_ids(missing, labels).count() == 0
    assert sorted(r.label_id for r in append_missing_parents(labels, allocate_parent_ids(missing, labels))
                  .collect()) == [1, 2]
    empty = spark.createDataFrame([], "k long")
    assert number_rows(empty, [F.asc("k")], "n").count() == 0
