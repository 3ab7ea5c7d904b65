"""Cross-catalogue overlap against DuckDB SQL in NOT IN / OR-join form."""

from __future__ import annotations

import pytest
from sonicat.operators import overlap
from sonicat.plans import overlap_jobs
from tests.conftest import assert_same_as_oracle

OVERLAP = {
    "shared_artist_names": overlap_jobs.run_shared_artist_names,
    "shared_urls": overlap_jobs.run_shared_urls,
    "shared_label_names": overlap_jobs.run_shared_label_names,
    "artist_overlap_classes": overlap_jobs.run_artist_overlap_classes,
    "label_overlap_classes": overlap_jobs.run_label_overlap_classes,
    "overlap_summary": overlap_jobs.run_overlap_summary,
    "shared_band_count": overlap_jobs.run_shared_band_count,
}


@pytest.mark.parametrize("name", sorted(OVERLAP))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert_same_as_oracle(OVERLAP[name](spark, root), root, name)


def test_classes_edge_rows(spark):
    flat = spark.createDataFrame([("A",), ("B",), (None,)], "name string")
    nested = spark.createDataFrame([("B",), ("B",), ("b",), (None,)], "name string")
    rows = sorted((r.x or "", r.domain) for r in
                  overlap.classify_names(flat, nested, "S", "F", "N", "x").collect())
    assert rows == [("", "F"), ("", "N"), ("A", "F"), ("B", "S"), ("b", "N")]


def test_no_nested_loop_join(spark, sf001):
    for name in ("shared_artist_names", "artist_overlap_classes", "label_overlap_classes", "shared_urls"):
        plan = OVERLAP[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan, name


def test_report_views_publish(spark, sf01):
    counts = {r.view_name: r.n_rows for r in overlap_jobs.run_report_views_publish(spark, sf01).collect()}
    assert set(counts) == set(overlap_jobs.REPORT_VIEWS)
    assert counts["v_ten_artist_cities"] == spark.table("v_ten_artist_cities").count() == 10
    assert spark.table("v_shared_urls").count() == counts["v_shared_urls"]


def test_summary_keeps_all_row_of_an_empty_source(spark):
    classes = spark.createDataFrame([("a", "S")], "artist_name string, domain string")
    empty_urls = spark.createDataFrame([], "url string, flat_id long, nested_id long, url_type string")
    rows = {(r.source, r.domain): r.n_rows for r in overlap.overlap_summary(classes, classes, empty_urls).collect()}
    assert rows[("urls", "All")] == 0 and ("urls", "Artist") not in rows and rows[("artists", "S")] == 1
