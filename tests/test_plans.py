"""Plan invariants: results do not depend on partitioning; no slow-path operators in plans."""

from __future__ import annotations

import pytest

from sonicat.plans import audits, graph_jobs, nested_models, overlap_jobs, reports, sketch_jobs
from tests.conftest import canon

PARTITION_SENSITIVE = {
    "parent_id_allocation": nested_models.run_parent_id_allocation,
    "label_root_ancestors": graph_jobs.run_label_root_ancestors,
    "artist_band_components": graph_jobs.run_artist_band_components,
    "orphan_release_candidates": reports.run_orphan_release_candidates,
    "top_artist_cities": reports.run_top_artist_cities,
    "top_recording_artists": reports.run_top_recording_artists,
    "artist_model": nested_models.run_artist_model,
    "approx_recording_counts": sketch_jobs.run_approx_recording_counts,
}


@pytest.mark.parametrize("name", sorted(PARTITION_SENSITIVE))
def test_same_result_in_one_and_seven_partitions(spark, odd, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(canon(tuple(r) for r in PARTITION_SENSITIVE[name](spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


PLAN_CHECKED = {
    **{f"report_{n}": getattr(reports, f"run_{n}") for n in (
        "labels_with_places", "releases_without_group", "orphan_release_candidates", "area_artists_by_span",
        "recordings_by_recent_artists", "places_in_area", "artist_gender_counts", "long_place_names",
        "events_with_types", "popular_release_languages", "top_artist_cities", "longest_lived_labels",
        "artists_by_area_and_gender", "long_recordings", "top_recording_artists", "top_album_artists")},
    "shared_artist_names": overlap_jobs.run_shared_artist_names,
    "shared_urls": overlap_jobs.run_shared_urls,
    "shared_label_names": overlap_jobs.run_shared_label_names,
    "artist_overlap_classes": overlap_jobs.run_artist_overlap_classes,
    "label_overlap_classes": overlap_jobs.run_label_overlap_classes,
    "shared_band_count": overlap_jobs.run_shared_band_count,
    "foreign_key_audit": audits.run_foreign_key_audit,
    "unused_lookup_audit": audits.run_unused_lookup_audit,
}

SLOW_PATH = ("BatchEvalPython", "ArrowEvalPython", "NestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize("name", sorted(PLAN_CHECKED))
def test_no_slow_path_operators(spark, sf001, name):
    plan = PLAN_CHECKED[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in SLOW_PATH if op in plan]
