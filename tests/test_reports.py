"""Reports against their DuckDB SQL, on the regular tables and on the odd copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sonicat.plans import reports
from tests.conftest import assert_same_as_oracle

REPORTS = {
    "labels_with_places": reports.run_labels_with_places,
    "releases_without_group": reports.run_releases_without_group,
    "orphan_release_candidates": reports.run_orphan_release_candidates,
    "area_artists_by_span": reports.run_area_artists_by_span,
    "recordings_by_recent_artists": reports.run_recordings_by_recent_artists,
    "places_in_area": reports.run_places_in_area,
    "artist_gender_counts": reports.run_artist_gender_counts,
    "long_place_names": reports.run_long_place_names,
    "events_with_types": reports.run_events_with_types,
    "popular_release_languages": reports.run_popular_release_languages,
    "top_artist_cities": reports.run_top_artist_cities,
    "longest_lived_labels": reports.run_longest_lived_labels,
    "artists_by_area_and_gender": reports.run_artists_by_area_and_gender,
    "long_recordings": reports.run_long_recordings,
    "top_recording_artists": reports.run_top_recording_artists,
    "top_album_artists": reports.run_top_album_artists,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert_same_as_oracle(REPORTS[name](spark, root), root, name)


def test_placeholder_artists_excluded(spark, sf01):
    rows = reports.run_top_recording_artists(spark, sf01).collect()
    names = {r.artist_name for r in rows}
    assert "[unknown performer]" not in names and "[assorted artists]" not in names
    assert len(rows) == 10
    assert [r.num_recs for r in rows] == sorted((r.num_recs for r in rows), reverse=True)


def test_gender_nulls_row_even_when_zero(spark):
    # Made-up artists for the test: none without a gender, one gender id missing from the lookup.
    artists = spark.createDataFrame(
        [(1, "a", "1"), (2, "b", "1"), (3, "c", "9")], "artist_id long, artist_name string, gender string")
    codes = spark.createDataFrame(
        [("gender", 1, "Male", "\\N", "\\N"), ("gender", 1, "Male", "\\N", "\\N"), ("gender", 2, "Female", "\\N", "\\N")],
        "code_table string, code_id long, code_name string, code_short string, comment string")
    rows = sorted(tuple(r) for r in reports.artist_gender_counts(artists, codes).collect())
    assert rows == [(0, "nulls"), (2, "Male")]


def test_orphan_candidates_bounded_plan_matches_brute_force(spark):
    # Made-up rows: two identical orphans of a hot artist, ties at the cut.
    releases = spark.createDataFrame(
        [(1, "r1", "7", "99"), (2, "r1", "7", "99"), (3, "r2", "8", "\\N"), (4, "r3", "7", "x"), (5, "r4", "9", "98")],
        "rel_id long, rel_name string, artist_id string, rel_group string")
    groups = spark.createDataFrame(
        [(10, "g10", "7"), (11, "g11", "7"), (12, "g12", "8"), (13, "g13", "7")],
        "rel_gr_id long, rel_gr_name string, artist_id string")
    artists = spark.createDataFrame([(7, "A7"), (8, "A8")], "artist_id long, artist_name string")
    got = [tuple(r) for r in reports.orphan_release_candidates(releases, groups, artists, n=5).collect()]
    brute = []
    for rid, rname, rart, rgrp in [(1, "r1", 7, 99), (2, "r1", 7, 99), (3, "r2", 8, None), (4, "r3", 7, None),
                                   (5, "r4", 9, 98)]:
        for gid, gname, gart in [(10, "g10", 7), (11, "g11", 7), (12, "g12", 8), (13, "g13", 7)]:
            if gart == rart and rart in (7, 8):
                brute.append((rgrp, rname, rart, gid, gname, gart, rart, f"A{rart}"))

    def nulls_first(row):
        return tuple((v is not None, v) for v in row)

    assert got == sorted(brute, key=nulls_first)[:5]


@pytest.mark.parametrize("run,view", [
    (reports.run_artist_gender_counts, "v_artist_genders"),
    (reports.run_top_artist_cities, "v_ten_artist_cities"),
    (reports.run_top_recording_artists, "v_most_recording_artists"),
])
def test_single_reports_publish_their_view(spark, sf001, run, view):
    spark.catalog.dropTempView(view)
    assert sorted(run(spark, sf001).collect()) == sorted(spark.table(view).collect())


def test_year_spans_beyond_a_bigint_are_unknown(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/label_dump.parquet")
    far = labels.limit(1).withColumns({"begin_year": F.lit(str(-(1 << 63))), "end_year": F.lit(str((1 << 63) - 1))})
    expected = reports.longest_lived_labels(labels).count()
    assert reports.longest_lived_labels(labels.unionByName(far)).count() == expected
