"""Edge rows: small made-up inputs that pin down the rules the reports and matches follow."""

from __future__ import annotations

from sonicat.operators import overlap
from sonicat.operators.nested import kept_documents
from sonicat.plans import reports


def test_label_and_place_without_area(spark):
    # Made-up rows: both area ids are the sentinel, so they must not match each other.
    labels = spark.createDataFrame([(1, "L", "\\N", "note")],
                                   "label_id long, label_name string, label_area_id string, comment string")
    places = spark.createDataFrame([(5, "P", "\\N")], "place_id long, place_name string, area_id string")
    rows = [tuple(r) for r in reports.labels_with_places(labels, places).collect()]
    assert rows == [(None, None, None, "L", "note")]


def test_band_matching_only_a_sort_name_and_a_name_in_both_branches(spark):
    # Made-up catalogue: "Solo" is an artist name and also a band name; "The Bs" is only a sort name.
    flat = spark.createDataFrame([(1, "Solo", "Solo"), (2, "Bees", "The Bs")],
                                 "artist_id long, artist_name string, sort_name string")
    docs = spark.createDataFrame(
        [(10, ("Solo",), ([("The Bs", 20), ("Solo", 21)],))],
        "id long, realname struct<Val:string>, groups struct<name:array<struct<Val:string,Zid:long>>>")
    docs = docs.selectExpr("*", "CAST(NULL AS struct<Val:string>) AS data_quality")
    names = sorted(r.nested_name for r in overlap.shared_artist_names(kept_documents(docs), flat).collect())
    assert names == ["Solo", "Solo", "The Bs"]


def test_length_and_threshold_are_strict(spark):
    # Made-up places: one name of exactly 15 characters, one of 16.
    places = spark.createDataFrame([(1, "A" * 15, "7"), (2, "B" * 16, "7")],
                                   "place_id long, place_name string, area_id string")
    areas = spark.createDataFrame([(7, "Area")], "area_id long, area_name string")
    assert [r.Places for r in reports.long_place_names(places, areas).collect()] == ["B" * 16]
    releases = spark.createDataFrame([(i, "1") for i in range(3)] + [(9, "2")], "rel_id long, language string")
    codes = spark.createDataFrame([("language", 1, "One", "o", "\\N"), ("language", 2, "Two", "t", "\\N")],
                                  "code_table string, code_id long, code_name string, code_short string, comment string")
    got = [tuple(r) for r in reports.popular_release_languages(releases, codes, more_than=3).collect()]
    assert got == []
    got = [tuple(r) for r in reports.popular_release_languages(releases, codes, more_than=2).collect()]
    assert got == [("One", 3)]


def test_same_named_cities_merge_and_tied_labels_all_listed(spark):
    # Made-up areas: two cities share a name; made-up labels: two tie for the longest span.
    areas = spark.createDataFrame([(1, "Twin", "3"), (2, "Twin", "3"), (3, "Solo", "3"), (4, "Land", "1")],
                                  "area_id long, area_name string, area_type string")
    artists = spark.createDataFrame([(i, f"a{i}", str(area)) for i, area in enumerate([1, 2, 3, 3, 4, 4, 4])],
                                    "artist_id long, artist_name string, begin_area_id string")
    got = [tuple(r) for r in reports.top_artist_cities(artists, areas).collect()]
    assert got == [("Solo", 2), ("Twin", 2)]
    labels = spark.createDataFrame([(1, "x", "1900", "1950"), (2, "y", "1960", "2010"), (3, "z", "2000", "\\N")],
                                   "label_id long, label_name string, begin_year string, end_year string")
    got = sorted(tuple(r) for r in reports.longest_lived_labels(labels).collect())
    assert got == [("x", 1900, 1950, 50), ("y", 1960, 2010, 50)]
