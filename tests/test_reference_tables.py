"""Column profiles, repaired release groups, the area table and the artist register."""

from __future__ import annotations

import pytest

from sonicat.operators.linking import identity_matches
from sonicat.operators.nested import kept_documents
from sonicat.operators.profile import profile_columns
from sonicat.operators.repair import restored_groups
from sonicat.plans import reference_tables
from sonicat.sources.tables import Catalogue
from tests.conftest import canon, duck_rows, sql_file


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", ["dump_column_profile", "release_group_repair", "area_summary_build"])
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    got = getattr(reference_tables, f"run_{name}")(spark, root)
    columns, expected = duck_rows(root, sql_file(name))
    assert got.columns == columns and canon(map(tuple, got.collect())) == canon(expected)


def test_profile_of_odd_cells(spark):
    rows = [("\\N", ""), ("-007", "é"), ("99999999999999999999999", "z"), ("5\n", "z"), ("x" * 70, "é"), (None, "\U0001F600")]
    table = spark.createDataFrame([(*r, None) for r in rows], "a string, b string, c string")
    got = {r.column_name: tuple(r)[2:] for r in profile_columns({"t": table, "none": table.limit(0)}).collect()}
    assert got == {"a": (6, 2, 0, 4, 2, 70, "-007", 1), "b": (6, 0, 1, 4, 0, 1, "z", 2), "c": (6, 6, 0, 0, 0, None, None, 0)}


def test_profile_counts_values_in_one_shuffle(spark, sf001):
    plan = profile_columns({"a": Catalogue(spark, sf001).table("artist_dump")})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1 and plan.count("Exchange hashpartitioning") == 2 and "value" in plan


def test_repaired_groups_need_no_repair(spark):
    releases = spark.createDataFrame([(2, "b", 8, 5), (1, None, None, 5), (3, "c", 9, 6), (4, "d", 9, None)],
                                     "rel_id long, rel_name string, artist_id long, rel_group long")
    groups = spark.createDataFrame([(6, "six", 1, 1, "x")],
                                   "rel_gr_id long, rel_gr_name string, artist_id long, rel_gr_type long, comment string")
    repaired = restored_groups(releases, groups)
    assert canon(map(tuple, repaired.collect())) == canon([(6, "six", 1, 1, "x", False), (5, None, None, None, None, True)])
    assert restored_groups(releases, repaired.drop("restored")).filter("restored").count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_register_equals_components_of_all_matches(spark, request, folder):
    source = request.getfixturevalue(folder)
    cat = Catalogue(spark, source)
    artists, documents = cat.table("artist_dump"), kept_documents(cat.table("artist_docs"))
    master = {("flat", r.artist_id): ("flat", r.artist_id) for r in artists.collect()}
    master |= {("nested", r.id): ("nested", r.id) for r in documents.select("id").collect()}

    def root(record):
        while master[record] != record:
            record = master[record]
        return record

    for match in identity_matches(artists, documents).collect():
        low, high = sorted((root(("flat", match.artist_id)), root(("nested", match.nested_id))))
        master[high] = low
    got = {(r.source, r.source_id): (r.master_source, r.master_id)
           for r in reference_tables.run_artist_register_build(spark, source).collect()}
    assert got == {record: root(record) for record in master}
