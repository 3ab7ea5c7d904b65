"""The two whole-catalogue jobs: figures, resume and all-or-nothing publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sonicat.plans import catalogue_builds
from sonicat.schemas import ENTITIES
from sonicat.sources.publish import published_folders, read_published
from sonicat.sources.tables import Catalogue
from tests.conftest import assert_same_as_oracle


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_flat_build_figures(spark, request, folder, scratch):
    root = request.getfixturevalue(folder)
    out = str(scratch / f"flat-{folder}")
    result = catalogue_builds.build_flat_catalogue(spark, root, out)
    assert_same_as_oracle(result, root, "flat_catalogue_build")
    cat = Catalogue(spark, root)
    for spec in ENTITIES:
        assert spark.read.parquet(f"{out}/{spec.table}").count() == cat.table(spec.dump).count()
    audits = {r.child: r for r in spark.read.parquet(f"{out}/_audit/foreign_keys").collect()}
    assert audits["recording_dump.artist_id"].n_rows == cat.table("recording_dump").count()


def test_flat_build_resumes_without_rewriting(spark, sf001, scratch):
    out = str(scratch / "flat-resume")
    first = sorted(tuple(r) for r in catalogue_builds.build_flat_catalogue(spark, sf001, out).collect())
    area_files = sorted(spark.read.parquet(f"{out}/Area").inputFiles())
    # Simulate a stop before the Recording table finished: its marker is gone.
    marker = spark.read.parquet(f"{out}/_done/Recording")
    marker.limit(0).write.mode("overwrite").parquet(f"{out}/_done/Recording")
    again = sorted(tuple(r) for r in catalogue_builds.build_flat_catalogue(spark, sf001, out).collect())
    assert again == first
    assert sorted(spark.read.parquet(f"{out}/Area").inputFiles()) == area_files


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_nested_build(spark, request, folder, scratch):
    root = request.getfixturevalue(folder)
    out = str(scratch / f"nested-{folder}")
    result = catalogue_builds.build_nested_catalogue(spark, root, out)
    assert_same_as_oracle(result, root, "nested_catalogue_build")
    label = read_published(spark, out, "Label")
    keys = {r.table_name: r for r in read_published(spark, out, "_audit/primary_keys").collect()}
    assert keys["Label"].is_key and keys["Artist"].is_key and keys["Aliases"].is_key
    assert label.filter(F.col("par_name").isNotNull()).join(
        label.select(F.col("label_id").alias("p")), F.col("par_id") == F.col("p"), "left_anti").count() == 0


def test_nested_build_publishes_nothing_on_failure(spark, sf001, scratch, monkeypatch):
    out = str(scratch / "nested-fail")

    def broken(*_args, **_kwargs):
        raise RuntimeError("repair step failed")

    monkeypatch.setattr(catalogue_builds, "repaired_labels", broken)
    with pytest.raises(RuntimeError):
        catalogue_builds.build_nested_catalogue(spark, sf001, out)
    assert published_folders(spark, out) == {}


def test_a_failed_run_leaves_all_seven_old_tables(spark, sf001, odd, scratch, monkeypatch):
    """The fourth table fails while it is written, then an audit fails: readers see the first run only."""
    out = str(scratch / "nested-old")
    catalogue_builds.build_nested_catalogue(spark, sf001, out)
    folders = published_folders(spark, out)
    counts = {name: read_published(spark, out, name).count() for name in catalogue_builds.NESTED_TABLES}
    failing = lambda kept: kept.select(F.raise_error(F.lit("disk lost")).alias("uuid"))
    with monkeypatch.context() as m:
        m.setattr(catalogue_builds.nested, "artist_url_model", failing)
        with pytest.raises(Exception, match="disk lost"):
            catalogue_builds.build_nested_catalogue(spark, odd, out)
    with monkeypatch.context() as m:
        m.setattr(catalogue_builds, "NESTED_KEYS", catalogue_builds.NESTED_KEYS | {"Artist": "band_id"})
        with pytest.raises(ValueError, match="Artist"):
            catalogue_builds.build_nested_catalogue(spark, odd, out)
    assert published_folders(spark, out) == folders
    assert {name: read_published(spark, out, name).count() for name in catalogue_builds.NESTED_TABLES} == counts
    catalogue_builds.build_nested_catalogue(spark, odd, out)
    assert all(published_folders(spark, out)[name] != folders[name] for name in catalogue_builds.NESTED_TABLES)


def test_reports_accept_the_typed_tables(spark, sf01, scratch):
    from sonicat.plans import reports

    out = str(scratch / "flat-for-reports")
    catalogue_builds.build_flat_catalogue(spark, sf01, out)
    cat = Catalogue(spark, sf01)
    typed = {name: spark.read.parquet(f"{out}/{name}") for name in ("Artist", "Area", "Recording", "Release_Group")}
    pairs = [
        (reports.top_artist_cities(typed["Artist"], typed["Area"]),
         reports.top_artist_cities(cat.table("artist_dump"), cat.table("area_dump"))),
        (reports.top_recording_artists(typed["Recording"], typed["Artist"]),
         reports.top_recording_artists(cat.table("recording_dump"), cat.table("artist_dump"))),
        (reports.top_album_artists(typed["Release_Group"], typed["Artist"]),
         reports.top_album_artists(cat.table("release_group_dump"), cat.table("artist_dump"))),
    ]
    for from_typed, from_raw in pairs:
        assert [tuple(r) for r in from_typed.collect()] == [tuple(r) for r in from_raw.collect()]


def test_flat_build_rewrites_when_the_inputs_change(spark, sf001, odd, scratch):
    out = str(scratch / "flat-changed-inputs")
    catalogue_builds.build_flat_catalogue(spark, sf001, out)
    result = catalogue_builds.build_flat_catalogue(spark, odd, out)
    assert_same_as_oracle(result, odd, "flat_catalogue_build")
    cat = Catalogue(spark, odd)
    for spec in ENTITIES:
        assert spark.read.parquet(f"{out}/{spec.table}").count() == cat.table(spec.dump).count()
