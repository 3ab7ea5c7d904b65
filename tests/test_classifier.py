"""Group-or-person classifier: learns a separable signal, scores every artist, splits repeatably."""

from __future__ import annotations

from pyspark.sql import functions as F

from sonicat.operators import classifier
from sonicat.plans.classifier_jobs import run_artist_band_classifier
from sonicat.schemas import ARTIST
from sonicat.sources.tables import Catalogue
from tests.test_cleaning import with_all_columns


def test_learns_a_separable_signal(spark):
    # Made-up catalogue: bands are "The <Word>s" with plain sort names, people "First Last" sorted "Last, First".
    artists, bands, members = [], [], []
    for i in range(400):
        word = f"W{i:03d}x"
        if i % 2:
            name = f"The {word}s"
            artists.append((i, name, name))
            bands.append(name)
        else:
            name = f"Ann {word}"
            artists.append((i, name, f"{word}, Ann"))
            members.append(name)
    artist_dump = spark.createDataFrame(artists, "artist_id long, artist_name string, sort_name string")
    artist_dump = with_all_columns(artist_dump, ARTIST)
    area_dump = spark.createDataFrame([(1, "A", "1")], "area_id long, area_name string, area_type string")
    docs = spark.createDataFrame(
        [(10_000 + j, (m,), (m,), None, ([(bands[j], 900 + j)],)) for j, m in enumerate(members)],
        "id long, name struct<Val:string>, realname struct<Val:string>, data_quality struct<Val:string>, "
        "groups struct<name:array<struct<Val:string,Zid:long>>>")
    scored = classifier.artist_band_classifier(artist_dump, area_dump, docs)
    stats = classifier.held_out_accuracy(scored).first()
    assert stats.n_held_out > 40 and stats.accuracy >= 0.95


def test_solo_artists_are_persons(spark):
    docs = spark.createDataFrame(
        [(1, ("Solo",), ("Ann Solo",), None, None), (2, ("Band",), None, None, None),
         (3, ("Member",), None, None, ([("Band", 2), ("Both", 4)],)), (4, ("Both",), ("Bo Th",), None, None)],
        "id long, name struct<Val:string>, realname struct<Val:string>, data_quality struct<Val:string>, "
        "groups struct<name:array<struct<Val:string,Zid:long>>>")
    assert {tuple(r) for r in classifier.name_labels(docs).collect()} == {("Solo", 0.0), ("Band", 1.0), ("Member", 0.0)}


def test_scores_every_flat_artist(spark, sf01):
    scored = run_artist_band_classifier(spark, sf01)
    n = Catalogue(spark, sf01).table("artist_dump").count()
    assert scored.count() == n
    assert scored.filter((F.col("p_group") < 0) | (F.col("p_group") > 1) | F.col("p_group").isNull()).count() == 0
    splits = {r.split for r in scored.select("split").distinct().collect()}
    assert splits == {"train", "held_out", "unlabelled"}
    again = run_artist_band_classifier(spark, sf01)
    assert sorted((r.artist_id, r.split) for r in scored.collect()) == \
        sorted((r.artist_id, r.split) for r in again.collect())
