"""Cleaners, quarantine and derived fields."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sonicat.functions.parsing import assemble_date, dump_timestamp, split_coordinates, start_seconds
from sonicat.operators.clean import clean_artist, clean_entity, clean_release, quarantine_rows
from sonicat.schemas import ARTIST, ENTITIES, RECORDING, RELEASE
from sonicat.sources.tables import Catalogue


def test_row_count_kept_and_quarantine(spark, odd):
    cat = Catalogue(spark, odd)
    for spec in ENTITIES:
        dump = cat.table(spec.dump)
        assert clean_entity(dump, spec).count() == dump.count()
    recordings = cat.table("recording_dump")
    bad = quarantine_rows(recordings, RECORDING).collect()
    for row in bad:
        for cell in row.bad_cells:
            assert cell.column_name in ("rec_id", "artist_id", "length")
            assert cell.raw_value not in (None, "", "\\N")


def with_all_columns(df, spec):
    """The other columns that the dump declares, all NULL."""
    return df.withColumns({name: F.lit(None).cast("string") for name, _ in spec.columns if name not in df.columns})


def test_edge_cells(spark):
    # Made-up dump rows covering sentinel, flags, zero, junk and an artist named t.
    rows = [(0, "t", "\\N", "0", "12x", "t", "99999999999999999999"),
            (1, "a\\Nb", "", "-7", "", "f", " 5"),
            (2, "Zoë ▲ 東京", "x", "\\N", "\\N", "", "+5")]
    df = spark.createDataFrame(rows, "artist_id long, artist_name string, sort_name string, begin_year string, "
                                     "gender string, ended string, area_id string")
    df = with_all_columns(df, ARTIST)
    got = {r.artist_id: r for r in clean_artist(df).collect()}
    assert got[0].artist_name == "t" and got[0].sort_name is None and got[0].begin_year == 0
    assert got[0].gender is None and got[0].ended is True and got[0].area_id is None
    assert got[1].artist_name == "a\\Nb" and got[1].sort_name == "" and got[1].begin_year == -7
    assert got[1].ended is False and got[1].area_id is None
    assert got[2].artist_name == "Zoë ▲ 東京" and got[2].ended is None and got[2].area_id is None
    bad = {r.artist_id: sorted((c.column_name, c.raw_value) for c in r.bad_cells)
           for r in quarantine_rows(df, ARTIST).collect()}
    assert bad == {0: [("area_id", "99999999999999999999"), ("gender", "12x")],
                   1: [("area_id", " 5")], 2: [("area_id", "+5")]}


def test_missing_column_is_named_where_it_is_read(spark, odd):
    artists = clean_artist(Catalogue(spark, odd).table("artist_dump").drop("sort_name"))
    assert artists.select("artist_name").collect()
    with pytest.raises(PySparkException, match="no column sort_name"):
        artists.collect()


def test_barcode_keeps_leading_zeros(spark):
    df = spark.createDataFrame([(1, "0012345"), (2, "")], "rel_id long, barcode string")
    df = with_all_columns(df, RELEASE)
    assert [r.barcode for r in clean_release(df).orderBy("rel_id").collect()] == ["0012345", ""]


def test_parsers(spark):
    df = spark.createDataFrame(
        [(79, 2, 28, "8:05", "(43.6532,-79.3832)", "2013-07-21 22:47:57.660809+00"),
         (2001, 2, 30, "24:00", "(,)", "2013-07-21 22:47:57+00"),
         (5, 13, 1, "20:00:00", "1.5,x", "x"),
         (None, 1, 1, " 20:00", "10,20)", None)],
        "y long, m long, d long, t string, c string, ts string")
    lat, lon = split_coordinates("c")
    out = df.select(assemble_date("y", "m", "d").alias("date"), start_seconds("t").alias("s"),
                    lat.alias("lat"), lon.alias("lon"), dump_timestamp("ts").alias("ts")).collect()
    assert out[0].date == dt.date(1979, 2, 28) and out[0].s == 8 * 3600 + 300
    assert (out[0].lat, out[0].lon) == (43.6532, -79.3832)
    assert out[0].ts is not None and out[0].ts.year == 2013
    assert out[1].date is None and out[1].s is None and out[1].lat is None and out[1].lon is None
    assert out[1].ts is None
    assert out[2].date is None and out[2].s == 72000 and out[2].lat == 1.5 and out[2].lon is None
    assert out[3].date is None and out[3].s is None and (out[3].lat, out[3].lon) == (10.0, 20.0)
