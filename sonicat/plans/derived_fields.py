"""Typed fields the cleaned tables leave as text or parts.

Artist dates assembled from their parts, event start times as seconds since
midnight, place coordinates as two numbers. Each is one projection over its
dump, map-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.functions.parsing import assemble_date, split_coordinates, start_seconds
from sonicat.operators.clean import clean_artist, clean_event, clean_place
from sonicat.sources.tables import Catalogue


def partial_date_assembly(artist_dump: DataFrame, pivot: int = 30) -> DataFrame:
    """artist_id, begin_date, end_date from year, month and day parts, two-digit years widened."""
    a = clean_artist(artist_dump)
    return a.select(
        "artist_id",
        assemble_date("begin_year", "begin_month", "begin_day", pivot).alias("begin_date"),
        assemble_date("end_year", "end_month", "end_day", pivot).alias("end_date"),
    )


def event_start_time_parse(event_dump: DataFrame) -> DataFrame:
    """event_id, start_seconds (seconds since midnight, NULL for anything not a clock time)."""
    e = clean_event(event_dump)
    return e.select("event_id", start_seconds("start_time").alias("start_seconds"))


def place_coordinates_split(place_dump: DataFrame) -> DataFrame:
    """place_id, latitude, longitude split from the coordinates text."""
    p = clean_place(place_dump)
    lat, lon = split_coordinates(F.col("coordinates"))
    return p.select("place_id", lat.alias("latitude"), lon.alias("longitude"))


def run_partial_date_assembly(spark: SparkSession, source: str) -> DataFrame:
    return partial_date_assembly(Catalogue(spark, source).table("artist_dump"))


def run_event_start_time_parse(spark: SparkSession, source: str) -> DataFrame:
    return event_start_time_parse(Catalogue(spark, source).table("event_dump"))


def run_place_coordinates_split(spark: SparkSession, source: str) -> DataFrame:
    return place_coordinates_split(Catalogue(spark, source).table("place_dump"))
