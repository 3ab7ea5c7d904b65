"""Connecting works and events to the artists that their texts name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.functions.cleaning import nullify_sentinel
from sonicat.operators.mentions import find_mentions
from sonicat.sources.tables import Catalogue

TEXT_COLUMNS = {"work": ("work_name", "comment"), "event": ("event_name", "setlist", "comment")}


def text_artist_links(tables: Catalogue) -> DataFrame:
    """source, source_id, artist_id: the artists whose name stands in a text of a work or event.

    Names are looked up once each; artists who share one are joined afterwards.
    """
    cells = [tables.table(f"{source}_dump").select(
        F.lit(source).alias("source"), F.col(f"{source}_id").alias("source_id"),
        F.explode(F.array(*map(nullify_sentinel, columns))).alias("text")) for source, columns in TEXT_COLUMNS.items()]
    artists = tables.table("artist_dump").select(
        "artist_id", F.trim(nullify_sentinel("artist_name")).alias("name"))
    found = find_mentions(cells[0].unionByName(cells[1]), artists.select("name"))
    return found.join(artists, "name").select("source", "source_id", "artist_id").distinct()


def run_text_artist_links(spark: SparkSession, source: str) -> DataFrame:
    return text_artist_links(Catalogue(spark, source))
