"""Estimates over both catalogues that run in memory bounded per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.functions.cleaning import clean_text, parse_bigint
from sonicat.operators.sketches import approx_distinct, heavy_hitters
from sonicat.schemas import ARTIST_DOCS, LABEL_DOCS
from sonicat.sources.tables import Catalogue


def name_sources(cat: Catalogue) -> DataFrame:
    """(source, value) for every name and link on each side; all rows, no quality filter."""
    def flat(table: str, column: str, source: str) -> DataFrame:
        df = cat.table(table)
        return df.select(F.lit(source).alias("source"), clean_text(column, df.schema[column].dataType).alias("value"))

    def nested_names(table: str, source: str) -> DataFrame:
        return cat.table(table).select(F.lit(source).alias("source"), F.col("name.Val").alias("value"))

    def nested_urls(table: str) -> DataFrame:
        return (cat.table(table).select(F.explode("urls.url").alias("u"))
                .select(F.lit("nested_url").alias("source"), F.col("u.Val").alias("value")))

    parts = [flat("artist_dump", "artist_name", "flat_artist"), flat("label_dump", "label_name", "flat_label"),
             flat("url_dump", "link", "flat_url"), nested_names(ARTIST_DOCS, "nested_artist"),
             nested_names(LABEL_DOCS, "nested_label"), nested_urls(ARTIST_DOCS), nested_urls(LABEL_DOCS)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_name_counts(cat: Catalogue) -> DataFrame:
    """source, approx_distinct: estimated distinct non-NULL names or links per source."""
    return approx_distinct(name_sources(cat), "source", "value")


def approx_recording_counts(cat: Catalogue, share: float = 0.001) -> DataFrame:
    """artist_id, est_recs for artists holding at least ``share`` of the recording rows."""
    rec = cat.table("recording_dump")
    ids = rec.select(parse_bigint("artist_id", rec.schema["artist_id"].dataType).alias("artist_id"))
    return heavy_hitters(ids, "artist_id", share).withColumnRenamed("est", "est_recs")


def run_approx_distinct_name_counts(spark: SparkSession, source: str) -> DataFrame:
    return approx_distinct_name_counts(Catalogue(spark, source))


def run_approx_recording_counts(spark: SparkSession, source: str) -> DataFrame:
    return approx_recording_counts(Catalogue(spark, source))
