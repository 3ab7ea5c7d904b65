"""Runner for the group-or-person classifier of flat-catalogue artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonicat.operators.classifier import artist_band_classifier
from sonicat.schemas import ARTIST_DOCS
from sonicat.sources.tables import Catalogue


def run_artist_band_classifier(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return artist_band_classifier(cat.table("artist_dump"), cat.table("area_dump"), cat.table(ARTIST_DOCS))
