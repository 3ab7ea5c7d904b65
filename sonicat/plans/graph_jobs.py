"""Hierarchy and cluster jobs over the nested catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.operators.graph import connected_components, root_ancestors
from sonicat.operators.nested import kept_documents
from sonicat.operators.repair import repaired_labels
from sonicat.schemas import ARTIST_DOCS, LABEL_DOCS
from sonicat.sources.tables import Catalogue


def label_root_ancestors(kept_label_docs: DataFrame) -> DataFrame:
    """label_id, root_id, depth over the repaired and relinked Label table."""
    labels = repaired_labels(kept_label_docs, relink=True).select("label_id", "par_id")
    return root_ancestors(labels)


def artist_band_components(kept_artist_docs: DataFrame) -> DataFrame:
    """Connected clusters of artists and bands linked by group membership."""
    edges = (kept_artist_docs.select("id", F.explode("groups.name").alias("g"))
             .select(F.col("id").alias("a"), F.col("g.Zid").alias("b")))
    nodes = kept_artist_docs.select("id")
    return connected_components(edges, nodes)


def run_label_root_ancestors(spark: SparkSession, source: str) -> DataFrame:
    return label_root_ancestors(kept_documents(Catalogue(spark, source).table(LABEL_DOCS)))


def run_artist_band_components(spark: SparkSession, source: str) -> DataFrame:
    return artist_band_components(kept_documents(Catalogue(spark, source).table(ARTIST_DOCS)))
