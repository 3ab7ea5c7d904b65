"""Jobs that build the nested-catalogue tables and repair the label hierarchy.

Each runner reads the document table, keeps the documents not flagged as
entirely incorrect (identical repeats once), builds its model table and
writes it, replacing any earlier copy, then returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonicat.operators import nested
from sonicat.operators.repair import allocate_parent_ids, missing_parents, repaired_labels
from sonicat.schemas import ARTIST_DOCS, LABEL_DOCS
from sonicat.session import workspace_dir
from sonicat.sources.publish import publish_tables
from sonicat.sources.tables import Catalogue, write_table


def kept_artists(spark: SparkSession, source: str) -> DataFrame:
    return nested.kept_documents(Catalogue(spark, source).table(ARTIST_DOCS))


def kept_labels(spark: SparkSession, source: str) -> DataFrame:
    return nested.kept_documents(Catalogue(spark, source).table(LABEL_DOCS))


def _write_model(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    path = write_table(df, f"{workspace_dir(spark)}/modeled/{table}")
    return spark.read.parquet(path)


def run_label_model(spark: SparkSession, source: str) -> DataFrame:
    return _write_model(spark, nested.label_model(kept_labels(spark, source)), "Label_Raw")


def run_sublabel_model(spark: SparkSession, source: str) -> DataFrame:
    return _write_model(spark, nested.sublabel_model(kept_labels(spark, source)), "Sublabel")


def run_label_url_model(spark: SparkSession, source: str) -> DataFrame:
    return _write_model(spark, nested.label_url_model(kept_labels(spark, source)), "Label_URL")


def run_artist_url_model(spark: SparkSession, source: str) -> DataFrame:
    return _write_model(spark, nested.artist_url_model(kept_artists(spark, source)), "Artist_URL")


def run_band_model(spark: SparkSession, source: str) -> DataFrame:
    return _write_model(spark, nested.band_model(kept_artists(spark, source)), "Band")


def run_artist_model(spark: SparkSession, source: str) -> DataFrame:
    return _write_model(spark, nested.artist_model(kept_artists(spark, source)), "Artist")


def run_alias_model(spark: SparkSession, source: str) -> DataFrame:
    return _write_model(spark, nested.alias_model(kept_artists(spark, source)), "Aliases")


def run_variation_model(spark: SparkSession, source: str) -> DataFrame:
    return _write_model(spark, nested.variation_model(kept_artists(spark, source)), "Variations")


def run_label_parent_pairs(spark: SparkSession, source: str) -> DataFrame:
    return nested.label_parent_pairs(kept_labels(spark, source))


def run_missing_parent_labels(spark: SparkSession, source: str) -> DataFrame:
    return missing_parents(nested.label_model(kept_labels(spark, source)))


def run_parent_id_allocation(spark: SparkSession, source: str) -> DataFrame:
    labels = nested.label_model(kept_labels(spark, source))
    return allocate_parent_ids(missing_parents(labels), labels)


def run_label_parent_repair(spark: SparkSession, source: str) -> DataFrame:
    """Repair and relink, then replace the Label table only once every step succeeded."""
    repaired = repaired_labels(kept_labels(spark, source), relink=True)
    return publish_tables(spark, f"{workspace_dir(spark)}/repaired", {"Label": repaired})["Label"]
