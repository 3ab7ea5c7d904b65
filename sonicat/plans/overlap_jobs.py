"""Cross-catalogue jobs and the published report views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.operators import overlap
from sonicat.operators.nested import label_model, not_flagged
from sonicat.operators.repair import missing_parents
from sonicat.plans import reports
from sonicat.schemas import ARTIST_DOCS, LABEL_DOCS
from sonicat.sources.tables import Catalogue


def _kept(cat: Catalogue, name: str) -> DataFrame:
    """Documents not flagged as incorrect; repeats stay, as every job here works on distinct names or links."""
    docs = cat.table(name)
    return docs.filter(not_flagged(docs))


def all_nested_label_names(kept_labels: DataFrame) -> DataFrame:
    """Kept label names plus the names of the stub parents the repair adds."""
    stubs = missing_parents(label_model(kept_labels)).select("par_name")
    return overlap.nested_label_names(kept_labels, stubs)


def shared_artist_names(cat: Catalogue) -> DataFrame:
    return overlap.shared_artist_names(_kept(cat, ARTIST_DOCS), cat.table("artist_dump"))


def shared_urls(cat: Catalogue) -> DataFrame:
    return overlap.shared_urls(_kept(cat, ARTIST_DOCS), _kept(cat, LABEL_DOCS), cat.table("url_dump"))


def shared_label_names(cat: Catalogue) -> DataFrame:
    return overlap.shared_label_names(all_nested_label_names(_kept(cat, LABEL_DOCS)), cat.table("label_dump"))


def artist_overlap_classes(cat: Catalogue) -> DataFrame:
    return overlap.classify_artists(cat.table("artist_dump"), _kept(cat, ARTIST_DOCS))


def label_overlap_classes(cat: Catalogue) -> DataFrame:
    return overlap.classify_labels(cat.table("label_dump"), all_nested_label_names(_kept(cat, LABEL_DOCS)))


def overlap_summary(cat: Catalogue) -> DataFrame:
    return overlap.overlap_summary(artist_overlap_classes(cat), label_overlap_classes(cat), shared_urls(cat))


def shared_band_count(cat: Catalogue) -> DataFrame:
    return overlap.shared_band_count(cat.table("artist_dump"), _kept(cat, ARTIST_DOCS))


REPORT_VIEWS = ("v_ten_artist_cities", "v_artist_genders", "v_most_recording_artists", "v_classified_artists",
                "v_shared_urls", "v_classified_labels")


def report_views(cat: Catalogue) -> dict[str, DataFrame]:
    """The six published reports, each with its default parameters."""
    return {
        "v_ten_artist_cities": reports.top_artist_cities(cat.table("artist_dump"), cat.table("area_dump")),
        "v_artist_genders": reports.artist_gender_counts(cat.table("artist_dump"), cat.table("code_dump")),
        "v_most_recording_artists": reports.top_recording_artists(cat.table("recording_dump"),
                                                                  cat.table("artist_dump")),
        "v_classified_artists": artist_overlap_classes(cat),
        "v_shared_urls": shared_urls(cat),
        "v_classified_labels": label_overlap_classes(cat),
    }


def publish_report_views(cat: Catalogue) -> DataFrame:
    """Register every report view (replacing earlier ones) and count the rows of each."""
    counts = []
    for name, df in report_views(cat).items():
        df.createOrReplaceTempView(name)
        counts.append(cat.spark.table(name).agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(name).alias("view_name"), "n_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_shared_artist_names(spark: SparkSession, source: str) -> DataFrame:
    return shared_artist_names(Catalogue(spark, source))


def run_shared_urls(spark: SparkSession, source: str) -> DataFrame:
    df = shared_urls(Catalogue(spark, source))
    df.createOrReplaceTempView("v_shared_urls")
    return df


def run_shared_label_names(spark: SparkSession, source: str) -> DataFrame:
    return shared_label_names(Catalogue(spark, source))


def run_artist_overlap_classes(spark: SparkSession, source: str) -> DataFrame:
    df = artist_overlap_classes(Catalogue(spark, source))
    df.createOrReplaceTempView("v_classified_artists")
    return df


def run_label_overlap_classes(spark: SparkSession, source: str) -> DataFrame:
    df = label_overlap_classes(Catalogue(spark, source))
    df.createOrReplaceTempView("v_classified_labels")
    return df


def run_overlap_summary(spark: SparkSession, source: str) -> DataFrame:
    return overlap_summary(Catalogue(spark, source))


def run_shared_band_count(spark: SparkSession, source: str) -> DataFrame:
    return shared_band_count(Catalogue(spark, source))


def run_report_views_publish(spark: SparkSession, source: str) -> DataFrame:
    return publish_report_views(Catalogue(spark, source))
