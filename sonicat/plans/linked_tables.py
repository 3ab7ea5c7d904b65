"""Jobs on top of the cleaned and modeled tables: works, links between the catalogues, wide tables, changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.operators import clean, integrity, linking, nested, overlap
from sonicat.operators.repair import repaired_labels
from sonicat.plans.cleaning_jobs import clean_and_write
from sonicat.plans.overlap_jobs import all_nested_label_names, artist_overlap_classes, label_overlap_classes
from sonicat.schemas import ARTIST_DOCS, LABEL_DOCS, WORK
from sonicat.session import StepTables, workspace_dir
from sonicat.sources.tables import Catalogue, write_table
from sonicat.streaming.recordings import clean_recordings, latest_per_recording


def run_work_model(spark: SparkSession, source: str) -> DataFrame:
    """Write the typed Work table and its quarantine; fail if rows were lost or work_id is no key."""
    dump = Catalogue(spark, source).table(WORK.dump)
    out = f"{workspace_dir(spark)}/cleaned"
    works = spark.read.parquet(clean_and_write(dump, WORK, out)["typed"])
    audit = integrity.primary_key_audit(WORK.table, WORK.key, works.select(WORK.key))
    write_table(audit, f"{out}/_audit/{WORK.table}")
    found, delivered = audit.first(), dump.count()
    if found.n_rows != delivered or not found.is_key:
        raise ValueError(f"{WORK.table}: {found.n_rows} rows written of {delivered}, {found.n_distinct} distinct ids")
    return works


def nested_reference_audit(artist_docs: DataFrame, label_docs: DataFrame) -> DataFrame:
    """References of the modeled nested tables without a target, with labels before and after their repair."""
    artists, labels = nested.kept_documents(artist_docs), nested.kept_documents(label_docs)
    repaired = StepTables(label_docs.sparkSession).save(repaired_labels(labels).select("label_id", "par_id"), "labels")
    plain, label_urls = nested.label_model(labels), nested.label_url_model(labels)
    members, bands = nested.artist_model(artists), nested.band_model(artists)
    documents = artists.select("id")
    return integrity.union_all(
        integrity.foreign_key_audit(child, parent, rows, keys) for child, parent, rows, keys in (
            ("Label_URL.label_id", "Label.label_id", label_urls.select("label_id"), plain.select("label_id")),
            ("Label_URL.label_id", "Repaired_Label.label_id", label_urls.select("label_id"), repaired.select("label_id")),
            ("Label.par_id", "Label.label_id", plain.select("par_id"), plain.select("label_id")),
            ("Repaired_Label.par_id", "Repaired_Label.label_id", repaired.select("par_id"), repaired.select("label_id")),
            ("Artist_URL.artist_id", "Artist.id", nested.artist_url_model(artists).select("artist_id"), members.select("id")),
            ("Artist.band_id", "Band.id", members.select("band_id"), bands.select("id")),
            ("Band.id", "Artist_Document.id", bands.select("id"), documents),
            ("Aliases.alias_id", "Artist_Document.id", nested.alias_model(artists).select("alias_id"), documents),
        ))


def run_nested_reference_audit(spark: SparkSession, source: str) -> DataFrame:
    tables = Catalogue(spark, source)
    return nested_reference_audit(tables.table(ARTIST_DOCS), tables.table(LABEL_DOCS))


def run_label_area_places(spark: SparkSession, source: str) -> DataFrame:
    """Labels with a comment and the places of their area, matched by number."""
    tables = Catalogue(spark, source)
    labels = clean.clean_label(tables.table("label_dump")).filter(F.col("comment").isNotNull()).select(
        "label_id", "label_name", F.col("label_area_id").alias("l_area"), F.col("comment").alias("l_comment"))
    places = clean.clean_place(tables.table("place_dump")).select(
        "place_id", "place_name", F.col("area_id").alias("p_area"))
    return linking.left_join_present(labels, places, "l_area", "p_area")


def run_artist_identity_matches(spark: SparkSession, source: str) -> DataFrame:
    tables = Catalogue(spark, source)
    return linking.identity_matches(tables.table("artist_dump"), nested.kept_documents(tables.table(ARTIST_DOCS)))


def run_catalogue_link_build(spark: SparkSession, source: str) -> DataFrame:
    """Write the junction table between both catalogues and their URLs, replacing any earlier copy."""
    tables = Catalogue(spark, source)
    links = [
        linking.catalogue_links(entity, tables.table(f"{entity}_dump"), f"{entity}_id", f"{entity}_name",
                                linking.document_urls(nested.kept_documents(tables.table(docs)), tables.table("url_dump")))
        for entity, docs in (("artist", ARTIST_DOCS), ("label", LABEL_DOCS))]
    return spark.read.parquet(write_table(integrity.union_all(links), f"{workspace_dir(spark)}/linked/Catalogue_Link"))


def run_artist_summary_build(spark: SparkSession, source: str) -> DataFrame:
    """Every artist with type, gender, area and output; all output is counted per artist before it is joined."""
    tables = Catalogue(spark, source)
    codes, areas = tables.table("code_dump"), clean.clean_area(tables.table("area_dump"))
    summary = clean.clean_artist(tables.table("artist_dump")).select(
        "artist_id", "artist_name", "artist_type", "gender", "area_id")
    one = F.count(F.lit(1))
    output = (
        latest_per_recording(clean_recordings(tables.table("recording_dump"))).groupBy("artist_id").agg(
            one.alias("n_recordings"), F.avg("length").alias("mean_length")),
        clean.clean_release(tables.table("release_dump")).groupBy("artist_id").agg(
            one.alias("n_releases"), F.count_distinct("language").alias("n_languages")),
        clean.clean_release_group(tables.table("release_group_dump")).groupBy("artist_id").agg(
            one.alias("n_release_groups"), F.count_if(F.col("rel_gr_type") == 1).alias("n_albums")),
    )
    for counts in output:
        summary = summary.join(counts, "artist_id", "left")
    for kind, column in (("artist_type", "type_name"), ("gender", "gender_name")):
        names = clean.lookup_rows(codes, kind).select(F.col("code_id").alias(f"_{kind}"), F.col("code_name").alias(column))
        summary = summary.join(names, F.col(kind) == F.col(f"_{kind}"), "left")
    summary = summary.join(areas.select(F.col("area_id").alias("_area"), "area_name"), F.col("area_id") == F.col("_area"), "left")
    counted = ("n_releases", "n_languages", "n_release_groups", "n_albums")
    return summary.select("artist_id", "artist_name", "type_name", "gender_name", "area_name",
                          F.coalesce("n_recordings", F.lit(0)).alias("n_recordings"), "mean_length",
                          *[F.coalesce(c, F.lit(0)).alias(c) for c in counted])


def run_overlap_class_changes(spark: SparkSession, source: str) -> DataFrame:
    """Names of artists and labels that moved to another overlap class since the earlier load."""
    tables = Catalogue(spark, source)

    def earlier(table: str, name: str) -> DataFrame:
        return tables.table(table).filter(F.col("table_name") == name)

    artists = overlap.classify_artists(earlier("flat_prev", "artist_dump"),
                                       nested.kept_documents(earlier("nested_prev", ARTIST_DOCS)))
    labels = overlap.classify_labels(earlier("flat_prev", "label_dump"),
                                     all_nested_label_names(nested.kept_documents(earlier("nested_prev", LABEL_DOCS))))
    return linking.class_changes("artist", artists, artist_overlap_classes(tables)).unionByName(
        linking.class_changes("label", labels, label_overlap_classes(tables)))
