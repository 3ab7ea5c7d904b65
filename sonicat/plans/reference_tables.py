"""Tables that other work refers to: profiled columns, whole release groups, areas, and one artist register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.operators import clean, integrity, linking, nested
from sonicat.operators.profile import profile_columns
from sonicat.operators.repair import restored_groups
from sonicat.schemas import ARTIST_DOCS, CODE_DUMP, DUMPS, WORK
from sonicat.session import workspace_dir
from sonicat.sources.publish import publish_tables
from sonicat.sources.tables import Catalogue, write_table
from sonicat.streaming.recordings import clean_recordings, latest_per_recording


def run_dump_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Figures of every column of the dumps, from which names, types, keys and dirt can be told."""
    tables = Catalogue(spark, source)
    return profile_columns({name: tables.table(name) for name in (*DUMPS, WORK.dump, CODE_DUMP)})


def run_release_group_repair(spark: SparkSession, source: str) -> DataFrame:
    """Complete the release groups, and publish them once every release's group is found exactly once."""
    tables = Catalogue(spark, source)
    releases = clean.clean_release(tables.table("release_dump"))
    repaired = restored_groups(releases, clean.clean_release_group(tables.table("release_group_dump")))

    def audit(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        keys = written["Release_Group"].select("rel_gr_id")
        orphans = integrity.foreign_key_audit("Release.rel_group", "Release_Group.rel_gr_id", releases.select("rel_group"), keys)
        unique = integrity.primary_key_audit("Release_Group", "rel_gr_id", keys)
        if orphans.first().n_orphans or not unique.first().is_key:
            raise ValueError("some releases still name no release group, or more than one")
        return {"_audit/rel_group": orphans}

    return publish_tables(spark, f"{workspace_dir(spark)}/release_groups", {"Release_Group": repaired}, audit)["Release_Group"]


def area_summary(tables: Catalogue) -> DataFrame:
    """Every area with its type, what belongs to it, and the language that most releases of its artists have.

    Recordings and releases are counted per artist, then per area, so neither a
    hot artist nor a hot area meets its single rows in one task.
    """
    one, codes = F.count(F.lit(1)), tables.table(CODE_DUMP)
    artists = clean.clean_artist(tables.table("artist_dump")).select("artist_id", "area_id")
    areas = clean.clean_area(tables.table("area_dump")).select("area_id", "area_name", "area_type")

    def by_area(counts: DataFrame, *more: str) -> DataFrame:
        return counts.join(artists, "artist_id").groupBy("area_id", *more).agg(F.sum("n").alias("n"))

    recordings = latest_per_recording(clean_recordings(tables.table("recording_dump")))
    releases = by_area(clean.clean_release(tables.table("release_dump")).groupBy("artist_id", "language").agg(
        one.alias("n")), "language")
    languages = clean.lookup_rows(codes, "language").select(F.col("code_id").alias("language"), "code_name")
    most = releases.join(languages, "language").groupBy("area_id").agg(
        F.min(F.struct(-F.col("n"), "language", "code_name")).alias("_top"))
    counts = {
        "n_artists": artists.groupBy("area_id").agg(one.alias("n")),
        "n_labels": clean.clean_label(tables.table("label_dump")).groupBy(F.col("label_area_id").alias("area_id")).agg(one.alias("n")),
        "n_places": clean.clean_place(tables.table("place_dump")).groupBy("area_id").agg(one.alias("n")),
        "n_recordings": by_area(recordings.groupBy("artist_id").agg(one.alias("n"))),
        "n_releases": releases.groupBy("area_id").agg(F.sum("n").alias("n")),
    }
    types = clean.lookup_rows(codes, "area_type").select(F.col("code_id").alias("area_type"), F.col("code_name").alias("type_name"))
    summary = areas.join(types, "area_type", "left")
    for name, rows in counts.items():
        summary = summary.join(rows.withColumnRenamed("n", name), "area_id", "left")
    return summary.join(most, "area_id", "left").select(
        "area_id", "area_name", "type_name", *[F.coalesce(name, F.lit(0)).alias(name) for name in counts],
        F.col("_top.code_name").alias("top_language"))


def run_area_summary_build(spark: SparkSession, source: str) -> DataFrame:
    """Write the wide area table behind maps and dashboards, replacing any earlier copy."""
    return spark.read.parquet(write_table(area_summary(Catalogue(spark, source)), f"{workspace_dir(spark)}/linked/Area_Summary"))


def run_artist_register_build(spark: SparkSession, source: str) -> DataFrame:
    """Write the register that tells for every record of both catalogues which artist it stands for."""
    tables = Catalogue(spark, source)
    register = linking.artist_register(tables.table("artist_dump"), nested.kept_documents(tables.table(ARTIST_DOCS)).select(
        "id", "name", "realname", "namevariations", "aliases"))
    return spark.read.parquet(write_table(register, f"{workspace_dir(spark)}/linked/Artist_Register"))
