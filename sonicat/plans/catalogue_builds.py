"""The two whole-catalogue jobs.

Flat catalogue: load every dump, clean it by its declared schema, write the
typed entity tables, the Language table and the other lookup tables, then
audit row counts and keys of what was written. The job is resumable: after
each table it records a completion marker holding the table's figures and a
fingerprint of its input; a restart skips every table whose marker matches,
so finished tables are not rewritten and the final tables equal those of an
uninterrupted run.

Nested catalogue: keep the documents not flagged entirely incorrect, build
the seven modeled tables, repair parent labels in order (missing parents,
new ids, stubs, relink), audit the keys, and publish the seven tables only
after every step succeeded.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.concurrency import run_concurrently
from sonicat.operators import integrity, nested
from sonicat.operators.clean import (
    LANGUAGE_SCHEMA,
    all_lookup_rows,
    clean_entity,
    clean_language,
    quarantine_rows,
    typed_schema,
)
from sonicat.operators.repair import repaired_labels
from sonicat.schemas import (
    ARTIST_DOCS,
    CODE_DUMP,
    ENTITIES,
    ENTITY_BY_DUMP,
    FLAT_FOREIGN_KEYS,
    LABEL_DOCS,
    LOOKUP_USES,
)
from sonicat.session import workspace_dir
from sonicat.sources.publish import path_exists, publish_tables
from sonicat.sources.tables import Catalogue, input_fingerprint, write_table

MARKERS = "_done"
LOOKUPS = "lookups"
AUDITS = "_audits"


def _marker(spark: SparkSession, out: str, name: str, fingerprint: str) -> bool:
    path = f"{out}/{MARKERS}/{name}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return False
    same = F.col("fingerprint") == F.lit(fingerprint)
    row = spark.read.parquet(path).agg(F.count_if(same).alias("same"), F.count_if(~same).alias("other")).first()
    return row["same"] > 0 and row["other"] == 0


def _record(stats: DataFrame, out: str, name: str, fingerprint: str) -> None:
    stats.withColumn("fingerprint", F.lit(fingerprint)).write.mode("overwrite").parquet(f"{out}/{MARKERS}/{name}")


def _table_stats(spark: SparkSession, name: str, path: str, quarantine_path: str | None) -> DataFrame:
    table = spark.read.parquet(path)
    first = table.columns[0]
    stats = table.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(first).alias("n_distinct_keys"))
    if quarantine_path is None:
        n_bad = F.lit(0).cast("long")
    else:
        n_bad = spark.read.parquet(quarantine_path).agg(F.count(F.lit(1))).scalar()
    return stats.select(F.lit(name).alias("table_name"), "n_rows", "n_distinct_keys",
                        n_bad.alias("n_quarantined"))


def build_flat_catalogue(spark: SparkSession, source: str, out: str, resume: bool = True) -> DataFrame:
    """Clean and write every flat-catalogue table; returns one row per written table."""
    cat = Catalogue(spark, source)

    def clean_one(spec) -> str:
        fingerprint = input_fingerprint(spark, cat.path(spec.dump))
        if resume and _marker(spark, out, spec.table, fingerprint):
            return fingerprint
        dump = cat.table(spec.dump)
        typed_path, bad_path = f"{out}/{spec.table}", f"{out}/_quarantine/{spec.table}"
        write_table(clean_entity(dump, spec), typed_path, typed_schema(spec.columns))
        quarantine_rows(dump, spec).write.mode("overwrite").parquet(bad_path)
        _record(_table_stats(spark, spec.table, typed_path, bad_path), out, spec.table, fingerprint)
        return fingerprint

    fingerprints = run_concurrently(clean_one, ENTITIES)

    codes_fingerprint = input_fingerprint(spark, cat.path(CODE_DUMP))
    if not (resume and _marker(spark, out, "Language", codes_fingerprint)):
        path = write_table(clean_language(cat.table(CODE_DUMP)), f"{out}/Language", LANGUAGE_SCHEMA)
        _record(_table_stats(spark, "Language", path, None), out, "Language", codes_fingerprint)
    if not (resume and _marker(spark, out, LOOKUPS, codes_fingerprint)):
        lookups = all_lookup_rows(cat.table(CODE_DUMP))
        lookups.write.mode("overwrite").partitionBy("code_table").parquet(f"{out}/{LOOKUPS}")
        written = spark.read.parquet(f"{out}/{LOOKUPS}")
        stats = written.groupBy(F.col("code_table").alias("table_name")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("code_id").alias("n_distinct_keys"),
            F.lit(0).cast("long").alias("n_quarantined"))
        _record(stats, out, LOOKUPS, codes_fingerprint)

    # The audits read only the written tables, so they are current when every
    # table was written from the same inputs as last time.
    all_inputs = hashlib.sha256("|".join(fingerprints + [codes_fingerprint]).encode()).hexdigest()
    if not (resume and _marker(spark, out, AUDITS, all_inputs)):
        audit_flat_catalogue(spark, out)
        _record(spark.range(1).select(F.lit(AUDITS).alias("table_name")), out, AUDITS, all_inputs)
    return spark.read.parquet(*[f"{out}/{MARKERS}/{name}" for name in [s.table for s in ENTITIES]
                                + ["Language", LOOKUPS]]).drop("fingerprint")


def audit_flat_catalogue(spark: SparkSession, out: str) -> None:
    """Row-count, primary-key, foreign-key and unused-lookup audits of the written tables."""
    tables = {spec.table: spark.read.parquet(f"{out}/{spec.table}") for spec in ENTITIES}
    tables["Language"] = spark.read.parquet(f"{out}/Language")
    lookups = spark.read.parquet(f"{out}/{LOOKUPS}")
    primary = integrity.union_all(
        integrity.primary_key_audit(name, df.columns[0], df.select(df.columns[0])) for name, df in tables.items())
    fks = []
    for fk in FLAT_FOREIGN_KEYS:
        child = tables[ENTITY_BY_DUMP[fk.child].table]
        if fk.lookup:
            keys = lookups.filter(F.col("code_table") == F.lit(fk.lookup)).select("code_id")
        else:
            keys = tables[ENTITY_BY_DUMP[fk.parent].table].select(fk.parent_column)
        fks.append(integrity.foreign_key_audit(fk.child_label, fk.parent_label, child.select(fk.child_column), keys))
    unused = []
    for use in LOOKUP_USES:
        ids = (tables["Language"].select("language_id") if use.lookup == "language"
               else lookups.filter(F.col("code_table") == F.lit(use.lookup)).select("code_id"))
        child = tables[ENTITY_BY_DUMP[use.child].table].select(use.child_column)
        unused.append(integrity.unused_lookup_audit(use.lookup, use.child_label, ids, child))
    audits = {"row_counts": integrity.row_counts(tables), "primary_keys": primary,
              "foreign_keys": integrity.union_all(fks), "unused_lookups": integrity.union_all(unused)}
    run_concurrently(lambda name: audits[name].write.mode("overwrite").parquet(f"{out}/_audit/{name}"),
                     list(audits))


NESTED_TABLES = ("Label", "Label_URL", "Artist", "Artist_URL", "Band", "Aliases", "Variations")


def nested_tables(kept_artists: DataFrame, kept_labels: DataFrame) -> dict[str, DataFrame]:
    return {
        "Label": repaired_labels(kept_labels, relink=True),
        "Label_URL": nested.label_url_model(kept_labels),
        "Artist": nested.artist_model(kept_artists),
        "Artist_URL": nested.artist_url_model(kept_artists),
        "Band": nested.band_model(kept_artists),
        "Aliases": nested.alias_model(kept_artists),
        "Variations": nested.variation_model(kept_artists),
    }


NESTED_KEYS = {"Label": "label_id", "Label_URL": "uuid", "Artist": "uuid", "Artist_URL": "uuid", "Band": "id",
               "Aliases": "uuid", "Variations": "uuid"}


def audit_nested_catalogue(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Key audits of the seven tables; raises if a key that they must have repeats."""
    keys = integrity.union_all(integrity.primary_key_audit(name, key, written[name].select(key))
                               for name, key in NESTED_KEYS.items())
    broken = [r.table_name for r in keys.filter(~F.col("is_key")).collect() if r.table_name != "Band"]
    if broken:
        raise ValueError(f"repeated or missing keys in {', '.join(broken)}")
    return {"_audit/primary_keys": keys,
            "_audit/artist_id_band_id": integrity.composite_key_audit(written["Artist"].select("id", "band_id"))}


def build_nested_catalogue(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Build, audit and publish the seven nested tables together; returns table_name, n_rows."""
    cat = Catalogue(spark, source)
    kept_artists = nested.kept_documents(cat.table(ARTIST_DOCS)).persist(StorageLevel.MEMORY_AND_DISK)
    kept_labels = nested.kept_documents(cat.table(LABEL_DOCS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = publish_tables(spark, out, nested_tables(kept_artists, kept_labels), audit_nested_catalogue)
    finally:
        kept_artists.unpersist()
        kept_labels.unpersist()
    return integrity.row_counts({name: written[name] for name in NESTED_TABLES})


def run_flat_catalogue_build(spark: SparkSession, source: str) -> DataFrame:
    return build_flat_catalogue(spark, source, f"{workspace_dir(spark)}/flat_catalogue")


def run_nested_catalogue_build(spark: SparkSession, source: str) -> DataFrame:
    return build_nested_catalogue(spark, source, f"{workspace_dir(spark)}/nested_catalogue")
