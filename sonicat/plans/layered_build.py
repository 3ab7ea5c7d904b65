"""Both catalogues from raw tables to reports in one run, each layer in a namespace of its own.

Staged, modeled and reporting tables are written by one run and become the
current ones together. Each layer is then a database of the session's catalog
whose views read the published tables, so ``flat_modeled.Artist`` and
``nested_modeled.Artist`` stay apart. A failed run leaves all layers as they were.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.operators import clean, integrity, nested
from sonicat.plans.catalogue_builds import audit_nested_catalogue, nested_tables
from sonicat.plans.overlap_jobs import report_views
from sonicat.schemas import ARTIST_DOCS, CODE_DUMP, DOC_TABLES, DUMPS, ENTITIES, LABEL_DOCS, LOOKUP_TABLES, WORK
from sonicat.session import workspace_dir
from sonicat.sources.publish import publish_tables, published_folders
from sonicat.sources.tables import Catalogue

LAYERS = ("flat_staging", "nested_staging", "flat_modeled", "nested_modeled", "reporting")


class WrittenTables:
    """The tables that reports read, by the names of the raw ones: typed where a typed table exists."""

    def __init__(self, spark: SparkSession, written: dict[str, DataFrame]):
        self.spark = spark
        self._tables = {spec.dump: written[f"flat_modeled/{spec.table}"] for spec in ENTITIES}
        self._tables[CODE_DUMP] = written[f"flat_staging/{CODE_DUMP}"]
        self._tables |= {name: written[f"nested_staging/{name}"] for name in DOC_TABLES}

    def table(self, name: str) -> DataFrame:
        return self._tables[name]


def _flat_models(tables: Catalogue) -> dict[str, DataFrame]:
    codes = tables.table(CODE_DUMP)
    lookups = {kind: clean.lookup_rows(codes, kind) for kind in LOOKUP_TABLES if kind != "language"}
    typed = {spec.table: clean.clean_entity(tables.table(spec.dump), spec) for spec in (*ENTITIES, WORK)}
    return typed | lookups | {"Language": clean.clean_language(codes)}


def _audited_reports(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Audits of the written layers, and the reports over them; raises if a modeled table lost or gained rows."""
    counts = {r.table_name: r.n_rows for r in integrity.row_counts(written).collect()}
    for spec in (*ENTITIES, WORK):
        staged, modeled = counts[f"flat_staging/{spec.dump}"], counts[f"flat_modeled/{spec.table}"]
        if staged != modeled:
            raise ValueError(f"{spec.table} has {modeled} rows of {staged}")
    keys = integrity.union_all(
        integrity.primary_key_audit(spec.table, spec.first, written[f"flat_modeled/{spec.table}"].select(spec.first))
        for spec in (*ENTITIES, WORK))
    prefix = "nested_modeled/"
    audits = audit_nested_catalogue({n.removeprefix(prefix): df for n, df in written.items() if n.startswith(prefix)})
    tables = WrittenTables(next(iter(written.values())).sparkSession, written)
    return audits | {"_audit/flat_keys": keys} | {f"reporting/{name}": df for name, df in report_views(tables).items()}


def register_layers(spark: SparkSession, root: str) -> None:
    """A database for each layer under ``root``, with a view of every table that is published there."""
    for name, folders in published_folders(spark, root).items():
        layer, _, table = name.partition("/")
        if layer in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS SELECT * FROM parquet.`{folders[0]}`")


def build_layers(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Build, audit, publish and register all five layers; returns layer, table_name and n_rows."""
    tables = Catalogue(spark, source)
    kept = {name: nested.kept_documents(tables.table(name)).persist(StorageLevel.MEMORY_AND_DISK) for name in DOC_TABLES}
    layers = {
        "flat_staging": {name: tables.table(name) for name in (*DUMPS, WORK.dump, CODE_DUMP)},
        "nested_staging": kept,
        "flat_modeled": _flat_models(tables),
        "nested_modeled": nested_tables(kept[ARTIST_DOCS], kept[LABEL_DOCS]),
    }
    try:
        written = publish_tables(spark, root, {
            f"{layer}/{name}": df for layer, named in layers.items() for name, df in named.items()}, _audited_reports)
    finally:
        for docs in kept.values():
            docs.unpersist()
    register_layers(spark, root)
    counts = integrity.row_counts({name: df for name, df in written.items() if not name.startswith("_")})
    parts = F.split("table_name", "/")
    return counts.select(parts[0].alias("layer"), parts[1].alias("table_name"), "n_rows")


def run_layered_catalogue_build(spark: SparkSession, source: str) -> DataFrame:
    return build_layers(spark, source, f"{workspace_dir(spark)}/layers")
