"""Audit jobs over the input tables of both catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.operators import integrity, nested
from sonicat.schemas import (
    CODE_DUMP,
    DUMPS,
    FLAT_FOREIGN_KEYS,
    INPUT_TABLES,
    LABEL_DOCS,
    LOOKUP_USES,
    ARTIST_DOCS,
)
from sonicat.sources.tables import Catalogue


def table_row_counts(cat: Catalogue) -> DataFrame:
    """Row count of every input table, repeated rows included."""
    return integrity.row_counts({name: cat.table(name) for name in INPUT_TABLES})


def primary_key_audit(cat: Catalogue) -> DataFrame:
    """The first column of every dump, language code ids and both document id columns."""
    parts = []
    for dump_name in DUMPS:
        dump = cat.table(dump_name)
        first = dump.columns[0]
        parts.append(integrity.primary_key_audit(dump_name, first, dump.select(first)))
    codes = cat.table(CODE_DUMP)
    parts.append(integrity.primary_key_audit(
        "language", "code_id", codes.filter(F.col("code_table") == F.lit("language")).select("code_id")))
    for docs in (ARTIST_DOCS, LABEL_DOCS):
        parts.append(integrity.primary_key_audit(docs, "id", cat.table(docs).select("id")))
    return integrity.union_all(parts)


def composite_key_audit(cat: Catalogue) -> DataFrame:
    """Is (artist id, band id) a key of the Artist model?"""
    rows = nested.artist_model(nested.kept_documents(cat.table(ARTIST_DOCS))).select("id", "band_id")
    return integrity.composite_key_audit(rows)


def relationships(cat: Catalogue) -> list[tuple[str, str, DataFrame, DataFrame]]:
    """(child label, parent label, references, parent keys) for every declared relationship."""
    out = []
    for fk in FLAT_FOREIGN_KEYS:
        child = cat.table(fk.child)
        refs = child.select(integrity.integer_column(child, fk.child_column).alias("ref"))
        if fk.lookup:
            codes = cat.table(CODE_DUMP)
            keys = codes.filter(F.col("code_table") == F.lit(fk.lookup)).select(
                integrity.integer_column(codes, "code_id").alias("key"))
        else:
            parent = cat.table(fk.parent)
            keys = parent.select(integrity.integer_column(parent, fk.parent_column).alias("key"))
        out.append((fk.child_label, fk.parent_label, refs, keys))
    kept = nested.kept_documents(cat.table(LABEL_DOCS))
    label_ids = kept.select("id")
    parents = kept.filter(F.col("parentLabel").isNotNull()).select(F.col("parentLabel.Zid").alias("ref"))
    out.append(("label_docs.parentLabel.Zid", "label_docs.id", parents, label_ids))
    subs = nested.sublabel_model(kept).select(F.col("sub_id").alias("ref"))
    out.append(("label_docs.sublabels.label.Zid", "label_docs.id", subs, label_ids))
    return out


def foreign_key_audit(cat: Catalogue) -> DataFrame:
    """Orphans and NULL references of every declared relationship of both catalogues."""
    return integrity.union_all(integrity.foreign_key_audit(*rel) for rel in relationships(cat))


def orphan_reference_values(cat: Catalogue, k: int = 20) -> DataFrame:
    """Per relationship, the ``k`` dangling reference values that most child rows use.

    Fixing these first repairs the most broken links per fix.
    """
    return integrity.union_all(integrity.orphan_values(*rel, k=k) for rel in relationships(cat))


def unused_lookup_audit(cat: Catalogue) -> DataFrame:
    """Lookup values of the code dump that no row of their child column uses."""
    codes = cat.table(CODE_DUMP)
    parts = []
    for use in LOOKUP_USES:
        ids = codes.filter(F.col("code_table") == F.lit(use.lookup)).select(
            integrity.integer_column(codes, "code_id").alias("id"))
        child = cat.table(use.child)
        values = child.select(integrity.integer_column(child, use.child_column).alias("v"))
        parts.append(integrity.unused_lookup_audit(use.lookup, use.child_label, ids, values))
    return integrity.union_all(parts)


def run_table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    return table_row_counts(Catalogue(spark, source))


def run_primary_key_audit(spark: SparkSession, source: str) -> DataFrame:
    return primary_key_audit(Catalogue(spark, source))


def run_composite_key_audit(spark: SparkSession, source: str) -> DataFrame:
    return composite_key_audit(Catalogue(spark, source))


def run_foreign_key_audit(spark: SparkSession, source: str) -> DataFrame:
    return foreign_key_audit(Catalogue(spark, source))


def run_orphan_reference_values(spark: SparkSession, source: str) -> DataFrame:
    return orphan_reference_values(Catalogue(spark, source))


def run_unused_lookup_audit(spark: SparkSession, source: str) -> DataFrame:
    return unused_lookup_audit(Catalogue(spark, source))
