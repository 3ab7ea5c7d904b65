"""Key audits: row counts, primary keys, composite keys, foreign keys, unused lookups.

Keys are never declared in the source systems, only checked afterwards, so the
audits are queries driven by the relationship lists in :mod:`sonicat.schemas`.

Scale notes: every audit aggregates per key value before it joins. A child
column where one value holds a third of the rows becomes one row of the
aggregate (partial aggregation collapses it map-side), and only the distinct
values meet the parent keys. Distinct counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonicat.functions.cleaning import parse_bigint


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, n_rows for every table (repeated rows included)."""
    return union_all(
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    )


def primary_key_audit(table_name: str, column_name: str, values: DataFrame) -> DataFrame:
    """n_rows, n_distinct (non-NULL), n_null and is_key for one column.

    ``values`` holds the audited column as its only column.
    """
    v = F.col(values.columns[0])
    stats = values.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(v).alias("n_distinct"),
                       F.count_if(v.isNull()).alias("n_null"))
    return stats.select(F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"),
                        "n_rows", "n_distinct", "n_null", (F.col("n_rows") == F.col("n_distinct")).alias("is_key"))


def composite_key_audit(rows: DataFrame) -> DataFrame:
    """n_rows, n_distinct tuples (a tuple holding NULL counts as a value), is_key.

    One aggregate per distinct tuple (grouping keeps NULL as a value), then a
    global sum of the group sizes.
    """
    per_tuple = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_c"))
    stats = per_tuple.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_rows"),
                          F.count(F.lit(1)).alias("n_distinct"))
    return stats.select("n_rows", "n_distinct", (F.col("n_rows") == F.col("n_distinct")).alias("is_key"))


def foreign_key_audit(child: str, parent: str, refs: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """child, parent, n_rows, n_null_fk, n_orphans for one relationship.

    ``refs`` holds one reference per child row (single column, NULL allowed);
    ``parent_keys`` the parent key column. References are counted per value
    first, so hot values cost one row each in the join.
    """
    ref = refs.columns[0]
    per_value = refs.groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("_key")).filter(F.col("_key").isNotNull()) \
        .distinct()
    marked = per_value.join(keys, per_value["_ref"] == keys["_key"], "left")
    stats = marked.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_null_fk"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNotNull() & F.col("_key").isNull(), F.col("_n"))), F.lit(0))
        .cast("long").alias("n_orphans"),
    )
    return stats.select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "n_rows", "n_null_fk",
                        "n_orphans")


def orphan_values(child: str, parent: str, refs: DataFrame, parent_keys: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-NULL references that name no parent, with their row counts.

    Counted per value first (partial aggregation), anti-joined with the
    distinct parent keys, then a bounded top-k; ties break by the value.
    """
    ref = refs.columns[0]
    per_value = (refs.filter(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("_ref"))
                 .agg(F.count(F.lit(1)).alias("n_rows")))
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("_key")).filter(F.col("_key").isNotNull()) \
        .distinct()
    orphans = per_value.join(keys, per_value["_ref"] == keys["_key"], "left_anti")
    top = orphans.orderBy(F.desc("n_rows"), F.asc("_ref")).limit(k)
    return top.select(F.lit(child).alias("child"), F.lit(parent).alias("parent"),
                      F.col("_ref").alias("orphan_value"), "n_rows")


def unused_lookup_audit(lookup: str, child: str, lookup_ids: DataFrame, child_values: DataFrame) -> DataFrame:
    """lookup, child, n_lookup (distinct ids), n_unused (ids no child value equals)."""
    ids = lookup_ids.select(F.col(lookup_ids.columns[0]).alias("_id")).distinct()
    used = child_values.select(F.col(child_values.columns[0]).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    marked = ids.join(used, ids["_id"] == used["_v"], "left")
    stats = marked.agg(
        F.count_if(F.col("_id").isNotNull()).alias("n_lookup"),
        F.count_if(F.col("_id").isNotNull() & F.col("_v").isNull()).alias("n_unused"),
    )
    return stats.select(F.lit(lookup).alias("lookup"), F.lit(child).alias("child"), "n_lookup", "n_unused")


def integer_column(dump: DataFrame, name: str) -> Column:
    return parse_bigint(name, dump.schema[name].dataType)
