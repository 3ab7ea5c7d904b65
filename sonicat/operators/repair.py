"""Repairing parent references of the label hierarchy.

Children may name a parent label that has no document. The repair finds those
parents, gives each (old id, name) pair a new id just above the greatest
existing id, appends one stub label per pair and, when asked, points the
children at their stub. Releases may likewise refer to a group that the dump lacks; such groups are
restored from what those releases tell. Everything is joins and aggregates; the new ids come
from :func:`sonicat.operators.numbering.number_rows`, which never funnels the
missing parents through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from sonicat.operators.nested import label_model
from sonicat.operators.numbering import number_rows

LABEL_COLUMNS = ("label_id", "label_contact", "par_name", "par_id", "label_name", "label_profile")


def missing_parents(labels: DataFrame) -> DataFrame:
    """Distinct (par_id, par_name) with a name whose id names no label row (NULL id included)."""
    refs = labels.select("par_id", "par_name").filter(F.col("par_name").isNotNull()).distinct()
    ids = labels.select(F.col("label_id").alias("_id"))
    return refs.join(ids, refs["par_id"] == ids["_id"], "left_anti")


def allocate_parent_ids(missing: DataFrame, labels: DataFrame) -> DataFrame:
    """(par_name, old_id, new_id): new ids dense from one above the greatest label id.

    Pairs are numbered by old id (NULL first), then name (binary order).
    """
    top = labels.agg(F.max("label_id")).scalar()
    numbered = number_rows(missing, [F.asc_nulls_first("par_id"), F.asc_nulls_first("par_name")], "_pos")
    return numbered.select(
        F.col("par_name"),
        F.col("par_id").alias("old_id"),
        (F.coalesce(top, F.lit(0)) + F.col("_pos")).cast(LongType()).alias("new_id"),
    )


def append_missing_parents(labels: DataFrame, allocated: DataFrame, relink: bool = True) -> DataFrame:
    """Labels plus one stub row per allocated parent; optionally relink children.

    Relinking replaces ``par_id`` by the stub's id wherever (par_id, par_name)
    equals an allocated pair, NULL ids equal. Labels that name no parent skip that
    join, where they would all meet in one task. The stub holds only its id and name.
    """
    body = labels.select(*LABEL_COLUMNS)
    if relink:
        named = body.filter(F.col("par_name").isNotNull())
        linked = (named.join(allocated, named["par_id"].eqNullSafe(allocated["old_id"])
                             & (named["par_name"] == allocated["par_name"]), "left")
                  .select(named["label_id"], named["label_contact"], named["par_name"],
                          F.coalesce(allocated["new_id"], named["par_id"]).alias("par_id"),
                          named["label_name"], named["label_profile"]))
        body = linked.unionByName(body.filter(F.col("par_name").isNull()))
    stubs = allocated.select(
        F.col("new_id").alias("label_id"),
        F.lit(None).cast(StringType()).alias("label_contact"),
        F.lit(None).cast(StringType()).alias("par_name"),
        F.lit(None).cast(LongType()).alias("par_id"),
        F.col("par_name").alias("label_name"),
        F.lit(None).cast(StringType()).alias("label_profile"),
    )
    return body.unionByName(stubs)


def repaired_labels(kept_label_docs: DataFrame, relink: bool = True) -> DataFrame:
    """The Label table completed with stub parents (and relinked children)."""
    labels = label_model(kept_label_docs)
    allocated = allocate_parent_ids(missing_parents(labels), labels)
    return append_missing_parents(labels, allocated, relink)


def restored_groups(releases: DataFrame, groups: DataFrame) -> DataFrame:
    """Typed release groups and ``restored``: those of ``groups``, and one for each further group that releases name.

    A restored group takes name and artist of its release with the smallest id.
    Releases are reduced to one per group before they meet the groups.
    """
    first = releases.filter(F.col("rel_group").isNotNull()).groupBy("rel_group").agg(
        F.min(F.struct("rel_id", "rel_name", "artist_id")).alias("_release"))
    missing = first.join(groups, F.col("rel_group") == F.col("rel_gr_id"), "left_anti").select(
        F.col("rel_group").alias("rel_gr_id"), F.col("_release.rel_name").alias("rel_gr_name"),
        F.col("_release.artist_id").alias("artist_id"), F.lit(True).alias("restored"))
    known = groups.withColumn("restored", F.lit(False))
    return known.unionByName(missing, allowMissingColumns=True)
