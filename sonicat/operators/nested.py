"""Normalising nested catalogue documents into relational tables.

Artist and label documents carry wrapped leaves (``{Val}``, ``{Val, Zid}``) and
repeated records. Each model function takes the kept documents and returns
one table: struct leaves lifted to columns, repeated records exploded (a NULL
or empty list drops the document, as an inner unnest does), two lists of the
same document crossed per document.

Surrogate keys are hashes of the document id and the element positions, so a
rerun over the same input gives the same keys without any global numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonicat.operators.linking import left_join_present
from sonicat.schemas import FLAGGED_INCORRECT


def not_flagged(docs: DataFrame, bad: str = FLAGGED_INCORRECT) -> Column:
    """True unless data_quality.Val is exactly ``bad``; a missing quality is kept."""
    return ~F.col("data_quality.Val").eqNullSafe(F.lit(bad))


def kept_documents(docs: DataFrame, bad: str = FLAGGED_INCORRECT, key: str = "id") -> DataFrame:
    """Documents not flagged as entirely incorrect, identical repeats once.

    The document tables guarantee that rows with the same id are copies, so
    repeats are dropped by id: a hash aggregate keyed on the id whose other
    columns are pruned to what the caller reads (a whole-row distinct would
    read and shuffle every profile text). Copies collapse in the map-side
    partial aggregate, so a document repeated many times costs one row.
    """
    return docs.filter(not_flagged(docs, bad)).dropDuplicates([key])


def surrogate_key(tag: str, *parts: Column) -> Column:
    """A UUID-shaped string from an MD5 of the table tag and the given parts."""
    digest = F.md5(F.concat_ws(":", F.lit(tag), *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
                       F.substring(digest, 17, 4), F.substring(digest, 21, 12))


def unnest(docs: DataFrame, path: str, alias: str, pos_alias: str | None = None) -> DataFrame:
    """One row per element of the array at ``path``; NULL or empty arrays drop the row."""
    if pos_alias:
        return docs.select("*", F.posexplode(path).alias(pos_alias, alias))
    return docs.select("*", F.explode(path).alias(alias))


def label_model(kept: DataFrame) -> DataFrame:
    """One Label row per kept label document, with its parent reference as recorded."""
    return kept.select(
        F.col("id").alias("label_id"),
        F.col("contactinfo.Val").alias("label_contact"),
        F.col("parentLabel.Val").alias("par_name"),
        F.col("parentLabel.Zid").alias("par_id"),
        F.col("name.Val").alias("label_name"),
        F.col("profile.Val").alias("label_profile"),
    )


def sublabel_model(kept: DataFrame) -> DataFrame:
    """Junction rows (origin label id, sublabel id), one per listed sublabel."""
    return (unnest(kept.select("id", "sublabels"), "sublabels.label", "sub")
            .select(F.col("id").alias("origin_label_id"), F.col("sub.Zid").alias("sub_id")))


def label_url_model(kept: DataFrame) -> DataFrame:
    """One row per URL listed by a label document, with a surrogate key."""
    rows = unnest(kept.select("id", "urls"), "urls.url", "u", "u_pos")
    return rows.select(
        surrogate_key("label_url", F.col("id"), F.col("u_pos")).alias("uuid"),
        F.col("id").alias("label_id"),
        F.col("u.Val").alias("url"),
    )


def _groups(kept: DataFrame, *cols: str) -> DataFrame:
    return unnest(kept.select("id", "groups", *cols), "groups.name", "g", "g_pos")


def artist_url_model(kept: DataFrame) -> DataFrame:
    """Each artist document's groups crossed with its URLs, with a surrogate key."""
    rows = unnest(_groups(kept, "urls"), "urls.url", "u", "u_pos")
    return rows.select(
        surrogate_key("artist_url", F.col("id"), F.col("g_pos"), F.col("u_pos")).alias("uuid"),
        F.col("g.Zid").alias("group_id"),
        F.col("id").alias("artist_id"),
        F.col("u.Val").alias("url"),
    )


def band_model(kept: DataFrame) -> DataFrame:
    """Distinct (name, id) of every band named in the groups of artist documents."""
    return (unnest(kept.select("groups"), "groups.name", "g")
            .select(F.col("g.Val").alias("name"), F.col("g.Zid").alias("id")).distinct())


def artist_model(kept: DataFrame) -> DataFrame:
    """One row per artist document and group it belongs to, carrying the real name."""
    rows = _groups(kept, "realname", "profile")
    return rows.select(
        surrogate_key("artist", F.col("id"), F.col("g_pos")).alias("uuid"),
        F.col("id"),
        F.col("g.Zid").alias("band_id"),
        F.col("realname.Val").alias("name"),
        F.col("profile.Val").alias("profile"),
    )


def alias_model(kept: DataFrame) -> DataFrame:
    """Each artist document's groups crossed with its aliases."""
    rows = unnest(_groups(kept, "name", "aliases"), "aliases.name", "a", "a_pos")
    return rows.select(
        surrogate_key("alias", F.col("id"), F.col("g_pos"), F.col("a_pos")).alias("uuid"),
        F.col("id").alias("artist_id"),
        F.col("g.Zid").alias("band_id"),
        F.col("name.Val").alias("name"),
        F.col("a.Zid").alias("alias_id"),
        F.col("a.Val").alias("alias"),
    )


def variation_model(kept: DataFrame) -> DataFrame:
    """Each artist document's groups crossed with its name variations."""
    rows = unnest(_groups(kept, "namevariations"), "namevariations.name", "v", "v_pos")
    return rows.select(
        surrogate_key("variation", F.col("id"), F.col("g_pos"), F.col("v_pos")).alias("uuid"),
        F.col("id").alias("artist_id"),
        F.col("g.Zid").alias("band_id"),
        F.col("v.Val").alias("variation"),
    )


def label_parent_pairs(kept: DataFrame) -> DataFrame:
    """Each label with its parent's own name, found through the parent id.

    A left join of the labels to themselves; children of one hot parent skew
    the left side only, which adaptive execution splits.
    """
    labels = label_model(kept).select("label_id", "label_name", "par_id", "par_name")
    parents = labels.select(F.col("label_id").alias("_pid"), F.col("label_name").alias("parent_label_name"))
    return (left_join_present(labels, parents, "par_id", "_pid")
            .select("label_id", "label_name", "par_id", "par_name", "parent_label_name"))
