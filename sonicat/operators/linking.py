"""Links between the catalogues: by any recorded name, by equal names, and from these on to URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonicat.functions.cleaning import nullify_sentinel
from sonicat.operators.graph import component_roots


def left_join_present(left: DataFrame, right: DataFrame, key: str, right_key: str) -> DataFrame:
    """Left join on ``key``; rows without a key skip the join, so that they don't all meet in one task."""
    found = left.filter(F.col(key).isNotNull()).join(right, F.col(key) == F.col(right_key), "left")
    return found.unionByName(left.filter(F.col(key).isNull()), allowMissingColumns=True)


def plain_name(name: Column | str) -> Column:
    """A name in lower case with single inner spaces and none at its ends; NULL for a blank one."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(name, r"[ \t\r\n]+", " "))), F.lit(""))


NAME_PLACES = ("by_name", "by_realname", "by_variation", "by_alias")


def recorded_names(kept_artists: DataFrame) -> DataFrame:
    """nested_id and each plain name that the document records, once, with the places where it stands."""
    places = (F.array("name.Val"), F.array("realname.Val"), F.col("namevariations.name.Val"), F.col("aliases.name.Val"))

    def tagged(names: Column, place: str) -> Column:
        known = F.coalesce(names, F.array().cast("array<string>"))
        return F.transform(known, lambda n: F.struct(plain_name(n).alias("name"), F.lit(place).alias("place")))

    recorded = F.concat(*map(tagged, places, NAME_PLACES))
    return (kept_artists.select(F.col("id").alias("nested_id"), F.explode(recorded).alias("r"))
            .filter(F.col("r.name").isNotNull()).groupBy("nested_id", F.col("r.name").alias("name"))
            .agg(*[F.bool_or(F.col("r.place") == place).alias(place) for place in NAME_PLACES]))


def own_names(artist_dump: DataFrame) -> DataFrame:
    """artist_id and the plain forms of a flat artist's name and sort name."""
    own = F.array_distinct(F.array(*[plain_name(nullify_sentinel(c)) for c in ("artist_name", "sort_name")]))
    return artist_dump.select("artist_id", F.explode(own).alias("name")).filter(F.col("name").isNotNull())


def identity_matches(artist_dump: DataFrame, kept_artists: DataFrame) -> DataFrame:
    """artist_id, nested_id and where in the document a name of the flat artist stands.

    Each document gives one row per plain name before the join, however often
    and in how many places it records that name.
    """
    return (own_names(artist_dump).join(recorded_names(kept_artists), "name").groupBy("artist_id", "nested_id")
            .agg(*[F.bool_or(place).alias(place) for place in NAME_PLACES]))


FLAT, NESTED = "flat", "nested"


def artist_register(artist_dump: DataFrame, kept_artists: DataFrame) -> DataFrame:
    """source, source_id, master_source, master_id: the record that stands for each artist's record.

    A flat and a nested record are linked when they share a plain name. Instead
    of all pairs, every record with a name is linked to the smallest flat artist
    that has it, so a name shared by very many costs one edge for each of them.
    The master is the smallest flat record of a component, or a document alone.
    """
    flat, nested = own_names(artist_dump), recorded_names(kept_artists)
    firsts = (flat.groupBy("name").agg(F.min("artist_id").alias("_first"))
              .join(nested.select("name").distinct(), "name", "left_semi"))

    def record(source: str, key: str) -> Column:
        return F.struct(F.lit(source).alias("source"), F.col(key).alias("id"))

    def edges(names: DataFrame, source: str, key: str) -> DataFrame:
        return names.join(firsts, "name").select(record(source, key).alias("a"), record(FLAT, "_first").alias("b"))

    masters = component_roots(edges(flat, FLAT, "artist_id").unionByName(edges(nested, NESTED, "nested_id")))
    records = artist_dump.select(record(FLAT, "artist_id").alias("record")).unionByName(
        kept_artists.select(record(NESTED, "id").alias("record")))
    master = F.coalesce("root", "record")
    return records.join(masters, F.col("record") == F.col("node"), "left").select(
        F.col("record.source").alias("source"), F.col("record.id").alias("source_id"),
        master["source"].alias("master_source"), master["id"].alias("master_id"))


def document_urls(kept: DataFrame, url_dump: DataFrame) -> DataFrame:
    """nested_id, name, url, url_id: a row per URL of a document and flat URL row; one row if it lists none."""
    listed = F.array_distinct(F.filter("urls.url.Val", lambda u: u.isNotNull()))
    documents = kept.select(F.col("id").alias("nested_id"), F.col("name.Val").alias("name"),
                            F.explode_outer(listed).alias("url")).filter(F.col("name").isNotNull())
    links = url_dump.select(nullify_sentinel("link").alias("_link"), "url_id")
    return left_join_present(documents, links, "url", "_link").select("nested_id", "name", "url", "url_id")


def catalogue_links(entity: str, flat: DataFrame, flat_id: str, flat_name: str, documents: DataFrame) -> DataFrame:
    """entity, flat_id, nested_id, url, url_id for flat rows whose name equals that of a document."""
    named = flat.select(F.col(flat_id).alias("flat_id"), nullify_sentinel(flat_name).alias("name"))
    return named.join(documents, "name").select(F.lit(entity).alias("entity"), "flat_id", "nested_id", "url", "url_id")


def class_changes(entity: str, earlier: DataFrame, today: DataFrame) -> DataFrame:
    """entity, name, old_domain, new_domain of names classed otherwise before; both inputs are (name, domain)."""
    old = earlier.toDF("name", "old_domain")
    new = today.toDF("name", "new_domain")
    return (old.join(new, "name").filter(F.col("old_domain") != F.col("new_domain"))
            .select(F.lit(entity).alias("entity"), "name", "old_domain", "new_domain"))
