"""How far the two catalogues overlap: shared names, shared links, overlap classes.

The catalogues share no ids; they meet only on exactly equal text (case,
spaces and Unicode matter; NULL matches nothing). Every comparison is written
as an equi-join over *distinct* values, so each side shuffles its distinct
values once:

- "equals artist name OR sort name" explodes the two columns into one key
  column instead of a disjunctive (nested-loop) join;
- the three overlap classes come from one full outer join of the distinct
  names of each side, instead of three NOT IN subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.functions.cleaning import clean_text


def _text(df: DataFrame, name: str):
    return clean_text(name, df.schema[name].dataType)


def nested_artist_names(kept_artists: DataFrame) -> DataFrame:
    """``name``: realname of kept artist documents listing at least one group (NULL kept)."""
    return (kept_artists.filter(F.size(F.col("groups.name")) > 0)
            .select(F.col("realname.Val").alias("name")))


def band_names(kept_artists: DataFrame) -> DataFrame:
    """``name``: every group name listed by kept artist documents."""
    return kept_artists.select(F.explode("groups.name").alias("g")).select(F.col("g.Val").alias("name"))


def flat_artist_or_sort_names(artist_dump: DataFrame) -> DataFrame:
    """Distinct non-NULL ``name`` over artist names and sort names together."""
    both = F.array_distinct(F.array(_text(artist_dump, "artist_name"), _text(artist_dump, "sort_name")))
    return (artist_dump.select(F.explode(both).alias("name"))
            .filter(F.col("name").isNotNull()).distinct())


def nested_label_names(kept_labels: DataFrame, stub_names: DataFrame | None = None) -> DataFrame:
    """``name``: kept label document names, plus stub parent names when given."""
    names = kept_labels.select(F.col("name.Val").alias("name"))
    if stub_names is not None:
        names = names.unionByName(stub_names.select(F.col(stub_names.columns[0]).alias("name")))
    return names


def shared_artist_names(kept_artists: DataFrame, artist_dump: DataFrame) -> DataFrame:
    """Distinct nested artist names, then distinct band names, that equal a flat name or sort name.

    The two branches are stacked without removing duplicates.
    """
    flat = flat_artist_or_sort_names(artist_dump)
    artists = nested_artist_names(kept_artists).filter(F.col("name").isNotNull()).distinct()
    bands = band_names(kept_artists).filter(F.col("name").isNotNull()).distinct()
    first = artists.join(flat, "name", "left_semi")
    second = bands.join(flat, "name", "left_semi")
    return first.unionByName(second).select(F.col("name").alias("nested_name"))


def shared_urls(kept_artists: DataFrame, kept_labels: DataFrame, url_dump: DataFrame) -> DataFrame:
    """url, flat_id, nested_id, url_type for every link listed on both sides.

    Artist links count only for documents listing at least one group.
    """
    links = url_dump.select(_text(url_dump, "link").alias("url"),
                            F.col("url_id").cast("long").alias("flat_id")).filter(F.col("url").isNotNull())

    def listed(docs: DataFrame, url_type: str) -> DataFrame:
        pairs = (docs.select(F.col("id").alias("nested_id"), F.explode("urls.url").alias("u"))
                 .select("nested_id", F.col("u.Val").alias("url"))
                 .filter(F.col("url").isNotNull()).distinct())
        return (pairs.join(links, "url")
                .select("url", "flat_id", "nested_id", F.lit(url_type).alias("url_type")).distinct())

    with_groups = kept_artists.filter(F.size(F.col("groups.name")) > 0)
    return listed(with_groups, "Artist").unionByName(listed(kept_labels, "Label"))


def shared_label_names(nested_names: DataFrame, label_dump: DataFrame) -> DataFrame:
    """Distinct nested label names equal to some flat label name."""
    flat = label_dump.select(_text(label_dump, "label_name").alias("name")).filter(F.col("name").isNotNull())
    nested = nested_names.filter(F.col("name").isNotNull()).distinct()
    return nested.join(flat.distinct(), "name", "left_semi").select(F.col("name").alias("nested_label_name"))


def classify_names(flat_names: DataFrame, nested_names: DataFrame, shared: str, flat_only: str,
                   nested_only: str, name_column: str) -> DataFrame:
    """One row per distinct name and its class; NULL names stay one row per side.

    A plain-equality full outer join: NULL never matches, so a side's NULL
    name lands in that side's "only" class.
    """
    flat = flat_names.select(F.col(flat_names.columns[0]).alias("f")).distinct()
    nested = nested_names.select(F.col(nested_names.columns[0]).alias("n")).distinct()
    joined = flat.withColumn("_in_f", F.lit(True)).join(
        nested.withColumn("_in_n", F.lit(True)), F.col("f") == F.col("n"), "full_outer")
    domain = (F.when(F.col("_in_f") & F.col("_in_n"), F.lit(shared))
              .when(F.col("_in_f"), F.lit(flat_only))
              .otherwise(F.lit(nested_only)))
    return joined.select(F.coalesce("f", "n").alias(name_column), domain.alias("domain"))


def classify_artists(artist_dump: DataFrame, kept_artists: DataFrame) -> DataFrame:
    flat = artist_dump.select(_text(artist_dump, "artist_name").alias("name"))
    return classify_names(flat, nested_artist_names(kept_artists), "Shared Artists",
                          "First Catalogue Artists Only", "Second Catalogue Artists Only", "artist_name")


def classify_labels(label_dump: DataFrame, nested_names: DataFrame) -> DataFrame:
    flat = label_dump.select(_text(label_dump, "label_name").alias("name"))
    return classify_names(flat, nested_names, "Shared Labels", "First Catalogue Labels Only",
                          "Second Catalogue Labels Only", "label_name")


def overlap_summary(classified_artists: DataFrame, classified_labels: DataFrame, urls: DataFrame) -> DataFrame:
    """source, domain, n_rows per class present, plus an 'All' row per source."""
    parts = []
    for source, df, domain in (("artists", classified_artists, "domain"), ("labels", classified_labels, "domain"),
                               ("urls", urls, "url_type")):
        per_class = df.groupBy(F.col(domain).alias("domain")).agg(F.count(F.lit(1)).alias("n_rows"))
        total = per_class.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows")) \
            .select(F.lit("All").alias("domain"), "n_rows")
        parts.append(per_class.unionByName(total).select(F.lit(source).alias("source"), "domain", "n_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def shared_band_count(artist_dump: DataFrame, kept_artists: DataFrame) -> DataFrame:
    """n_artists: flat artist rows whose name equals some band name."""
    bands = band_names(kept_artists).filter(F.col("name").isNotNull()).distinct()
    flat = artist_dump.select(_text(artist_dump, "artist_name").alias("name"))
    return flat.join(bands, "name", "left_semi").agg(F.count(F.lit(1)).alias("n_artists"))
