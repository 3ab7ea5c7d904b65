"""Reports on the flat catalogue.

Every report reads cleaned tables: integer cells parsed to bigint (junk to
NULL), the ``\\N`` sentinel to NULL, text verbatim. A few reports compare or
show raw text (an area id as written, a year as written); they read the dump
with only the sentinel rule applied.

Shapes chosen for scale:

- aggregate before joining: counts are taken per id on the big table (partial
  aggregation absorbs hot ids such as placeholder artists), then joined to the
  dimension;
- top-k is ``orderBy().limit()``, which plans as a per-task bounded top-k;
- a scalar (a maximum, a mean) is an uncorrelated scalar subquery, run once;
- orphan candidates are bounded before the fan-out join (see
  :func:`orphan_release_candidates`).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from sonicat.functions.cleaning import clean_text, parse_bigint
from sonicat.operators.clean import (
    clean_area,
    clean_artist,
    clean_event,
    clean_label,
    clean_place,
    clean_recording,
    clean_release,
    clean_release_group,
    lookup_rows,
)
from sonicat.sources.tables import Catalogue

PLACEHOLDER_ARTISTS = (1, 2)


def as_text(dump: DataFrame, name: str) -> Column:
    """A dump column as text with only the sentinel rule applied."""
    return clean_text(name, dump.schema[name].dataType)


def as_bigint(dump: DataFrame, name: str) -> Column:
    """A dump column parsed by the integer rule."""
    return parse_bigint(name, dump.schema[name].dataType)


def sentinel_nulled(dump: DataFrame, columns: Iterable[str]) -> DataFrame:
    return dump.select(*[as_text(dump, c).alias(c) for c in columns])


def lookup(code_dump: DataFrame, code_table: str) -> DataFrame:
    """(code_id, code_name) of one lookup kind, identical repeated rows once."""
    return lookup_rows(code_dump, code_table).select("code_id", "code_name").distinct()


# --- joins of raw text -------------------------------------------------------------------------

def labels_with_places(label_dump: DataFrame, place_dump: DataFrame) -> DataFrame:
    """Labels with a comment, each with every place whose area id text equals its own.

    A label with no such place keeps one row with NULL place columns; a NULL
    area matches nothing. All columns are text after the sentinel rule.
    """
    labels = (sentinel_nulled(label_dump, ["label_area_id", "label_name", "comment"])
              .filter(F.col("comment").isNotNull()))
    places = (sentinel_nulled(place_dump, ["area_id", "place_name"])
              .filter(F.col("area_id").isNotNull()))
    joined = labels.join(places, labels["label_area_id"] == places["area_id"], "left")
    return joined.select(
        places["area_id"].alias("p_area"),
        places["place_name"],
        labels["label_area_id"].alias("l_area"),
        labels["label_name"],
        labels["comment"].alias("l_comment"),
    )


# --- orphan releases ---------------------------------------------------------------------------

def _orphans(release: DataFrame, release_group: DataFrame) -> DataFrame:
    """Releases whose group id names no release group (anti-join; NULL ids stay)."""
    group_ids = release_group.select("rel_gr_id").filter(F.col("rel_gr_id").isNotNull())
    return release.join(group_ids, release["rel_group"] == group_ids["rel_gr_id"], "left_anti")


def releases_without_group(release_dump: DataFrame, release_group_dump: DataFrame) -> DataFrame:
    """Releases whose group id names no release group; NULL or junk ids included."""
    release = clean_release(release_dump).select("rel_group", "rel_name")
    orphans = _orphans(release, clean_release_group(release_group_dump))
    return orphans.select(
        F.col("rel_group").alias("rel_gr_id"),
        "rel_name",
        F.lit(None).cast(LongType()).alias("gr_id"),
        F.lit(None).cast(StringType()).alias("rel_group_name"),
    )


ORPHAN_CANDIDATE_ORDER = ("rel_gr_id", "rel_name", "rel_artist_id", "gr_id", "rel_group_name",
                          "rg_artist_id", "artist_id", "artist_name")


def orphan_release_candidates(release_dump: DataFrame, release_group_dump: DataFrame,
                              artist_dump: DataFrame, n: int = 12) -> DataFrame:
    """First ``n`` candidate groups for orphan releases, in order of all eight columns.

    A candidate is (orphan release, its artist's row, a release group of that
    artist). The full candidate set can be enormous for hot artists, so it is
    never built. Every orphan that has a candidate yields at least one row, so
    the first ``n`` rows lie within the ``n`` smallest distinct orphan keys
    (group id, name, artist id) that have candidates. Those keys, at most ``n``
    rows, are broadcast against the groups; each key repeats by its number of
    orphan releases (capped at ``n``, which cannot change the first ``n`` rows),
    and a bounded top-``n`` finishes.
    """
    release = clean_release(release_dump).select("rel_group", "rel_name", "artist_id")
    groups = clean_release_group(release_group_dump).select("rel_gr_id", "rel_gr_name", "artist_id")
    artists = clean_artist(artist_dump).select("artist_id", "artist_name")

    orphans = _orphans(release, groups).select(
        F.col("rel_group").alias("rel_gr_id"), "rel_name", F.col("artist_id").alias("rel_artist_id"))
    artist_ids = artists.select(F.col("artist_id").alias("rel_artist_id"))
    group_artist_ids = groups.select(F.col("artist_id").alias("rel_artist_id")).distinct()
    with_candidates = (orphans.join(artist_ids, "rel_artist_id", "left_semi")
                       .join(group_artist_ids, "rel_artist_id", "left_semi"))
    keys = (with_candidates.groupBy("rel_gr_id", "rel_name", "rel_artist_id")
            .agg(F.count(F.lit(1)).alias("mult"))
            .orderBy(F.asc_nulls_first("rel_gr_id"), F.asc_nulls_first("rel_name"),
                     F.asc_nulls_first("rel_artist_id"))
            .limit(n))
    keyed = keys.join(artists, keys["rel_artist_id"] == artists["artist_id"])
    candidate_groups = groups.select(F.col("rel_gr_id").alias("gr_id"),
                                     F.col("rel_gr_name").alias("rel_group_name"),
                                     F.col("artist_id").alias("rg_artist_id"))
    candidates = candidate_groups.join(F.broadcast(keyed), F.col("rg_artist_id") == F.col("rel_artist_id"))
    copies = F.explode(F.array_repeat(F.lit(1), F.least(F.col("mult"), F.lit(n)).cast("int")))
    rows = candidates.select(*ORPHAN_CANDIDATE_ORDER, copies.alias("_copy")).drop("_copy")
    return rows.orderBy(*[F.asc_nulls_first(c) for c in ORPHAN_CANDIDATE_ORDER]).limit(n)


# --- top lists ---------------------------------------------------------------------------------

def area_artists_by_span(artist_dump: DataFrame, area_dump: DataFrame, area_id: int = 13,
                         n: int = 12) -> DataFrame:
    """The ``n`` artists of one area with the longest end-minus-begin year span.

    Span is NULL when either year is, or when it exceeds a bigint; NULL spans sort last, ties by artist id.
    The years are shown as written (sentinel to NULL).
    """
    artists = artist_dump.select(
        as_bigint(artist_dump, "artist_id").alias("artist_id"),
        as_text(artist_dump, "artist_name").alias("artist_name"),
        as_text(artist_dump, "begin_year").alias("begin_date"),
        as_text(artist_dump, "end_year").alias("end_date"),
        as_bigint(artist_dump, "area_id").alias("area_id"),
        F.try_subtract(as_bigint(artist_dump, "end_year"), as_bigint(artist_dump, "begin_year")).alias("span"),
    ).filter(F.col("area_id") == F.lit(area_id))
    areas = clean_area(area_dump).select("area_id", "area_name").filter(F.col("area_id") == F.lit(area_id))
    return (artists.join(areas, "area_id")
            .orderBy(F.desc_nulls_last("span"), F.asc("artist_id")).limit(n)
            .select(F.col("artist_id").alias("id"), F.col("artist_name").alias("name"), "begin_date", "end_date",
                    F.col("area_name").alias("place")))


def recordings_by_recent_artists(artist_dump: DataFrame, recording_dump: DataFrame, after: int = 2000,
                                 n: int = 12) -> DataFrame:
    """The first ``n`` recordings, by recording id, of artists who began after ``after``."""
    artists = artist_dump.select(
        as_bigint(artist_dump, "artist_id").alias("art_id"),
        as_text(artist_dump, "artist_name").alias("name"),
        as_text(artist_dump, "begin_year").alias("begin_date"),
        as_bigint(artist_dump, "begin_year").alias("begin_year"),
    ).filter(F.col("begin_year") > F.lit(after)).drop("begin_year")
    recordings = clean_recording(recording_dump).select(
        F.col("rec_id").alias("id"), F.col("rec_name").alias("recording"), "artist_id")
    joined = recordings.join(artists, recordings["artist_id"] == artists["art_id"])
    return (joined.orderBy(F.asc("id"), F.asc_nulls_first("recording"), F.asc("art_id")).limit(n)
            .select("art_id", "name", "begin_date", "recording", "id"))


def places_in_area(area_dump: DataFrame, place_dump: DataFrame, area_id: int = 222, n: int = 12) -> DataFrame:
    """The ``n`` places of one area that come last by address (NULL last), ties by place id."""
    areas = clean_area(area_dump).select("area_id", "area_name").filter(F.col("area_id") == F.lit(area_id))
    places = (clean_place(place_dump).select("place_id", "place_name", "address", "area_id")
              .filter(F.col("area_id") == F.lit(area_id)))
    return (places.join(areas, "area_id")
            .orderBy(F.desc_nulls_last("address"), F.asc("place_id")).limit(n)
            .select(F.col("area_id").alias("a_id"), F.col("area_name").alias("area"),
                    F.col("place_id").alias("p_id"), F.col("place_name").alias("place"), "address"))


def top_artist_cities(artist_dump: DataFrame, area_dump: DataFrame, area_type: int = 3, k: int = 10) -> DataFrame:
    """The ``k`` cities where most artists began, counted per city name.

    Artists are counted per begin area id first (a partial aggregate, so a hot
    area costs nothing extra), then joined to the areas of the requested type;
    same-named cities merge. Ties break by name.
    """
    per_area = (clean_artist(artist_dump).select("begin_area_id")
                .groupBy("begin_area_id").agg(F.count(F.lit(1)).alias("n")))
    cities = (clean_area(area_dump).select("area_id", "area_name", "area_type")
              .filter(F.col("area_type") == F.lit(area_type)))
    counts = (per_area.join(cities, per_area["begin_area_id"] == cities["area_id"])
              .groupBy("area_name").agg(F.sum("n").alias("NumArtists")))
    return (counts.orderBy(F.desc("NumArtists"), F.asc("area_name")).limit(k)
            .select(F.col("area_name").alias("StartCity"), F.col("NumArtists").cast("long").alias("NumArtists")))


def _top_counts(counts: DataFrame, artist_dump: DataFrame, count_name: str, exclude: Sequence[int],
                k: int) -> DataFrame:
    artists = clean_artist(artist_dump).select("artist_id", "artist_name")
    kept = counts.filter(~F.col("artist_id").isin(*exclude)) if exclude else counts
    return (kept.join(artists, "artist_id")
            .orderBy(F.desc(count_name), F.asc("artist_id")).limit(k)
            .select("artist_name", count_name))


def top_recording_artists(recording_dump: DataFrame, artist_dump: DataFrame,
                          exclude: Sequence[int] = PLACEHOLDER_ARTISTS, k: int = 10) -> DataFrame:
    """The ``k`` artists with the most recording rows, placeholder artists excluded."""
    counts = (clean_recording(recording_dump).select("artist_id").filter(F.col("artist_id").isNotNull())
              .groupBy("artist_id").agg(F.count(F.lit(1)).alias("num_recs")))
    return _top_counts(counts, artist_dump, "num_recs", exclude, k)


def top_album_artists(release_group_dump: DataFrame, artist_dump: DataFrame, rel_gr_type: int = 1,
                      exclude: Sequence[int] = PLACEHOLDER_ARTISTS, k: int = 10) -> DataFrame:
    """The ``k`` artists with the most release groups of one type (albums by default)."""
    counts = (clean_release_group(release_group_dump).select("artist_id", "rel_gr_type")
              .filter((F.col("rel_gr_type") == F.lit(rel_gr_type)) & F.col("artist_id").isNotNull())
              .groupBy("artist_id").agg(F.count(F.lit(1)).alias("num_albums")))
    return _top_counts(counts, artist_dump, "num_albums", exclude, k)


# --- counts and distinct lists -----------------------------------------------------------------

def artist_gender_counts(artist_dump: DataFrame, code_dump: DataFrame) -> DataFrame:
    """Artists per gender name, plus a 'nulls' row for artists with no gender (even 0).

    Gender ids missing from the lookup are counted nowhere.
    """
    per_gender = (clean_artist(artist_dump).select("gender")
                  .groupBy("gender").agg(F.count(F.lit(1)).alias("Counts")))
    genders = lookup(code_dump, "gender")
    named = (per_gender.join(genders, per_gender["gender"] == genders["code_id"])
             .select("Counts", F.col("code_name").alias("Type")))
    nulls = per_gender.agg(
        F.coalesce(F.sum(F.when(F.col("gender").isNull(), F.col("Counts"))), F.lit(0)).cast("long").alias("Counts")
    ).select("Counts", F.lit("nulls").alias("Type"))
    return named.unionByName(nulls)


def long_place_names(place_dump: DataFrame, area_dump: DataFrame, longer_than: int = 15) -> DataFrame:
    """Distinct (place, area name, area id) for place names longer than ``longer_than`` characters."""
    places = (clean_place(place_dump).select("place_name", "area_id")
              .filter(F.char_length("place_name") > F.lit(longer_than)))
    areas = clean_area(area_dump).select("area_id", "area_name")
    return (places.join(areas, "area_id")
            .select(F.col("place_name").alias("Places"), F.col("area_name").alias("Areas"), "area_id")
            .distinct())


def events_with_types(event_dump: DataFrame, code_dump: DataFrame) -> DataFrame:
    """Distinct (event name, event type name); events of NULL or unknown type drop out."""
    events = clean_event(event_dump).select("event_name", "event_type")
    types = lookup(code_dump, "event_type")
    return (events.join(types, events["event_type"] == types["code_id"])
            .select("event_name", F.col("code_name").alias("type")).distinct())


def popular_release_languages(release_dump: DataFrame, code_dump: DataFrame, more_than: int = 10000) -> DataFrame:
    """Language names used by more than ``more_than`` releases, most used first."""
    per_language = (clean_release(release_dump).select("language").filter(F.col("language").isNotNull())
                    .groupBy("language").agg(F.count(F.lit(1)).alias("n")))
    languages = lookup(code_dump, "language")
    counts = (per_language.join(languages, per_language["language"] == languages["code_id"])
              .groupBy("code_name").agg(F.sum("n").cast("long").alias("NumRels"))
              .filter(F.col("NumRels") > F.lit(more_than)))
    return (counts.orderBy(F.desc("NumRels"), F.asc("code_name"))
            .select(F.col("code_name").alias("ReleaseLanguage"), "NumRels"))


def longest_lived_labels(label_dump: DataFrame) -> DataFrame:
    """Every label tied for the greatest end-minus-begin year span (``ended`` not consulted)."""
    labels = clean_label(label_dump).select(
        "label_name", "begin_year", "end_year", F.try_subtract("end_year", "begin_year").alias("duration"))
    longest = labels.agg(F.max("duration")).scalar()
    return labels.filter(F.col("duration") == longest)


def artists_by_area_and_gender(artist_dump: DataFrame, area_dump: DataFrame, code_dump: DataFrame,
                               area_name: str | None = None, gender_id: int = 2,
                               default_area_id: int = 38) -> DataFrame:
    """Artists of every area with exactly ``area_name`` and of gender ``gender_id``.

    ``area_name`` defaults to the name of area ``default_area_id``. Nothing is
    returned when the gender lookup lacks ``gender_id``.
    """
    areas = clean_area(area_dump).select("area_id", "area_name")
    if area_name is None:
        names = areas.filter(F.col("area_id") == F.lit(default_area_id)).select("area_name").distinct()
    else:
        names = areas.sparkSession.range(1).select(F.lit(area_name).alias("area_name"))
    # At most one name: area ids are unique, or the caller gave one.
    area_ids = areas.join(F.broadcast(names), "area_name").select("area_id").distinct()
    genders = lookup(code_dump, "gender").filter(F.col("code_id") == F.lit(gender_id))
    artists = (clean_artist(artist_dump).select("artist_id", "artist_name", "area_id", "gender")
               .filter(F.col("gender") == F.lit(gender_id))
               .join(area_ids, "area_id", "left_semi"))
    # The lookup rows of one gender id: one row once copies are dropped.
    return (artists.join(F.broadcast(genders), artists["gender"] == genders["code_id"])
            .select("artist_id", "artist_name", F.col("gender").alias("gender_id"),
                    F.col("code_name").alias("gender_type")))


def long_recordings(artist_dump: DataFrame, recording_dump: DataFrame, area_id: int = 38,
                    factor: float = 2) -> DataFrame:
    """Recordings of one area's artists longer than ``factor`` times the mean length of all recordings."""
    recordings = clean_recording(recording_dump).select("artist_id", "length")
    threshold = recordings.agg(F.lit(factor) * F.avg("length")).scalar()
    long_ones = recordings.filter(F.col("length") > threshold)
    artists = (clean_artist(artist_dump).select("artist_id", "artist_name", "area_id")
               .filter(F.col("area_id") == F.lit(area_id)))
    return long_ones.join(artists, "artist_id").select("artist_name", "length")


# --- runners: (spark, source folder) -> DataFrame ---------------------------------------------

def run_labels_with_places(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return labels_with_places(cat.table("label_dump"), cat.table("place_dump"))


def run_releases_without_group(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return releases_without_group(cat.table("release_dump"), cat.table("release_group_dump"))


def run_orphan_release_candidates(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return orphan_release_candidates(cat.table("release_dump"), cat.table("release_group_dump"),
                                     cat.table("artist_dump"))


def run_area_artists_by_span(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return area_artists_by_span(cat.table("artist_dump"), cat.table("area_dump"))


def run_recordings_by_recent_artists(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return recordings_by_recent_artists(cat.table("artist_dump"), cat.table("recording_dump"))


def _published(view: str, df: DataFrame) -> DataFrame:
    """A report that is also registered as a view, replacing an earlier one."""
    df.createOrReplaceTempView(view)
    return df


def run_places_in_area(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return places_in_area(cat.table("area_dump"), cat.table("place_dump"))


def run_artist_gender_counts(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return _published("v_artist_genders", artist_gender_counts(cat.table("artist_dump"), cat.table("code_dump")))


def run_long_place_names(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return long_place_names(cat.table("place_dump"), cat.table("area_dump"))


def run_events_with_types(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return events_with_types(cat.table("event_dump"), cat.table("code_dump"))


def run_popular_release_languages(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return popular_release_languages(cat.table("release_dump"), cat.table("code_dump"))


def run_top_artist_cities(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return _published("v_ten_artist_cities", top_artist_cities(cat.table("artist_dump"), cat.table("area_dump")))


def run_longest_lived_labels(spark: SparkSession, source: str) -> DataFrame:
    return longest_lived_labels(Catalogue(spark, source).table("label_dump"))


def run_artists_by_area_and_gender(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return artists_by_area_and_gender(cat.table("artist_dump"), cat.table("area_dump"), cat.table("code_dump"))


def run_long_recordings(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return long_recordings(cat.table("artist_dump"), cat.table("recording_dump"))


def run_top_recording_artists(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return _published("v_most_recording_artists", top_recording_artists(cat.table("recording_dump"), cat.table("artist_dump")))


def run_top_album_artists(spark: SparkSession, source: str) -> DataFrame:
    cat = Catalogue(spark, source)
    return top_album_artists(cat.table("release_group_dump"), cat.table("artist_dump"))
