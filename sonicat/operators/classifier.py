"""Is a flat-catalogue artist a group or a person?

Training labels come from the nested catalogue: a flat artist whose name
equals a band named in some artist document's groups (or a band document's
own name) is a group; one whose name equals that of a member or of a solo
artist (a document with a real name) is a person; names on both sides are left
out. Features come from the flat
catalogue alone: the artist type and gender codes, the type of the artist's
area, which date parts are known, and the shape of the name: whether the sort
name is an inverted "Last, First" or equals the name, the number of words,
a leading "The", a plural-looking last word, and the length.

The model is a Spark ML logistic regression: features are built with
built-in column expressions and ML transformers (JVM-side), training is a
distributed tree aggregation, and scoring is a map-only pass over all flat
artists. Rows are split into training and held-out sets by a hash of the
artist id, so the split repeats exactly.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.operators.clean import clean_area, clean_artist
from sonicat.operators.nested import kept_documents

HELD_OUT_BUCKETS = 5  # one bucket in five is held out


def name_labels(artist_docs: DataFrame) -> DataFrame:
    """(name, label): 1.0 for band names, 0.0 for names of members and solo artists; names on both sides dropped."""
    kept = kept_documents(artist_docs)
    bands = kept.select(F.explode("groups.name").alias("g")).select(F.col("g.Val").alias("name"))
    band_docs = kept.filter(F.col("groups").isNull() & F.col("realname").isNull()).select(
        F.col("name.Val").alias("name"))
    persons = kept.filter(F.col("realname").isNotNull() | (F.size(F.col("groups.name")) > 0)).select(F.col("name.Val").alias("name"))
    tagged = (bands.unionByName(band_docs).select("name", F.lit(1.0).alias("label"))
              .unionByName(persons.select("name", F.lit(0.0).alias("label")))
              .filter(F.col("name").isNotNull()))
    per_name = tagged.groupBy("name").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
    return per_name.filter(F.col("lo") == F.col("hi")).select("name", F.col("lo").alias("label"))


def artist_features(artist_dump: DataFrame, area_dump: DataFrame) -> DataFrame:
    """One row per flat artist with the raw feature columns."""
    artists = clean_artist(artist_dump)
    areas = clean_area(area_dump).select(F.col("area_id").alias("_area"), F.col("area_type").alias("_area_type"))
    inverted = (F.col("sort_name").contains(", ") & (F.col("sort_name") != F.col("artist_name"))).cast("double")
    return artists.join(areas, artists["area_id"] == areas["_area"], "left").select(
        "artist_id", "artist_name",
        F.coalesce(F.col("artist_type").cast("string"), F.lit("none")).alias("type_code"),
        F.coalesce(F.col("gender").cast("string"), F.lit("none")).alias("gender_code"),
        F.coalesce(F.col("_area_type").cast("string"), F.lit("none")).alias("area_type_code"),
        F.coalesce(inverted, F.lit(0.0)).alias("inverted_sort_name"),
        F.size(F.split(F.trim(F.coalesce("artist_name", F.lit(""))), r"\s+")).cast("double").alias("n_words"),
        F.col("begin_day").isNotNull().cast("double").alias("has_begin_day"),
        F.col("end_year").isNotNull().cast("double").alias("has_end_year"),
        F.coalesce((F.col("sort_name") == F.col("artist_name")).cast("double"), F.lit(0.0)).alias("sort_is_name"),
        F.coalesce(F.lower("artist_name").startswith("the ").cast("double"), F.lit(0.0)).alias("leading_the"),
        F.coalesce(F.col("artist_name").rlike(r"[a-z]s\s*$").cast("double"), F.lit(0.0)).alias("plural_end"),
        F.coalesce(F.length("artist_name").cast("double"), F.lit(0.0)).alias("name_length"),
    )


def labelled_features(artist_dump: DataFrame, area_dump: DataFrame, artist_docs: DataFrame) -> DataFrame:
    """Features of every flat artist with its label (NULL when unknown) and split."""
    features = artist_features(artist_dump, area_dump)
    labels = name_labels(artist_docs)
    bucket = F.pmod(F.xxhash64("artist_id"), F.lit(HELD_OUT_BUCKETS))
    joined = features.join(labels, features["artist_name"] == labels["name"], "left").drop("name")
    split = (F.when(F.col("label").isNull(), F.lit("unlabelled"))
             .when(bucket == 0, F.lit("held_out")).otherwise(F.lit("train")))
    return joined.withColumn("split", split)


NUMERIC_FEATURES = ("inverted_sort_name", "n_words", "has_begin_day", "has_end_year", "sort_is_name", "leading_the",
                    "plural_end", "name_length")


CODE_FEATURES = ("type_code", "gender_code", "area_type_code")


def build_pipeline() -> Pipeline:
    """Index and one-hot encode the codes (one pass each for all three), assemble, fit."""
    indexed = [f"{c}_idx" for c in CODE_FEATURES]
    encoded = [f"{c}_vec" for c in CODE_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CODE_FEATURES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + list(NUMERIC_FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train(data: DataFrame) -> PipelineModel:
    """Fit on the training split, persisted once so every fitting pass reads it from memory or disk."""
    rows = data.filter(F.col("split") == F.lit("train")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return build_pipeline().fit(rows)
    finally:
        rows.unpersist()


def score(model: PipelineModel, data: DataFrame) -> DataFrame:
    """artist_id, artist_name, label, split, p_group, is_group for every flat artist."""
    scored = model.transform(data)
    p_group = vector_to_array("probability").getItem(1)
    return scored.select("artist_id", "artist_name", "label", "split", p_group.alias("p_group"),
                         (F.col("prediction") == F.lit(1.0)).alias("is_group"))


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """n_held_out, accuracy, majority_rate over the held-out labelled artists."""
    held = scored.filter(F.col("split") == F.lit("held_out"))
    return held.agg(
        F.count(F.lit(1)).alias("n_held_out"),
        F.avg((F.col("is_group").cast("double") == F.col("label")).cast("double")).alias("accuracy"),
        F.greatest(F.avg("label"), F.lit(1.0) - F.avg("label")).alias("majority_rate"),
    )


def artist_band_classifier(artist_dump: DataFrame, area_dump: DataFrame, artist_docs: DataFrame) -> DataFrame:
    data = labelled_features(artist_dump, area_dump, artist_docs)
    return score(train(data), data)
