"""From raw documents to token ids: the stages of a training corpus, one after the other.

Each stage takes (spark, docs, source folder) and returns the documents that it
keeps, with the columns of ``documents``; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.llm.byte_pairs import encode_texts, load_tokenizer
from sonicat.llm.contamination import drop_contaminated
from sonicat.llm.jaccard_join import similar_documents
from sonicat.llm.line_dedup import drop_repeated_lines
from sonicat.llm.quality import fit_quality, grades_from_labels, score_quality
from sonicat.llm.words import free_name, without_ids
from sonicat.session import StepTables
from sonicat.sources.tables import Catalogue


def keep_good(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that the quality model selects."""
    model = fit_quality(docs, grades_from_labels(Catalogue(spark, source).table("labels")))
    return without_ids(docs, score_quality(docs, model).filter(~F.col("selected")).select("doc_id"))


#: Headings and other lines of fewer words repeat in documents that are otherwise new, and stay there.
LEAST_LINE_WORDS = 4


def keep_new_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without repeated lines; those of which nothing is left go."""
    dropped = F.col(free_name(docs, "n_dropped")) > 0
    cleaned = drop_repeated_lines(docs, LEAST_LINE_WORDS).filter(F.coalesce(~dropped | F.col("text").rlike(r"\S"), F.lit(True)))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(dropped, F.char_length("text")).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near-duplicates: that of the smallest id."""
    return without_ids(docs, similar_documents(docs).filter(F.col("doc_id") != F.col("component_id")).select("doc_id"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that don't repeat benchmark text."""
    return drop_contaminated(docs, Catalogue(spark, source).table("benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """doc_id, n_tokens and ids of every document."""
    return encode_texts(docs, load_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", keep_new_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to ``documents``, each one's result written before the next begins."""
    steps, docs = StepTables(spark), Catalogue(spark, source).table("documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = steps.save(stage(spark, docs, source), f"stage-{number}")
    return docs
