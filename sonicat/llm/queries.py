"""The text operators as jobs over the tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.llm.byte_pairs import decode_ids, encode_texts, load_tokenizer
from sonicat.llm.contamination import find_contamination
from sonicat.llm.exact_dedup import group_copies
from sonicat.llm.jaccard_join import similar_documents
from sonicat.llm.lexical_ranking import rank_documents
from sonicat.llm.licences import find_licences
from sonicat.llm.line_dedup import drop_repeated_lines
from sonicat.llm.page_text import extract_text
from sonicat.llm.quality import fit_quality, grades_from_labels, score_quality
from sonicat.llm.url_filter import judge_urls
from sonicat.llm.vector_search import nearest_vectors
from sonicat.llm.warc import archive_pages
from sonicat.sources.tables import Catalogue


def run_nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all others."""
    return nearest_vectors(Catalogue(spark, source).table("embeddings"), F.col("vec_id") % 50 == 0)


def run_similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the smallest id that near-duplicate links lead to."""
    return similar_documents(Catalogue(spark, source).table("documents"))


def run_quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Expected grade and chance of the best grade of every document."""
    tables = Catalogue(spark, source)
    documents = tables.table("documents")
    return score_quality(documents, fit_quality(documents, grades_from_labels(tables.table("labels"))))


def run_licence_scan(spark: SparkSession, source: str) -> DataFrame:
    """Licence names and notices in every document."""
    return find_licences(Catalogue(spark, source).table("documents")).select(
        "doc_id", "n_words", F.col("n_named").alias("n_base"), F.col("first_named").alias("first_word"),
        F.col("last_named").alias("last_word"), F.array_join("named", ",").alias("base_labels"),
        F.array_join("found", ",").alias("labels"), "score")


def run_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark text in every document."""
    tables = Catalogue(spark, source)
    return find_contamination(tables.table("documents"), tables.table("benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def run_line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return drop_repeated_lines(Catalogue(spark, source).table("documents"))


def run_url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """The rule and verdict for the URL of every page."""
    return judge_urls(Catalogue(spark, source).table("pages")).select("page_id", "host", "path", "rule", "verdict")


def run_page_archives(spark: SparkSession, source: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    return archive_pages(Catalogue(spark, source).table("pages"), payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Every document encoded to token ids, and digests of the ids and of what they decode to."""
    tokenizer = load_tokenizer()
    encoded = encode_texts(Catalogue(spark, source).table("documents"), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_page_text(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(Catalogue(spark, source).table("pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def run_ranked_search(spark: SparkSession, source: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    tables = Catalogue(spark, source)
    return rank_documents(tables.table("documents"), tables.table("benchmark"))


def run_exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the one that stays of all that have its text."""
    return group_copies(Catalogue(spark, source).table("documents"))
