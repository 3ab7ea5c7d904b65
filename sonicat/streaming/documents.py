"""The Artist model built from artist documents arriving as a stream.

Documents arrive in file order. Flagged documents are dropped; a document
identical to one seen before is dropped by a keyed de-duplication on the
document id and a SHA-256 digest of its whole content, whose state lives in
the query's checkpoint (the digest keeps the state small even when profiles
run to thousands of words). Model rows are appended by Spark's file sink,
which commits each micro-batch exactly once through its own log, so a
restart neither loses nor doubles a row. Row keys hash the content digest
and the group position, so they are the same after any restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sonicat.operators.nested import not_flagged, surrogate_key
from sonicat.schemas import ARTIST_DOC_DDL
from sonicat.streaming.sources import disk_backed_state, drop_repeats, stream_parquet

ARTIST_COLUMNS = ("uuid", "id", "band_id", "name", "profile")


def document_digest(docs: DataFrame) -> F.Column:
    """SHA-256 of a document's whole content (fields in schema order, NULLs kept)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in docs.columns]),
                            {"ignoreNullFields": "false"}), 256)


def artist_rows(docs: DataFrame) -> DataFrame:
    """One Artist row per group element of each document, keyed by content and position."""
    with_digest = docs.select("*", document_digest(docs).alias("_digest"))
    return with_digest.select(
        "_digest", "id", "realname", "profile", F.posexplode("groups.name").alias("g_pos", "g")
    ).select(
        surrogate_key("artist_stream", F.col("_digest"), F.col("g_pos")).alias("uuid"),
        F.col("id"), F.col("g.Zid").alias("band_id"), F.col("realname.Val").alias("name"),
        F.col("profile.Val").alias("profile"),
    )


def start_artist_stream(spark: SparkSession, source: str, out: str, files_per_batch: int = 64,
                        available_now: bool = True):
    """Start the streaming Artist model from the documents at ``source`` into ``out``."""
    docs = stream_parquet(spark, source, StructType.fromDDL(ARTIST_DOC_DDL), files_per_batch)
    kept = docs.filter(not_flagged(docs))
    unique = drop_repeats(kept.withColumn("_digest", document_digest(kept)), ["id", "_digest"]).drop("_digest")
    writer = (artist_rows(unique).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with disk_backed_state(spark):
        return writer.start(f"{out}/rows")


def artist_docs_stream_model(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Run the stream over everything available, then return the Artist table written so far."""
    start_artist_stream(spark, source, out).awaitTermination()
    return spark.read.parquet(f"{out}/rows").select(*ARTIST_COLUMNS)
