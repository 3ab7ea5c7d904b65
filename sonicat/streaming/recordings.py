"""Recording dumps read as a stream, and the latest version of every recording.

Streaming clean: rows arrive in file order; exact re-sent copies (equal
recording id and last-updated text, which the dump guarantees are identical
rows) are dropped across the whole stream by a salted two-level keyed
de-duplication whose state lives in the query's checkpoint; every micro-batch writes its cleaned
rows and its quarantined rows into folders named by the batch id, replacing
them if the batch is replayed. After a stop, the query restarts from its
checkpoint: committed batches are not read again and a replayed batch
overwrites its own folder, so no row is lost or doubled.

Upsert: the cleaned dump is reduced to one row per recording (greatest
last-updated, NULL losing to any time) and merged into the existing table
the same way, existing rows winning ties, so a merge of the same input twice
changes nothing. A merge that changes the table writes a new numbered
version; readers take the newest complete one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.functions.parsing import dump_timestamp
from sonicat.operators.clean import quarantine_rows, typed_column
from sonicat.schemas import DUMP_COLUMNS, RECORDING
from sonicat.sources.publish import path_exists
from sonicat.streaming.sources import disk_backed_state, drop_repeats, stream_parquet

CLEAN_COLUMNS = ("rec_id", "rec_name", "artist_id", "length", "comment", "last_updated")
RAW_DDL = ", ".join(f"{c} {'bigint' if i == 0 else 'string'}" for i, c in enumerate(DUMP_COLUMNS["recording_dump"]))


def clean_recordings(dump: DataFrame) -> DataFrame:
    """Cleaned recording rows with last_updated as a UTC timestamp."""
    return dump.select(*[typed_column(dump, name, kind) for name, kind in RECORDING.columns],
                       dump_timestamp(F.col("last_updated")).alias("last_updated"))


# --- streaming clean ------------------------------------------------------------------------------

def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch={batch_id:012d}"
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clean_recordings(rows).write.mode("overwrite").parquet(f"{out}/rows/{folder}")
            quarantine_rows(rows, RECORDING).write.mode("overwrite").parquet(f"{out}/quarantine/{folder}")
        finally:
            rows.unpersist()
    return write


def start_recording_stream(spark: SparkSession, source: str, out: str, files_per_batch: int = 64,
                           available_now: bool = True):
    """Start the streaming clean of the recording dump at ``source`` into ``out``.

    The checkpoint lives in ``out/_checkpoint``; starting again with the same
    ``out`` resumes where the last run stopped.
    """
    raw = stream_parquet(spark, source, RAW_DDL, files_per_batch)
    deduped = drop_repeats(raw, ["rec_id", "last_updated"])
    writer = (deduped.writeStream.foreachBatch(_write_batch(out))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with disk_backed_state(spark):
        return writer.start()


def read_stream_output(spark: SparkSession, out: str) -> DataFrame:
    """All cleaned rows written so far by the streaming clean."""
    if not path_exists(spark, f"{out}/rows"):
        return spark.createDataFrame([], "rec_id bigint, rec_name string, artist_id bigint, length bigint, "
                                         "comment string, last_updated timestamp")
    return spark.read.parquet(f"{out}/rows").select(*CLEAN_COLUMNS)


def recording_stream_clean(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Run the streaming clean over everything available, then return the output table."""
    query = start_recording_stream(spark, source, out)
    query.awaitTermination()
    return read_stream_output(spark, out)


# --- upsert of the latest version -----------------------------------------------------------------

def latest_per_recording(rows: DataFrame, priority: str | None = None) -> DataFrame:
    """One row per rec_id: the greatest last_updated (NULL loses); ties go to higher ``priority``.

    A max over a struct whose leading fields are the ranking: NULL compares
    lowest, and the aggregate is partial per task, so a hot id costs one row.
    """
    rank = [F.col("last_updated").alias("_rank_ts")]
    if priority:
        rank.append(F.col(priority).alias("_rank_priority"))
    payload = F.struct(*rank, *[F.col(c) for c in CLEAN_COLUMNS if c != "rec_id"])
    best = rows.groupBy("rec_id").agg(F.max(payload).alias("_best"))
    return best.select("rec_id", *[F.col(f"_best.{c}").alias(c) for c in CLEAN_COLUMNS if c != "rec_id"])


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    found = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    versions = _versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root}/version={versions[-1]:08d}")


def upsert_latest(spark: SparkSession, incoming: DataFrame, root: str) -> DataFrame:
    """Merge cleaned recording rows into the table at ``root``; newer replaces, older or equal is ignored.

    Returns the table after the merge. Nothing is written when the merge
    changes no row.
    """
    latest_in = latest_per_recording(incoming).withColumn("_existing", F.lit(0))
    current = read_latest_version(spark, root)
    if current is None:
        merged = latest_in.drop("_existing")
    else:
        both = current.select(*CLEAN_COLUMNS).withColumn("_existing", F.lit(1)).unionByName(latest_in)
        merged = latest_per_recording(both, priority="_existing").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if merged.exceptAll(current.select(*CLEAN_COLUMNS)).isEmpty():
                return current
            return _write_version(spark, merged, root)
        finally:
            merged.unpersist()
    return _write_version(spark, merged, root)


def _write_version(spark: SparkSession, table: DataFrame, root: str) -> DataFrame:
    versions = _versions(spark, root)
    target = f"{root}/version={(versions[-1] + 1 if versions else 1):08d}"
    table.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
