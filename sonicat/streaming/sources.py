"""Streaming reads of dump and document tables arriving as Parquet files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER_SUFFIX = "HDFSBackedStateStoreProvider"


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Start streaming queries inside this block with the RocksDB state store.

    De-duplication state grows with the number of distinct keys seen, so it
    belongs on local disk rather than on the JVM heap. A provider the session
    names explicitly is left alone. A query captures the setting when it
    starts and records it in its checkpoint, so the session's own value is put
    back afterwards.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if current and not current.endswith(DEFAULT_PROVIDER_SUFFIX):
        yield
        return
    spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if current is None:
            spark.conf.unset(STATE_PROVIDER_CONF)
        else:
            spark.conf.set(STATE_PROVIDER_CONF, current)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def drop_repeats(stream: DataFrame, keys: list[str], salt_buckets: int = 16) -> DataFrame:
    """Keep the first row of every key over the whole stream, in two stateful levels.

    A stateful de-duplication hashes every row of a key to one task, with no
    map-side collapse first, so a key repeated across a third of a micro-batch
    would land on one task. The first level keys on (key, salt), where the
    salt is the input task a row was read by (the same on a replay of the
    batch): the copies of a hot key spread over ``salt_buckets`` tasks, each
    keeping only its first. The second level keys on the key alone and so
    sees at most ``salt_buckets`` rows of any key over the whole stream.
    """
    salted = stream.withColumn("_salt", F.spark_partition_id() % F.lit(salt_buckets))
    spread = salted.dropDuplicates([*keys, "_salt"])
    return spread.dropDuplicates(keys).drop("_salt")


def stream_parquet(spark: SparkSession, path: str, schema: StructType | str,
                   files_per_batch: int = 64) -> DataFrame:
    """A streaming read of the Parquet files at ``path`` in arrival order.

    ``path`` is a landing folder (new files become new micro-batches) or a
    single file; a single file is addressed through a one-file pattern so the
    file source can watch its folder.
    """
    reader = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false"))
    if any(ch in path for ch in "*?[{") or _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    one_file = f"{parent}/{name[:-1]}[{name[-1]}]"
    return reader.option("basePath", parent).parquet(one_file)
