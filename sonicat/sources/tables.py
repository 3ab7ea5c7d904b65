"""Reading the input tables and writing typed tables.

Inputs are Parquet tables named ``<name>.parquet`` under one folder (a single
file or a folder of part files). Outputs are Parquet folders; replacing a table
is Spark's overwrite mode, and multi-table jobs stage their tables first and
publish them only after every step has succeeded.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Catalogue:
    """Lazy access to the input tables of both catalogues under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """A whole table by path, or a query result when given SQL text."""
    if source.lstrip().lower().startswith(("select", "with")):
        return spark.sql(source)
    return spark.read.parquet(source)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in its order, each cast to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, schema: StructType | None = None) -> str:
    """Write a typed table, replacing any earlier copy at ``path``."""
    out = conform(df, schema) if schema is not None else df
    out.write.mode("overwrite").parquet(path)
    return path


def write_new_table(df: DataFrame, path: str) -> str:
    """Write a table that must not exist yet; fails if it does."""
    df.write.mode("errorifexists").parquet(path)
    return path


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path`` (name, size, modification time).

    Two runs over unchanged input see the same fingerprint, which lets a job
    recognise tables it already finished for that input.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        status = files.next()
        entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()
