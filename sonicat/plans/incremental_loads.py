"""Loading dumps that arrive file by file.

A lasting record names every file loaded so far. A run cleans only files that it
lacks and adds their rows to the typed tables as new files of these tables; what
earlier runs wrote is neither read nor touched. Rows, quarantined rows and the
record itself become visible with one switch, so the files of a failed run count
as new the next time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.operators.clean import clean_entity, junk_cells, quarantine_rows
from sonicat.operators.integrity import union_all
from sonicat.schemas import ENTITIES, INT, WORK, EntitySpec
from sonicat.sources.publish import publish_tables, published_folders, read_published

RECORD = "_loaded_files"
RECORD_DDL = "table_name string, file string, run int, n_rows long, n_quarantined long"
DUMPS_THAT_ARRIVE = {spec.dump: spec for spec in (*ENTITIES, WORK)}


@dataclass(frozen=True)
class ArrivedFile:
    """A file, or a folder of part files, as it lies in the folder of its dump."""

    path: str
    uri_path: str

    @property
    def name(self) -> str:
        return self.uri_path.rsplit("/", 1)[1]


def files_under(spark: SparkSession, folder: str) -> list[ArrivedFile]:
    """Everything that lies directly in ``folder``; nothing if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in fs.listStatus(path)] if fs.exists(path) else []
    return [ArrivedFile(p.toString(), p.toUri().getRawPath()) for p in found if not p.getName().startswith(("_", "."))]


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """table_name, file, run, n_rows and n_quarantined of every file loaded into ``root`` so far."""
    if RECORD not in published_folders(spark, root):
        return spark.createDataFrame([], RECORD_DDL)
    return read_published(spark, root, RECORD)


def _file_figures(rows: DataFrame, spec: EntitySpec, files: Sequence[ArrivedFile]) -> DataFrame:
    """Rows and quarantined rows of each file, found by its place in the path that its rows come from."""
    uri_path = F.regexp_replace("_metadata.file_path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    name = F.element_at(F.split(uri_path, "/"), files[0].uri_path.count("/") + 1)
    bad = F.size(junk_cells(rows, spec.of_kind(INT))) > 0
    counts = rows.select(name.alias("file"), bad.alias("bad")).groupBy("file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("bad").alias("n_quarantined"))
    every = rows.sparkSession.createDataFrame([(f.name,) for f in files], "file string")
    return every.join(counts, "file", "left").select(
        F.lit(spec.dump).alias("table_name"), "file", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_quarantined", F.lit(0)).alias("n_quarantined"))


def load_new_files(spark: SparkSession, folders: Mapping[str, str], root: str) -> DataFrame:
    """Add the files in ``folders`` (dump name to folder) that ``root`` has not loaded yet; returns its record.

    Files are told apart by name within their dump's folder. Without a new file
    nothing is written.
    """
    record = loaded_files(spark, root)
    known = {(r.table_name, r.file) for r in record.select("table_name", "file").collect()}
    run = (record.agg(F.max("run")).first()[0] or 0) + 1
    tables, figures = {}, []
    for dump, folder in folders.items():
        new = [f for f in files_under(spark, folder) if (dump, f.name) not in known]
        if not new:
            continue
        spec, rows = DUMPS_THAT_ARRIVE[dump], spark.read.parquet(*[f.path for f in new])
        tables[spec.table] = clean_entity(rows, spec)
        tables[f"_quarantine/{spec.table}"] = quarantine_rows(rows, spec)
        figures.append(_file_figures(rows, spec, new))
    if not tables:
        return record
    tables[RECORD] = union_all(figures).select("table_name", "file", F.lit(run).alias("run"), "n_rows", "n_quarantined")
    publish_tables(spark, root, tables, append=True)
    return loaded_files(spark, root)
