"""Publishing several tables at once, with one switch.

Every run writes its tables into a folder of its own, ``<root>/runs/<run>``.
Readers follow a small file, ``<root>/current.json``, which names the folders of
each table. Only when all tables are written and audited is that file replaced,
in one rename, so readers see all tables of a run or none, and a run that fails
at any point leaves the earlier ones complete. Folders of earlier runs stay, for
queries that still read them. Runs under one root must not overlap.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from sonicat.concurrency import run_concurrently
from sonicat.session import new_run_id

POINTER = "current.json"

Audit = Callable[[dict[str, DataFrame]], Mapping[str, DataFrame]]


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def published_folders(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The folders that hold each table published under ``root``; none before the first run."""
    path = f"{root}/{POINTER}"
    if not path_exists(spark, path):
        return {}
    text = spark.read.text(path, wholetext=True).first()[0]
    return {name: [f"{root}/{folder}" for folder in folders] for name, folders in json.loads(text).items()}


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as the last finished run left it."""
    folders = published_folders(spark, root)
    if name not in folders:
        raise ValueError(f"no table {name} is published under {root}")
    return spark.read.parquet(*folders[name])


def _switch(spark: SparkSession, root: str, run: str, folders: dict[str, list[str]]) -> None:
    """Replace the pointer file by a rename, which readers see at once or not at all."""
    jvm = spark.sparkContext._jvm
    fs, new = _file_system(spark, f"{root}/{POINTER}-{run}")
    out = fs.create(new)
    out.write(json.dumps({name: [f.removeprefix(f"{root}/") for f in paths] for name, paths in folders.items()},
                         indent=1).encode())
    out.close()
    overwrite = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    overwrite[0] = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.makeQualified(new).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(new), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(f"{root}/{POINTER}")), overwrite)


def publish_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], audit: Audit | None = None,
                   append: bool = False) -> dict[str, DataFrame]:
    """Write all ``tables``, audit them, then make them the current ones together; returns them as written.

    ``audit`` gets the written tables before anyone else sees them. It raises to
    stop the run, or returns tables of findings, which are published too. With
    ``append``, rows are added to the tables of earlier runs instead of
    replacing them, without touching their files. Tables that this run doesn't
    write stay as they are.
    """
    run = new_run_id()
    folder = f"{root}/runs/{run}"

    def write(named: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        run_concurrently(lambda name: named[name].write.parquet(f"{folder}/{name}"), list(named))
        return {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in named.items()}

    try:
        written = write(tables)
        if audit:
            written |= write(audit(dict(written)))
        current = published_folders(spark, root)
        added = {name: [*(current.get(name, []) if append else []), f"{folder}/{name}"] for name in written}
        _switch(spark, root, run, current | added)
    except BaseException:
        fs, own = _file_system(spark, folder)
        fs.delete(own, True)
        raise
    return written
