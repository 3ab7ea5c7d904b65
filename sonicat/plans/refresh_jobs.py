"""Bringing an earlier load of both catalogues up to date, and telling what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.operators.changes import apply_changes, find_changes
from sonicat.operators.integrity import union_all
from sonicat.plans.cleaning_jobs import sentinel_replaced
from sonicat.schemas import ARTIST_DOCS, LABEL_DOCS
from sonicat.session import workspace_dir
from sonicat.sources.publish import publish_tables
from sonicat.sources.tables import Catalogue

EARLIER_LOADS = {"artist_dump": "flat_prev", "label_dump": "flat_prev", ARTIST_DOCS: "nested_prev", LABEL_DOCS: "nested_prev"}


def two_loads(tables: Catalogue, name: str) -> tuple[DataFrame, DataFrame]:
    """The earlier and today's load of a table: the same columns, repeats once, missing cells NULL."""
    today = tables.table(name)
    key = today.columns[0]
    earlier = tables.table(EARLIER_LOADS[name]).filter(F.col("table_name") == name)
    earlier = earlier.select(F.col("id").alias(key), *today.columns[1:])
    return tuple(sentinel_replaced(load).dropDuplicates([key]) for load in (earlier, today))


def content(table: DataFrame) -> DataFrame:
    """Row count and a checksum of all rows that their order doesn't change."""
    row_hash = F.xxhash64(F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"})).cast("decimal(38,0)")
    return table.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(row_hash).alias("checksum"))


def refresh_catalogue(spark: SparkSession, loads: dict[str, tuple[DataFrame, DataFrame]], out: str) -> DataFrame:
    """Find the changes of each table, apply them to a copy of its earlier load, and publish both.

    ``loads`` has (earlier, today) for each table, the key first. Nothing is
    published unless every updated table has exactly today's rows. Returns
    table_name, id, change and changed_columns of every change.
    """
    keys = {name: today.columns[0] for name, (_, today) in loads.items()}
    changes = publish_tables(spark, f"{out}/changes", {
        name: find_changes(earlier, today, keys[name]) for name, (earlier, today) in loads.items()})

    def equal_today(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        for name, (_, today) in loads.items():
            updated, expected = content(written[name]).first(), content(today).first()
            if updated != expected:
                raise ValueError(f"{name}: {updated.n_rows} rows after the refresh differ from today's {expected.n_rows}")
        return {}

    publish_tables(spark, f"{out}/tables", {
        name: apply_changes(earlier, changes[name], keys[name]) for name, (earlier, _) in loads.items()}, equal_today)
    return union_all(rows.select(F.lit(name).alias("table_name"), F.col(keys[name]).alias("id"), "change", "changed_columns")
                     for name, rows in changes.items())


def run_catalogue_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Every artist and label, flat or nested, that was added, removed or changed since the earlier load."""
    tables = Catalogue(spark, source)
    return refresh_catalogue(spark, {name: two_loads(tables, name) for name in EARLIER_LOADS},
                             f"{workspace_dir(spark)}/refreshed")
