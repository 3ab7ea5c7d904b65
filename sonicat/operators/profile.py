"""Profiling every column of a set of tables in one pass over each.

Cells are counted per column and value first. All figures of a column then come
from its different values: how many there are, which is the most frequent, how
many are missing, empty or whole numbers. A value that fills a third of a column
is one row per task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonicat.functions.cleaning import INTEGER_TEXT, nullify_sentinel
from sonicat.operators.integrity import union_all


def column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, column_name, value: one row per cell, as text, missing ones NULL."""
    return union_all(
        df.select(*[nullify_sentinel(F.col(c).cast("string")).alias(c) for c in df.columns])
        .unpivot([], df.columns, "column_name", "value").select(F.lit(name).alias("table_name"), "column_name", "value")
        for name, df in tables.items())


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: how many cells it has and of what kind.

    n_rows, n_missing (NULL or the dump's mark for no value), n_empty, n_distinct
    (values that aren't missing), n_integer (a minus sign or none, and digits),
    max_length in characters, and the most frequent value with its count; of
    equally frequent ones the first in binary order.
    """
    value, n = F.col("value"), F.col("_n")
    counted = column_values(tables).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))

    def cells(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("long")

    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("n"), value.alias("value"))))
    figures = counted.groupBy("table_name", "column_name").agg(
        F.sum(n).cast("long").alias("n_rows"), cells(value.isNull()).alias("n_missing"), cells(value == "").alias("n_empty"),
        F.count(value).alias("n_distinct"), cells(value.rlike(INTEGER_TEXT)).alias("n_integer"),
        F.max(F.char_length(value)).cast("long").alias("max_length"), top.alias("_top"))
    return figures.select("*", F.col("_top.value").alias("top_value"),
                          F.coalesce(-F.col("_top.n"), F.lit(0)).alias("top_count")).drop("_top")
