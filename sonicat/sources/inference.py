"""Positional schema inference for headerless dump files.

Each field position gets a type and a positional name: ``int64`` when every
non-empty field at that position is an optional minus sign and ASCII digits,
``string`` otherwise (a single ``\\N`` makes a column a string); the name is
``<type>_field_<position>``. Lines explode into (position, field) pairs and
one aggregate per position decides, so the work is spread over all lines and
only one row per position is ever combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.functions.cleaning import INTEGER_TEXT


def infer_positional_schema(lines: DataFrame, table_name: str, sep: str = "\t") -> DataFrame:
    """table_name, position, column_name for every field position seen in ``lines``."""
    pattern = "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)
    cells = lines.select(F.posexplode(F.split(F.col("value"), pattern, -1)).alias("position", "field"))
    per_position = cells.groupBy("position").agg(
        F.bool_and((F.col("field") == F.lit("")) | F.col("field").rlike(INTEGER_TEXT)).alias("_int"))
    kind = F.when(F.col("_int"), F.lit("int64")).otherwise(F.lit("string"))
    return per_position.select(
        F.lit(table_name).alias("table_name"),
        F.col("position").cast("int").alias("position"),
        F.concat(kind, F.lit("_field_"), F.col("position").cast("string")).alias("column_name"),
    )
