"""Cleaning the flat-catalogue dumps into typed tables.

One generic cleaner replaces a script per entity: the entity's spec says which
columns are integers, flags or text, and the cleaner emits one projection.
Rows whose integer cells hold junk text keep their place in the typed table
(the junk becomes NULL) and are also sent, untouched, to a quarantine table
with the offending column names and raw values. Both plans are map-only: no
shuffle, whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from sonicat.functions.cleaning import clean_text, integer_is_junk, parse_bigint, parse_flag
from sonicat.schemas import (
    AREA,
    ARTIST,
    EVENT,
    FLAG,
    INT,
    LABEL,
    LANGUAGE_COLUMNS,
    PLACE,
    RECORDING,
    RELEASE,
    RELEASE_GROUP,
    TEXT,
    URL,
    WORK,
    EntitySpec,
)

_SPARK_TYPE = {INT: LongType(), FLAG: BooleanType(), TEXT: StringType()}


def typed_schema(columns) -> StructType:
    """The declared schema of a typed table from (name, kind) pairs."""
    return StructType([StructField(name, _SPARK_TYPE[kind], True) for name, kind in columns])


def typed_column(df: DataFrame, name: str, kind: str) -> Column:
    """The cleaned column. If the dump lacks it, jobs that read it fail; others don't notice."""
    if name not in df.columns:
        return F.raise_error(F.lit(f"the dump has no column {name}")).cast(_SPARK_TYPE[kind]).alias(name)
    raw_type = df.schema[name].dataType
    if kind == INT:
        return parse_bigint(name, raw_type).alias(name)
    if kind == FLAG:
        return parse_flag(name, raw_type).alias(name)
    return clean_text(name, raw_type).alias(name)


def clean_columns(df: DataFrame, columns) -> DataFrame:
    """Project ``df`` onto typed columns given as (name, kind) pairs."""
    return df.select(*[typed_column(df, name, kind) for name, kind in columns])


def clean_entity(dump: DataFrame, spec: EntitySpec) -> DataFrame:
    """Typed rows of one entity: one output row per input row, same order of columns."""
    return clean_columns(dump, spec.columns)


def junk_cells(df: DataFrame, int_columns) -> Column:
    """Array of {column_name, raw_value} for every integer cell holding junk."""
    cells = [
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("raw_value"),
                 integer_is_junk(name, df.schema[name].dataType).alias("bad"))
        for name in int_columns if name in df.columns
    ]
    if not cells:
        return F.array().cast("array<struct<column_name:string,raw_value:string>>")
    kept = F.filter(F.array(*cells), lambda c: c["bad"])
    return F.transform(kept, lambda c: F.struct(c["column_name"].alias("column_name"),
                                                 c["raw_value"].alias("raw_value")))


def quarantine_rows(dump: DataFrame, spec: EntitySpec) -> DataFrame:
    """Input rows with junk text in an integer column, kept raw for inspection.

    Columns: every raw input column plus ``bad_cells`` (column name and raw value).
    """
    bad = junk_cells(dump, spec.of_kind(INT))
    return dump.select("*", bad.alias("bad_cells")).filter(F.size("bad_cells") > 0)


def clean_area(area_dump: DataFrame) -> DataFrame:
    return clean_entity(area_dump, AREA)


def clean_artist(artist_dump: DataFrame) -> DataFrame:
    return clean_entity(artist_dump, ARTIST)


def clean_event(event_dump: DataFrame) -> DataFrame:
    return clean_entity(event_dump, EVENT)


def clean_label(label_dump: DataFrame) -> DataFrame:
    return clean_entity(label_dump, LABEL)


def clean_place(place_dump: DataFrame) -> DataFrame:
    return clean_entity(place_dump, PLACE)


def clean_recording(recording_dump: DataFrame) -> DataFrame:
    return clean_entity(recording_dump, RECORDING)


def clean_release(release_dump: DataFrame) -> DataFrame:
    return clean_entity(release_dump, RELEASE)


def clean_release_group(release_group_dump: DataFrame) -> DataFrame:
    return clean_entity(release_group_dump, RELEASE_GROUP)


def clean_url(url_dump: DataFrame) -> DataFrame:
    return clean_entity(url_dump, URL)


def clean_work(work_dump: DataFrame) -> DataFrame:
    return clean_entity(work_dump, WORK)


def lookup_rows(code_dump: DataFrame, code_table: str) -> DataFrame:
    """Cleaned rows of one lookup kind; identical repeated rows count once."""
    rows = code_dump.filter(F.col("code_table") == F.lit(code_table))
    return clean_columns(rows, (("code_id", INT), ("code_name", TEXT), ("code_short", TEXT),
                                ("comment", TEXT))).distinct()


def all_lookup_rows(code_dump: DataFrame, exclude: tuple[str, ...] = ("language",)) -> DataFrame:
    """Cleaned rows of every lookup kind but ``exclude``, with code_table; repeats once."""
    rows = code_dump.filter(~F.col("code_table").isin(*exclude)) if exclude else code_dump
    return clean_columns(rows, (("code_table", TEXT), ("code_id", INT), ("code_name", TEXT), ("code_short", TEXT),
                                ("comment", TEXT))).distinct()


def clean_language(code_dump: DataFrame) -> DataFrame:
    """The language rows of the code dump as typed Language rows, repeats once."""
    rows = code_dump.filter(F.col("code_table") == F.lit("language"))
    typed = rows.select(
        parse_bigint("code_id", rows.schema["code_id"].dataType).alias("language_id"),
        clean_text("code_name", rows.schema["code_name"].dataType).alias("language_name"),
        clean_text("code_short", rows.schema["code_short"].dataType).alias("lang_name_short"),
    )
    return typed.distinct()


LANGUAGE_SCHEMA = typed_schema(LANGUAGE_COLUMNS)
