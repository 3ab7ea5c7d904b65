"""Typing text the dumps leave loose: partial dates, start times, coordinates, timestamps.

All of these are built-in expressions (regular expressions, ``try_*`` casts),
so they run inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point decimal text: optional minus sign, digits, optional fraction.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

# Accepted start times: H:MM, HH:MM or HH:MM:SS on a 24-hour clock.
SHORT_TIME = r"^([0-9]|[01][0-9]|2[0-3]):([0-5][0-9])\z"
LONG_TIME = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"

# Dump timestamps: 'YYYY-MM-DD HH:MM:SS.ffffff+00', always UTC.
DUMP_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\+00\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def widen_year(year: Column | str, pivot: int = 30) -> Column:
    """Two-digit years (0..99) become 20xx below ``pivot`` and 19xx otherwise."""
    y = _col(year)
    return (F.when((y >= 0) & (y <= 99) & (y < pivot), y + 2000)
            .when((y >= 0) & (y <= 99), y + 1900)
            .otherwise(y))


def assemble_date(year: Column | str, month: Column | str, day: Column | str, pivot: int = 30) -> Column:
    """The proleptic Gregorian date of (widened year, month, day), or NULL.

    NULL when any part is NULL or the parts form no calendar date (month 13,
    30 February, a year before 1).
    """
    y = widen_year(year, pivot)
    m, d = _col(month), _col(day)
    in_range = (y >= 1) & (y <= 9999) & (m >= 1) & (m <= 12) & (d >= 1) & (d <= 31)
    ts = F.try_make_timestamp_ntz(y.cast("int"), m.cast("int"), d.cast("int"),
                                  F.lit(0), F.lit(0), F.lit(0))
    return F.when(in_range, ts.cast("date"))


def start_seconds(text: Column | str) -> Column:
    """Seconds since midnight of H:MM, HH:MM or HH:MM:SS text; anything else NULL."""
    t = _col(text)
    short = (F.regexp_extract(t, SHORT_TIME, 1).cast("int") * 3600
             + F.regexp_extract(t, SHORT_TIME, 2).cast("int") * 60)
    long = (F.regexp_extract(t, LONG_TIME, 1).cast("int") * 3600
            + F.regexp_extract(t, LONG_TIME, 2).cast("int") * 60
            + F.regexp_extract(t, LONG_TIME, 3).cast("int"))
    return F.when(t.rlike(SHORT_TIME), short).when(t.rlike(LONG_TIME), long).cast("int")


def decimal_or_null(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def split_coordinates(text: Column | str) -> tuple[Column, Column]:
    """(latitude, longitude) from text like ``(43.65,-79.38)``.

    One leading '(' and one trailing ')' are dropped if present, then the text
    splits at the first comma; each side that is a decimal number becomes a
    double, independently. Without a comma both are NULL. No range check.
    """
    t = _col(text)
    inner = F.regexp_replace(F.regexp_replace(t, r"^\(", ""), r"\)\z", "")
    comma = F.instr(inner, ",")
    lat = F.when(comma > 0, F.substring(inner, F.lit(1), comma - 1))
    lon = F.when(comma > 0, F.substring(inner, comma + 1, F.length(inner)))
    return decimal_or_null(lat), decimal_or_null(lon)


def dump_timestamp(text: Column | str) -> Column:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM:SS.ffffff+00' text; other text NULL."""
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(F.substring(t, 1, 26), F.lit("Z")),
                                F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSX"))
    return F.when(t.rlike(DUMP_TIMESTAMP), parsed)
