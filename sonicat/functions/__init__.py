"""Column-level functions: cell cleaning, dates, times and coordinates."""

from sonicat.functions.cleaning import (
    INTEGER_TEXT,
    clean_text,
    integer_is_junk,
    nullify_sentinel,
    parse_bigint,
    parse_flag,
)

__all__ = [
    "INTEGER_TEXT",
    "clean_text",
    "integer_is_junk",
    "nullify_sentinel",
    "parse_bigint",
    "parse_flag",
]
