"""Column expressions for dump cells.

Dumps write "no value" as the two characters ``\\N``, flags as ``t``/``f`` and
integers as text that may be dirty. These helpers turn one raw column into one
typed column with built-in expressions only, so a whole cleaner stays a single
code-generated projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from sonicat.schemas import SENTINEL

# An optional minus sign and ASCII digits, nothing else (\z: no trailing newline).
INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify_sentinel(c: Column | str, token: str = SENTINEL) -> Column:
    """NULL where the cell is exactly the sentinel; every other text verbatim."""
    return F.nullif(_col(c), F.lit(token))


def parse_bigint(c: Column | str, raw_type: DataType | None = None) -> Column:
    """Text of an optional minus sign and digits within bigint range -> bigint.

    The sentinel, NULL, '' and any other text give NULL. Integral input is
    passed through unchanged.
    """
    col = _col(c)
    if isinstance(raw_type, IntegralType):
        return col.cast("long")
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("long"))


def integer_is_junk(c: Column | str, raw_type: DataType | None = None) -> Column:
    """True when an integer cell holds text that is neither empty nor an integer.

    NULL, '' and the sentinel are "no value", not junk; digits outside the
    bigint range are junk.
    """
    col = _col(c)
    if isinstance(raw_type, IntegralType):
        return F.lit(False)
    text = nullify_sentinel(col)
    return F.coalesce(text.isNotNull() & (text != F.lit("")) & parse_bigint(text).isNull(), F.lit(False))


def parse_flag(c: Column | str, raw_type: DataType | None = None) -> Column:
    """'t' -> true, 'f' -> false, anything else (sentinel, '', NULL) -> NULL."""
    col = _col(c)
    if raw_type is not None and not isinstance(raw_type, StringType):
        return col.cast("boolean")
    return F.when(col == F.lit("t"), F.lit(True)).when(col == F.lit("f"), F.lit(False))


def clean_text(c: Column | str, raw_type: DataType | None = None) -> Column:
    """Sentinel to NULL; case, spaces and Unicode kept as written."""
    col = _col(c)
    if raw_type is not None and not isinstance(raw_type, StringType):
        return col.cast("string")
    return nullify_sentinel(col)
