"""Headerless delimited dump files, loaded against declared columns under a bad-line budget.

A dump line is split on the delimiter (quoting is off: dumps never quote).
A line is bad when its field count differs from the declared columns or its
first field (the id) is not an integer within bigint range. Empty fields load
as NULL; every other field stays text for the cleaners.

The text is read once: lines are counted as they pass, the good ones are written
to a folder of this run, and what was written is counted there. If the missing
lines fit the budget, the table is published; otherwise the folder goes and
nothing is. Only a file that has bad lines is read again, to keep them apart for
inspection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sonicat.functions.cleaning import INTEGER_TEXT
from sonicat.sources.publish import publish_tables

DEFAULT_BAD_LINE_BUDGET = 100


class BadRecordBudgetExceeded(RuntimeError):
    """More malformed lines than the load allows; nothing was written."""


@dataclass(frozen=True)
class LoadFigures:
    table_name: str
    n_lines: int
    n_loaded: int
    n_bad: int


def _fields(sep: str) -> Column:
    return F.split(F.col("value"), _regex_literal(sep), -1)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)


def parse_lines(lines: DataFrame, columns: Sequence[str], sep: str = "\t") -> DataFrame:
    """``lines`` (one ``value`` column) with ``_good`` and the split fields."""
    fields = _fields(sep)
    first = F.get(fields, 0)
    good = ((F.size(fields) == F.lit(len(columns))) & first.rlike(INTEGER_TEXT)
            & first.try_cast("long").isNotNull())
    return lines.select("value", fields.alias("_fields"), F.coalesce(good, F.lit(False)).alias("_good"))


def loaded_rows(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Good lines as rows: first field a bigint, the rest text, '' as NULL."""
    cells = [F.get("_fields", 0).try_cast("long").alias(columns[0])]
    cells += [F.nullif(F.get("_fields", i), F.lit("")).alias(name) for i, name in enumerate(columns) if i]
    return parsed.filter(F.col("_good")).select(*cells)


def publish_under_budget(lines: DataFrame, parse: Callable[[DataFrame], DataFrame],
                         rows: Callable[[DataFrame], DataFrame], table_name: str, root: str, max_bad: int) -> LoadFigures:
    """Publish the good rows of ``lines`` as ``table_name`` under ``root``, unless more than ``max_bad`` are bad.

    ``parse`` marks each line with ``_good`` and ``rows`` turns good ones into
    rows. Bad lines, if any, are published as ``_bad/<table_name>``.
    """
    seen = Observation()
    counted = lines.observe(seen, F.count(F.lit(1)).alias("n_lines"))
    figures = []

    def audit(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        n_lines, n_loaded = seen.get["n_lines"], written[table_name].count()
        n_bad = n_lines - n_loaded
        if n_bad > max_bad:
            raise BadRecordBudgetExceeded(f"{table_name}: {n_bad} bad lines, budget {max_bad}")
        figures.append(LoadFigures(table_name, n_lines, n_loaded, n_bad))
        bad = parse(lines).filter(~F.col("_good")).select("value") if n_bad else lines.select("value").limit(0)
        return {f"_bad/{table_name}": bad}

    publish_tables(lines.sparkSession, root, {table_name: rows(parse(counted).filter("_good"))}, audit)
    return figures[0]


def load_delimited(spark: SparkSession, path: str, columns: Sequence[str], table_name: str, root: str,
                   sep: str = "\t", max_bad: int = DEFAULT_BAD_LINE_BUDGET) -> LoadFigures:
    """Load one dump file and publish it as ``table_name`` under ``root``.

    Raises :class:`BadRecordBudgetExceeded` and publishes nothing when the file
    holds more than ``max_bad`` bad lines.
    """
    return publish_under_budget(spark.read.text(path), lambda lines: parse_lines(lines, columns, sep),
                                lambda parsed: loaded_rows(parsed, columns), table_name, root, max_bad)


def figures_frame(spark: SparkSession, figures: Sequence[LoadFigures]) -> DataFrame:
    return spark.createDataFrame([(f.table_name, f.n_lines, f.n_loaded, f.n_bad) for f in figures],
                                 "table_name string, n_lines long, n_loaded long, n_bad long")
