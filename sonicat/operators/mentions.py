"""Finding many names in texts at once.

A name counts as mentioned where it stands verbatim with no letter or digit
right before or after it. Its words (runs of letters and digits) are then whole
words of the text, so the search is an equality join: every run of words of a
text, for each number of words that some name has, against the names' own runs.
What a name has before its first and after its last word is compared with what
stands there in the text. Names without any word meet the stretches between the
words of a text in the same way.

The work grows with the texts and with the names, not with their product. A
text yields each different run once, however often it stands there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]+"
GAP = r"[^\p{L}\p{N}]*"


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), 1)


def _gaps(text: Column | str) -> Column:
    """What stands after each word."""
    return F.regexp_extract_all(text, F.lit(f"{WORD}({GAP})"), 1)


def _lead(text: Column | str) -> Column:
    return F.regexp_extract(text, f"^({GAP})", 1)


def word_names(names: DataFrame) -> DataFrame:
    """name, before, body (first to last word), after and n_words of every name that has a word."""
    rows = names.withColumn("n_words", F.size(_words("name"))).filter("n_words > 0")
    rows = rows.select("name", "n_words", _lead("name").alias("before"), F.element_at(_gaps("name"), -1).alias("after"))
    start, end = F.char_length("before"), F.char_length("after")
    return rows.withColumn("body", F.substring("name", start + 1, F.char_length("name") - start - end))


def word_runs(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Every run of as many words as ``sizes`` says, with what stands before and after it.

    An ``open`` side is an end of the text; elsewhere a word follows the gap.
    """
    parts = texts.select("*", _words("text").alias("_words"), _gaps("text").alias("_gaps"), _lead("text").alias("_lead"))
    parts = parts.withColumn("_pieces", F.zip_with("_words", "_gaps", lambda w, g: F.concat(w, g)))

    def runs(n: int) -> Column:
        def run(at: Column) -> Column:
            body = F.concat(F.array_join(F.slice("_pieces", at, n - 1), ""), F.get("_words", at + n - 2))
            before = F.when(at == 1, F.col("_lead")).otherwise(F.get("_gaps", at - 2))
            return F.struct(body.alias("body"), before.alias("left"), F.get("_gaps", at + n - 2).alias("right"),
                            (at == 1).alias("open_left"), (at + n - 1 == F.size("_words")).alias("open_right"))
        starts = F.when(F.size("_words") >= n, F.sequence(F.lit(1), F.size("_words") - n + 1))
        return F.coalesce(F.transform(starts, run), F.array().cast(
            "array<struct<body:string,left:string,right:string,open_left:boolean,open_right:boolean>>"))

    return parts.select(*texts.drop("text").columns, F.explode(F.array_distinct(F.concat(*map(runs, sizes)))).alias("run")).select(
        *texts.drop("text").columns, "run.*")


def symbol_runs(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Every part between words that has one of ``lengths`` and touches no word."""
    words = F.size(_words("text"))
    inner = F.transform(_gaps("text"), lambda gap, k: F.when(
        k == words - 1, F.substring(gap, F.lit(2), F.char_length(gap))).otherwise(
        F.substring(gap, F.lit(2), F.char_length(gap) - 2)))
    lead = F.when(words == 0, F.col("text")).otherwise(
        F.substring(_lead("text"), F.lit(1), F.char_length(_lead("text")) - 1))
    rows = texts.select(*texts.drop("text").columns, F.explode(F.array_distinct(F.concat(F.array(lead), inner))).alias("gap"))

    def parts(n: int) -> Column:
        starts = F.when(F.char_length("gap") >= n, F.sequence(F.lit(1), F.char_length("gap") - n + 1))
        return F.coalesce(F.transform(starts, lambda at: F.substring("gap", at, F.lit(n))), F.array().cast("array<string>"))

    return rows.select(*texts.drop("text").columns, F.explode(F.array_distinct(F.concat(*map(parts, lengths)))).alias("name"))


def find_mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """The columns of ``texts`` but ``text``, and ``name``, for every distinct name that a text mentions.

    ``names`` has one column, ``name``. Missing and empty names are never found.
    """
    names = names.select("name").filter("name != ''").distinct()
    keys = texts.drop("text").columns
    worded = word_names(names)
    symbols = names.filter(F.size(_words("name")) == 0)
    sizes = sorted(r[0] for r in worded.select("n_words").distinct().collect())
    lengths = sorted(r[0] for r in symbols.select(F.char_length("name")).distinct().collect())
    texts = texts.filter("text != ''")
    found = []
    if sizes:
        def fits(side: str, edge: str, at_end: Column, whole: Column) -> Column:
            return (F.col(side) == "") | (at_end & (whole | (F.char_length(edge) > F.char_length(side))))
        match = (fits("before", "left", F.endswith("left", "before"), F.col("open_left"))
                 & fits("after", "right", F.startswith("right", "after"), F.col("open_right")))
        found.append(word_runs(texts, sizes).join(worded, "body").filter(match).select(*keys, "name"))
    if lengths:
        found.append(symbol_runs(texts, lengths).join(symbols, "name").select(*keys, "name"))
    if not found:
        return texts.select(*keys, F.lit("").alias("name")).limit(0)
    return (found[0] if len(found) == 1 else found[0].unionByName(found[1])).distinct()
