"""What changed between two loads of a table, and bringing the earlier load up to date.

Both loads are joined once on the key; a row of the result stands for an id that
was added, removed or changed and carries today's values, so the changes alone
are enough to update a copy of the earlier load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def find_changes(earlier: DataFrame, today: DataFrame, key: str) -> DataFrame:
    """key, change, changed_columns and ``today`` (the row as it is now; NULL if removed) for each id that differs.

    Both tables have the columns of ``today``; ids are unique in each. NULL
    equals NULL; structs and lists are compared part by part, in order.
    ``changed_columns`` lists the columns that differ, in table order.
    """
    columns = [c for c in today.columns if c != key]
    old = earlier.select(F.col(key).alias("_old_key"), F.struct(*columns).alias("_old"))
    new = today.select(F.col(key).alias("_new_key"), F.struct(*columns).alias("_new"))
    both = old.join(new, F.col("_old_key") == F.col("_new_key"), "full_outer")
    differing = F.filter(F.array(*[F.when(~F.col(f"_old.`{c}`").eqNullSafe(F.col(f"_new.`{c}`")), c) for c in columns]),
                         lambda c: c.isNotNull())
    change = (F.when(F.col("_old_key").isNull(), ADDED).when(F.col("_new_key").isNull(), REMOVED)
              .when(F.size(differing) > 0, CHANGED))
    found = both.select(F.coalesce("_new_key", "_old_key").alias(key), change.alias("change"),
                        F.when(F.col("_old_key").isNotNull() & F.col("_new_key").isNotNull(),
                               F.array_join(differing, ",")).alias("changed_columns"), F.col("_new").alias("today"))
    return found.filter(F.col("change").isNotNull())


def apply_changes(earlier: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``earlier`` with all ``changes`` made: its unchanged rows, and today's row for each added or changed id."""
    touched = changes.select(F.col(key).alias("_touched"))
    kept = earlier.join(touched, F.col(key) == F.col("_touched"), "left_anti")
    new = changes.filter(F.col("change") != REMOVED).select(key, "today.*")
    return kept.unionByName(new)


def _ordered_fields(value: Column, dtype: DataType) -> Column:
    """``value`` with the fields of all objects in it in order of their names."""
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda x: _ordered_fields(x, dtype.elementType))
    if isinstance(dtype, StructType):
        fields = [_ordered_fields(value[f.name], f.dataType).alias(f.name) for f in sorted(dtype.fields, key=lambda f: f.name)]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def document_digest(docs: DataFrame) -> Column:
    """A SHA-256 digest that two documents share only if all their fields are equal, in whatever order they come."""
    whole = _ordered_fields(F.struct(*docs.columns), docs.schema)
    return F.sha2(F.to_json(whole, {"ignoreNullFields": "false"}), 256)


def compare_documents(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """key, n_before, n_after and n_equal for each id whose documents don't all have an equal partner.

    Documents are reduced to digests and counted before anything is shuffled, so
    neither long texts nor documents repeated very often weigh on one task.
    """

    def counted(docs: DataFrame, name: str) -> DataFrame:
        return docs.select(F.col(key), document_digest(docs).alias("_digest")).groupBy(key, "_digest").agg(
            F.count(F.lit(1)).alias(name))

    both = counted(before, "n_before").join(counted(after, "n_after"), [key, "_digest"], "full_outer").na.fill(
        0, ["n_before", "n_after"])
    sums = both.groupBy(key).agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"),
                                 F.sum(F.least("n_before", "n_after")).alias("n_equal"))
    return sums.filter((F.col("n_before") != F.col("n_equal")) | (F.col("n_after") != F.col("n_equal")))
