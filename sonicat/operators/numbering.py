"""Dense 1-based row numbers in a global order, without a single-partition window.

``row_number() OVER (ORDER BY ...)`` moves every row into one task. Here the
rows are range-partitioned on the order, numbered inside each partition, and
shifted by the row counts of the partitions before them. Only the per-partition
counts (one row per partition, a bounded table) are combined centrally. The
locally numbered rows are checkpointed to the shared checkpoint folder, so the
counts and the rows come from one and the same partitioning even if a stage
is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonicat.session import checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order on the rows (ties get an arbitrary but
    consistent numbering within one run).
    """
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    part = "_range_part"
    ranged = df.repartitionByRange(n, *order).withColumn(part, F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(part).orderBy(*order)))
    checkpoint_dir(df.sparkSession)
    local = local.checkpoint(eager=True)
    sizes = local.groupBy(part).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        part,
        (F.sum("_size").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (local.join(F.broadcast(offsets), part)
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
            .drop(part, "_local", "_offset"))
