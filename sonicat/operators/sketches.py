"""Bounded-memory estimates: distinct counts and heavy hitters.

Distinct names and links are estimated with the DataSketches HyperLogLog
aggregate (``hll_sketch_agg``): every task keeps one sketch of 2**lg_k
registers per group, sketches merge map-side, and only one sketch per source
and task crosses the network. With lg_k = 16 the relative standard error is
about 0.4%, so the 2% bound sits about five standard errors out. (Spark's
``approx_count_distinct`` at that precision keeps its registers as thousands
of aggregation-buffer fields and runs an order of magnitude slower.)

Heavy hitters (values holding a large share of the rows) use mergeable
Misra-Gries summaries (Agarwal et al., "Mergeable Summaries", 2012):

1. every partition folds its Arrow batches into a summary of at most ``k``
   counters (batch counts are exact and vectorised; after each merge the
   (k+1)-th largest counter is subtracted from all and non-positive counters
   drop). A counter underestimates its value's true local count by at most
   local_rows / (k + 1);
2. only the summaries shuffle (at most ``k`` rows per partition); summed per
   value, a counter underestimates the true count by at most N / (k + 1);
3. values whose summed counter reaches ``share * N - N / (k + 1)`` are the
   candidates: every value holding ``share`` of the rows is among them, and
   there are at most 1 / (share - 1 / (k + 1)) of them, a bound that does not
   grow with the data, so they are broadcast;
4. the candidates are recounted exactly with a broadcast semi-join and a
   partial aggregate, so the reported counts carry no sketch error.

The summaries also carry each partition's row count, so the input is read
twice in all: once for the summaries, once for the recount.

Memory per task is O(k + distinct values of one batch); nothing scales with
the number of distinct values overall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.session import checkpoint_dir

# log2 of the number of HyperLogLog registers: 65,536 registers.
DEFAULT_LG_K = 16


def approx_distinct(values: DataFrame, group_col: str, value_col: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """group_col, approx_distinct (double) of the non-NULL values per group."""
    sketch = F.hll_sketch_agg(value_col, lg_k)
    return values.groupBy(group_col).agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_distinct"))


def misra_gries(values: DataFrame, value_col: str, k: int) -> DataFrame:
    """One summary per partition: (value, counter) rows, at most ``k`` per partition.

    Each partition also emits one row with a NULL value whose counter is the
    number of non-NULL values it read, so the total comes with the summaries.
    The function shipped to the Python workers is self-contained (it needs
    pandas, not this package).
    """
    def summarise(batches):
        import pandas as pd

        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            col = batch[value_col].dropna()
            if col.empty:
                continue
            rows += len(col)
            summary = summary.add(col.value_counts(), fill_value=0)
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({value_col: pd.array(summary.index.astype("int64"), dtype="Int64"),
                            "counter": summary.values.astype("int64")})
        total = pd.DataFrame({value_col: pd.array([None], dtype="Int64"), "counter": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return values.select(value_col).mapInPandas(summarise, f"{value_col} long, counter long")


def heavy_hitters(values: DataFrame, value_col: str, share: float = 0.001, k: int | None = None) -> DataFrame:
    """value_col, est (double) for every non-NULL value holding at least ``share`` of the rows.

    Values below ``share`` never appear; ``est`` is the exact row count.
    ``value_col`` must be a bigint column.
    """
    k = k or int(2 / share)
    present = values.select(F.col(value_col)).filter(F.col(value_col).isNotNull())
    # At most k + 1 rows per partition; materialised once because both the
    # total and the candidates read it.
    checkpoint_dir(values.sparkSession)
    summaries = misra_gries(present, value_col, k).checkpoint(eager=True)
    n = summaries.filter(F.col(value_col).isNull()).agg(F.coalesce(F.sum("counter"), F.lit(0))).scalar()
    summed = (summaries.filter(F.col(value_col).isNotNull())
              .groupBy(value_col).agg(F.sum("counter").alias("counter")))
    slack = n / F.lit(float(k + 1))
    candidates = summed.filter(F.col("counter") >= F.lit(share) * n - slack).select(value_col)
    counts = (present.join(F.broadcast(candidates), value_col, "left_semi")
              .groupBy(value_col).agg(F.count(F.lit(1)).alias("_c")))
    return (counts.filter(F.col("_c") >= F.lit(share) * n)
            .select(value_col, F.col("_c").cast("double").alias("est")))
