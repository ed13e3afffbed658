"""Global ranks and prefix sums without a single-partition window.

A window with no partition key runs in one task.  Instead rows are
range-partitioned on the sort order (balanced by sampling, and a unique
tie-breaker lets even one hot value spread over many partitions), each
partition is summed locally, and per-partition totals - one row per range
partition, a bounded size - provide the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import attach_by_keys
from tessera.session import cut_lineage


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_sum(df: DataFrame, order: Sequence[Column | str], value: Column | str, out: str,
               by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Attach the inclusive running sum of ``value`` in ``order`` (within ``by`` groups).

    ``order`` should be a total order (end with a unique column) when the
    result must be deterministic for tied rows.
    """
    by = list(by)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [_as_col(c) for c in order]
    sort_spec = [F.col(b) for b in by] + order_cols
    ranged = (df.withColumn("__v", _as_col(value))
              .repartitionByRange(n, *sort_spec)
              .withColumn("__pid", F.spark_partition_id()))
    # Both uses below must see the same range partitioning.
    ranged = cut_lineage(ranged)
    local_w = (Window.partitionBy("__pid", *by).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("__local", F.sum("__v").over(local_w))
    totals = ranged.groupBy("__pid", *by).agg(F.sum("__v").alias("__tot"))
    off_w = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__tot").over(off_w), F.lit(0))) \
                    .drop("__tot")
    if by:
        joined = attach_by_keys(local, offsets, ["__pid", *by])
    else:
        # One row per range partition: a size bounded by ``n``.
        joined = local.join(F.broadcast(offsets), "__pid")
    return joined.withColumn(out, F.col("__local") + F.col("__off")).drop("__v", "__pid", "__local", "__off")


def global_row_number(df: DataFrame, order: Sequence[Column | str], out: str = "row_number",
                      by: Sequence[str] = ()) -> DataFrame:
    """One-based position of each row in ``order`` (within ``by`` groups)."""
    return prefix_sum(df, order, F.lit(1).cast("bigint"), out, by=by)


def average_rank(df: DataFrame, col: str, out: str = "rank", by: Sequence[str] = (),
                 descending: bool = False) -> DataFrame:
    """One-based rank of ``col`` with ties sharing the mean of their positions.

    Rows whose value is null get a null rank.  Works on the distinct values:
    count per value, a global prefix sum of the counts, then
    rank = rows below + (ties + 1) / 2, joined back by value.
    """
    by = list(by)
    counts = (df.where(F.col(col).isNotNull()).groupBy(*by, col)
              .agg(F.count(F.lit(1)).alias("__n")))
    order = [F.col(col).desc() if descending else F.col(col).asc()]
    cum = prefix_sum(counts, order, "__n", "__cum", by=by)
    ranks = cum.select(*by, col, (F.col("__cum") - F.col("__n") + (F.col("__n") + 1) / 2.0).alias(out))
    return attach_by_keys(df, ranks, [*by, col])
