"""Descriptive statistics: exact quantiles, describe, box statistics, histograms, densities.

Exact quantiles work on counts per distinct value with a distributed prefix
sum, so a large group is never gathered into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.keys import attach_by_keys
from tessera.operators.ranking import prefix_sum


def exact_quantiles(df: DataFrame, value: str, qs: dict[str, float], by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles: the q-quantile of n sorted values sits at q * (n - 1).

    Returns ``by`` columns and one column per name in ``qs`` (nulls ignored).
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("__c"))
    cum = prefix_sum(counts, [F.col(value).asc()], "__c", "__cum", by=by)
    totals = counts.groupBy(*by).agg(F.sum("__c").alias("__n"))
    if by:
        cum = attach_by_keys(cum, totals, by)
    else:
        cum = cum.crossJoin(F.broadcast(totals))  # one row
    aggs = []
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("__n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.min(F.when(F.col("__cum") > lo, F.col(value))).alias(f"__lo_{name}"),
                 F.min(F.when(F.col("__cum") > hi, F.col(value))).alias(f"__hi_{name}"),
                 F.first(pos - lo).alias(f"__f_{name}")]
    g = cum.groupBy(*by).agg(*aggs)
    return g.select(*by, *[(F.col(f"__lo_{n}") + F.col(f"__f_{n}") * (F.col(f"__hi_{n}") - F.col(f"__lo_{n}")))
                          .cast("double").alias(n) for n in qs])


def describe(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, q25, median, q75, max of ``value`` per group."""
    by = list(by)
    basic = df.groupBy(*by).agg(F.count(value).alias("count"), F.avg(value).alias("mean"),
                                F.stddev_samp(value).alias("std"), F.min(value).cast("double").alias("min"),
                                F.max(value).cast("double").alias("max"))
    q = exact_quantiles(df, value, {"q25": 0.25, "median": 0.5, "q75": 0.75}, by)
    out = attach_by_keys(basic, q, by) if by else basic.crossJoin(q)
    return out.select(*by, "count", "mean", F.when(F.col("count") > 1, F.col("std")).alias("std"),
                      "min", "q25", "median", "q75", "max")


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and the outlier count per group."""
    by = list(by)
    q = exact_quantiles(df, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    q = q.withColumn("__iqr", F.col("q3") - F.col("q1"))
    j = attach_by_keys(df.where(F.col(value).isNotNull()).select(*by, value), q, by)
    lo = F.col("q1") - 1.5 * F.col("__iqr")
    hi = F.col("q3") + 1.5 * F.col("__iqr")
    inside = (F.col(value) >= lo) & (F.col(value) <= hi)
    g = j.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col(value) >= lo, F.col(value))).cast("double").alias("lower_whisker"),
        F.max(F.when(F.col(value) <= hi, F.col(value))).cast("double").alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))
    return g


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; the maximum falls in the last bin.

    Bin edges are min + i * (max - min) / bins; a value falls in [lower, upper).
    When min = max every value is in bin 0 and the bins span [min - 0.5, min + 0.5].
    """
    v = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    stats = v.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    stats = stats.select(F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
                         F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    step = (F.col("hi") - F.col("lo")) / bins
    raw = F.floor((F.col("v") - F.col("lo")) / step).cast("int")
    idx0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    def edge(i):
        return F.col("lo") + i * step

    j = v.crossJoin(F.broadcast(stats)).withColumn("__i", idx0)
    # Correct floating-point drift so each value lands in [edge(i), edge(i + 1)).
    j = j.withColumn("__i", F.when((F.col("v") < edge(F.col("__i"))) & (F.col("__i") > 0), F.col("__i") - 1)
                     .when((F.col("__i") < bins - 1) & (F.col("v") >= edge(F.col("__i") + 1)), F.col("__i") + 1)
                     .otherwise(F.col("__i")))
    counts = j.groupBy("__i").agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    grid = grid.select("bin", edge(F.col("bin")).alias("lower"),
                       F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(edge(F.col("bin") + 1)).alias("upper"))
    return grid.join(counts, grid["bin"] == counts["__i"], "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).alias("count"))


def gaussian_kde(df: DataFrame, value: str, group: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid from min - 3h to max + 3h.

    Bandwidth h = s * n^(-1/5) with s the sample std.  The data are reduced to
    counts per distinct value before meeting the grid, and the grid (``points``
    rows per group) is broadcast: its size is fixed by ``points`` and the
    number of groups.
    """
    v = df.where(F.col(value).isNotNull())
    counts = v.groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    stats = v.groupBy(group).agg(F.count(F.lit(1)).alias("__n"), F.stddev_samp(value).alias("__s"),
                                 F.min(value).alias("__mn"), F.max(value).alias("__mx"))
    stats = stats.where((F.col("__n") >= 2) & (F.col("__s") > 0)).withColumn(
        "__h", F.col("__s") * F.pow(F.col("__n"), F.lit(-0.2)))
    lo = F.col("__mn") - 3 * F.col("__h")
    hi = F.col("__mx") + 3 * F.col("__h")
    grid = stats.crossJoin(df.sparkSession.range(points).select(F.col("id").cast("int").alias("idx"))) \
        .withColumn("x", lo + F.col("idx") * (hi - lo) / (points - 1)) \
        .select(group, "idx", "x", "__n", "__h")
    j = counts.join(F.broadcast(grid), group)
    z = (F.col("x") - F.col(value)) / F.col("__h")
    kern = F.col("__c") * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    return j.groupBy(group, "idx", "x").agg((F.sum(kern) / (F.first("__n") * F.first("__h"))).alias("density"))
