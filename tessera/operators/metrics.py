"""Evaluation metrics as aggregates; all accept ``by`` columns so one job scores many groups.

AUC, best-F1 and rank statistics work on counts per distinct score, with
prefix sums over the score order computed without a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import average_rank, prefix_sum


def auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC with ties counted one half; null when a group holds one class.

    Returns ``by`` columns, positives, negatives and auc.
    """
    by = list(by)
    c = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("__pos"), F.count_if(F.col(label) != 1).alias("__neg"))
    c = prefix_sum(c, [F.col(score).asc()], "__neg", "__cumneg", by=by)
    contrib = F.col("__pos") * (F.col("__cumneg") - F.col("__neg")) + 0.5 * F.col("__pos") * F.col("__neg")
    g = c.groupBy(*by).agg(F.sum("__pos").alias("positives"), F.sum("__neg").alias("negatives"),
                           F.sum(contrib).alias("__num"))
    value = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                   F.col("__num") / (F.col("positives").cast("double") * F.col("negatives")))
    return g.withColumn("auc", value).drop("__num")


def best_f1_threshold(df: DataFrame, label: str, score: str) -> DataFrame:
    """The lowest score threshold (predict score >= t) with the best F1, with precision and recall."""
    c = df.where(F.col(score).isNotNull()).groupBy(score).agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(F.col(label) == 1).alias("__p"))
    c = prefix_sum(c, [F.col(score).desc()], "__n", "__pred")
    c = prefix_sum(c, [F.col(score).desc()], "__p", "__tp")
    totals = c.agg(F.sum("__p").alias("__all_pos"), F.count(F.lit(1)).alias("candidates"))
    j = c.crossJoin(F.broadcast(totals))  # one-row totals
    precision = F.col("__tp") / F.col("__pred")
    recall = F.col("__tp") / F.col("__all_pos")
    f1 = F.when((precision + recall) == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))
    j = j.withColumns({"precision": precision, "recall": recall, "f1": f1})
    best = j.where(F.col("__all_pos") > 0).agg(
        F.min_by(F.struct(score, "precision", "recall", "f1"),
                 F.struct((-F.col("f1")).alias("a"), F.col(score).alias("b"))).alias("b"))
    out = totals.crossJoin(best)
    return out.select(F.col(f"b.{score}").cast("double").alias("threshold"), F.col("b.precision").alias("precision"),
                      F.col("b.recall").alias("recall"), F.col("b.f1").alias("f1"), "candidates")


def classification_scores(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows, accuracy, and precision, recall and F1 of class 1 (0 for a zero denominator)."""
    tp = F.count_if((F.col(label) == 1) & (F.col(prediction) == 1))
    fp = F.count_if((F.col(label) != 1) & (F.col(prediction) == 1))
    fn = F.count_if((F.col(label) == 1) & (F.col(prediction) != 1))
    g = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == F.col(prediction)).alias("__ok"),
               tp.alias("__tp"), fp.alias("__fp"), fn.alias("__fn"))
    p = F.when(F.col("__tp") + F.col("__fp") == 0, 0.0).otherwise(F.col("__tp") / (F.col("__tp") + F.col("__fp")))
    r = F.when(F.col("__tp") + F.col("__fn") == 0, 0.0).otherwise(F.col("__tp") / (F.col("__tp") + F.col("__fn")))
    g = g.withColumns({"precision": p, "recall": r})
    f1 = F.when(F.col("precision") + F.col("recall") == 0, 0.0).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return g.select("rows", F.when(F.col("rows") == 0, 0.0).otherwise(F.col("__ok") / F.col("rows")).alias("accuracy"),
                    "precision", "recall", f1.alias("f1"))


def log_loss_terms(y: Column, q: Column) -> Column:
    """-(y ln q + (1 - y) ln(1 - q))."""
    return -(y * F.ln(q) + (1 - y) * F.ln(1 - q))


def power_mean(col: str, p: float) -> Column:
    """(mean of x^p)^(1/p) over non-null values."""
    return F.pow(F.avg(F.pow(F.col(col), F.lit(p))), F.lit(1.0 / p))


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are known; null when either side is constant there."""
    a, b = F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)
    constant = (F.min(a) == F.max(a)) | (F.min(b) == F.max(b))
    return F.when(~constant, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))


def kendall_tau_b(df: DataFrame, a: str, b: str) -> DataFrame:
    """Kendall tau-b over all row pairs, without a join of pairs.

    The ranks of two different ``a`` values agree down to one bit, where the
    lower has 0 and the higher 1.  So each distinct (a, b) becomes one row per
    bit of its rank, grouped by the bits above, and a running sum over ``b`` of
    the zeros counts the pairs of every one: n log n rows in all.
    """
    rows = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(a, b)
    cells = rows.groupBy(a, b).agg(F.count(F.lit(1)).alias("c"))
    ranks = prefix_sum(rows.select(a).distinct(), [F.col(a)], F.lit(1), "ra")
    bits = (ranks.agg(F.max("ra")).first()[0] or 0).bit_length()
    split = (cells.join(ranks, a).select(b, "c", "ra", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("bit"))
             .withColumn("above", F.expr("shiftright(ra, bit + 1)")).withColumn("one", F.expr("shiftright(ra, bit) % 2 = 1")))
    count = lambda one: F.sum(F.when(F.col("one") == one, F.col("c")).otherwise(0)).cast("double")
    merged = split.groupBy("bit", "above", b).agg(count(False).alias("zeros"), count(True).alias("ones"))
    summed = prefix_sum(merged, ["bit", "above", b], "zeros", "upto").withColumn("before", F.col("upto") - F.col("zeros"))
    groups = summed.groupBy("bit", "above").agg(
        F.min("before").alias("start"), F.max("upto").alias("end"), F.sum("ones").alias("ones"),
        F.sum(F.col("ones") * F.col("before")).alias("lower"), F.sum(F.col("ones") * F.col("upto")).alias("not_higher"))
    stats = groups.agg(F.sum(F.col("lower") - F.col("ones") * F.col("start")).alias("conc"),
                       F.sum(F.col("ones") * F.col("end") - F.col("not_higher")).alias("disc"))
    n = rows.agg(F.count(F.lit(1)).cast("double").alias("n"))
    ties_a = rows.groupBy(a).count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2).alias("ta"))
    ties_b = rows.groupBy(b).count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2).alias("tb"))
    s = stats.crossJoin(n).crossJoin(ties_a).crossJoin(ties_b)
    n0 = F.col("n") * (F.col("n") - 1) / 2
    denom = F.sqrt((n0 - F.col("ta")) * (n0 - F.col("tb")))
    return s.select(F.when(denom > 0, (F.col("conc") - F.col("disc")) / denom).alias("kendall_tau_b"))


def spearman(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson correlation of average ranks (ties share the mean rank), over rows with both present."""
    rows = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    r = average_rank(average_rank(rows, a, "__ra"), b, "__rb")
    return r.agg(pearson(F.col("__ra"), F.col("__rb")).alias("spearman"))


def quadratic_kappa(actual: Column, predicted: Column) -> Column:
    """Aggregate: quadratic weighted kappa of two class numbers; null when chance alone agrees fully."""
    a, p = actual.cast("double"), predicted.cast("double")
    chance = F.avg(a * a) + F.avg(p * p) - 2 * F.avg(a) * F.avg(p)
    return 1 - F.try_divide(F.avg((a - p) * (a - p)), chance)
