"""Cut points on a continuous score that maximise quadratic weighted kappa.

Coordinate ascent over the distinct scores: the table of distinct scores
carries, per class, how many rows score strictly below each value (one
multi-column prefix sum).  Moving one cut point changes only the two
predicted classes beside it, so the kappa of every candidate position is a
column expression over that table, and the best one is found by one
distributed aggregate per step.  Only the chosen cut points (a handful of
numbers) return to the driver between steps.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import prefix_sum
from tessera.session import cut_lineage


def below_counts(scored: DataFrame, score: str, label: str, classes: int) -> DataFrame:
    """(score, b_0..b_{classes-1}): rows of each class with a strictly smaller score, per distinct score."""
    counts = scored.groupBy(F.col(score).cast("double").alias("t")).agg(
        *[F.count_if(F.col(label) == a).alias(f"n_{a}") for a in range(classes)])
    for a in range(classes):
        counts = prefix_sum(counts, [F.col("t")], f"n_{a}", f"c_{a}")
    return counts.select("t", *[(F.col(f"c_{a}") - F.col(f"n_{a}")).alias(f"b_{a}") for a in range(classes)])


def _kappa(cols: list[list], rows: list[float], n: float) -> object:
    """Quadratic kappa from confusion columns (cols[k][a], numbers or Columns) and fixed row totals."""
    k_cls = len(rows)
    col_tot = [sum(cols[k][a] for a in range(k_cls)) for k in range(k_cls)]
    obs = sum((a - k) ** 2 * cols[k][a] for k in range(k_cls) for a in range(k_cls))
    exp = sum((a - k) ** 2 * rows[a] * col_tot[k] / n for k in range(k_cls) for a in range(k_cls))
    return 1 - obs / exp


def _columns(b_lo: list, b_hi: list, cuts_b: list[list[float]], totals: list[float], j: int, k_cls: int):
    """Confusion columns when cut ``j`` (0-based) sits at a value with below-counts ``b_lo``."""
    edges = [[0.0] * k_cls] + cuts_b + [totals]
    edges[j + 1] = b_lo
    return [[edges[k + 1][a] - edges[k][a] for a in range(k_cls)] for k in range(k_cls)]


def tune_cutpoints(scored: DataFrame, score: str, label: str, start: list[float], classes: int,
                   max_sweeps: int = 50) -> tuple[list[float], float, float]:
    """(cut points, kappa at start, kappa at the end); rows with a null score or label are left out.

    Predicted class = number of cut points <= score.  Each step moves one cut
    point to the distinct score between its neighbours with the highest kappa
    (ties: the smallest score) and keeps the move only if kappa rises, so the
    result is never worse than ``start``.
    """
    data = scored.where(F.col(score).isNotNull() & F.col(label).between(0, classes - 1))
    table = cut_lineage(below_counts(data, score, label, classes))
    totals_row = data.groupBy().agg(*[F.count_if(F.col(label) == a).alias(f"n_{a}") for a in range(classes)]) \
        .collect()[0]
    totals = [float(totals_row[f"n_{a}"]) for a in range(classes)]
    n = sum(totals)
    b_names = [f"b_{a}" for a in range(classes)]

    def below(t: float) -> list[float]:
        r = table.where(F.col("t") >= F.lit(t)).agg(
            F.min_by(F.struct(*b_names), F.col("t")).alias("s")).collect()[0]["s"]
        return totals if r is None else [float(r[c]) for c in b_names]

    cuts = sorted(float(c) for c in start)
    cuts_b = [below(c) for c in cuts]
    first = best = float(_kappa(_columns(cuts_b[0], None, cuts_b, totals, 0, classes), totals, n))
    for _ in range(max_sweeps):
        moved = False
        for j in range(len(cuts)):
            lo = cuts[j - 1] if j > 0 else None
            hi = cuts[j + 1] if j + 1 < len(cuts) else None
            cand = table
            if lo is not None:
                cand = cand.where(F.col("t") >= F.lit(lo))
            if hi is not None:
                cand = cand.where(F.col("t") <= F.lit(hi))
            kappa = _kappa(_columns([F.col(c) for c in b_names], None, cuts_b, totals, j, classes), totals, n)
            row = cand.withColumn("__k", kappa).where(F.col("__k").isNotNull()).agg(
                F.max_by(F.struct("t", *b_names, "__k"), F.struct(F.col("__k"), (-F.col("t")).alias("__nt")))
                .alias("s")).collect()[0]["s"]
            if row is not None and row["__k"] > best + 1e-12:
                best = float(row["__k"])
                cuts[j] = float(row["t"])
                cuts_b[j] = [float(row[c]) for c in b_names]
                moved = True
        if not moved:
            break
    return cuts, first, best


def tune_binned(counts: np.ndarray) -> tuple[list[int], float, float]:
    """(cut bins, kappa at start, kappa at the end) from rows per score bin and class.

    A class is the number of cut bins at or below the score's bin.  Cuts start where
    they give predictions the classes' own sizes; each then moves to the bin
    with the highest kappa (ties: the lowest bin) until no move raises it.
    """
    bins, classes = counts.shape
    below = np.vstack([np.zeros(classes), np.cumsum(counts, axis=0)])
    sizes = counts.sum(axis=0)
    weights = (np.arange(classes)[:, None] - np.arange(classes)) ** 2

    def kappa(cuts: np.ndarray) -> np.ndarray:
        """Kappa of every row of cuts; 0 where chance alone would agree fully."""
        edges = np.hstack([np.zeros((len(cuts), 1), int), cuts, np.full((len(cuts), 1), bins)])
        table = np.diff(below[edges], axis=1)
        chance = (table.sum(axis=2)[:, :, None] * sizes * weights).sum(axis=(1, 2)) / max(sizes.sum(), 1)
        return np.where(chance > 0, 1 - (table * weights).sum(axis=(1, 2)) / np.where(chance > 0, chance, 1), 0.0)

    cuts = np.searchsorted(below[1:].sum(axis=1), np.cumsum(sizes)[:-1], side="right")
    first = best = float(kappa(cuts[None])[0])
    moved = True
    while moved:
        moved = False
        for j in range(classes - 1):
            low, high = cuts[j - 1] if j else 0, cuts[j + 1] if j + 2 < classes else bins
            tried = np.repeat(cuts[None], high - low + 1, axis=0)
            tried[:, j] = np.arange(low, high + 1)
            values = kappa(tried)
            if values.max() > best + 1e-12:
                best, cuts, moved = float(values.max()), tried[values.argmax()], True
    return [int(c) for c in cuts], first, best
