"""Why a text classifier scores a text as it does, word by word, and which texts show most of the model.

For every text, words are left out at random, the shortened texts are scored in bulk, and a
small linear model of which words were left says how much each adds to the score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage, spread

#: Width of the neighbourhood, as a share of the largest cosine distance, and strength of the ridge penalty.
WIDTH, PENALTY = 0.25, 1.0


def surrogate(masks: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Weight of each word in a ridge regression of the scores on the masks; samples close to the full text count most."""
    distance = 1 - np.sqrt(masks.mean(axis=1))
    near = np.sqrt(np.exp(-(distance / WIDTH) ** 2))
    x = masks - np.average(masks, axis=0, weights=near)
    y = scores - np.average(scores, weights=near)
    weighted = x * near[:, None]
    if masks.shape[1] <= len(masks):
        return np.linalg.solve(weighted.T @ x + PENALTY * np.eye(masks.shape[1]), weighted.T @ y)
    # With more words than samples the same solution comes from a system of the samples' size.
    half = x * np.sqrt(near)[:, None]
    return half.T @ np.linalg.solve(half @ half.T + PENALTY * np.eye(len(masks)), y * np.sqrt(near))


def explain_text(docs: DataFrame, id_col: str, score: Callable[[DataFrame], DataFrame], samples: int = 200, seed: int = 1) -> DataFrame:
    """(id, word, weight, rank) for every distinct word of ``docs`` (id, tokens array<string>).

    ``score`` adds a column ``score`` to rows with ``tokens``.  The first sample is the full text; each other
    one keeps a random share of the words.  All occurrences of a word go or stay together.
    """
    words = spread(docs.where(F.size("tokens") > 0).select(id_col, "tokens", F.array_distinct("tokens").alias("words")))
    draw = lambda *what: F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col("sample"), *what), F.lit(1 << 20)) / (1 << 20)
    sampled = (words.withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))))
               .withColumn("share", F.when(F.col("sample") == 0, 1.0).otherwise(draw(F.lit("share"))))
               .withColumn("kept", F.filter("words", lambda w: draw(w) < F.col("share")))
               .withColumn("tokens", F.filter("tokens", lambda w: F.array_contains("kept", w)))
               .withColumn("mask", F.transform("words", lambda w: F.array_contains("kept", w))))
    kind = docs.schema[id_col].dataType.simpleString()

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("sample")
        weights = surrogate(np.stack(rows["mask"]).astype(float), rows["score"].to_numpy())
        order = np.argsort(-np.abs(weights), kind="stable")
        return pd.DataFrame({id_col: rows[id_col].iloc[0], "word": np.array(rows["words"].iloc[0])[order], "weight": weights[order], "rank": np.arange(1, len(order) + 1)})

    scored = score(sampled).select(id_col, "sample", "words", "mask", "score")
    return scored.groupBy(id_col).applyInPandas(fit, f"{id_col} {kind}, word string, weight double, rank int")


def pick_explanations(weights: DataFrame, id_col: str, picks: int) -> DataFrame:
    """(id, pick, gain): texts that together show the most important words, the best addition first.

    A word's importance is the root of its summed absolute weights; a text covers the words
    that it has weights for.  Ties go to the smaller id; picking ends early when no text adds anything.
    """
    spark = weights.sparkSession
    importance = weights.groupBy("word").agg(F.sqrt(F.sum(F.abs("weight"))).alias("importance")).where("importance > 0")
    left = cut_lineage(weights.where("weight <> 0").select(id_col, "word").distinct().join(importance, "word"))
    picked = []
    while len(picked) < picks:
        best = left.groupBy(id_col).agg(F.sum("importance").alias("gain")).orderBy(F.col("gain").desc(), id_col).first()
        if best is None:
            break
        picked.append((best[id_col], len(picked) + 1, best["gain"]))
        covered = left.where(F.col(id_col) == F.lit(best[id_col])).select("word")
        left = cut_lineage(left.join(covered, "word", "left_anti"))
    return spark.createDataFrame(picked, f"{id_col} {weights.schema[id_col].dataType.simpleString()}, pick int, gain double")
