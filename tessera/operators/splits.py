"""Seeded, partitioning-independent train / hold-out splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import stable_hash
from tessera.operators.ranking import global_row_number

SEED = 42


def holdout_split(df: DataFrame, id_col: str, fraction: float = 0.1, seed: int = SEED) -> DataFrame:
    """Exactly ceil(fraction * n) rows held out, chosen by a seeded hash of the id."""
    n = df.agg(F.count(F.lit(1)).alias("__n"))
    r = global_row_number(df.withColumn("__h", stable_hash(id_col, seed=seed)), [F.col("__h"), F.col(id_col)], "__r")
    return r.crossJoin(F.broadcast(n)).withColumn(
        "in_holdout", F.col("__r") <= F.ceil(F.lit(fraction) * F.col("__n"))).drop("__r", "__n", "__h")
