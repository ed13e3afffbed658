"""Top-k rows per group without collecting a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import stable_hash


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 64,
                    salt_on: Sequence[str] | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them 1..k.

    Two rounds: rows are first ranked within (group, salt) - the salt spreads
    one large group over ``salt_buckets`` tasks - and only each salt's top k
    survive; the final ranking sees at most ``k * salt_buckets`` rows per
    group.  ``order`` must be a total order for a deterministic result.
    """
    group = list(group)
    salt_cols = list(salt_on) if salt_on else [c for c in df.columns if c not in group]
    salted = df.withColumn("__salt", F.pmod(stable_hash(*salt_cols), F.lit(salt_buckets)))
    first = (salted.withColumn("__r", F.row_number().over(Window.partitionBy(*group, "__salt").orderBy(*order)))
             .where(F.col("__r") <= k).drop("__r", "__salt"))
    return (first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
            .where(F.col(rank_col) <= k))
