"""Attaching aggregates back to rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def attach_by_keys(df: DataFrame, agg: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``agg`` (one row per key) onto ``df`` with null-safe key equality.

    Null-safe equality keeps rows whose key has nulls (pandas would drop the
    group, we keep it as its own level).  Catalyst still plans it as an
    equi-join, so AQE may broadcast ``agg`` when its measured size is small
    and splits skewed partitions of ``df`` when it is not.
    """
    keys = list(keys)
    tmp = {k: f"__key_{i}" for i, k in enumerate(keys)}
    right = agg.withColumnsRenamed(tmp)
    cond = [df[k].eqNullSafe(right[tmp[k]]) for k in keys]
    return df.join(right, cond, how).drop(*tmp.values())
