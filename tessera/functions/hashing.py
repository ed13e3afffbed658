"""Stable hashing.

``stable_hash`` is the first 15 hex digits of the MD5 of a UTF-8 text, read as
a non-negative 60-bit integer.  Unlike ``rand`` or ``randomSplit`` it depends
only on the value, never on partitioning or row order, so folds, samples and
hashed features repeat across runs and clusters.  DuckDB computes the same
number as ``('0x' || substr(md5(s), 1, 15))::BIGINT``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column) -> Column:
    """Integer of the first 15 hex digits of ``md5(text)``; null stays null."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def stable_hash(*cols: Column | str, seed: int | str | None = None) -> Column:
    """Hash of the seed and the columns joined with '|' (nulls as empty text)."""
    parts = [F.lit(str(seed))] if seed is not None else []
    parts += [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(""))
              for c in cols]
    return md5_prefix_int(F.concat_ws("|", *parts))


def hash_bucket(text: Column, buckets: int) -> Column:
    """Bucket in [0, buckets) of a text by its stable hash; null stays null."""
    return F.pmod(md5_prefix_int(text), F.lit(buckets))
