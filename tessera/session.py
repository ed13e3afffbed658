"""Session-level helpers: recommended settings and lineage cutting.

Lineage is cut with reliable checkpoints written to the shared folder the
cluster names in ``spark.checkpoint.dir``.  The library never invents a
machine-local folder: if the session has no checkpoint directory, the
warehouse directory (shared storage on a cluster) is used as the parent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions, and turn joins into broadcasts only when the measured
    # size of the small side is below the broadcast threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Zone-free arithmetic on timestamps.
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options the library's plans are designed for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session, set from configuration if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint directory for tables a job writes."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint so later plans start from it.

    Used before a result is read twice with a partition-dependent step between
    (global ranks), and between rounds of iterative jobs so plans stay small.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt to all tasks, for work that is heavy even on a small table; those with equal ``keys`` stay together."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def gathered(rows: DataFrame) -> DataFrame:
    """``rows`` in at most one partition per core, for fits in many steps.

    At every step each partition sends statistics as large as the model, so more
    partitions than cores add traffic and no speed.
    """
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
