"""A keyed result table fed by micro-batches, exactly once without a table format.

Each micro-batch is written to its own folder ``_batch=<id>``, overwriting
that folder only; a replayed batch (after a restart from the checkpoint)
therefore rewrites the same rows instead of adding them.  Readers resolve
the current row per key: the row with the highest priority, then the latest
batch.  Writes are appends of the changed keys only, so a batch costs what it
changes, not the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class KeyedTable:
    def __init__(self, path: str, keys: Sequence[str], schema: StructType,
                 priority: Sequence[Column] = ()):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.priority = list(priority)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows; idempotent per batch id."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/_batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row per key."""
        with_batch = StructType([*self.schema.fields, StructField("_batch", LongType())])
        try:
            raw = spark.read.schema(with_batch).parquet(self.path)
        except Exception as err:  # no batch written yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return spark.createDataFrame([], self.schema)
            raise
        cols = [c for c in self.schema.fieldNames() if c not in self.keys]
        rank = F.struct(*[p.alias(f"__p{i}") for i, p in enumerate(self.priority)], F.col("_batch").alias("__b"))
        best = raw.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), rank).alias("__row"))
        return best.select(*self.keys, *[F.col(f"__row.{c}").alias(c) for c in cols]) \
            .select(*self.schema.fieldNames())
