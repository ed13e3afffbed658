"""Streaming jobs run to completion over a table folder, returning their final keyed result.

Each run takes fresh output and checkpoint folders under the session's
shared checkpoint directory, processes everything available, and reads the
resolved table back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.listing_models import saved_price_model
from tessera.session import scratch_path
from tessera.sources.tables import read_table
from tessera.streaming import jobs


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly one table file (stream sources take folders or globs)."""
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def click_streaming_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running click and install counts per ip and hour after the whole log has streamed in."""
    root = scratch_path(spark, "click_streaming_counts")
    q = jobs.start_click_counts(spark, table_glob(data_dir, "click_log"), f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return jobs.click_counts_table(f"{root}/table").read(spark)


def panel_month_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """County months merged into a panel keyed by row_id, one current row per key."""
    root = scratch_path(spark, "panel_month_upsert")
    q = jobs.start_panel_upsert(spark, table_glob(data_dir, "county_months"), f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return jobs.panel_table(f"{root}/table").read(spark)


def pet_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pet JSON files ingested as a stream: one catalogue row per distinct path."""
    root = scratch_path(spark, "pet_file_ingest")
    pets = read_table(spark, data_dir, "pets")
    q = jobs.start_file_ingest(spark, table_glob(data_dir, "pet_files"), pets, f"{root}/tables", f"{root}/checkpoint")
    q.awaitTermination()
    docs, _ = jobs.file_tables(f"{root}/tables")
    return docs.read(spark).select("path", "kind", "pet_id", "photo_no", "status", "known_pet")


def quarantined_files(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.file_tables(tables)[1].read(spark).select("path", "status", F.col("body"))


def listing_incremental_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of unpriced listings that arrive as a stream, by the saved encoders and price model."""
    root = scratch_path(spark, "listing_incremental_scoring")
    q = jobs.start_price_scoring(spark, table_glob(data_dir, "listings"), saved_price_model(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.schema("train_id bigint, price double").parquet(f"{root}/table")
