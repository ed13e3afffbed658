"""Streaming jobs: running click counts, panel upserts and pet file ingest.

Each job reads its source with a declared schema through ``readStream``,
keeps its progress in a checkpoint folder, and writes a ``KeyedTable``; a
stop and restart from the same checkpoint neither loses nor repeats rows.
``trigger_once=True`` processes what is available and stops (batch-style
scheduling of the same code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.functions.dates import epoch_seconds, hour_start
from tessera.plans.listing_models import load_price_model
from tessera.plans.pet_files import METADATA_SCHEMA, SENTIMENT_SCHEMA, catalogue
from tessera.sources.tables import schema_of
from tessera.streaming.keyed_table import KeyedTable

CLICK_COUNTS_DDL = "ip bigint, hour_start timestamp_ntz, clicks bigint, installs bigint, last_click timestamp_ntz"


def _start(stream, checkpoint: str, trigger_once: bool, fn) -> StreamingQuery:
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime="30 seconds")
    return w.outputMode("update").start()


def click_counts_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["ip", "hour_start"], StructType.fromDDL(CLICK_COUNTS_DDL))


def start_click_counts(spark: SparkSession, source: str, table: str, checkpoint: str, lateness: str = "6 hours",
                       max_files_per_trigger: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Running clicks, installs and latest click per (ip, hour) over a click-log stream.

    The watermark keeps each hour's state until the stream's newest click is
    ``lateness`` past it, so rows up to that late are counted in their own
    hour; older state is dropped, which bounds the state store.
    """
    reader = spark.readStream.schema(schema_of("click_log"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    clicks = reader.parquet(source)
    clicks = clicks.withColumns({"__event": F.timestamp_seconds(epoch_seconds("click_time")),
                                 "hour_start": hour_start("click_time")})
    counts = (clicks.withWatermark("__event", lateness)
              .groupBy("ip", F.window("__event", "1 hour"), "hour_start")
              .agg(F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("is_attributed") == 1).alias("installs"),
                   F.max("click_time").alias("last_click")))
    out = click_counts_table(table)
    return _start(counts, checkpoint, trigger_once, lambda df, bid: out.write_batch(df, bid))


def panel_table(path: str) -> KeyedTable:
    # A row with a density beats one without; otherwise the later arrival wins.
    return KeyedTable(path, ["row_id"], schema_of("county_months"),
                      priority=[F.col("microbusiness_density").isNotNull()])


def start_panel_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Merge arriving county-month rows into a panel table keyed by row_id."""
    reader = spark.readStream.schema(schema_of("county_months"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    out = panel_table(table)
    w = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, bid: out.write_batch(df, bid))
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime="30 seconds")
    return w.start()


FILE_DDL = "path string, kind string, pet_id string, photo_no int, status string, known_pet boolean, body string"


def fields(ddl: str) -> str:
    """Column declarations as the fields of a struct."""
    return StructType.fromDDL(ddl).simpleString()[len("struct<"):-1]


def parsed(cat: DataFrame) -> DataFrame:
    """Catalogued files with their documents, each in the column of its kind; null where a file does not parse."""
    of_kind = lambda kind, schema: F.when((F.col("kind") == kind) & (F.col("status") == "ok"), F.from_json("body", schema))
    return cat.withColumns({"sentiment": of_kind("sentiment", SENTIMENT_SCHEMA), "metadata": of_kind("metadata", METADATA_SCHEMA)})


def file_tables(path: str) -> tuple[KeyedTable, KeyedTable]:
    docs = KeyedTable(f"{path}/documents", ["path"], StructType.fromDDL(f"{FILE_DDL}, sentiment struct<{fields(SENTIMENT_SCHEMA)}>, metadata struct<{fields(METADATA_SCHEMA)}>"))
    bad = KeyedTable(f"{path}/quarantine", ["path"], StructType.fromDDL(FILE_DDL))
    return docs, bad


def start_file_ingest(spark: SparkSession, source: str, pets: DataFrame, tables: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Store arriving pet JSON files parsed, by path; files that do not parse also go to quarantine."""
    reader = spark.readStream.schema(schema_of("pet_files"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(source)
    docs, bad = file_tables(tables)

    def ingest(df: DataFrame, bid: int) -> None:
        cat = catalogue(df, pets).persist()
        docs.write_batch(parsed(cat), bid)
        bad.write_batch(cat.where(F.col("status") != "ok"), bid)
        cat.unpersist()

    w = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime="30 seconds")
    return w.start()


def start_price_scoring(spark: SparkSession, source: str, model: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Append the price of every unpriced listing that arrives to a Parquet table, by the saved model in folder ``model``.

    Each listing is priced on its own, so the size of a batch changes nothing, and the
    file sink takes every batch once, also after a restart.
    """
    reader = spark.readStream.schema(schema_of("listings"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    unpriced = reader.parquet(source).where("price IS NULL")
    priced = load_price_model(spark, model).price(unpriced).withColumnRenamed("prediction", "price")
    w = priced.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime="30 seconds")
    return w.outputMode("append").start()
