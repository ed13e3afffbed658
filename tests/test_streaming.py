"""Streaming jobs: batch-equivalence, independence of batch sizes, and restart without double counting."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tessera.sources.tables import read_table
from tessera.streaming import jobs
from tests.conftest import data_root


def split_files(src: str, out: str, parts: int, start: int = 0):
    """Write a table as ``parts`` files in its row (arrival) order."""
    table = pq.read_table(src)
    os.makedirs(out, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        chunk = table.slice(i * size, size)
        if chunk.num_rows:
            pq.write_table(chunk, os.path.join(out, f"part-{start + i:04d}.parquet"))


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("parts", [1, 4])
def test_click_counts_equal_batch(spark, parts):
    d = os.path.join(data_root(), "sf0.01")
    work = tempfile.mkdtemp(prefix="stream-test-")
    split_files(os.path.join(d, "click_log.parquet"), f"{work}/src", parts)
    q = jobs.start_click_counts(spark, f"{work}/src", f"{work}/table", f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = jobs.click_counts_table(f"{work}/table").read(spark)
    log = read_table(spark, d, "click_log")
    want = log.groupBy("ip", F.date_trunc("hour", "click_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("is_attributed") == 1).alias("installs"),
        F.max("click_time").alias("last_click"))
    cols = ["ip", "hour_start", "clicks", "installs", "last_click"]
    assert rows(got, cols) == rows(want, cols)


def test_restart_does_not_double_count(spark):
    d = os.path.join(data_root(), "sf0.01")
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(d, "county_months.parquet")
    raw = pq.read_table(src)
    half = raw.num_rows // 2
    os.makedirs(f"{work}/src")
    pq.write_table(raw.slice(0, half), f"{work}/src/a.parquet")
    jobs.start_panel_upsert(spark, f"{work}/src", f"{work}/t", f"{work}/c").awaitTermination()
    pq.write_table(raw.slice(half), f"{work}/src/b.parquet")
    jobs.start_panel_upsert(spark, f"{work}/src", f"{work}/t", f"{work}/c").awaitTermination()
    jobs.start_panel_upsert(spark, f"{work}/src", f"{work}/t", f"{work}/c").awaitTermination()
    got = jobs.panel_table(f"{work}/t").read(spark)
    want = read_table(spark, d, "county_months").distinct()
    assert got.count() == want.count() == got.select("row_id").distinct().count()
    assert rows(got, got.columns) == rows(want.select(*got.columns), got.columns)


def test_null_density_never_replaces(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    t = jobs.panel_table(f"{work}/t")
    cols = "row_id string, cfips bigint, county string, state string, first_day_of_month date, " \
           "microbusiness_density double, active bigint"
    # Made-up rows for one key arriving twice: first with a density, then without.
    import datetime as dt
    day = dt.date(2023, 1, 1)
    t.write_batch(spark.createDataFrame([("1_2023-01-01", 1, "c", "s", day, 2.0, 5)], cols), 0)
    t.write_batch(spark.createDataFrame([("1_2023-01-01", 1, "c", "s", day, None, None)], cols), 1)
    t.write_batch(spark.createDataFrame([("1_2023-01-01", 1, "c", "s", day, None, None)], cols), 1)
    got = t.read(spark).collect()
    assert len(got) == 1 and got[0].microbusiness_density == 2.0
