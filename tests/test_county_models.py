"""Imputed census counts against known ones that the test hides."""

import os

import pandas as pd
from pyspark.sql import functions as F

from tessera.plans.county_models import county_adults_imputation, impute_by_model
from tessera.sources.tables import read_table
from tests.conftest import data_root


def test_hidden_counts_are_predicted_better_than_by_the_median(spark):
    counties = read_table(spark, os.path.join(data_root(), "sf0.1"), "counties").where("adults_2020 IS NOT NULL AND adults_2021 IS NOT NULL")
    hidden = F.col("cfips") % 5 == 1
    rows = counties.select("cfips", "lat", "lng", "adults_2020", F.col("adults_2021").alias("true"), F.when(~hidden, F.col("adults_2021")).alias("adults_2021")).cache()
    found = impute_by_model(rows, "adults_2021", ["adults_2020", "lat", "lng"]).toPandas()
    known = rows.toPandas().adults_2021.notna()
    assert 0 < (~known).sum() < known.sum() and found.adults_2021.notna().all() and list(found.columns) == rows.columns
    of_hidden = found[found.cfips.isin(rows.where("adults_2021 IS NULL").toPandas().cfips)]
    error = (of_hidden.adults_2021 - of_hidden.true).abs().median()
    assert error < 0.3 * (of_hidden.true - rows.toPandas().adults_2021.median()).abs().median()


def test_known_counts_stay_and_none_is_missing(spark):
    data_dir = os.path.join(data_root(), "odd")
    before = read_table(spark, data_dir, "counties").toPandas().set_index("cfips")
    after = county_adults_imputation(spark, data_dir).toPandas().set_index("cfips").loc[before.index]
    for year in ("adults_2020", "adults_2021"):
        known = before[year].notna()
        assert (after[year][known] == before[year][known]).all() and (after[year] >= 0).all() and not pd.isna(after[year]).any()


def test_rows_without_any_count_are_filled_from_the_place(spark, tmp_path):
    # Made-up counties: the west is small, the east large.
    rows = [(k, 30.0 + k % 5, -120.0 if k % 2 else -80.0, None if k < 4 else 1000 if k % 2 else 9000, None if k < 4 else 1100 if k % 2 else 9900) for k in range(60)]
    spark.createDataFrame(rows, "cfips bigint, lat double, lng double, adults_2020 bigint, adults_2021 bigint").write.parquet(str(tmp_path / "counties.parquet"))
    found = {r.cfips: tuple(r)[1:] for r in county_adults_imputation(spark, str(tmp_path)).collect()}
    assert all(abs(found[k][0] - (1000 if k % 2 else 9000)) < 500 and abs(found[k][1] - (1100 if k % 2 else 9900)) < 500 for k in range(4))
