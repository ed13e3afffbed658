"""County business density next month: boosted growth on lagged features, its backtest and the forecast.

A model predicts the relative growth from one month to the next.  Counties with few
businesses keep their last value, since their growth is mostly noise.  Repair of level
shifts, autocorrelations and the last activity look at a whole series, so the backtest
computes them anew for every origin from the months up to it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.out_of_fold import fit_each
from tessera.operators.timeseries import smape
from tessera.plans.panel import (LAG_COLUMNS, LAST_OBSERVED_STEP, ROT_COLUMNS, add_lag_features, autocorrelations, build_complete_grid,
                                 growth_targets, last_active, panel_naive_backtest, panel_rows, repaired_series, rotated_coordinates)
from tessera.session import cut_lineage, gathered
from tessera.sources.submissions import submitted
from tessera.sources.tables import read_table

#: A county's growth is modelled when its last activity is above this.
MIN_ACTIVE = 140

#: Limits of the growth to learn, for the forecast and in the backtest.
GROWTH, BACKTEST_GROWTH = (-0.0044, 0.0046), (-0.0043, 0.0045)

ORIGINS = range(30, 40)

ACF_COLUMNS = [f"acf_lag_{k}" for k in range(1, 6)]
FEATURES = ["repaired", *LAG_COLUMNS, *ACF_COLUMNS, "lat", "lng", *ROT_COLUMNS]

#: Value of a missing feature; apart from all others.
ABSENT = -1e6


def growth_rows(grid: DataFrame, counties: DataFrame, last: int, limits: tuple[float, float]) -> DataFrame:
    """(cfips, step, target_clipped, last_active, density, features...) from the months up to step ``last`` alone."""
    known = grid.where(F.col("step") <= last)
    series = repaired_series(known)
    rows = growth_targets(add_lag_features(series), *limits)
    end = series.where(F.col("step") == last).select("cfips", F.col("density").alias("last_density"))
    places = rotated_coordinates(counties.select("cfips", "lat", "lng"))
    joined = (rows.join(autocorrelations(series), "cfips", "left").join(last_active(known), "cfips", "left")
              .join(end, "cfips", "left").join(places, "cfips", "left"))
    return joined.select("cfips", "step", "target_clipped", "last_active", "last_density", *[F.coalesce(F.col(c).cast("double"), F.lit(ABSENT)).alias(c) for c in FEATURES])


def growth_model(train: DataFrame) -> PipelineModel:
    """Boosted trees on the clipped growth, which no single odd month can pull far."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GBTRegressor(featuresCol="features", labelCol="target_clipped", predictionCol="growth",
                         maxIter=20, maxDepth=4, stepSize=0.1, maxBins=128, seed=7).fit(gathered(assembler.transform(train)))
    return PipelineModel([assembler, model])


def modelled(density: str = "last_density") -> Column:
    return F.coalesce((F.col("last_active") > MIN_ACTIVE) & (F.col(density) > 0), F.lit(False))


def next_densities(grid: DataFrame, counties: DataFrame, last: int, limits: tuple[float, float]) -> DataFrame:
    """(cfips, last_density, forecast): density after step ``last``, from a model fitted on earlier growth.

    Counties below the activity limit, and all when nothing can be learnt, keep their last density.
    """
    rows = cut_lineage(growth_rows(grid, counties, last, limits).where("step >= 1"))
    train = rows.where((F.col("step") < last) & F.col("target_clipped").isNotNull() & modelled())
    now = rows.where(F.col("step") == last)
    scored = now.withColumn("growth", F.lit(0.0)) if train.isEmpty() else growth_model(train).transform(now)
    return scored.select("cfips", "last_density", F.when(modelled(), F.col("last_density") * (1 + F.col("growth"))).otherwise(F.col("last_density")).alias("forecast"))


def clean_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(build_complete_grid(panel_rows(spark, data_dir), spark))


def microbusiness_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of every open month: one forecast per county, restated from the 2020 to the 2021 census; also written as a submission."""
    counties = read_table(spark, data_dir, "counties")
    ahead = next_densities(clean_grid(spark, data_dir), counties, LAST_OBSERVED_STEP, GROWTH)
    restated = F.when(F.col("adults_2021") != 0, F.col("forecast") * F.col("adults_2020") / F.col("adults_2021"))
    wanted = panel_rows(spark, data_dir).where("microbusiness_density IS NULL").select("row_id", "cfips")
    result = (wanted.join(ahead, "cfips", "left").join(counties.select("cfips", "adults_2020", "adults_2021"), "cfips", "left")
              .select("row_id", F.coalesce(restated, "forecast").alias("microbusiness_density")))
    return submitted(result, "microbusiness-density")


def panel_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMAPE of the growth model and of the last value at ten origins; no fit sees a month after its origin."""
    grid, counties = clean_grid(spark, data_dir), read_table(spark, data_dir, "counties")
    truth = cut_lineage(repaired_series(grid))
    base = truth.select("cfips", "step", "repaired")

    def errors(origin: int) -> DataFrame:
        ahead = next_densities(grid, counties, origin, BACKTEST_GROWTH)
        # The model's growth applies to the series that forecasts are held against.
        growth = ahead.select("cfips", F.coalesce(F.try_divide("forecast", "last_density"), F.lit(1.0)).alias("factor"))
        now = base.where(F.col("step") == origin).select("cfips", F.col("repaired").alias("now"))
        then = base.where(F.col("step") == origin + 1).select("cfips", F.col("repaired").alias("then"))
        both = now.join(then, "cfips").join(growth, "cfips", "left")
        return cut_lineage(both.agg(F.lit(origin).alias("origin"), F.avg(smape(F.col("then"), F.col("now") * F.coalesce("factor", F.lit(1.0)))).alias("smape_model")))

    scored = fit_each(spark, errors, ORIGINS)
    result = scored[0]
    for one in scored[1:]:
        result = result.union(one)
    last = panel_naive_backtest(spark, data_dir, ORIGINS).withColumnRenamed("smape", "smape_last_value")
    return (result.join(last, "origin").select("origin", "counties", "smape_model", "smape_last_value", (F.col("smape_last_value") - F.col("smape_model")).alias("gain")))
