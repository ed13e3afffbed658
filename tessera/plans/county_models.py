"""Missing census counts of adults, estimated from what else is known about a county."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage, gathered
from tessera.sources.tables import read_table


def impute_by_model(df: DataFrame, col: str, predictors: list[str], trees: int = 50) -> DataFrame:
    """``df`` with the missing values of ``col`` predicted by a random forest and cut to whole numbers.

    The forest learns from rows with a value and all predictors, and fills rows
    that have all predictors; known values and other rows stay as they are.
    """
    assembler = VectorAssembler(inputCols=predictors, outputCol="__features", handleInvalid="keep")
    complete = F.lit(True)
    for p in predictors:
        complete &= F.col(p).isNotNull()
    train = assembler.transform(df.where(complete & F.col(col).isNotNull()).withColumn("__label", F.col(col).cast("double")))
    if train.isEmpty():
        return df
    forest = RandomForestRegressor(featuresCol="__features", labelCol="__label", predictionCol="__guess", numTrees=trees, maxDepth=10, maxBins=256,
                                   featureSubsetStrategy="all", seed=7).fit(gathered(train))
    guess = F.when(complete, F.col("__guess")).cast(df.schema[col].dataType)
    return forest.transform(assembler.transform(df)).withColumn(col, F.coalesce(col, guess)).drop("__features", "__guess")


def county_adults_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both census counts of every county: from the other count and the place, or from the place alone where both are missing."""
    counties = cut_lineage(read_table(spark, data_dir, "counties").select("cfips", "lat", "lng", "adults_2020", "adults_2021"))
    years = ("adults_2020", "adults_2021")
    filled = counties
    for col, other in (years, years[::-1]):
        # The other count is read as it was, so one estimate never rests on another.
        known = counties.select("cfips", F.col(other).alias("__other"))
        filled = impute_by_model(filled.join(known, "cfips"), col, ["__other", "lat", "lng"]).drop("__other")
    for col in years:
        filled = impute_by_model(filled, col, ["lat", "lng"])
    return filled.select("cfips", *years)
