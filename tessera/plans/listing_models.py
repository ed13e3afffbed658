"""Prices of unpriced listings: a factorization machine on hashed categories and text.

All features of a listing are hashed into one space of fixed size, so the model does not
grow with the words and brands of the catalogue, and a listing is encoded where it
lies, without a shuffle.  What is learnt from priced listings (kept category values, slots
in use, mean and model) is saved, and the same state prices a table or a stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import FMRegressionModel, FMRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera.functions.text import adjacent_pairs, ascii_alnum_tokens
from tessera.operators.splits import holdout_split
from tessera.operators.stats import exact_quantiles
from tessera.operators.vectors import VECTOR, sparse_vectors
from tessera.plans.listings import (CAPS, LEVELS, MISSING, STOP_WORDS, apply_caps, category_levels, fill_missing, fit_caps, is_training,
                                    listings, price_tag)
from tessera.session import cut_lineage, gathered, spread
from tessera.sources.saved import saved
from tessera.sources.submissions import submitted

#: Places in the feature space.
SLOTS = 1 << 18

#: A slot is used when at least this many training listings fill it.
MIN_LISTINGS = 2

#: Weight of a word and of a pair of words in a name.
WORD_WEIGHT, PAIR_WEIGHT = 1.5, 1.0

SLOT_COLUMNS = ["words", "pairs", "terms", "fields"]


def slots_of(kind: str, values: Column) -> Column:
    return F.transform(values, lambda v: F.pmod(F.xxhash64(F.lit(kind), v), F.lit(SLOTS)).cast("int"))


def with_levels(df: DataFrame) -> DataFrame:
    """Filled listings with category levels, null levels as the placeholder."""
    return category_levels(fill_missing(df)).withColumns({c: F.coalesce(F.get(F.split("category_name", "/", 3), k), F.lit(MISSING)) for k, c in enumerate(LEVELS)})


def slot_lists(df: DataFrame, caps: DataFrame) -> DataFrame:
    """(train_id, price, words, pairs, terms, fields): where the parts of each listing lie in the feature space."""
    rows = apply_caps(with_levels(df), caps, list(CAPS))
    name, text = (ascii_alnum_tokens(F.col(c), STOP_WORDS) for c in ("name", "item_description"))
    fields = F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in ("item_condition_id", "shipping", *CAPS)],
                     F.concat(F.lit("price_tag="), price_tag(rows).cast("string")))
    return rows.select("train_id", "price", slots_of("name", name).alias("words"), slots_of("name", adjacent_pairs(name)).alias("pairs"),
                       slots_of("text", F.concat(text, adjacent_pairs(text))).alias("terms"), slots_of("field", fields).alias("fields"))


def weights_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row * SLOTS + slot of every feature of a batch, in rising order, and its weight.

    Words, pairs and fields count once however often they occur; terms of the
    description count as often as they occur, over the root of their summed squares.
    """
    places, weights = [], []
    for name, weight in zip(SLOT_COLUMNS, (WORD_WEIGHT, PAIR_WEIGHT, None, 1.0)):
        lists = batch.column(name)
        row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        place, count = np.unique(row * SLOTS + lists.flatten().to_numpy(), return_counts=True)
        if weight is None:
            norm = np.sqrt(np.bincount(place // SLOTS, count ** 2, batch.num_rows))
            weights.append(count / norm[place // SLOTS])
        else:
            weights.append(np.full(len(place), weight))
        places.append(place)
    place, at = np.unique(np.concatenate(places), return_inverse=True)
    return place, np.bincount(at, np.concatenate(weights), len(place))


def encoded(lists: DataFrame, used: np.ndarray) -> DataFrame:
    """(train_id, price, features) from slot lists; features are numbered within the slots marked in ``used``."""
    number, size = np.cumsum(used) - 1, int(used.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, weight = weights_of(batch)
            kept = used[place % SLOTS]
            place, weight = place[kept], weight[kept]
            ends = np.searchsorted(place, np.arange(1, batch.num_rows) * SLOTS)
            vectors = sparse_vectors(np.split(number[place % SLOTS], ends), np.split(weight, ends), size)
            yield pa.RecordBatch.from_arrays([batch.column("train_id"), batch.column("price"), vectors.slice(0, batch.num_rows)], ["train_id", "price", "features"])

    return lists.mapInArrow(run, StructType([lists.schema["train_id"], lists.schema["price"], StructField("features", VECTOR)]))


@dataclass
class PriceModel:
    """What was learnt from priced listings: kept category values, used slots, mean log price and the model."""

    caps: DataFrame
    used: np.ndarray
    mean: float
    model: FMRegressionModel

    def price(self, df: DataFrame) -> DataFrame:
        """(train_id, prediction) for every listing of a table or a stream."""
        scored = self.model.transform(encoded(slot_lists(df, self.caps), self.used))
        return scored.select("train_id", F.greatest(F.expm1(F.col("prediction") + self.mean), F.lit(0.0)).alias("prediction"))


def fit_price_model(train: DataFrame, folder: str) -> None:
    """Learn from priced listings and write the state under ``folder``."""
    spark = train.sparkSession
    fit_caps(with_levels(train), CAPS).write.parquet(f"{folder}/caps")
    lists = cut_lineage(slot_lists(train, spark.read.parquet(f"{folder}/caps")))
    each = lists.select(F.explode(F.array_distinct(F.concat(*SLOT_COLUMNS))).alias("slot"))
    each.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_LISTINGS).select("slot").write.parquet(f"{folder}/slots")
    lists.agg(F.avg(F.log1p("price")).alias("mean")).write.parquet(f"{folder}/mean")
    mean = spark.read.parquet(f"{folder}/mean").first()["mean"]
    rows = cut_lineage(spread(encoded(lists, used_slots(spark, folder))).withColumn("label", F.log1p("price") - mean))
    FMRegressor(factorSize=4, maxIter=40, stepSize=0.003, regParam=0.1, initStd=0.01, solver="adamW", seed=7).fit(gathered(rows)).save(f"{folder}/model")


def used_slots(spark: SparkSession, folder: str) -> np.ndarray:
    """Marks of the slots in use; at most ``SLOTS`` numbers reach the driver."""
    used = np.zeros(SLOTS, bool)
    used[[r.slot for r in spark.read.parquet(f"{folder}/slots").collect()]] = True
    return used


def load_price_model(spark: SparkSession, folder: str) -> PriceModel:
    return PriceModel(spark.read.parquet(f"{folder}/caps"), used_slots(spark, folder), spark.read.parquet(f"{folder}/mean").first()["mean"],
                      FMRegressionModel.load(f"{folder}/model"))


def saved_price_model(spark: SparkSession, data_dir: str) -> str:
    """The folder of the saved model for this listing table; fitted when there is none yet."""
    rows = listings(spark, data_dir)
    return saved(spark, "price-model", [rows], lambda folder: fit_price_model(rows.where(is_training()), folder))


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted price of every unpriced listing; also written as a submission."""
    found = load_price_model(spark, saved_price_model(spark, data_dir)).price(listings(spark, data_dir).where("price IS NULL"))
    return submitted(found.withColumnRenamed("prediction", "price"), "listing-prices")


def listing_price_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared log error on a tenth of the priced listings: of a model fitted on the others, and of their median price."""
    rows = listings(spark, data_dir)
    parts = cut_lineage(holdout_split(rows.where(is_training()), "train_id"))
    folder = saved(spark, "price-holdout", [rows], lambda path: fit_price_model(parts.where("NOT in_holdout"), path))
    held = parts.where("in_holdout").select("train_id", "price")
    found = held.join(load_price_model(spark, folder).price(parts.where("in_holdout")), "train_id")
    median = exact_quantiles(parts.where("NOT in_holdout"), "price", {"median": 0.5})
    error = lambda c: F.sqrt(F.avg(F.pow(F.log1p(c) - F.log1p("price"), 2)))
    return found.crossJoin(F.broadcast(median)).agg(F.count(F.lit(1)).alias("listings"), error("prediction").alias("rmsle_model"), error("median").alias("rmsle_median"))
