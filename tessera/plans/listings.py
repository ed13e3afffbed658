"""Marketplace listing jobs: missing-value defaults, category levels, caps, codes, hashed terms, price profiles.

Encoders (caps, codes, kept hash buckets) are fitted on training rows
(price >= 3) only and applied unchanged to every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_prefix_int
from tessera.functions.text import adjacent_pairs, ascii_alnum_tokens
from tessera.operators.keys import attach_by_keys
from tessera.operators.ranking import global_row_number
from tessera.operators.stats import box_stats, describe, equal_width_histogram, exact_quantiles, gaussian_kde
from tessera.operators.topk import top_k_per_group
from tessera.session import spread
from tessera.sources.tables import read_table

MISSING = "missing"
MIN_TRAIN_PRICE = 3.0
# Words dropped from listing names and descriptions before hashing.
STOP_WORDS = ["the", "and", "for", "with", "this", "that", "you", "are", "is", "in", "of", "to", "it", "on"]
LEVELS = ["main_cat", "subcat1", "subcat2"]
DEFAULTS = {"name": MISSING, "category_name": "missing/missing/missing", "brand_name": MISSING,
            "shipping": 1, "item_condition_id": 1, "item_description": "No description yet"}


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def fill_missing(df: DataFrame) -> DataFrame:
    """Fixed defaults for missing listing fields; price is left as it is."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in DEFAULTS.items()})


def is_training(price: str = "price") -> Column:
    return F.col(price) >= MIN_TRAIN_PRICE


def listing_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with missing fields replaced by fixed defaults."""
    return fill_missing(listings(spark, data_dir))


def category_levels(df: DataFrame, col: str = "category_name") -> DataFrame:
    """main_cat before the first '/', subcat1 up to the second, subcat2 the remainder."""
    parts = F.split(F.col(col), "/", 3)
    return df.withColumns({"main_cat": F.get(parts, 0), "subcat1": F.get(parts, 1), "subcat2": F.get(parts, 2)})


def listing_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's category path split into main category, sub-category and remainder."""
    return category_levels(fill_missing(listings(spark, data_dir))).select("train_id", *LEVELS)


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled listings with category levels, null levels as the placeholder."""
    df = category_levels(fill_missing(listings(spark, data_dir)))
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(MISSING)) for c in LEVELS})


def fit_caps(train: DataFrame, limits: dict[str, int]) -> DataFrame:
    """(column, value) pairs kept: the most frequent values per column, placeholder excluded."""
    long = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                            for c in limits])).alias("cv")).select("cv.*")
    counts = long.where(F.col("value") != MISSING).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    k = max(limits.values())
    top = top_k_per_group(counts, ["column"], [F.col("n").desc(), F.col("value").asc()], k, salt_on=["value"])
    limit = F.create_map(*[F.lit(x) for kv in limits.items() for x in kv])
    return top.where(F.col("rank") <= F.element_at(limit, F.col("column"))).select("column", "value")


def apply_caps(df: DataFrame, kept: DataFrame, cols) -> DataFrame:
    """Replace values that are not kept by the placeholder.  ``kept`` is bounded by the caps."""
    for c in cols:
        k = F.broadcast(kept.where(F.col("column") == c).select(F.col("value").alias(f"__keep_{c}")))
        df = df.join(k, df[c] == k[f"__keep_{c}"], "left") \
               .withColumn(c, F.when(F.col(f"__keep_{c}").isNotNull(), F.col(c)).otherwise(F.lit(MISSING))) \
               .drop(f"__keep_{c}")
    return df


CAPS = {"brand_name": 4000, "main_cat": 1250, "subcat1": 1250, "subcat2": 1250}


def listing_cap_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands and category levels capped to their most frequent training values."""
    df = prepared(spark, data_dir)
    kept = fit_caps(df.where(is_training()), CAPS)
    return apply_caps(df, kept, list(CAPS)).select("train_id", "brand_name", *LEVELS)


def price_tag(df: DataFrame) -> Column:
    text = F.concat(F.col("name"), F.lit(": "), F.col("item_description"))
    return F.array_contains(F.split(text, " "), "[rm]").cast("int")


def listing_price_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the listing text carries the removed-price marker token."""
    df = fill_missing(listings(spark, data_dir))
    return df.select("train_id", price_tag(df).alias("price_tag"))


def hashed_terms(df: DataFrame, col: str, bits: int) -> DataFrame:
    """(train_id, bucket, order) of every unigram (order 1) and adjacent pair (order 2) of ``col``."""
    # The tokens are used several times: as a column of their own they are made once a row.
    df = df.select("train_id", is_training().alias("__train"), ascii_alnum_tokens(F.col(col), STOP_WORDS).alias("__tokens"))
    toks = F.col("__tokens")
    grams = F.concat(F.transform(toks, lambda t: F.struct(t.alias("g"), F.lit(1).alias("o"))),
                     F.transform(adjacent_pairs(toks), lambda t: F.struct(t.alias("g"), F.lit(2).alias("o"))))
    ex = df.select("train_id", "__train", F.explode(grams).alias("t"))
    return ex.select("train_id", "__train", F.pmod(md5_prefix_int(F.col("t.g")), F.lit(1 << bits)).alias("bucket"),
                     F.col("t.o").alias("o"))


def keep_supported(features: DataFrame, train: DataFrame, min_rows: int = 2) -> DataFrame:
    """Keep buckets that are non-zero in at least ``min_rows`` training rows; ``train`` has one row per listing and bucket."""
    support = train.where("__train").groupBy("bucket") \
        .agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") >= min_rows).select("bucket")
    return features.join(support, "bucket")


def name_term_features(df: DataFrame) -> DataFrame:
    terms = hashed_terms(df, "name", 29)
    per = terms.groupBy("train_id", "bucket").agg(
        (F.max(F.when(F.col("o") == 1, 1.5).otherwise(0.0)) + F.max(F.when(F.col("o") == 2, 1.0).otherwise(0.0)))
        .alias("weight"), F.first("__train").alias("__train"))
    return keep_supported(per, per).select("train_id", "bucket", "weight")


def description_term_features(df: DataFrame) -> DataFrame:
    # A text is much smaller than its terms: texts are dealt out by listing, and their terms are counted where they arise.
    terms = hashed_terms(spread(df, "train_id"), "item_description", 28)
    # Windows over sorted terms hold one listing at a time; grouping would hold all terms of a task.
    # The terms of a bucket are equal in this order, so each of them gets the count of all.
    same_bucket = Window.partitionBy("train_id", "bucket").orderBy("bucket")
    terms = terms.withColumns({"raw": F.count(F.lit(1)).over(same_bucket), "__nth": F.row_number().over(same_bucket)})
    # Added up over a listing's terms, the counts of their buckets are the sum of squares over its buckets.
    norm = F.sqrt(F.sum("raw").over(Window.partitionBy("train_id")))
    per = terms.withColumn("weight", F.col("raw") / norm).where(F.col("__nth") == 1)
    return keep_supported(per, per).select("train_id", "bucket", "weight")


def listing_hashed_name_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary hashed word and word-pair features of listing names, without rare buckets."""
    return name_term_features(fill_missing(listings(spark, data_dir)))


def listing_hashed_description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted, row-normalised hashed word and word-pair features of descriptions, without rare buckets."""
    return description_term_features(fill_missing(listings(spark, data_dir)))


def fit_codes(train: DataFrame, cols) -> DataFrame:
    """(column, value, code): zero-based codes in ascending value order per column."""
    long = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                            for c in cols])).alias("cv")).select("cv.*").distinct()
    ranked = global_row_number(long, [F.col("value").asc()], "__r", by=["column"])
    return ranked.select("column", "value", (F.col("__r") - 1).cast("int").alias("code"))


def apply_codes(df: DataFrame, codes: DataFrame, cols) -> DataFrame:
    """Attach ``<col>_code``; unseen values take the code of the placeholder (null if it is unseen)."""
    for c in cols:
        table = codes.where(F.col("column") == c).select(F.col("value").alias(f"__v_{c}"),
                                                         F.col("code").alias(f"{c}_code"))
        fallback = table.where(F.col(f"__v_{c}") == MISSING).select(F.col(f"{c}_code").alias(f"__fb_{c}"))
        df = df.join(table, df[c] == table[f"__v_{c}"], "left").crossJoin(F.broadcast(fallback).unionByName(
            df.sparkSession.createDataFrame([(None,)], f"__fb_{c} int")).groupBy().agg(
            F.max(f"__fb_{c}").alias(f"__fb_{c}")))
        df = df.withColumn(f"{c}_code", F.coalesce(f"{c}_code", f"__fb_{c}")).drop(f"__v_{c}", f"__fb_{c}")
    return df


def listing_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based codes of category levels and brands in sorted training-value order."""
    df = prepared(spark, data_dir)
    cols = [*LEVELS, "brand_name"]
    codes = fit_codes(df.where(is_training()), cols)
    out = apply_codes(df, codes, cols)
    return out.select("train_id", "main_cat_code", "subcat1_code", "subcat2_code",
                      F.col("brand_name_code").alias("brand_code"))


def listing_price_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, RMSLE and MAE of a per-category median price prediction, overall and per condition."""
    df = prepared(spark, data_dir).where(is_training())
    med = exact_quantiles(df, "price", {"prediction": 0.5}, ["main_cat"])
    j = attach_by_keys(df, med, ["main_cat"])
    err = F.col("price") - F.col("prediction")
    lerr = F.log1p("price") - F.log1p("prediction")
    aggs = [F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"),
            F.sqrt(F.avg(lerr * lerr)).alias("rmsle"), F.avg(F.abs(err)).alias("mae")]
    per = j.groupBy("item_condition_id").agg(*aggs)
    overall = j.agg(*aggs).select(F.lit(None).cast("tinyint").alias("item_condition_id"), "*")
    return per.unionByName(overall)


def priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).where(F.col("price").isNotNull())


def listing_describe_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, quartiles and extremes of prices per item condition."""
    return describe(listings(spark, data_dir).where(F.col("price").isNotNull()), "price", ["item_condition_id"])


def listing_price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of prices per main category."""
    b = box_stats(priced(spark, data_dir), "price", ["main_cat"])
    return b.select("main_cat", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def listing_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per main category with a 95% normal-approximation interval."""
    g = priced(spark, data_dir).groupBy("main_cat").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean"), F.stddev_samp("price").alias("__s"))
    half = 1.96 * F.col("__s") / F.sqrt("n")
    ok = F.col("n") >= 2
    return g.select("main_cat", "n", "mean", F.when(ok, F.col("mean") - half).alias("low"),
                    F.when(ok, F.col("mean") + half).alias("high"))


def listing_price_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width bins of ln(1 + price) with their counts."""
    df = listings(spark, data_dir).where(F.col("price").isNotNull()).select(F.log1p("price").alias("lp"))
    return equal_width_histogram(df, "lp", bins)


def listing_price_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of ln(1 + price), per shipping value and over all rows."""
    df = listings(spark, data_dir).where(F.col("price").isNotNull()).select("shipping", F.log1p("price").alias("lp"))
    tagged = df.select(F.col("shipping").cast("int").alias("g"), "lp").unionByName(
        df.select(F.lit(-1).alias("g"), "lp"))
    k = gaussian_kde(tagged, "lp", "g", points)
    return k.select(F.when(F.col("g") >= 0, F.col("g")).cast("tinyint").alias("shipping"), "idx", "x", "density")


LISTING_DESCRIBE_PRICE_SQL = """
SELECT item_condition_id, count(price)::BIGINT AS count, avg(price) AS mean,
       CASE WHEN count(price) > 1 THEN stddev_samp(price) END AS std, min(price) AS min,
       quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q75, max(price) AS max
FROM listings WHERE price IS NOT NULL GROUP BY item_condition_id
"""

LISTING_PRICE_BOX_STATS_SQL = """
WITH l AS (SELECT coalesce(split_part(coalesce(category_name, 'missing/missing/missing'), '/', 1), 'missing') AS main_cat,
                  price FROM listings WHERE price IS NOT NULL),
q AS (SELECT main_cat, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM l GROUP BY main_cat)
SELECT main_cat, count(*)::BIGINT AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM l JOIN q USING (main_cat) GROUP BY main_cat
"""

LISTING_PRICE_INTERVALS_SQL = """
WITH l AS (SELECT coalesce(split_part(coalesce(category_name, 'missing/missing/missing'), '/', 1), 'missing') AS main_cat,
                  price FROM listings WHERE price IS NOT NULL)
SELECT main_cat, count(*)::BIGINT AS n, avg(price) AS mean,
       CASE WHEN count(*) >= 2 THEN avg(price) - 1.96 * stddev_samp(price) / sqrt(count(*)) END AS low,
       CASE WHEN count(*) >= 2 THEN avg(price) + 1.96 * stddev_samp(price) / sqrt(count(*)) END AS high
FROM l GROUP BY main_cat
"""

LISTING_FILL_MISSING_SQL = """
SELECT train_id, coalesce(name, 'missing') AS name, coalesce(item_condition_id, 1)::TINYINT AS item_condition_id,
       coalesce(category_name, 'missing/missing/missing') AS category_name,
       coalesce(brand_name, 'missing') AS brand_name, price, coalesce(shipping, 1)::TINYINT AS shipping,
       coalesce(item_description, 'No description yet') AS item_description
FROM listings
"""

LISTING_PRICE_TAG_SQL = """
SELECT train_id,
       CASE WHEN list_contains(string_split(coalesce(name, 'missing') || ': ' ||
                                            coalesce(item_description, 'No description yet'), ' '), '[rm]')
            THEN 1 ELSE 0 END::INT AS price_tag
FROM listings
"""

LISTING_PRICE_ERRORS_SQL = """
WITH l AS (SELECT item_condition_id, price,
                  coalesce(split_part(coalesce(category_name, 'missing/missing/missing'), '/', 1), 'missing') AS main_cat
           FROM listings WHERE price >= 3),
m AS (SELECT main_cat, median(price) AS prediction FROM l GROUP BY main_cat),
j AS (SELECT * FROM l JOIN m USING (main_cat))
SELECT item_condition_id, count(*)::BIGINT AS rows, sqrt(avg((price - prediction) ^ 2)) AS rmse,
       sqrt(avg((ln(1 + price) - ln(1 + prediction)) ^ 2)) AS rmsle, avg(abs(price - prediction)) AS mae
FROM j GROUP BY item_condition_id
UNION ALL
SELECT NULL, count(*)::BIGINT, sqrt(avg((price - prediction) ^ 2)), sqrt(avg((ln(1 + price) - ln(1 + prediction)) ^ 2)),
       avg(abs(price - prediction)) FROM j
"""
