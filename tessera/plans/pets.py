"""Pet adoption jobs: group features, JSON file features, profiles, folds and class cut points.

Group features are computed within the labelled and unlabelled row sets
separately.  One rescuer holds about a tenth of all pets, so group
statistics are aggregates (medians through counts per distinct value) joined
back, never windows over the rescuer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cutpoints import tune_cutpoints
from tessera.operators.keys import attach_by_keys
from tessera.operators.metrics import pearson
from tessera.operators.ranking import average_rank, global_row_number, prefix_sum
from tessera.operators.stats import describe, exact_quantiles
from tessera.sources.tables import read_table

NUMERIC = ["type", "age", "breed1", "breed2", "gender", "color1", "color2", "color3", "maturity_size", "fur_length",
           "vaccinated", "dewormed", "sterilized", "health", "quantity", "fee", "state", "video_amt", "photo_amt",
           "adoption_speed"]
FEATURES = [c for c in NUMERIC if c != "adoption_speed"]
CLASSES = 5


def pets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pets")


def with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", F.when(F.col("adoption_speed").isNotNull(), "labelled").otherwise("unlabelled"))


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("adoption_speed").isNotNull())


def unpivot_numeric(df: DataFrame, cols, keep=(), name: str = "column", value: str = "value") -> DataFrame:
    """Wide numeric columns to (keep..., column, value) as doubles."""
    return df.select(*keep, F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                                                for c in cols])).alias("__cv")).select(*keep, "__cv.*")


# ---------------------------------------------------------------- lookups and bands

def lookup(df: DataFrame, dictionary: DataFrame, code: str, out: str, default: str = "Unknown") -> DataFrame:
    """Attach the dictionary name of ``code`` (dictionary: code, name), ``default`` when absent."""
    d = dictionary.select(F.col("code").alias(f"__c_{out}"), F.col("name").alias(out))
    return df.join(d, df[code] == d[f"__c_{out}"], "left").withColumn(out, F.coalesce(out, F.lit(default))) \
        .drop(f"__c_{out}")


def pets_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age bands closed on the right and fee bands closed on the left."""
    age, fee = F.col("age"), F.col("fee")
    age_band = (F.when(age <= 3, "<=3").when(age <= 12, "4-12").when(age <= 36, "13-36")
                .when(age <= 96, "37-96").when(age > 96, ">96"))
    fee_band = (F.when(fee < 0, F.lit(None)).when(fee < 1, "free").when(fee < 50, "low").when(fee < 200, "mid")
                .when(fee >= 200, "high"))
    return pets(spark, data_dir).select("pet_id", age_band.alias("age_band"), fee_band.alias("fee_band"))


# ---------------------------------------------------------------- group features

def pet_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of pets sharing breed, state, age, type or rescuer, within each row set."""
    from tessera.operators.group_features import count_encode
    df = with_split(pets(spark, data_dir))
    out = count_encode(df, {"breed1_state_count": ["split", "breed1", "state"],
                            "breed1_age_count": ["split", "breed1", "age"],
                            "type_state_count": ["split", "type", "state"],
                            "rescuer_count": ["split", "rescuer_id"],
                            "state_count": ["split", "state"]})
    return out.select("pet_id", "split", "breed1_state_count", "breed1_age_count", "type_state_count",
                      "rescuer_count", "state_count")


KEY_SETS = [["breed1"], ["rescuer_id"], ["state"], ["rescuer_id", "state"], ["rescuer_id", "breed1"],
            ["rescuer_id", "gender"], ["breed1", "breed2"]]
STAT_FEATURES = ["age", "fee", "quantity", "photo_amt", "video_amt", "desc_len"]
SUM_FEATURES = ["vaccinated", "dewormed", "sterilized", "health"]


def group_stat_features(df: DataFrame, key_sets=KEY_SETS) -> DataFrame:
    """Long table (pet_id, key_set, feature, stat, value) of group statistics attached to every pet.

    All key sets go through one plan: each pet is tagged with one row per key
    set (its key values joined into one text), features are unpivoted, and
    one grouped aggregate per (key set, group, feature) feeds every pet.
    """
    tags = F.array(*[F.struct(F.lit("+".join(ks)).alias("key_set"),
                              F.concat_ws("|", *[F.col(k).cast("string") for k in ks]).alias("key"))
                     for ks in key_sets])
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in STAT_FEATURES]
    values += [F.struct(F.lit(c).alias("feature"), F.when(F.col(c) == 1, 1.0).otherwise(0.0).alias("value"))
               for c in SUM_FEATURES]
    base = df.withColumn("desc_len", F.length(F.coalesce("description", F.lit("No Description"))))
    tagged = base.select("pet_id", "split", F.explode(tags).alias("t"), F.array(*values).alias("vals")) \
        .select("pet_id", "split", "t.key_set", "t.key", "vals")
    keys = ["split", "key_set", "key"]
    long = tagged.select(*keys, F.explode("vals").alias("v")).select(*keys, "v.feature", "v.value")
    g = ["split", "key_set", "key", "feature"]
    agg = long.groupBy(*g).agg(F.count(F.lit(1)).alias("__n"), F.avg("value").alias("mean"),
                               F.stddev_samp("value").alias("__std"), F.var_samp("value").alias("__var"),
                               F.sum("value").alias("sum"))
    med = exact_quantiles(long.where(~F.col("feature").isin(*SUM_FEATURES, "video_amt")), "value",
                          {"median": 0.5}, g)
    stats = attach_by_keys(agg, med, g)
    single = F.col("__n") == 1
    stats = stats.withColumns({"std": F.when(single, -1.0).otherwise(F.col("__std")),
                               "var": F.when(single, -1.0).otherwise(F.col("__var"))})
    is_sum = F.col("feature").isin(*SUM_FEATURES)
    per_stat = F.when(is_sum, F.array(F.struct(F.lit("sum").alias("stat"), F.col("sum").alias("value")))).otherwise(
        F.filter(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).alias("value"))
                           for s in ("mean", "std", "median", "var")]),
                 lambda x: ~((x["stat"] == "median") & (F.col("feature") == "video_amt"))))
    stats = stats.select(*g, F.explode(per_stat).alias("s")).select(*g, "s.stat", "s.value")
    pets_keys = tagged.select("pet_id", *keys)
    return attach_by_keys(pets_keys, stats, keys).select("pet_id", "key_set", "feature", "stat", "value")


def pet_group_stat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group means, spreads, medians and sums of pet attributes over seven key sets."""
    return group_stat_features(with_split(pets(spark, data_dir)))


# ---------------------------------------------------------------- profiles

def pets_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, quartiles and extremes of numeric attributes per animal type."""
    long = unpivot_numeric(pets(spark, data_dir), ["age", "fee", "quantity", "photo_amt", "video_amt"], ["type"])
    return describe(long, "value", ["type", "column"])


def pets_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: nulls, distinct values, zeros, mean and population std (numbers only)."""
    df = pets(spark, data_dir)
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("integer", "long", "double", "float",
                                                                              "short", "byte")}
    aggs = []
    for c in df.columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.count_distinct(c).alias(f"{c}__distinct")]
        if c in numeric:
            aggs += [F.count_if(F.col(c) == 0).alias(f"{c}__zeros"), F.avg(c).alias(f"{c}__mean"),
                     F.stddev_pop(c).alias(f"{c}__std")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                     F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__distinct").alias("distinct"),
                     (F.col(f"{c}__zeros") if c in numeric else F.lit(None).cast("bigint")).alias("zeros"),
                     (F.col(f"{c}__mean") if c in numeric else F.lit(None).cast("double")).alias("mean"),
                     (F.col(f"{c}__std") if c in numeric else F.lit(None).cast("double")).alias("std"))
            for i, c in enumerate(df.columns)]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def pets_column_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant, very high-cardinality and duplicated columns of the pet table.

    Duplicates are confirmed exactly: one pass counts, for every earlier
    column of the same type, the rows where the two differ (nulls equal).
    """
    df = pets(spark, data_dir)
    fields = df.schema.fields
    aggs = [(F.count_distinct(f.name) + F.max(F.col(f.name).isNull().cast("int"))).alias(f"{f.name}__d")
            for f in fields]
    pairs = [(a.name, b.name) for i, b in enumerate(fields) for a in fields[:i] if a.dataType == b.dataType]
    aggs += [F.count_if(~F.col(a).eqNullSafe(F.col(b))).alias(f"{a}__vs__{b}") for a, b in pairs]
    one = df.agg(*aggs)
    rows = []
    for f in fields:
        earlier = [a for a, b in pairs if b == f.name]
        dup = F.lit(None).cast("string")
        for a in reversed(earlier):
            dup = F.when(F.col(f"{a}__vs__{f.name}") == 0, F.lit(a)).otherwise(dup)
        d = F.col(f"{f.name}__d")
        rows.append(F.struct(F.lit(f.name).alias("column"), d.alias("distinct"), (d == 1).alias("constant"),
                             (d > 500).alias("high_cardinality"), dup.alias("duplicate_of")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


CORR_COLUMNS = ["age", "fee", "quantity", "photo_amt", "video_amt", "adoption_speed"]


def pets_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present."""
    df = pets(spark, data_dir)
    aggs = []
    for a in CORR_COLUMNS:
        for b in CORR_COLUMNS:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
            aggs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.count_if(both).alias("rows"),
                                 pearson(xa, xb).alias("corr")))
    return df.agg(F.array(*aggs).alias("m")).select(F.explode("m").alias("r")).select("r.*")


def pets_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of labelled pets by type and gender against adoption speed, with margins."""
    df = labelled(pets(spark, data_dir))
    cols = ["type", "gender", "adoption_speed"]
    g = df.groupingSets([cols, ["type", "gender"], ["adoption_speed"], []], *cols) \
        .agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("__gid"))
    level = (F.when(F.col("__gid") == 0, "cell").when(F.col("__gid") == 1, "row")
             .when(F.col("__gid") == 6, "column").otherwise("all"))
    return g.select(level.alias("level"), *cols, "count")


def pets_sorted_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Folds dealt round-robin after sorting labelled pets by age (ties by pet_id)."""
    df = labelled(pets(spark, data_dir)).select("pet_id", "age")
    r = global_row_number(df, [F.col("age"), F.col("pet_id")], "__r")
    return r.select("pet_id", ((F.col("__r") - 1) % k).cast("int").alias("fold"))


def pets_sparsity_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns and pets ordered by their number of non-zero cells."""
    df = pets(spark, data_dir)
    def nz(c):
        return F.when(F.col(c).isNotNull() & (F.col(c) != 0), 1).otherwise(0)

    rows = df.select(F.lit("row").alias("kind"), F.col("pet_id").alias("name"),
                     sum((nz(c) for c in FEATURES), F.lit(0)).cast("bigint").alias("nonzero"))
    cols = df.agg(*[F.sum(nz(c)).alias(c) for c in FEATURES]).select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("bigint").alias("nonzero"))
                            for c in FEATURES])).alias("s")).select(F.lit("column").alias("kind"), "s.*")
    both = rows.unionByName(cols)
    r = global_row_number(both, [F.col("nonzero").desc(), F.col("name").asc()], "rank", by=["kind"])
    return r.select("kind", "name", "nonzero", F.col("rank").cast("int").alias("rank"))


def ks_p_value(z: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided Kolmogorov-Smirnov p-value, clipped to [0, 1]."""
    series = F.aggregate(F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
                         lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(-2.0 * k * k * z * z))
    return F.when(z < 0.2, F.lit(1.0)).otherwise(F.least(F.greatest(2 * series, F.lit(0.0)), F.lit(1.0)))


def pets_split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled versus unlabelled pets per attribute: zero counts and the two-sample KS distance."""
    df = with_split(pets(spark, data_dir))
    long = unpivot_numeric(df, FEATURES, ["split"]).where(F.col("value").isNotNull())
    lab = F.col("split") == "labelled"
    counts = long.groupBy("column", "value").agg(F.count_if(lab).alias("__c1"), F.count_if(~lab).alias("__c2"))
    counts = prefix_sum(counts, [F.col("value")], "__c1", "__cum1", by=["column"])
    counts = prefix_sum(counts, [F.col("value")], "__c2", "__cum2", by=["column"])
    sizes = long.groupBy("column").agg(F.count_if(lab).alias("n1"), F.count_if(~lab).alias("n2"),
                                       F.count_if(lab & (F.col("value") == 0)).alias("zeros_labelled"),
                                       F.count_if(~lab & (F.col("value") == 0)).alias("zeros_unlabelled"))
    j = counts.join(sizes, "column")
    gap = F.abs(F.try_divide("__cum1", "n1") - F.try_divide("__cum2", "n2"))  # null when one side is empty
    ks = j.groupBy("column").agg(F.max(gap).alias("ks"))
    out = sizes.join(ks, "column")
    z = F.col("ks") * F.sqrt(F.col("n1") * F.col("n2") / (F.col("n1") + F.col("n2")))
    out = out.withColumn("p_value", ks_p_value(z))
    r = global_row_number(out, [F.col("ks").desc(), F.col("column").asc()], "rank")
    return r.select("column", "zeros_labelled", "zeros_unlabelled", "ks", "p_value",
                    F.col("rank").cast("int").alias("rank"))


def pets_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes ranked by |Pearson| correlation with adoption speed, with Spearman."""
    df = labelled(pets(spark, data_dir))
    long = unpivot_numeric(df, FEATURES, ["pet_id", "adoption_speed"], name="feature") \
        .where(F.col("value").isNotNull())
    ranked = average_rank(average_rank(long, "value", "__rv", by=["feature"]), "adoption_speed", "__ry",
                          by=["feature"])
    y = F.col("adoption_speed").cast("double")
    g = ranked.groupBy("feature").agg(pearson(F.col("value"), y).alias("pearson"),
                                      pearson(F.col("__rv"), F.col("__ry")).alias("spearman"))
    g = g.where(F.col("pearson").isNotNull() & F.col("spearman").isNotNull())
    r = global_row_number(g, [F.abs("pearson").desc(), F.col("feature").asc()], "rank")
    return r.select("feature", "pearson", "spearman", F.col("rank").cast("int").alias("rank"))


def pets_target_leak_scan(spark: SparkSession, data_dir: str, min_hits: int = 30) -> DataFrame:
    """Numeric attributes equal to the adoption-speed label in at least ``min_hits`` rows."""
    df = labelled(pets(spark, data_dir))
    one = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count_if(F.col(c).cast("double") == F.col("adoption_speed").cast("double")).alias(c)
                   for c in FEATURES])
    long = one.select("__n", F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("hits"))
                                                  for c in FEATURES])).alias("s")).select("__n", "s.*")
    return long.where(F.col("hits") >= min_hits).select("column", "hits", (F.col("hits") / F.col("__n"))
                                                        .alias("hit_share"))


# ---------------------------------------------------------------- folds

def group_folds(df: DataFrame, group: str, k: int = 5, order: list[Column] | None = None) -> DataFrame:
    """Whole groups dealt back and forth over k folds in order of falling size.

    Dealing in a snake order keeps the largest minus the smallest fold within
    the size of the largest group.  ``order`` replaces the size order (it must
    end with a unique group column).
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("__size"))
    order = order or [F.col("__size").desc(), F.col(group).asc()]
    r = global_row_number(sizes, order, "__g")
    pos = (F.col("__g") - 1) % k
    rnd = F.floor((F.col("__g") - 1) / k)
    r = r.withColumn("fold", F.when(rnd % 2 == 0, pos).otherwise(k - 1 - pos).cast("int"))
    return df.join(r.select(group, "fold"), group)


def rescuer_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds of labelled pets with no rescuer in two folds and balanced sizes."""
    return group_folds(labelled(pets(spark, data_dir)), "rescuer_id").select("pet_id", "fold")


def stratified_group_folds(df: DataFrame, group: str, label: str, k: int = 5) -> DataFrame:
    """Group folds dealt per dominant class, so each class's groups spread over all folds."""
    counts = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("__c"))
    dom = counts.groupBy(group).agg(F.max_by(label, F.struct("__c", F.col(label) * -1)).alias("__dom"),
                                    F.sum("__c").alias("__size"))
    dom = global_row_number(dom, [F.col("__dom"), F.col("__size").desc(), F.col(group)], "__g")
    pos = (F.col("__g") - 1) % k
    rnd = F.floor((F.col("__g") - 1) / k)
    dom = dom.withColumn("fold", F.when(rnd % 2 == 0, pos).otherwise(k - 1 - pos).cast("int"))
    return df.join(dom.select(group, "fold"), group)


def stratified_rescuer_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rescuer-grouped folds that keep adoption-speed shares close across folds."""
    return stratified_group_folds(labelled(pets(spark, data_dir)), "rescuer_id", "adoption_speed") \
        .select("pet_id", "fold")


# ---------------------------------------------------------------- class cut points and kappa

def quantile_cutpoints(scored: DataFrame, score: str, label: str, classes: int = CLASSES) -> DataFrame:
    """(j, cutpoint, class_size): cut point j is the score at 1-based position n_0 + ... + n_(j-1) + 1."""
    sizes = scored.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    spark = scored.sparkSession
    js = spark.range(1, classes).select(F.col("id").cast("int").alias("j"))
    cum = js.join(sizes, F.col(label) < F.col("j"), "left").groupBy("j").agg(
        (F.coalesce(F.sum("__n"), F.lit(0)) + 1).alias("m"))
    size_prev = js.join(sizes, F.col(label) == F.col("j") - 1, "left").select(
        "j", F.coalesce("__n", F.lit(0)).alias("class_size"))
    ranked = global_row_number(scored.where(F.col(score).isNotNull()).select(score), [F.col(score)], "__pos")
    # ``cum`` has classes - 1 rows.
    cut = ranked.join(F.broadcast(cum), ranked["__pos"] == cum["m"], "right") \
        .select("j", F.col(score).cast("double").alias("cutpoint"))
    return cut.join(size_prev, "j").select("j", "cutpoint", "class_size")


def assign_classes(scored: DataFrame, score: str, cutpoints: DataFrame, out: str = "prediction") -> DataFrame:
    """Class = number of non-null cut points <= score.  ``cutpoints`` holds a handful of rows."""
    cuts = cutpoints.agg(F.collect_list("cutpoint").alias("__cuts"))
    return scored.crossJoin(F.broadcast(cuts)).withColumn(
        out, F.size(F.filter("__cuts", lambda c: c <= F.col(score))).cast("int")).drop("__cuts")


def confusion_kappa(df: DataFrame, actual: str, predicted: str, classes: int = CLASSES) -> DataFrame:
    """Confusion counts on the full class grid with margins, and quadratic weighted kappa."""
    spark = df.sparkSession
    ids = spark.range(classes).select(F.col("id").cast("int").alias("c"))
    grid = ids.select(F.col("c").alias("actual")).crossJoin(ids.select(F.col("c").alias("predicted")))
    counts = df.groupBy(F.col(actual).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("count"))
    m = grid.join(counts, ["actual", "predicted"], "left").withColumn("count", F.coalesce("count", F.lit(0)))
    rows = m.groupBy("actual").agg(F.sum("count").alias("actual_total"))
    cols = m.groupBy("predicted").agg(F.sum("count").alias("predicted_total"))
    m = m.join(rows, "actual").join(cols, "predicted")
    n = m.agg(F.sum("count").alias("__n"))
    m = m.crossJoin(n)
    w = (F.col("actual") - F.col("predicted")) ** 2
    k = m.agg((1 - F.sum(w * F.col("count")) / F.sum(w * F.col("actual_total") * F.col("predicted_total")
                                                      / F.col("__n"))).alias("kappa"))
    return m.crossJoin(k).select("actual", "predicted", "count", "actual_total", "predicted_total", "kappa")


def stand_in_score(df: DataFrame) -> DataFrame:
    """The continuous score the cut-point jobs use: age / (1 + photo_amt)."""
    return df.withColumn("score", F.col("age") / (1 + F.col("photo_amt")))


def pet_quantile_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut points that give predicted adoption-speed classes the labels' class sizes."""
    df = stand_in_score(labelled(pets(spark, data_dir)))
    return quantile_cutpoints(df, "score", "adoption_speed")


def pet_confusion_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of predicted against true adoption speed with margins, and quadratic kappa."""
    df = stand_in_score(labelled(pets(spark, data_dir)))
    pred = assign_classes(df, "score", quantile_cutpoints(df, "score", "adoption_speed"))
    return confusion_kappa(pred, "adoption_speed", "prediction")


def pet_tune_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut points of the continuous adoption score tuned for quadratic kappa, from class-size quantiles.

    Returns one row per cut point: j, start_cutpoint, cutpoint, and the kappa
    before and after tuning (the same on every row).
    """
    df = stand_in_score(labelled(pets(spark, data_dir)))
    start = [r["cutpoint"] for r in quantile_cutpoints(df, "score", "adoption_speed").orderBy("j").collect()
             if r["cutpoint"] is not None]
    cuts, first, best = tune_cutpoints(df, "score", "adoption_speed", start, CLASSES)
    rows = [(j + 1, float(a), float(b), first, best) for j, (a, b) in enumerate(zip(start, cuts))]
    return spark.createDataFrame(rows, "j int, start_cutpoint double, cutpoint double, start_kappa double, "
                                       "kappa double")
