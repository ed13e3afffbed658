"""Approval model for funding projects: MLlib logistic regression on numbers, hashed categories and text.

Every fitted state - standardisation statistics, the idf of
each text bucket, the model - comes from the training rows (labelled, outside the
seeded hold-out) and is applied unchanged to hold-out and unlabelled rows.
Every word of every text falls into one of a fixed number of buckets, so no term is
left out and no vocabulary is gathered.  Resources are rolled up per project before the join, so a project with many
lines costs one row.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_bucket
from tessera.functions.text import word_tokens
from tessera.operators.metrics import auc
from tessera.operators.splits import holdout_split
from tessera.plans.comment_models import logistic_l2
from tessera.plans.projects import (HASH_BUCKETS, HASHED, STANDARDIZED, projects, resource_rollup, standardize,
                                    text_and_dates)
from tessera.session import cut_lineage, gathered
from tessera.sources.submissions import write_submission_csv
from tessera.sources.tables import read_table

#: Buckets for the words of a project's text.
TEXT_BUCKETS = 1 << 17

#: Buckets for the indicators of hashed categories, more than there are indicators.
CATEGORY_BUCKETS = 1 << 17


def approval_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label, in_holdout, features) for projects with resource lines; label null when unlabelled."""
    r = resource_rollup(projects(spark, data_dir), read_table(spark, data_dir, "project_resources"))
    r = text_and_dates(r).withColumns({
        "previous_projects": F.col("teacher_number_of_previously_posted_projects").cast("double"),
        "line_count": F.col("line_count").cast("double"),
        "year_num": F.col("year").cast("double"), "month_num": F.col("month").cast("double")})
    lab = r.where(F.col("project_is_approved").isNotNull()).select("id")
    split = holdout_split(lab, "id").select("id", "in_holdout")
    r = r.join(split, "id", "left").withColumn("label", F.col("project_is_approved").cast("double"))
    fit = F.col("in_holdout") == F.lit(False)
    numbers = ["year_num", "month_num", *STANDARDIZED]
    r = standardize(r, numbers, fit)
    # Each hashed category is an indicator token of its column and bucket.
    tokens = F.array(*[F.concat(F.lit(f"{c}="), hash_bucket(F.col(c), HASH_BUCKETS).cast("string")) for c in HASHED])
    r = r.withColumns({"__cats": tokens, "__words": word_tokens(F.col("text"))})
    r = cut_lineage(r.select("id", "label", "in_holdout", *numbers, "__cats", "__words"))
    counted = HashingTF(numFeatures=TEXT_BUCKETS, inputCol="__words", outputCol="__counts").transform(r)
    weighted = IDF(inputCol="__counts", outputCol="__weights").fit(counted.where(fit)).transform(counted)
    v = Normalizer(p=2.0, inputCol="__weights", outputCol="__text_vec").transform(weighted)
    v = HashingTF(numFeatures=CATEGORY_BUCKETS, inputCol="__cats", outputCol="__cat_vec").transform(v)
    assembler = VectorAssembler(inputCols=[*numbers, "__cat_vec", "__text_vec"],
                                outputCol="features", handleInvalid="keep")
    # The assembler names every slot in the column's metadata, which would travel with each solver step.
    return assembler.transform(v).select("id", "label", "in_holdout", F.col("features").alias("features", metadata={}))


def approval_scores(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """(id, in_holdout, label, probability) for every project with resource lines."""
    data = cut_lineage(approval_features(spark, data_dir))
    train = data.where(F.col("in_holdout") == F.lit(False))
    model = logistic_l2("features", "label", c, train.count()).fit(gathered(train))
    return model.transform(data).select("id", "in_holdout", F.col("label").cast("int").alias("label"),
                                        vector_to_array("probability")[1].alias("probability"))


def project_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval probability of each unlabelled project that has resource lines."""
    s = approval_scores(spark, data_dir).where(F.col("label").isNull())
    return s.select("id", F.col("probability").alias("project_is_approved"))


def project_approval_holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out AUC of the project approval model."""
    s = approval_scores(spark, data_dir).where(F.col("in_holdout") == F.lit(True))
    return auc(s, "label", "probability")


def write_project_approval_submission(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the approval probabilities as CSV parts with header id,project_is_approved under ``out_path``."""
    write_submission_csv(project_approval_model(spark, data_dir), out_path, ["id", "project_is_approved"])
