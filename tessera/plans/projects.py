"""Classroom funding project jobs: resource roll-up, dates and text, hashing, splits, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_bucket
from tessera.operators.splits import holdout_split
from tessera.sources.tables import read_table

HASH_BUCKETS = 15000
GRADES = {"grades_prek_2": "Grades PreK-2", "grades_3_5": "Grades 3-5", "grades_6_8": "Grades 6-8",
          "grades_9_12": "Grades 9-12"}
TEXT_PARTS = ["project_subject_categories", "project_subject_categories", "project_title", "project_essay_1",
              "project_essay_2", "project_essay_3", "project_essay_4", "project_resource_summary"]
HASHED = ["teacher_prefix", "school_state", "year", "month", "project_grade_category",
          "project_subject_categories", "project_subject_subcategories"]


def projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "projects")


def resource_rollup(projects_df: DataFrame, resources: DataFrame) -> DataFrame:
    """Mean, sum and count of line totals per project, aggregated before the join."""
    lines = resources.groupBy("id").agg(F.avg(F.col("quantity") * F.col("price")).alias("price_mean"),
                                        F.sum(F.col("quantity") * F.col("price")).alias("price_sum"),
                                        F.count(F.lit(1)).alias("line_count"))
    return projects_df.join(lines, "id")


def project_resource_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested line totals per project, attached to the project."""
    r = resource_rollup(projects(spark, data_dir), read_table(spark, data_dir, "project_resources"))
    return r.select("id", "price_mean", "price_sum", "line_count", "project_is_approved")


def text_and_dates(df: DataFrame) -> DataFrame:
    parts = F.split("project_submitted_datetime", "-")
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit(" ")) for c in TEXT_PARTS])
    return df.withColumns({"year": F.get(parts, 0), "month": F.get(parts, 1), "text": text})


def project_text_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission year and month as text, and one combined text per project."""
    return text_and_dates(projects(spark, data_dir)).select("id", "year", "month", "text")


def project_hash_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each categorical attribute hashed into one of 15,000 buckets."""
    df = text_and_dates(projects(spark, data_dir))
    return df.select("id", *[hash_bucket(F.col(c), HASH_BUCKETS).cast("int").alias(f"{c}_hash") for c in HASHED])


def teacher_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teachers found only among labelled projects, only among unlabelled ones, or in both."""
    df = projects(spark, data_dir)
    per = df.groupBy("teacher_id").agg(F.count_if(F.col("project_is_approved").isNotNull()).alias("__l"),
                                       F.count_if(F.col("project_is_approved").isNull()).alias("__u"),
                                       F.count(F.lit(1)).alias("__n"))
    group = F.when((F.col("__l") > 0) & (F.col("__u") > 0), "both").when(F.col("__l") > 0, "labelled_only") \
        .otherwise("unlabelled_only")
    return per.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("teachers"), F.sum("__n").alias("projects"))


def project_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded hold-out of a tenth of labelled projects."""
    df = projects(spark, data_dir).where(F.col("project_is_approved").isNotNull()).select("id")
    return holdout_split(df, "id").select("id", "in_holdout")


STANDARDIZED = ["previous_projects", "price_mean", "price_sum", "line_count"]


def standardize(df: DataFrame, cols, fit_rows) -> DataFrame:
    """(x - mean) / population std with statistics of the fitting rows; 0 when std is 0."""
    stats = df.where(fit_rows).agg(*[F.avg(c).alias(f"__m_{c}") for c in cols],
                                   *[F.stddev_pop(c).alias(f"__s_{c}") for c in cols])
    j = df.crossJoin(F.broadcast(stats))  # one row of statistics
    return j.withColumns({c: F.when(F.col(f"__s_{c}") == 0, F.lit(0.0))
                          .otherwise((F.col(c) - F.col(f"__m_{c}")) / F.col(f"__s_{c}")) for c in cols}) \
        .drop(*[f"__m_{c}" for c in cols], *[f"__s_{c}" for c in cols])


def project_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project numbers standardised with labelled-row means and population standard deviations."""
    r = resource_rollup(projects(spark, data_dir), read_table(spark, data_dir, "project_resources"))
    r = r.withColumn("previous_projects", F.col("teacher_number_of_previously_posted_projects").cast("double")) \
         .withColumn("line_count", F.col("line_count").cast("double"))
    return standardize(r, STANDARDIZED, F.col("project_is_approved").isNotNull()).select("id", *STANDARDIZED)


def project_monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects per month by grade category, with the month's approval rate."""
    df = projects(spark, data_dir).withColumn(
        "month", F.trunc(F.to_date(F.to_timestamp("project_submitted_datetime", "yyyy-MM-dd HH:mm:ss")), "month"))
    return df.groupBy("month").agg(
        *[F.count_if(F.col("project_grade_category") == v).alias(k) for k, v in GRADES.items()],
        F.count(F.lit(1)).alias("total"), F.avg("project_is_approved").alias("approval_rate"))


def project_state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school state's share of all projects, with its approval rate."""
    df = projects(spark, data_dir)
    total = df.agg(F.count(F.lit(1)).alias("__all"))
    g = df.groupBy("school_state").agg(F.count(F.lit(1)).alias("projects"),
                                       F.count_if(F.col("project_is_approved") == 1).alias("approved"),
                                       F.count(F.col("project_is_approved")).alias("labelled"))
    return g.crossJoin(F.broadcast(total)).select(
        "school_state", "projects", (100.0 * F.col("projects") / F.col("__all")).alias("share_pct"), "approved",
        "labelled", F.when(F.col("labelled") > 0, F.col("approved") / F.col("labelled")).alias("approval_rate"))


PROJECT_RESOURCE_ROLLUP_SQL = """
SELECT p.id, avg(r.quantity * r.price) AS price_mean, sum(r.quantity * r.price) AS price_sum,
       count(*)::BIGINT AS line_count, any_value(p.project_is_approved) AS project_is_approved
FROM projects p JOIN project_resources r ON r.id = p.id GROUP BY p.id
"""

PROJECT_TEXT_AND_DATES_SQL = """
SELECT id, split_part(project_submitted_datetime, '-', 1) AS year, split_part(project_submitted_datetime, '-', 2) AS month,
       concat_ws(' ', coalesce(project_subject_categories, ' '), coalesce(project_subject_categories, ' '),
                 coalesce(project_title, ' '), coalesce(project_essay_1, ' '), coalesce(project_essay_2, ' '),
                 coalesce(project_essay_3, ' '), coalesce(project_essay_4, ' '),
                 coalesce(project_resource_summary, ' ')) AS text
FROM projects
"""

PROJECT_HASH_ENCODE_SQL = """
SELECT id,
  (('0x' || substr(md5(teacher_prefix), 1, 15))::BIGINT % 15000)::INT AS teacher_prefix_hash,
  (('0x' || substr(md5(school_state), 1, 15))::BIGINT % 15000)::INT AS school_state_hash,
  (('0x' || substr(md5(split_part(project_submitted_datetime, '-', 1)), 1, 15))::BIGINT % 15000)::INT AS year_hash,
  (('0x' || substr(md5(split_part(project_submitted_datetime, '-', 2)), 1, 15))::BIGINT % 15000)::INT AS month_hash,
  (('0x' || substr(md5(project_grade_category), 1, 15))::BIGINT % 15000)::INT AS project_grade_category_hash,
  (('0x' || substr(md5(project_subject_categories), 1, 15))::BIGINT % 15000)::INT AS project_subject_categories_hash,
  (('0x' || substr(md5(project_subject_subcategories), 1, 15))::BIGINT % 15000)::INT
    AS project_subject_subcategories_hash
FROM projects
"""

TEACHER_OVERLAP_SQL = """
WITH t AS (SELECT teacher_id, count(project_is_approved) AS l, count(*) - count(project_is_approved) AS u,
                  count(*) AS n FROM projects GROUP BY teacher_id)
SELECT CASE WHEN l > 0 AND u > 0 THEN 'both' WHEN l > 0 THEN 'labelled_only' ELSE 'unlabelled_only' END AS "group",
       count(*)::BIGINT AS teachers, sum(n)::BIGINT AS projects
FROM t GROUP BY 1
"""

PROJECT_MONTHLY_PIVOT_SQL = """
SELECT date_trunc('month', strptime(project_submitted_datetime, '%Y-%m-%d %H:%M:%S'))::DATE AS month,
  count(*) FILTER (WHERE project_grade_category = 'Grades PreK-2')::BIGINT AS grades_prek_2,
  count(*) FILTER (WHERE project_grade_category = 'Grades 3-5')::BIGINT AS grades_3_5,
  count(*) FILTER (WHERE project_grade_category = 'Grades 6-8')::BIGINT AS grades_6_8,
  count(*) FILTER (WHERE project_grade_category = 'Grades 9-12')::BIGINT AS grades_9_12,
  count(*)::BIGINT AS total, avg(project_is_approved) AS approval_rate
FROM projects GROUP BY 1
"""

PROJECT_STATE_SHARE_SQL = """
SELECT school_state, count(*)::BIGINT AS projects, 100.0 * count(*) / (SELECT count(*) FROM projects) AS share_pct,
       count(*) FILTER (WHERE project_is_approved = 1)::BIGINT AS approved,
       count(project_is_approved)::BIGINT AS labelled,
       CASE WHEN count(project_is_approved) > 0
            THEN (count(*) FILTER (WHERE project_is_approved = 1)) / count(project_is_approved) END AS approval_rate
FROM projects GROUP BY school_state
"""

PROJECT_STANDARDIZE_SQL = """
WITH r AS (SELECT p.id, p.project_is_approved, p.teacher_number_of_previously_posted_projects::DOUBLE AS previous_projects,
                  avg(x.quantity * x.price) AS price_mean, sum(x.quantity * x.price) AS price_sum,
                  count(*)::DOUBLE AS line_count
           FROM projects p JOIN project_resources x ON x.id = p.id
           GROUP BY p.id, p.project_is_approved, p.teacher_number_of_previously_posted_projects),
s AS (SELECT avg(previous_projects) AS m1, stddev_pop(previous_projects) AS s1, avg(price_mean) AS m2,
             stddev_pop(price_mean) AS s2, avg(price_sum) AS m3, stddev_pop(price_sum) AS s3,
             avg(line_count) AS m4, stddev_pop(line_count) AS s4 FROM r WHERE project_is_approved IS NOT NULL)
SELECT id, CASE WHEN s1 = 0 THEN 0.0 ELSE (previous_projects - m1) / s1 END AS previous_projects,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (price_mean - m2) / s2 END AS price_mean,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (price_sum - m3) / s3 END AS price_sum,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (line_count - m4) / s4 END AS line_count
FROM r, s
"""
