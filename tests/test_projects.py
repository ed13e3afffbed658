import math
import os

import pandas as pd
import pytest

from tessera.plans import projects as PR
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (PR.project_resource_rollup, PR.PROJECT_RESOURCE_ROLLUP_SQL),
    (PR.project_text_and_dates, PR.PROJECT_TEXT_AND_DATES_SQL),
    (PR.project_hash_encode, PR.PROJECT_HASH_ENCODE_SQL),
    (PR.teacher_overlap, PR.TEACHER_OVERLAP_SQL),
    (PR.project_monthly_pivot, PR.PROJECT_MONTHLY_PIVOT_SQL),
    (PR.project_state_share, PR.PROJECT_STATE_SHARE_SQL),
    (PR.project_standardize, PR.PROJECT_STANDARDIZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, which, job, sql):
    d = os.path.join(data_root(), which)
    assert_same(job(spark, d), duckdb_frame(d, sql))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_holdout_laws(spark, which):
    d = os.path.join(data_root(), which)
    raw = pd.read_parquet(os.path.join(d, "projects.parquet"))
    n = raw.project_is_approved.notna().sum()
    got = PR.project_holdout_split(spark, d).toPandas()
    assert len(got) == n and got.id.is_unique
    assert got.in_holdout.sum() == math.ceil(0.1 * n)
    again = PR.project_holdout_split(spark.newSession(), d).toPandas()
    assert set(got.id[got.in_holdout]) == set(again.id[again.in_holdout])


def test_approval_model_scores_every_unlabelled_project(spark):
    from tessera.plans import project_models as PM
    d = os.path.join(data_root(), "odd")
    raw = pd.read_parquet(os.path.join(d, "projects.parquet"))
    res = pd.read_parquet(os.path.join(d, "project_resources.parquet"))
    want = raw[raw.project_is_approved.isna()].merge(res[["id"]].drop_duplicates(), on="id")
    got = PM.project_approval_model(spark, d).toPandas()
    assert list(got.columns) == ["id", "project_is_approved"]
    assert sorted(got.id) == sorted(want.id)
    assert got.project_is_approved.between(0.0, 1.0).all()


def test_the_approval_fit_sees_no_more_partitions_than_cores(spark, monkeypatch):
    from tessera.plans import project_models
    seen = []

    class Stopped(Exception):
        pass

    class Counting:
        def fit(self, rows):
            seen.append(rows.rdd.getNumPartitions())
            raise Stopped

    monkeypatch.setattr(project_models, "approval_features", lambda spark, data_dir: spark.range(80).selectExpr("id", "false AS in_holdout").repartition(40))
    monkeypatch.setattr(project_models, "logistic_l2", lambda *args: Counting())
    try:
        project_models.approval_scores(spark, "")
    except Stopped:
        pass
    assert seen and seen[0] <= spark.sparkContext.defaultParallelism
