"""Lags, growth, changes, trends, bands and label totals against plain pandas versions on the medium tables."""

import os

import numpy as np
import pandas as pd
import pytest

from tessera.plans import comments, pets
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


def in_order(df):
    return df.toPandas().sort_values(["cfips", "step"]).reset_index(drop=True)


def test_age_bands_close_on_the_right_and_fee_bands_on_the_left(spark, data_dir):
    found = pets.pets_bands(spark, data_dir).toPandas().set_index("pet_id")
    rows = pets.pets(spark, data_dir).toPandas().set_index("pet_id").loc[found.index]
    age = pd.cut(rows.age, [-np.inf, 3, 12, 36, 96, np.inf], labels=["<=3", "4-12", "13-36", "37-96", ">96"])
    fee = pd.cut(rows.fee, [0, 1, 50, 200, np.inf], right=False, labels=["free", "low", "mid", "high"])
    assert (found.age_band == age.astype(str)).all() and (found.fee_band == fee.astype(str)).all()


def test_label_totals_and_blended_scores(spark, data_dir):
    rows = comments.comments(spark, data_dir).toPandas().set_index("id")
    rows = rows[rows.target.notna()]
    shares = rows[["target", "severe_toxicity", "obscene", "identity_attack", "insult", "threat"]]
    totals = comments.comment_label_totals(spark, data_dir).toPandas().set_index("id").loc[rows.index]
    assert (totals.label_sum == (shares >= 0.5).sum(axis=1)).all() and (totals.nonzero_shares == (shares.fillna(0) != 0).sum(axis=1)).all()
    found = comments.comment_score_blend(spark, data_dir).toPandas().set_index("id").loc[rows.index]
    scores, weights = rows[["insult", "obscene", "threat"]].to_numpy(), np.array([1, 2, 4]) / 7
    assert np.allclose(found.blend, scores @ weights, equal_nan=True)
    assert np.allclose(found.log_blend, np.exp(np.log(scores + 1e-6) @ weights) - 1e-6, equal_nan=True)
