"""Kappa-tuned cut points checked by brute force over the distinct scores."""

import os

import numpy as np
import pytest

from tessera.plans import pets as P
from tests.conftest import data_root


def qwk(actual, pred, classes=5):
    o = np.zeros((classes, classes))
    for a, p in zip(actual, pred):
        o[a, p] += 1
    w = np.array([[(i - j) ** 2 for j in range(classes)] for i in range(classes)])
    e = np.outer(o.sum(1), o.sum(0)) / o.sum()
    return 1 - (w * o).sum() / (w * e).sum()


def classes_of(scores, cuts):
    return np.searchsorted(np.array(cuts), scores, side="right")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_tuned_cuts_are_coordinate_optimal(spark, which):
    d = os.path.join(data_root(), which)
    got = P.pet_tune_cutpoints(spark, d).toPandas().sort_values("j")
    df = P.stand_in_score(P.labelled(P.pets(spark, d))).select("score", "adoption_speed").toPandas()
    df = df[df.score.notna() & df.adoption_speed.between(0, 4)]
    s, y = df.score.to_numpy(dtype=float), df.adoption_speed.to_numpy(dtype=int)
    start, cuts = list(got.start_cutpoint), list(got.cutpoint)
    assert got.start_kappa.iloc[0] == pytest.approx(qwk(y, classes_of(s, start)), abs=1e-12)
    best = qwk(y, classes_of(s, cuts))
    assert got.kappa.iloc[0] == pytest.approx(best, abs=1e-12)
    assert best >= got.start_kappa.iloc[0] - 1e-12
    assert cuts == sorted(cuts)
    values = np.unique(s)
    for j in range(len(cuts)):
        lo = cuts[j - 1] if j else -np.inf
        hi = cuts[j + 1] if j + 1 < len(cuts) else np.inf
        for t in values[(values >= lo) & (values <= hi)]:
            trial = cuts.copy()
            trial[j] = t
            assert qwk(y, classes_of(s, trial)) <= best + 1e-12
