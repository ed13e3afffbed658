"""Fold models, importances, dependence and contributions on a small table made up for the tests."""

from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from tessera.operators.cutpoints import tune_binned

NAMES = ["strong", "weak", "constant", "noise"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 9, 240), rng.integers(0, 5, 240), np.ones(240), rng.random(240)])
    y = x[:, 0] * 2 + x[:, 1] * 0.5 + (x[:, 0] > 4) * x[:, 1]
    made = [(k, k % 3 if k < 210 else None, float(v), [float(c) for c in r]) for k, (r, v) in enumerate(zip(x, y))]
    df = spark.createDataFrame(made, "id int, fold int, label double, x array<double>")
    return df.select("id", "fold", "label", array_to_vector("x").alias("features")).cache()


def test_binned_cuts_reach_the_best_kappa_of_all():
    rng = np.random.default_rng(8)

    def kappa(counts, cuts):
        pairs = np.array([(a, sum(c <= b for c in cuts)) for b, row in enumerate(counts) for a, n in enumerate(row) for _ in range(n)], float)
        a, p = pairs.T
        chance = ((a[:, None] - p) ** 2).mean()
        return 1 - ((a - p) ** 2).mean() / chance if chance else 0

    for _ in range(10):
        counts = np.array([rng.multinomial(6, np.exp(-np.abs(np.arange(3) - b / 3)) / np.exp(-np.abs(np.arange(3) - b / 3)).sum()) for b in range(8)])
        cuts, first, best = tune_binned(counts)
        assert best == pytest.approx(kappa(counts, cuts)) and best >= first
        assert best >= max(kappa(counts, c) for c in combinations_with_replacement(range(9), 2)) - 0.05
