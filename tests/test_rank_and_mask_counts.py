"""Rank correlation and cut-off counts against plain Python on small rows."""

from __future__ import annotations

import itertools
import random

import pytest

from tessera.operators.masks import cutoff_counts
from tessera.operators.metrics import kendall_tau_b


@pytest.mark.parametrize("distinct", [1, 2, 7, 1000])
def test_kendall_counts_every_pair(spark, distinct):
    rng = random.Random(distinct)
    rows = [(rng.randrange(distinct) / 8, rng.randrange(distinct) / 8) for _ in range(90)]
    sign = lambda x: (x > 0) - (x < 0)
    signs = [(sign(p[0] - q[0]), sign(p[1] - q[1])) for p, q in itertools.combinations(rows, 2)]
    untied = sum(x != 0 for x, _ in signs) * sum(y != 0 for _, y in signs)
    found = kendall_tau_b(spark.createDataFrame([*rows, (None, 1.0)], "a double, b double"), "a", "b").first()[0]
    assert found == (pytest.approx(sum(x * y for x, y in signs) / untied ** 0.5) if untied else None)


def test_kendall_without_rows(spark):
    assert kendall_tau_b(spark.createDataFrame([], "a double, b double"), "a", "b").first()[0] is None


def test_cutoff_counts(spark):
    rng = random.Random(3)
    truth = {(i, p) for i in range(3) for p in range(20) if rng.random() < 0.5}
    prob = {(i, p): rng.choice([0.1, 0.5, 0.7, 1.0]) for i in range(3) for p in range(20) if rng.random() < 0.7}
    cutoffs = [0.5, 0.0, 0.9]
    found = {(r.cutoff, r.image_id): (r.truth, r.pred, r.inter) for r in cutoff_counts(
        spark.createDataFrame(list(truth), "image_id int, p int"),
        spark.createDataFrame([(*k, v) for k, v in prob.items()], "image_id int, p int, prob double"), cutoffs).collect()}
    for c, i in itertools.product(cutoffs, range(3)):
        own, above = {k for k in truth if k[0] == i}, {k for k, v in prob.items() if k[0] == i and v > c}
        assert found[c, i] == (len(own), len(above), len(own & above))
