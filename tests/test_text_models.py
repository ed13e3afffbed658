"""Factors, topics and word-level explanations on texts and matrices made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import text_explain


def test_words_that_move_the_score_rank_first(spark):
    docs = spark.createDataFrame([(1, "a bad day for a bad dog".split()), (2, "good and bad".split()), (3, []), (4, [f"w{k}" for k in range(300)] + ["bad"])],
                                 "id int, tokens array<string>")
    has = lambda w: F.array_contains("tokens", w).cast("double")
    score = lambda df: df.withColumn("score", 0.2 + 0.5 * has("bad") - 0.3 * has("good"))
    found = {}
    for r in text_explain.explain_text(docs, "id", score).orderBy("id", "rank").collect():
        found.setdefault(r.id, []).append((r.word, r.weight))
    assert set(found) == {1, 2, 4} and sorted(w for w, _ in found[1]) == ["a", "bad", "day", "dog", "for"]
    assert found[1][0][0] == found[4][0][0] == "bad" and found[1][0][1] == pytest.approx(0.5, abs=0.1) and abs(found[1][1][1]) < 0.05
    assert [w for w, _ in found[2]] == ["bad", "good", "and"] and found[2][1][1] == pytest.approx(-0.3, abs=0.1)


def test_surrogate_has_one_solution_in_both_forms():
    rng = np.random.default_rng(9)
    masks, scores = (rng.random((30, 30)) < 0.6).astype(float), rng.random(30)
    wide = np.hstack([masks, np.ones((30, 1))])  # a word that is never left out changes nothing
    assert text_explain.surrogate(wide, scores)[-1] == pytest.approx(0, abs=1e-9)
    near = np.sqrt(np.exp(-((1 - np.sqrt(masks.mean(axis=1))) / text_explain.WIDTH) ** 2))
    found = text_explain.surrogate(masks, scores)
    loss = lambda w: (near * ((scores - np.average(scores, weights=near)) - (masks - np.average(masks, axis=0, weights=near)) @ w) ** 2).sum() + text_explain.PENALTY * (w ** 2).sum()
    assert all(loss(found) <= loss(found + 0.01 * step) for step in np.vstack([np.eye(30), -np.eye(30)]))


def test_picks_add_the_most_coverage(spark):
    rng = np.random.default_rng(6)
    rows = [(int(i), f"w{w}", float(rng.normal())) for i in range(12) for w in rng.choice(25, 5, replace=False)]
    weights = spark.createDataFrame(rows, "id int, word string, weight double")
    importance = {}
    for _, word, weight in rows:
        importance[word] = importance.get(word, 0) + abs(weight)
    left, want = {i: {w for j, w, _ in rows if j == i} for i in range(12)}, []
    for _ in range(4):
        gains = {i: sum(importance[w] ** 0.5 for w in words) for i, words in left.items()}
        best = min(gains, key=lambda i: (-gains[i], i))
        want.append((best, len(want) + 1, pytest.approx(gains[best])))
        left = {i: words - left[best] for i, words in left.items()}
    assert [tuple(r) for r in text_explain.pick_explanations(weights, "id", 4).orderBy("pick").collect()] == want
    assert text_explain.pick_explanations(weights.where("id < 2"), "id", 9).count() == 2
