"""The TF-IDF logistic comment classifier: features, split discipline and hold-out quality."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.vectors import drop_vector_temps, tfidf_vectorizer
from tessera.plans import comment_models as M
from tessera.plans import comments as C
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    return os.path.join(data_root(), request.param)


def test_vectors_equal_tfidf_table(spark, case):
    docs = C.comments(spark, case).select("id", C.unigrams_and_pairs(F.col("comment_text")).alias("terms"))
    vocab = C.kept_terms(docs, C.term_frequencies(docs, "id", F.col("terms")), M.MIN_DF, M.MAX_TERMS)
    terms = sorted(r.term for r in vocab.collect())
    vec = drop_vector_temps(tfidf_vectorizer(vocab, "terms").transform(docs))
    got = {}
    for r in vec.select("id", "features").collect():
        v = r.features
        for i, w in zip(v.indices, v.values):
            if w != 0:
                got[(r.id, terms[i])] = w
    want = {(r.id, r.term): r.weight for r in C.comment_tfidf(spark, case).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k] == pytest.approx(w, rel=1e-9, abs=1e-12)


def test_split_and_scores(spark, case):
    s = M.tfidf_logistic_scores(spark, case).cache()
    rows = s.toPandas()
    src = C.comments(spark, case).select("id", "target").toPandas()
    assert len(rows) == len(src)
    lab = src.target.notna()
    by_id = rows.set_index("id")
    unl = src.id[~lab]
    assert by_id.loc[unl, "in_holdout"].isna().all()
    held = rows[rows.in_holdout.map(lambda v: v is True)]
    n_lab = int(lab.sum())
    assert len(held) == -(-n_lab // 10)
    assert rows.probability.between(0, 1).all()
    out = M.tfidf_logistic_classifier(spark, case)
    assert out.columns == ["id", "in_holdout", "probability"]
    s.unpersist()


def test_holdout_auc_beats_chance(spark):
    d = os.path.join(data_root(), "sf0.01")
    rep = M.tfidf_logistic_holdout_report(spark, d).collect()[0]
    assert rep.auc > 0.5
    assert 0 <= rep.f1 <= 1


def test_fit_sees_only_training_rows(spark):
    d = os.path.join(data_root(), "sf0.01")
    s = M.tfidf_logistic_scores(spark, d)
    train = s.where(F.col("in_holdout") == F.lit(False))
    held = s.where(F.col("in_holdout") == F.lit(True))
    assert train.join(held, "id").count() == 0
    assert train.where(F.col("label").isNull()).count() == 0


def py_best_f1_threshold(labels, scores):
    best = (-1.0, None)
    pos = sum(labels)
    for t in sorted(set(scores)):
        pred = [s >= t for s in scores]
        tp = sum(1 for p, y in zip(pred, labels) if p and y == 1)
        n = sum(pred)
        prec = tp / n if n else 0.0
        rec = tp / pos if pos else 0.0
        f1 = 0.0 if prec + rec == 0 else 2 * prec * rec / (prec + rec)
        if f1 > best[0] + 1e-15:
            best = (f1, t)
    return best[1]


def test_fold_threshold_classifier(spark):
    d = os.path.join(data_root(), "sf0.01")
    scores = M.threshold_fold_scores(spark, d).toPandas()
    lab = scores[scores.label.notna()]
    assert lab.groupby("id").size().max() == 1
    sizes = lab.groupby(["fold", "label"]).size().unstack()
    for cls in sizes.columns:
        assert sizes[cls].max() - sizes[cls].min() <= 1
    thresholds = [py_best_f1_threshold(list(g.label.astype(int)), list(g.probability))
                  for _, g in lab.groupby("fold")]
    final = sum(thresholds) / len(thresholds)
    rep = M.comment_threshold_report(spark, d).collect()[0]
    assert rep.threshold == pytest.approx(final, abs=1e-12)
    assert rep.oof_f1 > rep.all_positive_f1
    pred = M.comment_threshold_classifier(spark, d).toPandas()
    unl = C.comments(spark, d).where("target IS NULL").select("id").toPandas().id
    assert sorted(pred.id) == sorted(unl)
    assert set(pred.prediction) <= {0, 1}
    mean_p = scores[scores.label.isna()].groupby("id").probability.mean()
    want = (mean_p >= final).astype(int)
    assert (pred.set_index("id").prediction.sort_index() == want.sort_index()).all()
