"""Comment jobs checked against plain-Python versions of the same rules."""

import itertools
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tessera.plans import comments as C
from tests.conftest import data_root

NOISE = re.compile("[\t\n\r ​\U0001F000-\U0010FFFF]")
PUNCT = re.compile("([" + re.escape(".,?!-;*\":()%#$&_/@+=[]^><~{}|`\\") + "])")
WORD = re.compile(r"\w\w+")


def py_clean(t):
    t = "_##_" if t is None else t
    t = PUNCT.sub(r" \1 ", NOISE.sub("", t))
    out = []
    for tok in t.split():
        parts = [tok]
        if tok.endswith("n't"):
            parts = [tok[:-3], "n't"]
        else:
            for c in ("'s", "'re", "'ve", "'ll", "'d", "'m"):
                if tok.endswith(c):
                    parts = [tok[: -len(c)], c]
                    break
        for p in parts:
            if p.startswith("'"):
                p = p[1:]
            if p:
                out.append(p)
    return " ".join(out)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    d = os.path.join(data_root(), request.param)
    return d, pd.read_parquet(os.path.join(d, "comments.parquet"))


def by_id(df, col):
    return dict(zip(df["id"], df[col]))


def py_vocab(raw):
    lab = raw[raw.target.notna()].sort_values("id")
    occ, first = Counter(), {}
    for i, t in zip(lab.id, lab.comment_text):
        for p, w in enumerate(w for w in py_clean(t).split(" ") if w):
            occ[w] += 1
            first.setdefault(w, (i, p))
    order = sorted(occ, key=lambda w: (-occ[w], first[w], w))
    return {w: k + 1 for k, w in enumerate(order)}, occ, first


def test_cleaning_examples(spark):
    from pyspark.sql import functions as F
    from tessera.functions.text import clean_text
    df = spark.createDataFrame([("Don't  go!",), ("it's",)], "t string")
    assert [r[0] for r in df.select(clean_text(F.col("t"))).collect()] == ["Do n't go !", "it s"]


def test_cleaning_matches_python(spark, case):
    d, raw = case
    got = by_id(C.comment_text_cleaning(spark, d).toPandas(), "clean_text")
    for i, t in zip(raw.id, raw.comment_text):
        assert got[i] == py_clean(t), (i, t)


def test_vocabulary_and_sequences(spark, case):
    d, raw = case
    ids, occ, first = py_vocab(raw)
    v = C.comment_vocabulary(spark, d).toPandas()
    assert dict(zip(v.word, v.word_id)) == ids
    assert dict(zip(v.word, v.occurrences)) == dict(occ)
    assert dict(zip(v.word, v.first_id)) == {w: f[0] for w, f in first.items()}
    seq = C.comment_token_sequences(spark, d).toPandas()
    fr = C.comment_framed_sequences(spark, d).toPandas()
    seqs, frames = by_id(seq, "sequence"), by_id(fr, "ids")
    for i, t in zip(raw.id, raw.comment_text):
        w = [ids[x] for x in py_clean(t).split(" ") if x in ids]
        expect = ([0] * max(0, 220 - len(w)) + w)[-220:] if w else [0] * 220
        assert list(seqs[i]) == expect
        f = [101] + w[:218] + [102]
        assert list(frames[i]) == f + [0] * (220 - len(f))


def test_sentence_grid(spark, case):
    d, raw = case
    ids, _, _ = py_vocab(raw)
    got = C.comment_sentence_grid(spark, d).toPandas()
    grids, ns = by_id(got, "grid"), by_id(got, "n_sentences")
    for i, t in zip(raw.id, raw.comment_text):
        toks = [x for x in py_clean(t).split(" ") if x]
        sents, cur = [], []
        for x in toks:
            cur.append(x)
            if x in (".", "!", "?"):
                sents.append(cur)
                cur = []
        if cur:
            sents.append(cur)
        assert ns[i] == len(sents)
        grid = []
        for s in sents[:10]:
            row = [ids.get(x, 0) for x in s if ids.get(x, 0) < 400000][:150]
            grid.append(row + [0] * (150 - len(row)))
        grid += [[0] * 150] * (10 - len(grid))
        assert [list(r) for r in grids[i]] == grid


def py_rewrite_seq(t):
    for a, b in C.SEQUENTIAL_RULES:
        t = t.replace(a, b)
    return t


def py_rewrite_single(t):
    out, i = [], 0
    while i < len(t):
        for k, v in C.SINGLE_PASS_RULES:
            if t.startswith(k, i):
                out.append(v)
                i += len(k)
                break
        else:
            out.append(t[i])
            i += 1
    return "".join(out)


def test_rewrites(spark, case):
    d, raw = case
    s1 = by_id(C.comment_rewrite_sequential(spark, d).toPandas(), "text")
    s2 = by_id(C.comment_rewrite_single_pass(spark, d).toPandas(), "text")
    for i, t in zip(raw.id, raw.comment_text):
        assert s1[i] == py_rewrite_seq(t)
        assert s2[i] == py_rewrite_single(t)
    assert py_rewrite_seq("Won't 10 & won't") == "Wo not  one  zero   and  will not"


def test_single_pass_examples(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("abc",), ("café",)], "t string")
    got = [r[0] for r in df.select(C.rewrite_single_pass(F.col("t"), [("ab", "X"), ("abc", "Y")])).collect()]
    assert got[0] == "Xc"
    got = [r[0] for r in df.select(C.rewrite_single_pass(F.col("t"), C.SINGLE_PASS_RULES)).collect()]
    assert got[1] == "cafeé"


def test_text_statistics(spark, case):
    d, raw = case
    got = C.comment_text_statistics(spark, d).toPandas().set_index("id")
    for i, t in zip(raw.id, raw.comment_text):
        r = got.loc[i]
        assert r.n_chars == len(t)
        assert r.n_upper == sum(c.isupper() for c in t)
        assert r.n_words == len(t.split())
        assert r.n_unique_words == len(set(t.split()))
        assert bool(r.has_non_ascii) == any(ord(c) > 127 for c in t)


def py_auc(y, s):
    pairs = [(a, b) for a, b in zip(y, s) if b is not None and not (isinstance(b, float) and math.isnan(b))]
    pos = [b for a, b in pairs if a == 1]
    neg = [b for a, b in pairs if a != 1]
    if not pos or not neg:
        return None
    tot = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return tot / (len(pos) * len(neg))


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_subgroup_report_and_bias(spark, case):
    d, raw = case
    lab = raw[raw.target.notna()]
    y = (lab.target >= 0.5).astype(int).tolist()
    s = lab.insult.tolist()
    rep = C.comment_subgroup_auc_report(spark, d).toPandas().set_index("identity")
    expect = {}
    for ident in C.IDENTITIES:
        m = (lab[ident] >= 0.5).fillna(False).tolist()
        sub = [(a, b) for a, b, k in zip(y, s, m) if k]
        bpsn = [(a, b) for a, b, k in zip(y, s, m) if (k and a == 0) or (not k and a == 1)]
        bspn = [(a, b) for a, b, k in zip(y, s, m) if (k and a == 1) or (not k and a == 0)]
        e = [py_auc(*zip(*x)) if x else None for x in (sub, bpsn, bspn)]
        expect[ident] = e
        r = rep.loc[ident]
        assert r.subgroup_size == sum(m)
        for got, want in zip((r.subgroup_auc, r.bpsn_auc, r.bspn_auc), e):
            assert close(None if pd.isna(got) else got, want)
    b = C.comment_bias_score(spark, d).collect()[0]
    overall = py_auc(y, s)
    assert close(b.overall_auc, overall)
    pms = []
    for k in range(3):
        vals = [v[k] for v in expect.values() if v[k] is not None]
        pms.append(np.mean(np.power(vals, -5.0)) ** (-1 / 5) if vals else None)
    assert close(b.subgroup_power_mean, pms[0]) and close(b.bpsn_power_mean, pms[1])
    assert close(b.bspn_power_mean, pms[2])


def test_roc_auc_by_label(spark, case):
    d, raw = case
    lab = raw[raw.target.notna()]
    got = C.comment_roc_auc_by_label(spark, d).toPandas().set_index("label")
    aucs = []
    for name, share in C.LABELS:
        y = (lab[share] >= 0.5).astype(int).tolist()
        a = py_auc(y, lab.target.tolist())
        assert close(None if pd.isna(got.loc[name].auc) else got.loc[name].auc, a)
        assert got.loc[name].positives == sum(y)
        if a is not None:
            aucs.append(a)
    assert close(got.loc["macro"].auc, float(np.mean(aucs)))


def test_best_f1_and_classification(spark, case):
    d, raw = case
    lab = raw[raw.target.notna()]
    y = (lab.target >= 0.5).astype(int).to_numpy()
    s = lab.insult.to_numpy()
    best = None
    P = y.sum()
    for t in sorted(set(s[~np.isnan(s)])):
        pred = s >= t
        tp = (pred & (y == 1)).sum()
        p, r = tp / pred.sum(), tp / P
        f1 = 0.0 if p + r == 0 else 2 * p * r / (p + r)
        if best is None or f1 > best[3] + 1e-15:
            best = (t, p, r, f1)
    g = C.comment_best_f1_threshold(spark, d).collect()[0]
    assert close(g.threshold, best[0]) and close(g.f1, best[3]) and close(g.precision, best[1])
    cs = C.comment_classification_scores(spark, d).collect()[0]
    pred = (s >= 0.5).astype(int)
    assert close(cs.accuracy, float((pred == y).mean()))


def test_agreement_brute_force(spark, case):
    d, raw = case
    lab = raw[raw.target.notna()]
    a, b = lab.insult.to_numpy(), lab.obscene.to_numpy()
    ok = ~np.isnan(a) & ~np.isnan(b)
    a, b = a[ok], b[ok]
    conc = disc = ta = tb = 0
    for i, j in itertools.combinations(range(len(a)), 2):
        da, db = np.sign(a[i] - a[j]), np.sign(b[i] - b[j])
        conc += da * db > 0
        disc += da * db < 0
        ta += da == 0
        tb += db == 0
    n0 = len(a) * (len(a) - 1) / 2
    tau = (conc - disc) / math.sqrt((n0 - ta) * (n0 - tb))
    g = C.comment_prediction_agreement(spark, d).collect()[0]
    assert close(g.kendall_tau_b, tau)
    assert close(g.pearson, float(np.corrcoef(a, b)[0, 1]))
    ra = pd.Series(a).rank().to_numpy()
    rb = pd.Series(b).rank().to_numpy()
    assert close(g.spearman, float(np.corrcoef(ra, rb)[0, 1]))


def test_weights_and_losses(spark, case):
    d, raw = case
    lab = raw[raw.target.notna()].set_index("id")
    w = C.comment_sample_weights(spark, d).toPandas().set_index("id")
    pres = (lab[C.IDENTITIES] >= 0.5).fillna(False)
    y = (lab.target >= 0.5).astype(int)
    anyi, absent = pres.any(axis=1), (~pres).any(axis=1)
    expect = 0.25 * (1 + anyi.astype(int) + ((y == 1) & absent).astype(int) + ((y == 0) & anyi).astype(int))
    assert np.allclose(w.loc[lab.index, "weight"], expect)
    q = lab.insult.clip(1e-7, 1 - 1e-7)
    main = -(expect * (y * np.log(q) + (1 - y) * np.log(1 - q))).sum() / len(lab)
    aux = np.mean([(-(lab[c] * np.log(q) + (1 - lab[c]) * np.log(1 - q))).mean() for c in C.AUXILIARY])
    g = C.comment_weighted_log_loss(spark, d).collect()[0]
    assert close(g.main_loss, float(main)) and math.isclose(g.aux_loss, float(aux), rel_tol=1e-9)


def py_tfidf(docs):
    tf = {i: Counter(ts) for i, ts in docs.items()}
    df = Counter(t for c in tf.values() for t in c)
    n = len(docs)
    out = {}
    for i, c in tf.items():
        w = {t: k * (math.log((1 + n) / (1 + df[t])) + 1) for t, k in c.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        out[i] = {t: v / norm for t, v in w.items()} if norm else {}
    return out, df


def test_tfidf_matches_python(spark, case):
    d, raw = case
    docs = {}
    for i, t in zip(raw.id, raw.comment_text):
        toks = WORD.findall(t.lower())
        docs[i] = toks + [a + " " + b for a, b in zip(toks, toks[1:])]
    total = Counter(t for ts in docs.values() for t in ts)
    dfc = Counter(t for ts in docs.values() for t in set(ts))
    keep = sorted((t for t in dfc if dfc[t] >= 10), key=lambda t: (-total[t], t))[:100000]
    keep = set(keep)
    n = len(docs)
    got = C.comment_tfidf(spark, d).toPandas()
    got = {(i, t): w for i, t, w in zip(got.id, got.term, got.weight)}
    want = {}
    for i, ts in docs.items():
        c = Counter(x for x in ts if x in keep)
        w = {t: k * (math.log((1 + n) / (1 + dfc[t])) + 1) for t, k in c.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            want[(i, t)] = v / norm
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_top_terms_and_word_frequencies(spark, case):
    d, raw = case
    lab = raw[raw.target.notna()]
    docs = {i: WORD.findall(t.lower()) for i, t in zip(lab.id, lab.comment_text)}
    w, _ = py_tfidf(docs)
    got = C.comment_top_terms_per_label(spark, d).toPandas()
    wf = C.comment_word_frequencies(spark, d).toPandas()
    labels = {n: set(lab.id[lab[s] >= 0.5]) for n, s in C.LABELS}
    clean = set(lab.id) - set().union(*labels.values())
    for name, ids in labels.items():
        sums = defaultdict(float)
        for i in ids:
            for t, v in w[i].items():
                if v >= 0.1:
                    sums[t] += v
        top = sorted(sums, key=lambda t: (-sums[t] / len(ids), t))[:10]
        g = got[got.label == name].sort_values("rank")
        assert g.term.tolist() == top
    for name, ids in list(labels.items()) + [("clean", clean)]:
        c = Counter(x for i in ids for x in docs[i])
        top = sorted(c, key=lambda t: (-c[t], t))[:20]
        assert wf[wf.label == name].sort_values("rank").word.tolist() == top


def test_folds_and_sample_laws(spark, case):
    d, raw = case
    f = C.comment_stratified_folds(spark, d).toPandas()
    lab = raw[raw.target.notna()].set_index("id")
    f["y"] = (lab.loc[f.id, "target"] >= 0.5).astype(int).to_numpy()
    for _, g in f.groupby("y"):
        sizes = g.fold.value_counts()
        assert sizes.max() - sizes.min() <= 1
    s = C.comment_sample(spark, d).toPandas()
    assert len(s) == min(1000, len(raw)) and s.id.is_unique
