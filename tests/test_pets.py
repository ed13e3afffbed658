"""Pet jobs checked against pandas versions of the same rules."""

import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from tessera.plans import pets as P
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = os.path.join(data_root(), request.param)
    return d, pd.read_parquet(os.path.join(d, "pets.parquet"))


def nan_eq(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=1e-12)


def test_count_and_group_stats(spark, case):
    d, raw = case
    raw = raw.assign(split=np.where(raw.adoption_speed.notna(), "labelled", "unlabelled"))
    got = P.pet_count_features(spark, d).toPandas().set_index("pet_id")
    for name, keys in {"breed1_state_count": ["breed1", "state"], "rescuer_count": ["rescuer_id"],
                       "type_state_count": ["type", "state"]}.items():
        want = raw.groupby(["split", *keys])["pet_id"].transform("count")
        assert (got.loc[raw.pet_id, name].to_numpy() == want.to_numpy()).all()
    g = P.pet_group_stat_features(spark, d).toPandas()
    raw["desc_len"] = raw.description.fillna("No Description").str.len()
    for c in P.SUM_FEATURES:
        raw[c + "_r"] = (raw[c] == 1).astype(float)
    sample = g.set_index(["pet_id", "key_set", "feature", "stat"]).value
    for ks in P.KEY_SETS:
        name = "+".join(ks)
        grp = raw.groupby(["split", *ks], dropna=False)
        for feat in ["age", "fee", "desc_len", "video_amt"]:
            n = grp[feat].transform("count")
            want = {"mean": grp[feat].transform("mean"),
                    "std": grp[feat].transform("std").where(n > 1, -1.0),
                    "var": grp[feat].transform("var").where(n > 1, -1.0)}
            if feat != "video_amt":
                want["median"] = grp[feat].transform("median")
            for stat, w in want.items():
                vals = sample.loc[list(zip(raw.pet_id, [name] * len(raw), [feat] * len(raw), [stat] * len(raw)))]
                assert np.allclose(vals.to_numpy(), w.to_numpy(), rtol=1e-9, equal_nan=True), (name, feat, stat)
        s = grp["vaccinated_r"].transform("sum")
        vals = sample.loc[list(zip(raw.pet_id, [name] * len(raw), ["vaccinated"] * len(raw), ["sum"] * len(raw)))]
        assert np.allclose(vals.to_numpy(), s.to_numpy())


def test_profiles(spark, case):
    d, raw = case
    desc = P.pets_describe(spark, d).toPandas().set_index(["type", "column"])
    for (t, c), r in desc.iterrows():
        x = raw.loc[raw.type == t, c].dropna().astype(float)
        assert r["count"] == len(x)
        for q, name in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            assert nan_eq(r[name], float(np.quantile(x, q)))
        assert nan_eq(r["std"], float(x.std(ddof=1)) if len(x) > 1 else None)
    prof = P.pets_profile_columns(spark, d).toPandas().set_index("column")
    assert prof.position.tolist() == list(range(1, len(raw.columns) + 1))
    for c in raw.columns:
        assert prof.loc[c, "nulls"] == raw[c].isna().sum()
        assert prof.loc[c, "distinct"] == raw[c].nunique(dropna=True)
        if c in P.NUMERIC:
            x = raw[c].dropna().astype(float)
            assert prof.loc[c, "zeros"] == (x == 0).sum()
            assert nan_eq(prof.loc[c, "std"], float(x.std(ddof=0)))
    corr = P.pets_correlation_matrix(spark, d).toPandas().set_index(["a", "b"])
    for a in P.CORR_COLUMNS:
        for b in P.CORR_COLUMNS:
            sub = pd.DataFrame({"x": raw[a], "y": raw[b]}).dropna().astype(float)
            want = None
            if len(sub) >= 2 and sub.x.nunique() > 1 and sub.y.nunique() > 1:
                want = float(np.corrcoef(sub.x, sub.y)[0, 1])
            assert corr.loc[(a, b), "rows"] == len(sub)
            assert nan_eq(corr.loc[(a, b), "corr"], want)


def test_crosstab_folds_sparsity(spark, case):
    d, raw = case
    lab = raw[raw.adoption_speed.notna()]
    ct = P.pets_crosstab(spark, d).toPandas()
    cells = ct[ct.level == "cell"]
    assert cells["count"].sum() == len(lab)
    assert ct[ct.level == "all"]["count"].tolist() == [len(lab)]
    rows = ct[ct.level == "row"].set_index(["type", "gender"])["count"]
    assert rows.to_dict() == lab.groupby(["type", "gender"]).size().to_dict()
    f = P.pets_sorted_folds(spark, d).toPandas().set_index("pet_id")
    order = lab.sort_values(["age", "pet_id"], kind="mergesort").pet_id.tolist()
    assert [f.loc[p, "fold"] for p in order] == [i % 5 for i in range(len(order))]
    sp = P.pets_sparsity_order(spark, d).toPandas()
    nz = (raw[P.FEATURES].fillna(0) != 0).sum(axis=1)
    rows = sp[sp.kind == "row"].set_index("name")
    assert (rows.loc[raw.pet_id, "nonzero"].to_numpy() == nz.to_numpy()).all()
    expect = sorted(zip(raw.pet_id, nz), key=lambda x: (-x[1], x[0]))
    assert rows.sort_values("rank").index.tolist() == [p for p, _ in expect]
    for gf in (P.rescuer_group_folds(spark, d).toPandas(), P.stratified_rescuer_folds(spark, d).toPandas()):
        m = gf.merge(raw[["pet_id", "rescuer_id"]], on="pet_id")
        assert (m.groupby("rescuer_id").fold.nunique() == 1).all()
        assert len(gf) == len(lab)
    gf = P.rescuer_group_folds(spark, d).toPandas().merge(raw[["pet_id", "rescuer_id"]], on="pet_id")
    sizes = gf.fold.value_counts()
    assert sizes.max() - sizes.min() <= gf.rescuer_id.value_counts().max()


def test_drift_correlations_leaks(spark, case):
    d, raw = case
    lab, unl = raw[raw.adoption_speed.notna()], raw[raw.adoption_speed.isna()]
    drift = P.pets_split_drift(spark, d).toPandas().set_index("column")
    for c in P.FEATURES:
        a, b = lab[c].dropna().astype(float).to_numpy(), unl[c].dropna().astype(float).to_numpy()
        if len(a) == 0 or len(b) == 0:
            continue
        allv = np.union1d(a, b)
        ks = np.max(np.abs(np.searchsorted(np.sort(a), allv, "right") / len(a)
                           - np.searchsorted(np.sort(b), allv, "right") / len(b)))
        assert nan_eq(drift.loc[c, "ks"], float(ks))
        assert drift.loc[c, "zeros_labelled"] == (a == 0).sum()
    tc = P.pets_target_correlations(spark, d).toPandas().set_index("feature")
    y = lab.adoption_speed.astype(float)
    for c in P.FEATURES:
        x = lab[c].astype(float)
        if x.nunique() < 2:
            assert c not in tc.index
            continue
        assert nan_eq(tc.loc[c, "pearson"], float(np.corrcoef(x, y)[0, 1]))
        assert nan_eq(tc.loc[c, "spearman"], float(np.corrcoef(x.rank(), y.rank())[0, 1]))
    leaks = P.pets_target_leak_scan(spark, d).toPandas().set_index("column")
    for c in P.FEATURES:
        hits = int((lab[c].astype(float) == y).sum())
        assert (c in leaks.index) == (hits >= 30)


def test_cutpoints_and_kappa(spark, case):
    d, raw = case
    lab = raw[raw.adoption_speed.notna()]
    s = np.sort((lab.age / (1 + lab.photo_amt)).to_numpy())
    n = lab.adoption_speed.value_counts().reindex(range(5), fill_value=0)
    cp = P.pet_quantile_cutpoints(spark, d).toPandas().set_index("j")
    cuts = []
    for j in range(1, 5):
        m = int(n[: j].sum()) + 1
        want = float(s[m - 1]) if m <= len(s) else None
        assert nan_eq(cp.loc[j, "cutpoint"], want)
        assert cp.loc[j, "class_size"] == n[j - 1]
        if want is not None:
            cuts.append(want)
    score = (lab.age / (1 + lab.photo_amt)).to_numpy()
    pred = np.array([sum(c <= x for c in cuts) for x in score])
    act = lab.adoption_speed.astype(int).to_numpy()
    O = np.zeros((5, 5))
    for a, p in zip(act, pred):
        O[a, p] += 1
    W = np.array([[(i - j) ** 2 for j in range(5)] for i in range(5)])
    E = np.outer(O.sum(1), O.sum(0)) / O.sum()
    kappa = 1 - (W * O).sum() / (W * E).sum()
    ck = P.pet_confusion_kappa(spark, d).toPandas()
    assert len(ck) == 25 and nan_eq(ck.kappa.iloc[0], kappa)
    assert ck.set_index(["actual", "predicted"])["count"].to_dict() == {(i, j): O[i, j] for i in range(5)
                                                                        for j in range(5)}


def py_status(body):
    if body is None or body.strip() == "":
        return "empty"
    try:
        return "ok" if isinstance(json.loads(body), dict) else "malformed"
    except ValueError:
        return "malformed"
