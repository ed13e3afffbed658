import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tessera.plans import listings as L
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (L.listing_describe_price, L.LISTING_DESCRIBE_PRICE_SQL),
    (L.listing_price_box_stats, L.LISTING_PRICE_BOX_STATS_SQL),
    (L.listing_price_intervals, L.LISTING_PRICE_INTERVALS_SQL),
    (L.listing_fill_missing, L.LISTING_FILL_MISSING_SQL),
    (L.listing_price_tag, L.LISTING_PRICE_TAG_SQL),
    (L.listing_price_errors, L.LISTING_PRICE_ERRORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, which, job, sql):
    d = os.path.join(data_root(), which)
    assert_same(job(spark, d), duckdb_frame(d, sql))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = os.path.join(data_root(), request.param)
    raw = pd.read_parquet(os.path.join(d, "listings.parquet"))
    f = raw.copy()
    for c, v in L.DEFAULTS.items():
        f[c] = f[c].where(f[c].notna(), v)
    parts = f.category_name.str.split("/", n=2)
    for i, c in enumerate(L.LEVELS):
        f[c] = parts.map(lambda p: p[i] if len(p) > i else None)
    return d, raw, f


def test_levels_and_caps(spark, case):
    d, raw, f = case
    lv = L.listing_category_levels(spark, d).toPandas().set_index("train_id")
    for c in L.LEVELS:
        assert lv.loc[f.train_id, c].fillna("<n>").tolist() == f[c].fillna("<n>").tolist()
    g = f.copy()
    for c in L.LEVELS:
        g[c] = g[c].fillna("missing")
    train = g[g.price >= 3]
    caps = L.listing_cap_categories(spark, d).toPandas().set_index("train_id")
    for c, k in L.CAPS.items():
        cnt = Counter(v for v in train[c] if v != "missing")
        kept = set(sorted(cnt, key=lambda v: (-cnt[v], v))[:k])
        want = [v if v in kept else "missing" for v in g[c]]
        assert caps.loc[g.train_id, c].tolist() == want


def test_label_codes(spark, case):
    d, raw, f = case
    g = f.copy()
    for c in L.LEVELS:
        g[c] = g[c].fillna("missing")
    train = g[g.price >= 3]
    got = L.listing_label_encode(spark, d).toPandas().set_index("train_id")
    for c, out in zip([*L.LEVELS, "brand_name"], ["main_cat_code", "subcat1_code", "subcat2_code", "brand_code"]):
        vals = sorted(set(train[c]), key=lambda s: s.encode())
        codes = {v: i for i, v in enumerate(vals)}
        want = [codes.get(v, codes.get("missing")) for v in g[c]]
        have = got.loc[g.train_id, out].tolist()
        assert [None if pd.isna(x) else int(x) for x in have] == want


def py_tokens(text):
    toks = re.sub("[^A-Za-z0-9]+", " ", text).lower().split(" ")
    return [t for t in toks if len(t) > 1 and t not in L.STOP_WORDS]


def bucket(term, bits):
    return int(hashlib.md5(term.encode()).hexdigest()[:15], 16) % (1 << bits)


def test_hashed_terms(spark, case):
    d, raw, f = case
    train_ids = set(f.train_id[f.price >= 3])
    name, desc = {}, {}
    for i, n, t in zip(f.train_id, f.name, f.item_description):
        toks = py_tokens(n)
        pairs = [a + " " + b for a, b in zip(toks, toks[1:])]
        w = {}
        for b in {bucket(x, 29) for x in toks}:
            w[b] = w.get(b, 0) + 1.5
        for b in {bucket(x, 29) for x in pairs}:
            w[b] = w.get(b, 0) + 1.0
        name[i] = w
        toks = py_tokens(t)
        c = Counter(bucket(x, 28) for x in toks + [a + " " + b for a, b in zip(toks, toks[1:])])
        norm = math.sqrt(sum(v * v for v in c.values()))
        desc[i] = {b: v / norm for b, v in c.items()}
    for job, feats in ((L.listing_hashed_name_terms, name), (L.listing_hashed_description_terms, desc)):
        support = Counter(b for i, w in feats.items() if i in train_ids for b in w)
        want = {(i, b): v for i, w in feats.items() for b, v in w.items() if support[b] >= 2}
        got = job(spark, d).toPandas()
        got = {(i, b): v for i, b, v in zip(got.train_id, got.bucket, got.weight)}
        assert got.keys() == want.keys()
        assert all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in want)


def test_description_terms_of_a_repeated_listing_count_together(spark):
    """Listings made up for the test: 1 comes twice, 3 has no price, 4 no terms, and one has no id."""
    rows = [(1, 5.0, "red red shoe"), (1, 5.0, "red hat"), (2, 9.0, "red shoe"), (3, None, "shoe hat"), (4, 7.0, ""), (None, 4.0, "hat")]
    df = spark.createDataFrame(rows, "train_id long, price double, item_description string")
    found = {(r.train_id, r.bucket): r.weight for r in L.description_term_features(df).collect()}
    terms = {1: Counter(["red", "red", "shoe", "red red", "red shoe", "red", "hat", "red hat"]), 2: Counter(["red", "shoe", "red shoe"]),
             3: Counter(["shoe", "hat", "shoe hat"]), None: Counter(["hat"])}
    want = {(i, bucket(t, 28)): n / math.sqrt(sum(v * v for v in c.values())) for i, c in terms.items() for t, n in c.items()
            if t in ("red", "shoe", "red shoe", "hat")}
    assert found == pytest.approx(want)


def test_description_terms_are_counted_without_a_shuffle_of_their_own(spark, sf001):
    """Texts go to their listing's task; only counts per bucket, and finished features, are shuffled by bucket."""
    plan = L.listing_hashed_description_terms(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    by = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert {re.sub(r"#\d+L?", "", b) for b in by} == {"train_id", "bucket"}


def test_a_text_is_split_into_tokens_once(spark, sf001):
    terms = L.hashed_terms(L.fill_missing(L.listings(spark, sf001)), "name", 29)
    assert terms._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1


def test_histogram_and_density(spark, case):
    d, raw, f = case
    v = np.log1p(raw.price.dropna().to_numpy())
    counts, edges = np.histogram(v, bins=50)
    h = L.listing_price_histogram(spark, d).toPandas().sort_values("bin")
    assert h["count"].tolist() == counts.tolist()
    assert np.allclose(h.lower, edges[:-1])
    dens = L.listing_price_density(spark, d).toPandas()
    groups = {None: raw.price.notna()}
    for s in (0, 1):
        groups[s] = raw.price.notna() & (raw.shipping == s)
    for s, mask in groups.items():
        x = np.log1p(raw.price[mask].to_numpy())
        got = dens[dens.shipping.isna()] if s is None else dens[dens.shipping == s]
        if len(x) < 2 or x.std(ddof=1) == 0:
            assert got.empty
            continue
        hh = x.std(ddof=1) * len(x) ** (-0.2)
        grid = np.linspace(x.min() - 3 * hh, x.max() + 3 * hh, 100)
        want = np.exp(-((grid[:, None] - x[None, :]) / hh) ** 2 / 2).sum(1) / (len(x) * hh * math.sqrt(2 * math.pi))
        got = got.sort_values("idx")
        assert np.allclose(got.x, grid) and np.allclose(got.density, want, rtol=1e-9)
