import math
import os

import numpy as np
import pandas as pd
import pytest

from tessera.plans import masks as M
from tests.conftest import data_root
from tests.mask_reference import components, encode, union_masks


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = os.path.join(data_root(), request.param)
    raw = pd.read_parquet(os.path.join(d, "nuclei_masks.parquet"))
    return d, raw, union_masks(raw)


def test_union_coverage_pixels(spark, case):
    d, raw, um = case
    u = M.mask_union_runs(spark, d).toPandas().set_index("image_id")
    cov = M.mask_coverage_classes(spark, d).toPandas().set_index("image_id")
    px = M.mask_pixels(spark, d).toPandas()
    for img, m in um.items():
        assert u.loc[img, "runs"] == encode(m)
        assert u.loc[img, "objects"] == raw[raw.image_id == img].encoded_pixels.notna().sum()
        fg = int(m.sum())
        assert cov.loc[img, "foreground"] == fg
        assert cov.loc[img, "coverage_class"] == math.ceil(10 * fg / m.size)
        p = px[px.image_id == img]
        assert set(zip(p.y, p.x)) == set(zip(*np.nonzero(m)))


def test_flips(spark, case):
    d, raw, um = case
    f = M.mask_flip_augment(spark, d).toPandas().set_index(["image_id", "variant"])
    for img, m in um.items():
        assert f.loc[(img, "original"), "runs"] == encode(m)
        assert f.loc[(img, "flip_lr"), "runs"] == encode(m[:, ::-1])
        assert f.loc[(img, "flip_ud"), "runs"] == encode(m[::-1, :])


def test_components(spark, case):
    d, raw, um = case
    got = M.mask_components(spark, d).toPandas()
    for img, m in um.items():
        comps = components(m)
        comps.sort(key=lambda c: np.nonzero(c.flatten(order="F"))[0][0])
        g = got[got.image_id == img].sort_values("component")
        assert g.component.tolist() == list(range(1, len(comps) + 1))
        assert g.runs.tolist() == [encode(c) for c in comps]
        assert g.pixels.tolist() == [int(c.sum()) for c in comps]


def nearest(mask, nh, nw):
    h, w = mask.shape
    ys = np.minimum(((np.arange(nh) + 0.5) * h / nh).astype(int), h - 1)
    xs = np.minimum(((np.arange(nw) + 0.5) * w / nw).astype(int), w - 1)
    return mask[np.ix_(ys, xs)]


def test_resize_and_letterbox(spark, case):
    d, raw, um = case
    size = 40
    got = M.mask_resize(spark, d, size=size).toPandas().set_index(["image_id", "mode"])
    assert len(got) == 2 * raw.image_id.nunique()
    for img, m in um.items():
        assert got.loc[(img, "resize"), "runs"] == encode(nearest(m, size, size))
        h, w = m.shape
        nh = max(int(np.floor(h * size / max(h, w) + 0.5)), 1)
        nw = max(int(np.floor(w * size / max(h, w) + 0.5)), 1)
        canvas = np.zeros((size, size), dtype=bool)
        top, left = (size - nh) // 2, (size - nw) // 2
        canvas[top:top + nh, left:left + nw] = nearest(m, nh, nw)
        assert got.loc[(img, "letterbox"), "runs"] == encode(canvas)
