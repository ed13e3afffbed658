"""Dense numpy versions of the mask rules, for tests."""

import numpy as np
import pandas as pd


def union_masks(raw: pd.DataFrame):
    out = {}
    for img, g in raw.groupby("image_id"):
        h, w = int(g.height.iloc[0]), int(g.width.iloc[0])
        m = np.zeros(h * w, dtype=bool)
        for enc in g.encoded_pixels.dropna():
            nums = [int(x) for x in enc.split()]
            for s, n in zip(nums[0::2], nums[1::2]):
                lo, hi = max(s, 1), min(s + n - 1, h * w)
                if hi >= lo:
                    m[lo - 1:hi] = True
        out[img] = m.reshape((h, w), order="F")
    return out


def encode(mask):
    flat = mask.flatten(order="F")
    runs, i = [], 0
    while i < len(flat):
        if flat[i]:
            j = i
            while j < len(flat) and flat[j]:
                j += 1
            runs += [str(i + 1), str(j - i)]
            i = j
        else:
            i += 1
    return " ".join(runs)


def components(mask):
    h, w = mask.shape
    label = np.zeros(mask.shape, dtype=int)
    comps = []
    for x in range(w):
        for y in range(h):
            if mask[y, x] and not label[y, x]:
                comp = np.zeros(mask.shape, dtype=bool)
                stack = [(y, x)]
                label[y, x] = 1
                while stack:
                    cy, cx = stack.pop()
                    comp[cy, cx] = True
                    for dy in (-1, 0, 1):
                        for dx in (-1, 0, 1):
                            ny, nx = cy + dy, cx + dx
                            if 0 <= ny < h and 0 <= nx < w and mask[ny, nx] and not label[ny, nx]:
                                label[ny, nx] = 1
                                stack.append((ny, nx))
                comps.append(comp)
    return comps
