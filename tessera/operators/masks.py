"""Object masks as run tables, never as dense arrays.

Pixels of an image of height h are numbered p = x * h + y + 1 (column-major,
one-based).  A mask is a set of runs (start, length).  Unions, flips and
connected components work on runs and on their vertical pieces per column
(segments); metrics that compare two masks join on pixel number, an
equi-join with no pairing of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def decode_runs(df: DataFrame, encoded: str = "encoded_pixels") -> DataFrame:
    """(image_id, height, width, start, end) for each 'start length' pair; pixels clipped to the image."""
    nums = F.split(F.trim(F.col(encoded)), "\\s+")
    pairs = F.transform(F.sequence(F.lit(0), F.greatest(F.floor(F.size(nums) / 2).cast("int") - 1, F.lit(-1))),
                        lambda i: F.struct(F.get(nums, 2 * i).cast("long").alias("s"),
                                           F.get(nums, 2 * i + 1).cast("long").alias("n")))
    runs = df.where(F.col(encoded).isNotNull() & (F.trim(F.col(encoded)) != "")) \
        .select("image_id", "height", "width", F.explode(pairs).alias("r"))
    size = F.col("height").cast("long") * F.col("width")
    return runs.select("image_id", "height", "width", F.greatest(F.col("r.s"), F.lit(1)).alias("start"),
                       F.least(F.col("r.s") + F.col("r.n") - 1, size).alias("end")) \
        .where(F.col("end") >= F.col("start"))


def merge_runs(runs: DataFrame, keys=("image_id",)) -> DataFrame:
    """Union of runs per key as maximal runs: overlapping or adjacent runs merged.

    Gaps and islands: a run starts a new island when its start is beyond the
    largest end seen so far plus one.  The window is per image, bounded by its
    runs.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("start", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    r = runs.withColumn("__new", F.when(prev_end.isNull() | (F.col("start") > prev_end + 1), 1).otherwise(0))
    r = r.withColumn("__isl", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return r.groupBy(*keys, "__isl").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("__isl")


def runs_text(runs: DataFrame, keys=("image_id",)) -> DataFrame:
    """'start length' pairs in increasing start order, joined by single spaces."""
    keys = list(keys)
    return runs.groupBy(*keys).agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("start", "end"))),
        lambda r: F.concat_ws(" ", r["start"].cast("string"), (r["end"] - r["start"] + 1).cast("string"))), " ")
        .alias("runs"))


def to_segments(runs: DataFrame, keys=("image_id",)) -> DataFrame:
    """Split runs at column boundaries into vertical segments (x, y0, y1)."""
    keys = list(keys)
    x0 = F.floor((F.col("start") - 1) / F.col("height"))
    x1 = F.floor((F.col("end") - 1) / F.col("height"))
    r = runs.withColumn("__xs", F.sequence(x0, x1))
    r = r.select(*keys, "height", "width", "start", "end", F.explode("__xs").alias("x"))
    col_first = F.col("x") * F.col("height") + 1
    col_last = (F.col("x") + 1) * F.col("height")
    return r.select(*keys, "height", "width", F.col("x").cast("long").alias("x"),
                    (F.greatest(F.col("start"), col_first) - col_first).alias("y0"),
                    (F.least(F.col("end"), col_last) - col_first).alias("y1"))


def from_segments(seg: DataFrame, keys=("image_id",)) -> DataFrame:
    """Segments back to maximal runs."""
    keys = list(keys)
    runs = seg.select(*keys, "height", "width", (F.col("x") * F.col("height") + F.col("y0") + 1).alias("start"),
                      (F.col("x") * F.col("height") + F.col("y1") + 1).alias("end"))
    return merge_runs(runs, keys)


def to_pixels(runs: DataFrame, keys=("image_id",)) -> DataFrame:
    """One row per pixel: p, y, x."""
    keys = list(keys)
    p = runs.select(*keys, "height", F.explode(F.sequence("start", "end")).alias("p"))
    return p.select(*keys, "p", ((F.col("p") - 1) % F.col("height")).cast("int").alias("y"),
                    F.floor((F.col("p") - 1) / F.col("height")).cast("int").alias("x"))


def flip(seg: DataFrame, axis: str) -> DataFrame:
    """Mirror segments left-right ('lr': x -> w - 1 - x) or top-bottom ('ud': y -> h - 1 - y)."""
    if axis == "lr":
        return seg.withColumn("x", F.col("width") - 1 - F.col("x"))
    return seg.select(*[c for c in seg.columns if c not in ("y0", "y1")],
                      (F.col("height") - 1 - F.col("y1")).alias("y0"), (F.col("height") - 1 - F.col("y0")).alias("y1"))


def _ceil_div(a, b):
    """ceil(a / b) for integer columns with b > 0, exact for negative a too."""
    return -F.floor(-a / b)


def _nearest_range(lo, hi, src, dst):
    """Target indices whose centre maps (nearest neighbour) into source indices [lo, hi].

    Target index T reads source floor((T + 0.5) * src / dst), so the targets
    of [lo, hi] are ceil(lo * dst / src - 0.5) .. ceil((hi + 1) * dst / src - 0.5) - 1.
    """
    first = _ceil_div(2 * lo * dst - src, 2 * src)
    last = _ceil_div(2 * (hi + 1) * dst - src, 2 * src) - 1
    return first.cast("long"), last.cast("long")


def resize_segments(seg: DataFrame, new_height, new_width) -> DataFrame:
    """Nearest-neighbour resize of segments to ``new_height`` x ``new_width`` (ints or columns).

    Works per segment: its row range maps to a target row range and its column
    to the target columns reading it, so no mask is expanded to pixels.
    """
    nh = new_height if not isinstance(new_height, int) else F.lit(new_height)
    nw = new_width if not isinstance(new_width, int) else F.lit(new_width)
    seg = seg.withColumns({"__nh": nh.cast("long"), "__nw": nw.cast("long")})
    y0, y1 = _nearest_range(F.col("y0"), F.col("y1"), F.col("height"), F.col("__nh"))
    x0, x1 = _nearest_range(F.col("x"), F.col("x"), F.col("width"), F.col("__nw"))
    seg = seg.withColumns({"__y0": F.greatest(y0, F.lit(0)), "__y1": F.least(y1, F.col("__nh") - 1),
                           "__x0": F.greatest(x0, F.lit(0)), "__x1": F.least(x1, F.col("__nw") - 1)})
    seg = seg.where((F.col("__y0") <= F.col("__y1")) & (F.col("__x0") <= F.col("__x1")))
    keep = [c for c in seg.columns if c not in ("height", "width", "x", "y0", "y1") and not c.startswith("__")]
    return seg.select(*keep, F.col("__nh").cast("int").alias("height"), F.col("__nw").cast("int").alias("width"),
                      F.explode(F.sequence("__x0", "__x1")).alias("x"),
                      F.col("__y0").alias("y0"), F.col("__y1").alias("y1"))


def pad_segments(seg: DataFrame, top, left, new_height, new_width) -> DataFrame:
    """Place segments at offset (top, left) in a canvas of ``new_height`` x ``new_width`` (columns)."""
    return seg.withColumns({"x": F.col("x") + left, "y0": F.col("y0") + top, "y1": F.col("y1") + top,
                            "height": new_height.cast("int"), "width": new_width.cast("int")})


def _label_segments(pdf):
    """Union-find over one image's segments; label = smallest pixel number of the component."""
    import numpy as np

    pdf = pdf.sort_values(["x", "y0"]).reset_index(drop=True)
    n = len(pdf)
    parent = np.arange(n)

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    xs, y0s, y1s = pdf["x"].to_numpy(), pdf["y0"].to_numpy(), pdf["y1"].to_numpy()
    starts = {}
    for i, x in enumerate(xs):
        starts.setdefault(x, []).append(i)
    for x, cur in starts.items():
        nxt = starts.get(x + 1)
        if not nxt:
            continue
        j = 0
        for i in cur:  # both lists are sorted by y0: sweep
            while j < len(nxt) and y1s[nxt[j]] < y0s[i] - 1:
                j += 1
            k = j
            while k < len(nxt) and y0s[nxt[k]] <= y1s[i] + 1:
                ri, rk = find(i), find(nxt[k])
                if ri != rk:
                    parent[max(ri, rk)] = min(ri, rk)
                k += 1
    roots = np.array([find(i) for i in range(n)])
    sid = xs * pdf["height"].to_numpy() + y0s + 1
    label = _min_by_root(roots, sid)
    return pdf.assign(label=label)


def _min_by_root(roots, values):
    import pandas as pd

    return pd.Series(values).groupby(roots).transform("min").to_numpy()


def connected_components(seg: DataFrame) -> DataFrame:
    """8-connected components of each image's segments; adds ``label`` (smallest pixel number).

    Segments in adjacent columns touch when their row ranges overlap after
    widening by one.  One image is one group: its segments are bounded by
    its height and width, so each image is labelled by a union-find in
    ``applyInPandas`` while images spread over all tasks.
    """
    cols = ["image_id", "height", "width", "x", "y0", "y1"]
    schema = "image_id string, height int, width int, x long, y0 long, y1 long, label long"
    return seg.select(*cols).groupBy("image_id").applyInPandas(_label_segments, schema)


def iou_table(truth: DataFrame, pred: DataFrame, images: DataFrame) -> DataFrame:
    """Per image: truth, predicted and shared pixel counts (pixel tables with image_id, p)."""
    t = truth.select("image_id", "p").withColumn("__t", F.lit(1))
    p = pred.select("image_id", "p").withColumn("__p", F.lit(1))
    j = t.join(p, ["image_id", "p"], "full")
    c = j.groupBy("image_id").agg(F.count("__t").alias("truth"), F.count("__p").alias("pred"),
                                  F.count_if(F.col("__t").isNotNull() & F.col("__p").isNotNull()).alias("inter"))
    return images.select("image_id").join(c, "image_id", "left").select(
        "image_id", *[F.coalesce(c_, F.lit(0)).alias(c_) for c_ in ("truth", "pred", "inter")])


THRESHOLDS = [(50 + 5 * i) / 100 for i in range(10)]


def iou_precision(counts: DataFrame) -> DataFrame:
    """iou (null when both masks are empty) and the share of thresholds 0.50..0.95 it strictly exceeds."""
    union = F.col("truth") + F.col("pred") - F.col("inter")
    iou = F.when(union > 0, F.col("inter") / union)
    hits = sum((F.when(F.col("iou") > t, 1).otherwise(0) for t in THRESHOLDS), F.lit(0)) / len(THRESHOLDS)
    prec = (F.when((F.col("truth") == 0) & (F.col("pred") == 0), F.lit(1.0))
            .when((F.col("truth") == 0) | (F.col("pred") == 0), F.lit(0.0)).otherwise(hits))
    return counts.withColumn("iou", iou).withColumn("precision", prec.cast("double"))


def cutoff_counts(truth: DataFrame, prob: DataFrame, cutoffs: list[float]) -> DataFrame:
    """(cutoff, image_id, truth, pred, inter): pixels of the truth, above the cut-off, and both.

    ``prob`` lists pixels with a positive probability (image_id, p, prob);
    every other pixel has probability 0.  Pixels are counted once by the number
    of cut-offs they exceed; only these counts are repeated per cut-off.
    """
    passed = sum((F.when(F.col("prob") > float(c), 1).otherwise(0) for c in cutoffs), F.lit(0))
    levels = (truth.select("image_id", "p", F.lit(1).alias("__t")).join(prob.select("image_id", "p", "prob"), ["image_id", "p"], "full")
              .groupBy("image_id", passed.alias("passed")).agg(F.count(F.lit(1)).alias("pixels"), F.count("__t").alias("truth")))
    cuts = F.posexplode(F.array(*[F.lit(float(c)) for c in sorted(cutoffs)])).alias("i", "cutoff")
    above = lambda n: F.sum(F.when(F.col("passed") > F.col("i"), F.col(n)).otherwise(0))
    return (levels.select("*", cuts).groupBy("cutoff", "image_id")
            .agg(F.sum("truth").alias("truth"), above("pixels").alias("pred"), above("truth").alias("inter")))


def iou_precision_sweep(truth: DataFrame, prob: DataFrame, images: DataFrame, cutoffs: list[float]) -> DataFrame:
    """Per cut-off: the mean over images of the IoU precision of (prob > cut-off) against the truth."""
    grid = images.select("image_id", F.explode(F.array(*[F.lit(float(c)) for c in cutoffs])).alias("cutoff"))
    c = grid.join(cutoff_counts(truth, prob, cutoffs), ["cutoff", "image_id"], "left").fillna(0, ["truth", "pred", "inter"])
    return iou_precision(c).groupBy("cutoff").agg(F.avg("precision").alias("score"))


def pooled_mean_iou(truth: DataFrame, prob: DataFrame, images: DataFrame, cutoffs: list[float]) -> DataFrame:
    """Per cut-off, pooled over all pixels of all images: foreground, background and mean IoU."""
    total = images.agg(F.sum(F.col("height").cast("long") * F.col("width")).alias("__all"))
    counts = cutoff_counts(truth, prob, cutoffs).groupBy("cutoff").agg(
        F.sum("truth").alias("__t"), F.sum("pred").alias("__p"), F.sum("inter").alias("__i"))
    cuts = images.sparkSession.createDataFrame([(float(c),) for c in cutoffs], "cutoff double")
    j = cuts.join(counts, "cutoff", "left").fillna(0, ["__t", "__p", "__i"]).crossJoin(total)  # one row
    union = F.col("__t") + F.col("__p") - F.col("__i")
    fg = F.when(union > 0, F.col("__i") / union)
    bg = F.when(F.col("__all") - F.col("__i") > 0, (F.col("__all") - union) / (F.col("__all") - F.col("__i")))
    return j.select("cutoff", fg.alias("foreground_iou"), bg.alias("background_iou")) \
        .withColumn("mean_iou", (F.col("foreground_iou") + F.col("background_iou")) / 2)


def dice_scores(truth: DataFrame, prob: DataFrame, images: DataFrame, cutoff: float = 0.5,
                smooth: float = 1.0) -> DataFrame:
    """Per image: hard Dice at ``cutoff`` (1 when both empty) and soft Dice with ``smooth``."""
    t = truth.select("image_id", "p").withColumn("__t", F.lit(1.0))
    j = t.join(prob.select("image_id", "p", "prob"), ["image_id", "p"], "full").fillna(0.0, ["__t", "prob"])
    c = j.groupBy("image_id").agg(
        F.sum("__t").alias("__st"), F.sum("prob").alias("__sp"), F.sum(F.col("prob") * F.col("__t")).alias("__spt"),
        F.count_if(F.col("prob") > cutoff).alias("__hp"),
        F.count_if((F.col("prob") > cutoff) & (F.col("__t") > 0)).alias("__hi"))
    c = images.select("image_id").join(c, "image_id", "left").fillna(0, ["__st", "__sp", "__spt", "__hp", "__hi"])
    hard = F.when(F.col("__st") + F.col("__hp") == 0, F.lit(1.0)).otherwise(
        2 * F.col("__hi") / (F.col("__st") + F.col("__hp")))
    soft = (2 * F.col("__spt") + smooth) / (F.col("__sp") + F.col("__st") + smooth)
    return c.select("image_id", hard.alias("hard_dice"), soft.alias("soft_dice"))
