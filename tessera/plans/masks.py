"""Nucleus mask jobs: union masks as runs, coverage, pixels, flips, components and overlap metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.masks import (connected_components, decode_runs, flip, from_segments, merge_runs,
                                     pad_segments, resize_segments, runs_text, to_pixels, to_segments)
from tessera.sources.tables import read_table


def masks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nuclei_masks")


def images(df: DataFrame) -> DataFrame:
    """One row per image: height, width and the number of objects."""
    return df.groupBy("image_id").agg(F.first("height").alias("height"), F.first("width").alias("width"),
                                      F.count("encoded_pixels").alias("objects"))


def union_runs(df: DataFrame) -> DataFrame:
    """Maximal runs of each image's union mask (pixels outside the image dropped)."""
    return merge_runs(decode_runs(df)).join(images(df).select("image_id", "height", "width"), "image_id")


def with_runs_text(imgs: DataFrame, runs: DataFrame, keys=("image_id",)) -> DataFrame:
    text = runs_text(runs, keys)
    return imgs.join(text, list(keys), "left").withColumn("runs", F.coalesce("runs", F.lit("")))


def mask_union_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image's object masks merged into one mask, as run-length pairs."""
    df = masks(spark, data_dir)
    return with_runs_text(images(df), union_runs(df)).select("image_id", "height", "width", "objects", "runs")


def mask_coverage_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreground share of each image's union mask and its coverage class 0-10."""
    df = masks(spark, data_dir)
    fg = union_runs(df).groupBy("image_id").agg(F.sum(F.col("end") - F.col("start") + 1).alias("foreground"))
    out = images(df).join(fg, "image_id", "left").select(
        "image_id", (F.col("height").cast("long") * F.col("width")).alias("pixels"),
        F.coalesce("foreground", F.lit(0)).cast("bigint").alias("foreground"))
    out = out.withColumn("coverage", F.col("foreground") / F.col("pixels"))
    return out.withColumn("coverage_class", F.ceil(10 * F.col("coverage")).cast("int"))


def mask_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per foreground pixel of each image's union mask."""
    return to_pixels(union_runs(masks(spark, data_dir))).select("image_id", "y", "x")


def mask_flip_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original, left-right and top-bottom mirrored union masks as runs."""
    df = masks(spark, data_dir)
    seg = to_segments(union_runs(df))
    variants = [("original", seg), ("flip_lr", flip(seg, "lr")), ("flip_ud", flip(seg, "ud"))]
    runs = None
    for name, sg in variants:
        r = from_segments(sg.withColumn("variant", F.lit(name)), ["image_id", "variant"])
        runs = r if runs is None else runs.unionByName(r)
    imgs = images(df).crossJoin(F.broadcast(spark.createDataFrame([(n,) for n, _ in variants], "variant string")))
    return with_runs_text(imgs, runs, ["image_id", "variant"]).select("image_id", "variant", "runs")


def mask_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """8-connected objects of each union mask, numbered by their smallest pixel, with their runs."""
    seg = to_segments(union_runs(masks(spark, data_dir)))
    lab = connected_components(seg)
    numbered = lab.select("image_id", "label").distinct().withColumn(
        "component", F.row_number().over(Window.partitionBy("image_id").orderBy("label")).cast("int"))
    lab = lab.join(numbered, ["image_id", "label"])
    runs = from_segments(lab, ["image_id", "component"])
    size = runs.groupBy("image_id", "component").agg(F.sum(F.col("end") - F.col("start") + 1).alias("pixels"))
    return size.join(runs_text(runs, ["image_id", "component"]), ["image_id", "component"]) \
        .select("image_id", "component", "pixels", "runs")


def letterbox_size(size: int):
    """(new_height, new_width, top, left) columns fitting height x width into a size x size square."""
    h, w = F.col("height"), F.col("width")
    longest = F.greatest(h, w)
    nh = F.greatest(F.round(h * size / longest), F.lit(1)).cast("long")
    nw = F.greatest(F.round(w * size / longest), F.lit(1)).cast("long")
    return nh, nw, F.floor((F.lit(size) - nh) / 2).cast("long"), F.floor((F.lit(size) - nw) / 2).cast("long")


def mask_resize(spark: SparkSession, data_dir: str, size: int = 128) -> DataFrame:
    """Union masks resized to size x size, and letterboxed into a size x size square keeping aspect ratio.

    Nearest-neighbour sampling (each target pixel reads the source pixel under
    its centre) on segments; one row per image and mode with the runs of the
    result in the original pixel numbering of the new shape.
    """
    df = masks(spark, data_dir)
    imgs = images(df).select("image_id", "height", "width")
    seg = to_segments(union_runs(df))
    stretched = from_segments(resize_segments(seg, size, size)).withColumn("mode", F.lit("resize"))
    nh, nw, top, left = letterbox_size(size)
    fitted = resize_segments(seg, nh, nw)
    boxed = seg.select("image_id", "height", "width").distinct().select(
        "image_id", nh.alias("__nh"), nw.alias("__nw"), top.alias("__top"), left.alias("__left"))
    fitted = fitted.join(boxed, "image_id")
    fitted = pad_segments(fitted, F.col("__top"), F.col("__left"), F.lit(size), F.lit(size)) \
        .drop("__nh", "__nw", "__top", "__left")
    boxed_runs = from_segments(fitted).withColumn("mode", F.lit("letterbox"))
    runs = stretched.unionByName(boxed_runs)
    modes = spark.createDataFrame([("resize",), ("letterbox",)], "mode string")
    frame = imgs.select("image_id", F.col("height").alias("source_height"), F.col("width").alias("source_width")) \
        .crossJoin(F.broadcast(modes))  # two modes per image
    text = runs_text(runs, ["image_id", "mode"])
    out = frame.join(text, ["image_id", "mode"], "left").withColumn("runs", F.coalesce("runs", F.lit("")))
    return out.select("image_id", "mode", "source_height", "source_width", F.lit(size).alias("height"),
                      F.lit(size).alias("width"), "runs")
