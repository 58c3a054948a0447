"""A low-dimensional map of images that keeps similar ones close, saved so that
new images get their place in it without fitting it again."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import neighbors
from ludex.operators.similar import most_similar
from ludex.operators.spectral import graph_coordinates
from ludex.plans.store import model_path, persist_table, save_settings, saved_settings
from ludex.sources.tables import load


def map_images(images: DataFrame, dims: int, k: int = 10) -> DataFrame:
    """``appid`` and ``coords`` of all ``images``: eigenvectors of the graph that links each to its ``k`` most similar.

    An image whose vector has no direction, or no other to be compared with, lies at the origin.
    """
    links = most_similar(images, "appid", "v_clip", k).select(F.col("appid").alias("a"), F.col("neighbor").alias("b"))
    placed = graph_coordinates(links, dims).withColumnRenamed("id", "appid")
    return images.select("appid").join(placed, "appid", "left").select("appid", _or_origin(F.col("coords"), dims))


def _or_origin(coords: Column, dims: int) -> Column:
    return F.coalesce(coords, F.array_repeat(F.lit(0.0), dims)).alias("coords")


def fit_map(spark: SparkSession, images: DataFrame, path: str, dims: int = 16, k: int = 10) -> DataFrame:
    """Save the map of ``images`` to ``path``, with the vectors by which others find their place."""
    persist_table(spark, images.select("appid", "v_clip").join(map_images(images, dims, k), "appid"), "places", path=os.path.join(path, "places"))
    save_settings(spark, path, {"dims": dims, "k": k})
    return load_map(spark, path)


def load_map(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, "places"))


def place_images(saved: DataFrame, images: DataFrame, dims: int = 16, near: int = 4) -> DataFrame:
    """Each of ``images`` at the mean place of the ``near`` most similar images of the saved map.

    The map stays as it is, and no image's place depends on the others placed with it.
    """
    found = neighbors.nearest(images, saved, "appid", "v_clip", near, metric="cosine", payload=["coords"])
    means = found.groupBy("appid").agg(F.array(*[F.avg(F.get("coords", i)) for i in range(dims)]).alias("coords"))
    return images.select("appid").join(means, "appid", "left").select("appid", _or_origin(F.col("coords"), dims))


def graph_embedding(spark: SparkSession, root: str, dims: int = 2) -> DataFrame:
    """Coordinates of every item with an image vector, close together for similar images."""
    return map_images(load(spark, root, "image_vectors").where("v_clip is not null").select("appid", "v_clip"), dims)


def place_new_images(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Places in the map saved at ``path`` of the items that it was fitted on, and of those added since.

    Where no map is saved yet, one is fitted on four fifths of the items, chosen by a hash of their id.
    """
    images = load(spark, root, "image_vectors").where("v_clip is not null").select("appid", "v_clip")
    path = path or model_path(spark, root, "image-map")
    if not saved_settings(spark, path):
        fit_map(spark, images.where(F.pmod(F.xxhash64("appid"), F.lit(5)) != 0), path)
    saved, dims = load_map(spark, path), saved_settings(spark, path)["dims"]
    placed = place_images(saved, images.join(saved, "appid", "left_anti"), dims)
    return saved.select("appid", F.lit(True).alias("fitted"), "coords").unionByName(
        placed.select("appid", F.lit(False).alias("fitted"), "coords"))
