"""What to show about each item: its details beside what the saved models expect of it."""

from __future__ import annotations

import os

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.catalog import PRICE_BANDS, band_order
from ludex.plans import features, price_neighbours, profiles, sentiment
from ludex.plans.popularity import score_new_popularity
from ludex.plans.store import model_path, save_settings, saved_settings


class PriceLevels:
    """The price band that an item's cover image suggests, by least squares over the bands' order.

    An item without an image gets the band that is usual for such items.
    """

    def __init__(self, model: LinearRegressionModel, width: int):
        self.model, self.width = model, width

    @staticmethod
    def features(items: DataFrame, width: int) -> DataFrame:
        has = F.coalesce(F.size("v_clip") == width, F.lit(False))
        image = F.when(has, F.col("v_clip").cast("array<double>")).otherwise(F.array_repeat(F.lit(0.0), width))
        return items.withColumn("features", array_to_vector(F.concat(F.array(has.cast("double")), image)))

    def expect(self, items: DataFrame) -> DataFrame:
        """``appid`` and ``expected_band``, always a paid one."""
        place = F.greatest(F.lit(2), F.least(F.lit(len(PRICE_BANDS)), F.round("prediction").cast("int")))
        return self.model.transform(self.features(items, self.width)).select(
            "appid", F.element_at(F.array(*map(F.lit, PRICE_BANDS)), place).alias("expected_band"))


def fit_levels(spark: SparkSession, items: DataFrame, path: str, ridge: float = 0.001) -> PriceLevels:
    """Fit on those of ``items`` that cost something, and save the model to ``path``."""
    paid = items.where("price > 0").withColumn("place", band_order("price_band").cast("double"))
    width = paid.agg(F.max(F.size("v_clip"))).first()[0]
    width = max(width or 0, 1)
    # Without standardising, the many directions in which images hardly differ count for little.
    fit = LinearRegression(labelCol="place", regParam=ridge, standardization=False, solver="normal")
    fit.fit(PriceLevels.features(paid, width)).write().overwrite().save(os.path.join(path, "line"))
    save_settings(spark, path, {"width": width, "ridge": ridge})
    return load_levels(spark, path)


def load_levels(spark: SparkSession, path: str) -> PriceLevels:
    return PriceLevels(LinearRegressionModel.load(os.path.join(path, "line")), saved_settings(spark, path)["width"])


def _price_levels(spark: SparkSession, path: str, items: DataFrame) -> PriceLevels:
    return load_levels(spark, path) if saved_settings(spark, path) else fit_levels(spark, items, path)


def mispriced_items(spark: SparkSession, root: str) -> DataFrame:
    """How many price bands each paid item lies above what items with such an image cost.

    The items are halved by a hash of their id, and each half is judged by a model fitted on the other.
    """
    half = F.pmod(F.xxhash64("appid"), F.lit(2))
    items = price_neighbours.catalog_items(spark, root).where("price > 0")
    found = None
    for i in range(2):
        model = _price_levels(spark, model_path(spark, root, f"image-price-levels-{i}"), items.where(half == i))
        part = model.expect(items.where(half != i))
        found = part if found is None else found.unionByName(part)
    off = band_order("price_band") - band_order("expected_band")
    return items.select("appid", "price", "price_band").join(found, "appid").select("*", off.alias("bands_off"))


def item_report(spark: SparkSession, root: str) -> DataFrame:
    """Details of every catalogue item, its expected reviews and price band, and the share of its reviews that read as positive.

    All models are saved below the shared folder and loaded from then on. Free items get a paid band too:
    what items with such an image cost.
    """
    items = price_neighbours.catalog_items(spark, root)
    band = _price_levels(spark, model_path(spark, root, "image-price-levels"), items).expect(items)
    parts = [profiles.search_catalog(spark, root).select("appid", "positive_pct"), score_new_popularity(spark, root).select("appid", "predicted_reviews"),
             band.withColumnRenamed("expected_band", "predicted_band"), sentiment.score_item_reviews(spark, root).select("appid", "predicted_share")]
    report = features.stored_catalog(spark, root).select("appid", "name", "release_date", "developer", "genres", "price")
    for part in parts:
        report = report.join(part, "appid", "left")
    return report
