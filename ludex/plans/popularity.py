"""Expected popularity of items that have no reviews yet, by a model that is
fitted once and saved with all that scoring needs, and a test of such forecasts
on past years."""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.creators import MEASURES, ROLES, creator_records, with_records
from ludex.operators.labels import KINDS, LabelVocabulary, LabelVocabularyModel
from ludex.operators.moments import grouped_products
from ludex.plans import features
from ludex.plans.store import model_path, persist_table, save_settings, saved_settings, stored_once
from ludex.sources.tables import load

#: Share of the items with known reviews that no model is fitted on.
HELD_OUT = 0.2
#: How much the models hold back: a number counts as if that many more items had shown no pattern, a label so many times that.
RIDGE, LABEL_RIDGE = 50.0, 10.0
RECORD_COLUMNS = [f"{prefix}_{measure}" for prefix in ROLES.values() for measure in MEASURES]


def catalog_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per catalogue item with what a model may know of it and, where reviews were counted, ``reviews_30d``."""
    def build():
        items = features.stored_catalog_with_target(spark, root).select(
            "appid", "developer", "publisher", "genres", "categories", "release_year", "price", "description_len", "num_languages", "reviews_30d")
        images = load(spark, root, "image_vectors").select("appid", "brillo", F.lit(1.0).alias("has_image"))
        videos = features.engagement(spark, root).select("appid", F.col("score").alias("video_score"), F.lit(1.0).alias("has_videos"))
        return items.join(images, "appid", "left").join(videos, "appid", "left")
    return stored_once(spark, root, "popularity_items", build)


def feature_vector(vocabulary: LabelVocabularyModel) -> tuple[Column, list[str]]:
    """An item's features as an array of doubles, and their names; what is unknown is 0."""
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    columns = {"log_price": F.log1p(F.greatest(number("price"), F.lit(0.0))), "free": (number("price") == 0).cast("double"),
               "log_description": F.log1p(number("description_len")), "languages": F.log1p(number("num_languages")), "year": number("release_year") - 2000.0,
               **{c: number(c) for c in ("brillo", "has_image", "video_score", "has_videos", *RECORD_COLUMNS)}}
    for kind, label, name in vocabulary.flag_columns():
        columns[name] = F.coalesce(F.array_contains(KINDS[kind], F.lit(label)), F.lit(False)).cast("double")
    return F.array(*columns.values()), list(columns)


def penalties(names: list[str], ridge: float) -> np.ndarray:
    """There are many labels, and few items for each, so they are held back more than numbers."""
    return np.array([0.0] + [ridge * (LABEL_RIDGE if name.startswith(tuple(f"{kind}_" for kind in KINDS)) else 1.0) for name in names])


def solve_ridge(products: np.ndarray, used: list[int], median: float, ridge: np.ndarray) -> np.ndarray:
    """Weights of all columns but the last for the last one, from the sums of products of all of them; column 0 is 1.

    Only ``used`` columns get a weight, and they count by their spread, so that
    units don't matter.  An average item is predicted to have the ``median``.
    """
    n = products[0, 0]
    mean = products[0] / n
    spread = products - n * np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread) / n, 0))
    free = [i for i in used if i and scale[i] > 1e-6 * (1 + abs(mean[i]))]
    weights = np.zeros(len(products) - 1)
    if free:
        even = spread[np.ix_(free, free)] / np.outer(scale[free], scale[free]) + np.diag(ridge[free])
        weights[free] = np.linalg.solve(even, spread[free, -1] / scale[free]) / scale[free]
    weights[0] = median - weights[1:] @ mean[1:-1]
    return weights


def predicted_reviews(vector: Column, weights: Column, most: Column) -> Column:
    """Reviews by a model of their logarithm: never below 0 or above ``most``, the most that the model was shown."""
    log = F.aggregate(F.zip_with(weights, vector, lambda w, x: w * x), F.lit(0.0), lambda a, x: a + x)
    return F.expm1(F.greatest(F.lit(0.0), F.least(log, F.log1p(most))))


def training_vector(vector: Column) -> Column:
    return F.concat(F.array(F.lit(1.0)), vector, F.array(F.log1p(F.col("reviews_30d").cast("double"))))


@dataclass
class PopularityModel:
    """A ridge regression of the logarithmic review count, with the labels, creators' records and items it was fitted on."""

    weights: list[float]
    most: float
    vocabulary: LabelVocabularyModel
    records: DataFrame
    trained: DataFrame

    def score(self, items: DataFrame) -> DataFrame:
        """``appid``, ``predicted_reviews`` and ``trained_on`` for any items with the columns of ``catalog_items``.

        Review counts are never read.
        """
        vector = F.concat(F.array(F.lit(1.0)), feature_vector(self.vocabulary)[0])
        predicted = predicted_reviews(vector, F.array(*map(F.lit, self.weights)), F.lit(self.most))
        scored = with_records(items.drop("reviews_30d"), self.records).select("appid", predicted.alias("predicted_reviews"))
        return scored.join(self.trained.select("appid", F.lit(True).alias("trained_on")), "appid", "left").fillna(False, ["trained_on"])


def fit_popularity(spark: SparkSession, items: DataFrame, path: str, ridge: float = RIDGE, seed: int = 42) -> PopularityModel:
    """Fit on four fifths of the items with a known ``reviews_30d`` and save everything to ``path``."""
    known = items.where(F.col("reviews_30d").isNotNull() & (F.pmod(F.xxhash64("appid", F.lit(seed)), F.lit(1000)) >= 1000 * HELD_OUT))
    found = known.agg(F.max("reviews_30d").cast("double").alias("most"), F.percentile("reviews_30d", F.lit(0.5)).alias("median")).first()
    if found.most is None:
        raise ValueError("no item has a known review count to learn from")
    vocabulary = LabelVocabulary().fit(known)
    records = persist_table(spark, creator_records(known), "records", path=os.path.join(path, "records"))
    persist_table(spark, known.select("appid"), "trained", path=os.path.join(path, "trained"))
    vector, names = feature_vector(vocabulary)
    rows = with_records(known, records).select(F.lit(0).alias("all"), training_vector(vector).alias("x"))
    weights = solve_ridge(grouped_products(rows, "all", "x", len(names) + 2)[0], list(range(len(names) + 1)), math.log1p(found.median), penalties(names, ridge))
    settings = {"weights": weights.tolist(), "most": found.most, "features": names, "vocabulary": vocabulary.vocab, "ridge": ridge, "seed": seed, "held_out": HELD_OUT}
    save_settings(spark, path, settings)
    return load_popularity(spark, path)


def load_popularity(spark: SparkSession, path: str) -> PopularityModel:
    """The model saved at ``path``; refused if it was fitted on features that this version does not make."""
    settings = saved_settings(spark, path)
    vocabulary = LabelVocabularyModel(settings["vocabulary"])
    if feature_vector(vocabulary)[1] != settings["features"]:
        raise ValueError(f"the model saved at {path} was fitted on other features; fit it again")
    return PopularityModel(settings["weights"], settings["most"], vocabulary, *[spark.read.parquet(os.path.join(path, t)) for t in ("records", "trained")])


def score_new_popularity(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Reviews that every catalogue item can expect in its first 30 days, whether or not it has images, videos or a known creator.

    The model is loaded from ``path`` if it was saved there, otherwise fitted and
    saved.  Without a path there is one model per version of the input.
    """
    items = catalog_items(spark, root)
    path = path or model_path(spark, root, "popularity-linear")
    model = load_popularity(spark, path) if saved_settings(spark, path) else fit_popularity(spark, items, path)
    return model.score(items)


def popularity_backtest(spark: SparkSession, root: str, ridge: float = RIDGE) -> DataFrame:
    """How well each release year could have been forecast from the years before it."""
    return backtest(spark, catalog_items(spark, root), ridge)


def backtest(spark: SparkSession, items: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """``items``, ``mae`` and ``baseline_mae``, that of the earlier median, per release year but the first.

    Each year has its own model, fitted on all earlier items with the labels that
    were common by then and creators' records up to then.  The sums of products
    of all years come from one pass over the items; a year's model adds up those
    of the years before it.
    """
    items = items.where(F.col("reviews_30d").isNotNull() & F.col("release_year").isNotNull())
    years = [r.release_year for r in items.select("release_year").distinct().orderBy("release_year").collect()]
    common = labels_by_year(items, years)
    every = LabelVocabularyModel({kind: sorted({label for v in common.values() for label in v[kind]}) for kind in KINDS})
    vector, names = feature_vector(every)
    rows = persist_table(spark, with_records(items, creator_records(items)).select(
        "release_year", F.col("reviews_30d").cast("double").alias("reviews"), training_vector(vector).alias("x")), "backtest-items")
    products = grouped_products(rows, "release_year", "x", len(names) + 2)
    medians = medians_before(rows, years)
    highest = {r.release_year: r.most for r in rows.groupBy("release_year").agg(F.max("reviews").alias("most")).collect()}
    models, total, most = [], 0, 0.0
    for before, year in zip(years, years[1:]):
        total, most = total + products[before], max(most, highest[before])
        rare = {name for kind, label, name in every.flag_columns() if label not in common[year][kind]}
        used = [i for i, name in enumerate(names, 1) if name not in rare]
        models.append((year, solve_ridge(total, used, math.log1p(medians[year]), penalties(names, ridge)).tolist(), most, medians[year]))
    models = spark.createDataFrame(models, "release_year int, weights array<double>, most double, median double")
    # One model per year.
    judged = rows.join(F.broadcast(models), "release_year")
    predicted = predicted_reviews(F.slice("x", 1, len(names) + 1), F.col("weights"), F.col("most"))
    return judged.groupBy(F.col("release_year").cast("int").alias("release_year")).agg(
        F.count("*").alias("items"), F.avg(F.abs(F.col("reviews") - predicted)).alias("mae"), F.avg(F.abs(F.col("reviews") - F.col("median"))).alias("baseline_mae"))


def labels_by_year(items: DataFrame, years: list[int], min_share: float = 0.05) -> dict[int, dict[str, list[str]]]:
    """For each year the labels that at least ``min_share`` of all earlier items carry."""
    sizes = {r.release_year: r.n for r in items.groupBy("release_year").agg(F.count("*").alias("n")).collect()}
    earlier = {y: sum(n for x, n in sizes.items() if x < y) for y in years}
    out: dict[int, dict[str, list[str]]] = {y: {kind: [] for kind in KINDS} for y in years}
    limits = F.element_at(F.create_map(*[F.lit(x) for y in years for x in (y, earlier[y] * min_share)]), F.col("year"))
    for kind, column in KINDS.items():
        counts = items.select("release_year", F.explode(F.array_distinct(column)).alias("label")).where("label is not null").groupBy("label", "release_year").agg(F.count("*").alias("n"))
        # One row per label and year; a label counts in all years after its own.
        after = counts.select("label", "n", F.explode(F.filter(F.array(*map(F.lit, years)), lambda y: y > F.col("release_year"))).alias("year"))
        for r in after.groupBy("label", "year").agg(F.sum("n").alias("n")).where(F.col("n") >= limits).collect():
            out[r.year][kind].append(r.label)
    return out


def medians_before(rows: DataFrame, years: list[int]) -> dict[int, float]:
    """The interpolated median of ``reviews`` over all years before each year, from how often each count occurs."""
    counts = rows.groupBy("reviews", "release_year").agg(F.count("*").alias("n"))
    after = counts.select("reviews", "n", F.explode(F.filter(F.array(*map(F.lit, years)), lambda y: y > F.col("release_year"))).alias("year"))
    found = after.groupBy("year").agg(F.percentile("reviews", F.lit(0.5), F.col("n")).alias("median")).collect()
    return {r.year: r.median for r in found}
