"""Held-out evaluation: regression and classification metrics, confusion
matrices and a leaderboard over stored test predictions of every model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.catalog import PRICE_BANDS
from ludex.operators import metrics, splits
from ludex.plans import modeling, models, price_neighbours
from ludex.plans.store import stored_once
from ludex.plans.text import stored_reviews


def popularity_predictions(spark: SparkSession, root: str) -> DataFrame:
    """(model, appid, prediction) for the popularity models on the stored
    test split, written once per session to the shared folder."""
    return stored_once(spark, root, "popularity_predictions", lambda: _popularity_predictions(spark, root))


def _fit_all(spark: SparkSession, root: str, jobs) -> list:
    """Runs the model jobs of one task in turn.  They are not run from
    parallel threads: several fits finish with a driver-side decomposition
    (PCA, normal equations), and those are not safe to run at once."""
    return [(name, fn(spark, root)) for name, fn in jobs]


def _popularity_predictions(spark: SparkSession, root: str) -> DataFrame:
    base = modeling.constant_baselines(spark, root).where(F.col("baseline").isin("mean", "median"))
    # The models are compared on the items that all of them can score.
    base = base.join(modeling.popularity_split(spark, root).where("split = 'test'").select("appid"), "appid", "left_semi")
    parts = [base.select(F.col("baseline").alias("model"), "appid", F.col("prediction").try_cast("double").alias("prediction"))]
    fitted = _fit_all(spark, root, (("linear", models.popularity_linear_regression),
                                    ("knn", models.popularity_knn_regress),
                                    ("boosted_trees", models.popularity_boosted_trees),
                                    ("tweedie", models.popularity_tweedie), ("fusion", models.popularity_fusion)))
    parts += [df.select(F.lit(name).alias("model"), "appid", "prediction") for name, df in fitted]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_predictions(spark: SparkSession, root: str) -> DataFrame:
    """(model, appid, predicted_band) for the price models on the stored test
    split, written once per session to the shared folder."""
    return stored_once(spark, root, "price_predictions", lambda: _price_predictions(spark, root))


def _price_predictions(spark: SparkSession, root: str) -> DataFrame:
    base = modeling.constant_baselines(spark, root).where(F.col("baseline") == "mode")
    parts = [base.select(F.lit("mode").alias("model"), "appid", F.col("prediction").alias("predicted_band"))]
    fitted = _fit_all(spark, root, (("knn", price_neighbours.price_knn_classify), ("logistic", models.price_logistic),
                                    ("boosted_trees", models.price_boosted_classify),
                                    ("mlp", models.price_mlp_classify)))
    # A model of paid bands only gives no row to free items; they are free by definition.
    test = _price_truth(spark, root).select("appid")
    parts += [test.join(df, "appid", "left").select(F.lit(name).alias("model"), "appid", F.coalesce("predicted_band", F.lit(PRICE_BANDS[0])).alias("predicted_band"))
              for name, df in fitted]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _popularity_truth(spark, root) -> DataFrame:
    return modeling.popularity_split(spark, root).where(F.col("split") == "test").select("appid", "reviews_30d")


def _price_truth(spark, root) -> DataFrame:
    return modeling.price_split(spark, root).where(F.col("split") == "test").select("appid", "price_band")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.regression_metrics(popularity_predictions(spark, root), _popularity_truth(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    cm = metrics.confusion(price_predictions(spark, root), _price_truth(spark, root))
    return cm.orderBy("model", "_o").drop("_o")


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_metrics(price_predictions(spark, root), _price_truth(spark, root))


def _long(df: DataFrame, task: str, cols) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(F.lit(task).alias("task"), "model", F.inline(arr))


def _sentiment_predictions(spark: SparkSession, root: str) -> DataFrame:
    fitted = _fit_all(spark, root, (("logistic", models.sentiment_logistic),
                                    ("naive_bayes", models.sentiment_naive_bayes)))
    parts = [df.select(F.lit(name).alias("model"), "review_id",
                       F.when(F.col("prediction"), "positive").otherwise("negative").alias("predicted"))
             for name, df in fitted]
    reviews = stored_reviews(spark, root).select("review_id", "is_positive", splits.hash_split(F.col("review_id")).alias("split"))
    commonest = reviews.where("split = 'train'").agg(F.avg(F.col("is_positive").cast("int")) >= 0.5).first()[0]
    baseline = reviews.where("split = 'test'").select(F.lit("mode").alias("model"), "review_id", F.lit("positive" if commonest else "negative").alias("predicted"))
    return parts[0].unionByName(parts[1]).unionByName(baseline)


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """One row per task, model and metric over the stored predictions of every
    model on the stored split of its task."""
    pop = metrics.regression_metrics(popularity_predictions(spark, root), _popularity_truth(spark, root))
    price = metrics.classification_metrics(price_predictions(spark, root), _price_truth(spark, root))
    verdicts = stored_reviews(spark, root).select(
        "review_id", F.when(F.col("is_positive"), "positive").otherwise("negative").alias("verdict"))
    sent = stored_once(spark, root, "sentiment_predictions", lambda: _sentiment_predictions(spark, root))
    sm = metrics.classification_metrics(sent, verdicts, key="review_id", label="verdict", predicted="predicted")
    cls = ["accuracy", "balanced_accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]
    return (_long(pop, "popularity", ["n", "mae", "rmse", "medae"])
            .unionByName(_long(price, "price", cls))
            .unionByName(_long(sm, "sentiment", cls)))
