"""What each item's reviews say, by a saved model that tells a positive from a negative text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import language, text
from ludex.operators.reviews import distinct_reviews
from ludex.plans.store import model_path, persist_table, saved_settings
from ludex.plans.text import language_model
from ludex.plans.verdicts import VerdictModel, fit_verdicts, load_verdicts
from ludex.sources.tables import load


def summarise_reviews(reviews: DataFrame, model: VerdictModel, lang: str = "en") -> DataFrame:
    """One row per item of ``reviews`` (appid, is_positive, folded, language).

    Only texts in ``lang`` are scored, those without a known word too.  Verdicts
    are counted beside the predictions, never used for them.
    """
    totals = reviews.groupBy("appid").agg(F.count("*").alias("reviews"), (F.count_if("is_positive") / F.count("*")).alias("positive_share"))
    scored = reviews.where(F.col("language") == lang).select("appid", model.positive("folded").cast("double").alias("positive")).groupBy("appid").agg(
        F.count("*").alias("scored"), F.avg("positive").alias("predicted_share"))
    return totals.join(scored, "appid", "left").select("appid", "reviews", "positive_share", F.coalesce("scored", F.lit(0)).alias("scored"), "predicted_share")


def score_item_reviews(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Share of each item's English reviews that read as positive, beside the share of positive verdicts of all its reviews.

    The model is loaded from ``path`` if it was saved there, otherwise fitted on
    all English reviews and saved.  Without a path there is one per version of the input.
    """
    columns = ["appid", "is_positive"]
    folded = text.strip_and_fold(distinct_reviews(load(spark, root, "review_pages")), keep=columns)
    reviews = persist_table(spark, language.detect(language_model(spark, root), folded, "stripped", keep=[*columns, "stripped", "folded"]).drop("stripped"), "review-texts")
    path = path or model_path(spark, root, "verdict-terms")
    model = load_verdicts(path) if saved_settings(spark, path) else fit_verdicts(reviews.where(F.col("language") == "en"), path)
    return summarise_reviews(reviews, model)
