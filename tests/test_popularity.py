"""Saved popularity model and its test on past years, on stored tables and on rows made up for the test."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from ludex.operators.moments import grouped_products
from ludex.plans import popularity
from tests.helpers import data_root

ITEMS = ("appid string, developer string, publisher string, genres array<string>, categories array<string>, release_year int, price double, "
         "description_len int, num_languages int, reviews_30d long, brillo double, has_image double, video_score double, has_videos double")


def made_items(spark, n=600, seed=1):
    r = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        video = float(r.uniform(0, 10))
        known = i % 10 != 0
        rows.append((str(i), f"d{i % 17}" if i % 13 else None, f"p{i % 5}", ["Action"] if i % 2 else None, [], 2010 + i % 8, float(i % 30), 100, 3,
                     int(np.expm1(0.5 * video + r.normal(0, 0.5)).clip(0)) if known else None, None, None, video, 1.0))
    return spark.createDataFrame(rows, ITEMS)


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    return path, popularity.fit_popularity(spark, made_items(spark), path)


def test_saved_model_scores_alike_and_never_reads_counts(spark, fitted):
    path, model = fitted
    items = made_items(spark)
    rows = lambda df: sorted(map(tuple, df.collect()))
    first = rows(model.score(items))
    assert first == rows(popularity.load_popularity(spark, path).score(items.withColumn("reviews_30d", F.lit(10**9))))
    assert len(first) == 600 and all(np.isfinite(p) and 0 <= p <= model.most for _, p, _ in first)
    # An item of which nothing is known has a prediction too.
    blank = spark.createDataFrame([("x", *[None] * 13)], ITEMS)
    assert model.score(blank).first().trained_on is False and model.score(blank).first().predicted_reviews >= 0


def test_held_out_items_are_predicted_better_than_by_the_median(spark, fitted):
    found = fitted[1].score(made_items(spark)).join(made_items(spark).select("appid", "reviews_30d"), "appid").where("reviews_30d is not null").toPandas()
    held = found[~found.trained_on]
    assert len(held) >= len(found) / 10
    error = lambda p: (np.log1p(p) - np.log1p(held.reviews_30d.astype(float))).abs().mean()
    assert error(held.predicted_reviews) < 0.6 * error(found[found.trained_on].reviews_30d.median())


def test_model_fitted_on_other_features_is_refused(spark, fitted, tmp_path):
    settings = json.loads(spark.read.text(f"{fitted[0]}/settings").first().value) | {"features": ["price"]}
    spark.createDataFrame([(json.dumps(settings),)], "value string").write.text(f"{tmp_path}/settings")
    with pytest.raises(ValueError, match="other features"):
        popularity.load_popularity(spark, str(tmp_path))


def test_years_are_forecast_from_earlier_ones_only(spark):
    items = made_items(spark)
    every = {r.release_year: tuple(r) for r in popularity.backtest(spark, items).collect()}
    known = items.where("reviews_30d is not null").toPandas()
    assert sorted(every) == list(range(2011, 2018))
    for year, (_, n, mae, baseline) in every.items():
        own, before = known[known.release_year == year].reviews_30d, known[known.release_year < year].reviews_30d
        assert n == len(own) and baseline == pytest.approx((own - before.median()).abs().mean()) and mae < baseline
    cut = {r.release_year: tuple(r) for r in popularity.backtest(spark, items.where("release_year <= 2014")).collect()}
    assert set(cut) == set(range(2011, 2015)) and all(cut[y] == pytest.approx(every[y]) for y in cut)


def test_stored_tables_give_every_item_a_forecast(spark):
    root = data_root()
    got = popularity.score_new_popularity(spark, root).toPandas()
    assert got.appid.is_unique and len(got) == popularity.catalog_items(spark, root).count()
    assert np.isfinite(got.predicted_reviews).all() and (got.predicted_reviews >= 0).all()
    assert popularity.popularity_backtest(spark, root).count() > 5


def test_products_match_numpy(spark):
    x = np.random.default_rng(0).normal(size=(50, 4))
    df = spark.createDataFrame([(i % 3, v.tolist()) for i, v in enumerate(x)] + [(None, [1.0] * 4), (1, None)], "g int, v array<double>").repartition(5)
    got = grouped_products(df, "g", "v", 4)
    assert sorted(got) == [0, 1, 2] and all(np.allclose(got[g], x[g::3].T @ x[g::3]) for g in got)
