"""Model jobs: exact solvers against NumPy, and held-out quality of the
language and verdict classifiers."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ludex.operators import language, reviews
from ludex.plans import evaluation, models, store, text
from ludex.plans.reviews import explode_reviews
from ludex.sources.tables import load
from tests import helpers as H

ROOT = "sf0.01"


def test_language_held_out_accuracy(spark):
    s = load(spark, H.data_root(ROOT), "language_samples")
    model = language.fit_language_model(s.where(F.col("sample_id") % 5 != 0))
    held = s.where(F.col("sample_id") % 5 == 0).withColumnRenamed("sample_id", "review_id")
    pred = language.detect(model, held, "text").join(held.select("review_id", "lang"), "review_id")
    acc = pred.agg(F.avg((F.col("language") == F.col("lang")).cast("double"))).first()[0]
    assert acc >= 0.95


def _balanced_accuracy(pred, truth):
    j = pred.join(truth, "review_id")
    rec = j.groupBy("is_positive").agg(F.avg((F.col("prediction") == F.col("is_positive")).cast("double")).alias("r"))
    return float(np.mean([r["r"] for r in rec.collect()]))


def test_verdict_classifiers_quality(spark):
    root = H.data_root(ROOT)
    truth = explode_reviews(spark, root).select("review_id", "is_positive")
    assert _balanced_accuracy(models.sentiment_logistic(spark, root), truth) >= 0.75
    assert _balanced_accuracy(models.sentiment_naive_bayes(spark, root), truth) >= 0.7


def test_review_vectors_hold_all_counts_and_reviews_are_extracted_once(spark, monkeypatch):
    root, extracted, extract = H.data_root(ROOT), [], reviews.explode_reviews
    monkeypatch.setattr(reviews, "explode_reviews", lambda *tables: extracted.append(tables) or extract(*tables))
    counts = text.term_counts(spark, root)
    rows = models._verdict_vectors(spark, root, counts, "count").select("review_id", vector_to_array("features").alias("x")).toPandas()
    assert len(extracted) <= 1
    expected = counts.toPandas().pivot(index="review_id", columns="term", values="count").fillna(0).sort_index(axis=1, key=lambda t: t.str.encode("utf-8"))
    expected = expected.reindex(rows.review_id, fill_value=0)
    assert len(rows) == explode_reviews(spark, root).count() and (np.vstack(rows.x) == expected.to_numpy()).all()


def test_linear_regression_matches_least_squares(spark):
    root = H.data_root(ROOT)
    frame = models.popularity_frame(spark, root).toPandas()
    train, test = frame[frame["split"] == "train"], frame[frame["split"] == "test"]
    X = np.column_stack([np.ones(len(train))] + [train[c].to_numpy() for c in models.POP_FEATURES])
    beta = np.linalg.lstsq(X, train["label"].to_numpy(), rcond=None)[0]
    Xt = np.column_stack([np.ones(len(test))] + [test[c].to_numpy() for c in models.POP_FEATURES])
    expected = dict(zip(test["appid"], np.maximum(0, np.expm1(Xt @ beta))))
    got = {r["appid"]: r["prediction"] for r in models.popularity_linear_regression(spark, root).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-5, abs=1e-6)


def test_forward_selection_matches_numpy(spark):
    root = H.data_root(ROOT)
    train = models.popularity_frame(spark, root).where("split = 'train'").toPandas()
    y, chosen, steps, current = train["label"].to_numpy(), [], [], np.inf

    def aic(columns):
        X = np.column_stack([np.ones(len(train)), *[train[c].to_numpy() for c in columns]])
        rss = ((y - X @ np.linalg.lstsq(X, y, rcond=None)[0]) ** 2).sum()
        return len(y) * np.log(2 * np.pi * rss / len(y)) + len(y) + 2 * X.shape[1]
    while left := [c for c in models.POP_FEATURES if c not in chosen]:
        score, best = min((aic([*chosen, c]), c) for c in left)
        if chosen and score >= current:
            break
        chosen, current = [*chosen, best], score
        steps.append(score)
    got = models.forward_select(spark, root).orderBy("step").collect()
    assert [r.feature for r in got] == chosen
    assert [r.aic for r in got] == pytest.approx(steps, rel=1e-6)


def test_popularity_neighbours_match_numpy(spark):
    root = H.data_root(ROOT)
    frame = models.popularity_frame(spark, root).toPandas()
    train, test = (frame[frame["split"] == s].sort_values("appid") for s in ("train", "test"))
    low, span = train[models.POP_FEATURES].min(), np.ptp(train[models.POP_FEATURES].to_numpy(), axis=0)
    scale = lambda t: ((t[models.POP_FEATURES] - low) / np.where(span > 0, span, 1)).to_numpy() * (span > 0)
    a, b = scale(test), scale(train)
    got = {r.appid: r.prediction for r in models.popularity_knn_regress(spark, root).collect()}
    assert set(got) == set(test["appid"])
    for key, row in zip(test["appid"], a):
        near = np.argsort(np.sqrt(((b - row) ** 2).sum(1)), kind="stable")[:10]
        assert got[key] == pytest.approx(np.expm1(train["label"].to_numpy()[near].mean()), rel=1e-6)


def test_stored_tables_notice_new_input(spark, tmp_path):
    root = str(tmp_path)
    spark.range(3).write.parquet(f"{root}/numbers.parquet")
    count = lambda: store.stored_once(spark, root, "copy", lambda: spark.read.parquet(f"{root}/numbers.parquet")).count()
    first = store.input_version(spark, root)
    assert count() == 3 and store.input_version(spark, root) == first
    spark.range(2).write.mode("append").parquet(f"{root}/numbers.parquet")
    assert count() == 5


def test_fit_or_load_reuses_the_saved_model(spark, tmp_path):
    root = H.data_root("odd")
    path = str(tmp_path / "price_model")
    first = models.fit_or_load_model(spark, root, path).collect()
    assert {r["model_status"] for r in first} == {"fitted"}
    second = models.fit_or_load_model(spark, root, path).collect()
    assert {r["model_status"] for r in second} == {"loaded"}
    pick = lambda rows: sorted((r["appid"], r["predicted_band"]) for r in rows)
    assert pick(first) == pick(second)


def test_all_models_of_a_task_are_scored_on_the_same_rows(spark):
    root = H.data_root("sf0.001")
    board = evaluation.model_leaderboard(spark, root)
    assert {r.task: r.n for r in board.groupBy("task").agg(F.countDistinct("model").alias("n")).collect()} == {
        "popularity": 7, "price": 5, "sentiment": 3}
    for predictions in (evaluation.popularity_predictions(spark, root), evaluation.price_predictions(spark, root)):
        rows = predictions.groupBy("model").agg(F.sort_array(F.collect_list("appid")).alias("ids"))
        assert rows.select("ids").distinct().count() == 1
