"""Jobs without a SQL statement, checked against brute-force pandas versions
computed from the same stored inputs, and metric operators on small made-up
predictions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from ludex.plans import catalog, features, modeling, profiles
from ludex.sources.tables import load
from tests import helpers as H

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def price_split(spark):
    return modeling.price_split(spark, H.data_root(ROOT)).select("appid", "price_band", "split").toPandas()


def test_class_weights_balance_bands(spark, price_split):
    train = price_split[price_split["split"] == "train"]
    n, c = len(train), train["price_band"].nunique()
    sizes = train.groupby("price_band").size()
    expected = {r.appid: n / (c * sizes[r.price_band]) for r in train.itertuples()}
    got = {r["appid"]: (r["price_band"], r["weight"]) for r in modeling.class_weights(spark, H.data_root(ROOT)).collect()}
    assert set(got) == set(expected)
    for k, w in expected.items():
        assert got[k][1] == pytest.approx(w, rel=1e-12)
    # Weighted band totals are equal: each band carries N / C.
    totals = pd.Series({k: v[1] for k, v in got.items()}).groupby(pd.Series({k: v[0] for k, v in got.items()})).sum()
    assert np.allclose(totals.to_numpy(), n / c)


def test_constant_baselines(spark, price_split):
    root = H.data_root(ROOT)
    pop = modeling.target_split(spark, root).select("appid", "reviews_30d", "split").toPandas()
    # Worked out from the raw tables: every item with a target and an image, whether or not it has a video list.
    targets = {r.appid for r in catalog.reviews_30d_target(spark, root).where("reviews_30d is not null").collect()}
    assert set(pop["appid"]) == targets & {r.appid for r in load(spark, root, "image_vectors").select("appid").collect()}
    ptrain = pop[pop["split"] == "train"]["reviews_30d"].astype(float)
    ptrain_counts = price_split[price_split["split"] == "train"].groupby("price_band").size()
    mode = sorted(ptrain_counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    got = modeling.constant_baselines(spark, root).toPandas()
    for name, value in (("mean", ptrain.mean()), ("median", float(np.median(ptrain)))):
        rows = got[got["baseline"] == name]
        assert set(rows["appid"]) == set(pop[pop["split"] == "test"]["appid"])
        assert np.allclose(rows["prediction"].astype(float), value)
    rows = got[got["baseline"] == "mode"]
    assert set(rows["appid"]) == set(price_split[price_split["split"] == "test"]["appid"])
    assert set(rows["prediction"]) == {mode}


@pytest.mark.parametrize("job,column", [("standard_scale", "z"), ("minmax_scale", "scaled")])
def test_scalers_fit_on_train_rows(spark, price_split, job, column):
    root = H.data_root(ROOT)
    cat = features.stored_catalog(spark, root).select("appid", *modeling.SCALED).toPandas()
    train = cat[cat["appid"].isin(price_split[price_split["split"] == "train"]["appid"])]
    got = getattr(modeling, job)(spark, root).toPandas().set_index(["appid", "feature"])[column]
    for c in modeling.SCALED:
        x = cat.set_index("appid")[c].astype(float)
        t = train[c].astype(float).dropna()
        if job == "standard_scale":
            sd = t.std(ddof=0)
            expected = (x - t.mean()) / sd if sd > 0 else x * 0.0
        else:
            span = t.max() - t.min()
            expected = (x - t.min()) / span if span > 0 else x * 0.0
        mine = got.xs(c, level="feature").reindex(expected.index)
        assert mine.isna().equals(expected.isna()), c
        assert np.allclose(mine.dropna(), expected.dropna(), rtol=1e-9, atol=1e-12), c


def test_null_profile_against_pandas(spark):
    root = H.data_root(ROOT)
    pop = features.popularity_table(spark, root, features.stored_catalog(spark, root)).select(
        *features.TABLE_COLUMNS["popularity"]).toPandas()
    got = {r["column"]: (r["nulls"], r["pct"]) for r in profiles.null_profile(spark, root).collect()}
    n = len(pop)
    for c in pop.columns:
        col = pop[c]
        nulls = int(col.isna().sum())
        assert got[c][0] == nulls, c
        assert got[c][1] == pytest.approx(100.0 * nulls / n)
    width = int(max((len(v) for v in pop["v_clip"] if v is not None), default=0))
    for i in range(width):
        nulls = sum(1 for v in pop["v_clip"]
                    if v is None or len(v) <= i or v[i] is None or (isinstance(v[i], float) and np.isnan(v[i])))
        assert got[f"v_clip[{i}]"][0] == nulls, i
    assert len(got) == len(pop.columns) + width


def test_clean_reviews_matches_joined_steps(spark):
    root = H.data_root(ROOT)
    from ludex.operators import language, text
    from ludex.plans import text as text_jobs
    from ludex.operators.reviews import distinct_reviews
    from ludex.sources.tables import load
    r = distinct_reviews(load(spark, root, "review_pages"))
    sf = text.strip_and_fold(r)
    langs = language.detect(text_jobs.language_model(spark, root), sf, "stripped")
    cols = ["review_id", "appid", "author_id", "is_positive", "weight", "early_access", "stripped", "folded",
            "language"]
    expected = r.join(sf, "review_id").join(langs, "review_id").where(F.col("language") == "en").select(*cols)
    got = text_jobs.clean_reviews(spark, root)
    assert got.columns == cols
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert got.count() == got.select("review_id").distinct().count() > 0


def test_topics_cover_all_reviews_of_an_item(spark, monkeypatch):
    from ludex.plans import text as text_jobs
    lexicon = text_jobs.load(spark, H.data_root(ROOT), "word_lexicon")
    words = [r.word for r in lexicon.where("pos = 'NOUN' and not is_stop").orderBy("word").limit(6).collect()]
    # The reviews are made up for the test.
    review = lambda i: (str(i), (str(i),), True, "0.5", False, " ".join(words))
    pages = spark.createDataFrame([("1", 1, [review(i) for i in range(25)])], (
        "appid string, page int, reviews array<struct<recommendationid:string,author:struct<authorid:string>,"
        "voted_up:boolean,weighted_vote_score:string,written_during_early_access:boolean,review:string>>"))
    monkeypatch.setattr(text_jobs, "load", lambda s, root, name: pages if name == "review_pages" else lexicon)
    monkeypatch.setattr(text_jobs, "explode_reviews", lambda s, root: text_jobs.distinct_reviews(pages).limit(10))
    assert text_jobs.topic_summary(spark, "").agg(F.sum("reviews")).first()[0] == 25
