"""Saved model of review texts, on reviews made up for the test and on stored pages."""

import random

import pyarrow as pa

from ludex.plans import sentiment, verdicts
from tests.helpers import data_root

GOOD, BAD = ["great", "fun", "love", "brilliant"], ["boring", "broken", "refund", "awful"]


def reviews(spark, n=400):
    r = random.Random(2)
    rows = []
    for i in range(n):
        positive = r.random() < 0.75
        words = r.choices(GOOD if positive else BAD, k=2) + r.choices(["game", "play", "story", "level"], k=4)
        r.shuffle(words)
        rows.append((f"i{i % 4}", positive, " ".join(words), "en"))
    rows += [("i0", True, "zzz qqq", "en"), ("i0", False, "", "en"), ("i9", True, "sehr gut", "de"), ("i8", None, "great fun", "en")]
    return spark.createDataFrame(rows, "appid string, is_positive boolean, folded string, language string")


def test_saved_model_summarises_items(spark, tmp_path):
    rows = reviews(spark)
    model = sentiment.fit_verdicts(rows.where("language = 'en'"), str(tmp_path))
    got = {r.appid: r for r in sentiment.summarise_reviews(rows, model).collect()}
    assert got == {r.appid: r for r in sentiment.summarise_reviews(rows, sentiment.load_verdicts(str(tmp_path))).collect()}
    # Texts without a known word are scored as well.
    assert (got["i0"].reviews, got["i0"].scored) == (102, 102)
    assert (got["i9"].reviews, got["i9"].positive_share, got["i9"].scored, got["i9"].predicted_share) == (1, 1.0, 0, None)
    assert (got["i8"].positive_share, got["i8"].predicted_share) == (0.0, 1.0)
    assert all(abs(got[i].predicted_share - got[i].positive_share) < 0.03 for i in ("i0", "i1", "i2", "i3"))


def test_verdicts_are_no_feature(spark, tmp_path):
    rows = reviews(spark)
    model = sentiment.fit_verdicts(rows.where("language = 'en'"), str(tmp_path))
    shares = lambda df: {r.appid: r.predicted_share for r in sentiment.summarise_reviews(df, model).collect()}
    assert shares(rows) == shares(rows.selectExpr("appid", "not is_positive as is_positive", "folded", "language"))


def test_stored_reviews_read_like_their_verdicts(spark):
    got = sentiment.score_item_reviews(spark, data_root()).toPandas()
    assert got.appid.is_unique and (got.scored <= got.reviews).all() and (got.predicted_share.isna() == (got.scored == 0)).all()
    large = got[got.scored >= 100]
    assert len(large) and (large.predicted_share - large.positive_share).abs().mean() <= 0.15


def test_terms_are_words_and_pairs_of_one_text():
    texts = pa.array(["skipped", "good game", "", None, "bad, good1game", "good"], pa.string()).slice(1)
    (good, game, bad, *rest), of = verdicts.terms(texts)
    assert rest[:3] == [good, game, good] and of.tolist() == [0, 0, 3, 3, 3, 4, 0, 3, 3]
    # Pairs come last; those of the same words are equal, in whatever text.
    assert rest[3] == rest[5] != rest[4] and len({good, game, bad, *rest}) == 5


def test_texts_are_taken_apart_twice_for_a_fit(spark, tmp_path):
    """However many passes the fit makes, it makes them over stored vectors."""
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = reviews(spark).where("language = 'en' and is_positive is not null").coalesce(1)
    sentiment.fit_verdicts(rows.mapInArrow(seen, rows.schema), str(tmp_path))
    # For the vocabulary, the number of texts and the vectors.
    assert read.value == 3 * rows.count()
