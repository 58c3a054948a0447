"""The language of texts made up for the test."""

import math
from collections import Counter

import numpy as np
import pytest

from ludex.operators import language

TEXTS = [("en", "The cat sat on the mat"), ("en", "all that is"), ("de", "Die Katze saß dort"), ("de", None), (None, "nothing")]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(spark.createDataFrame(TEXTS, "lang string, text string"))


def test_scores_are_those_of_naive_bayes(model):
    grams = lambda t: Counter(f" {t} "[i: i + n] for n in (1, 2, 3) for i in range(len(t) + 3 - n))
    bags = {"de": grams("die katze saß dort"), "en": grams("the cat sat on the mat") + grams("all that is")}
    texts = ["the katze", "ß", "saß that ж", "dort die"]
    expected = []
    for t in texts:
        scores = [math.log((n + 1) / 5) + sum(c * math.log((bag[g] + 1) / (bag.total() + language.FEATURES)) for g, c in grams(t).items())
                  for n, bag in ((1, bags["de"]), (2, bags["en"]))]
        expected.append(int(np.argmax(scores)))
    assert model.labels == ["de", "en"] and model.predict(texts).tolist() == expected


def test_choosing_a_language_tells_it_once(spark, model):
    texts = spark.createDataFrame([("a", "the cat"), ("b", "die Katze"), ("c", "12 !"), ("d", None)], "review_id string, text string")
    found = language.detect(model, texts, "text")
    assert {r.review_id: r.language for r in found.collect()} == {"a": "en", "b": "de", "c": "unknown", "d": "unknown"}
    chosen = found.where("language = 'en'")
    assert [r.review_id for r in chosen.collect()] == ["a"]
    assert chosen._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
