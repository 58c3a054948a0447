"""Edge cases of single operators on rows made up for the tests."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ludex.operators import ingest, labels, text, videos


def test_links_need_more_than_the_word_http_and_accents_may_stand_alone(spark):
    df = spark.createDataFrame([("the http protocol at http://a.b/c now",), ("re\u0301sume\u0301 [b]x[/b]",)], "t string")
    got = [r[0] for r in df.select(text.fold(text.strip_markup("t"))).collect()]
    assert got == ["the http protocol at now", "resume x"]


def test_every_common_label_is_kept(spark):
    names = [f"genre {i:02d}" for i in range(30)]
    df = spark.createDataFrame([(names, [])] * 4, "genres array<string>, categories array<string>")
    columns = list(labels.KINDS.values())
    df = df.select(F.col("genres").alias(columns[0]), F.col("categories").alias(columns[1]))
    assert labels.LabelVocabulary().fit(df).vocab["genre"] == names


def test_items_with_short_names_keep_their_videos(spark):
    names = {"x": "X", "seven": "7", "sign": "???", "long": "Iron Keep"}
    items = spark.createDataFrame(list(names.items()), "appid string, name string")
    titles = ["X trailer", "7 minutes of play", "what is ???", "iron keep review", "cooking"]
    lists = spark.createDataFrame([(i, [(t,) for t in titles]) for i in names], "appid string, videos array<struct<title string>>")
    kept = {r.appid: [v.title for v in r.videos] for r in videos.relevance_filter(lists, items).collect()}
    assert kept == {"x": ["X trailer"], "seven": ["7 minutes of play"], "sign": ["what is ???"], "long": ["iron keep review"]}


def test_flags_of_an_empty_catalogue(spark):
    none = spark.createDataFrame([], "appid string, genres array<string>, categories array<string>")
    found = labels.LabelVocabulary().fit(none).flags_long(none)
    assert found.columns == ["appid", "kind", "label", "flag"] and found.count() == 0


def test_texts_are_split_once_for_their_sentiment(spark, tmp_path):
    lexicon = spark.createDataFrame([("good", 0.8, 0.5), ("bad", -0.6, 0.7)], "word string, polarity double, subjectivity double")
    texts = spark.createDataFrame([("a", "Good, not good"), ("b", "so bad"), ("c", None)], "review_id string, folded string")
    texts.write.parquet(str(tmp_path / "texts"))
    found = text.lexicon_sentiment(spark.read.parquet(str(tmp_path / "texts")), lexicon)
    assert {r.review_id: (round(r.polarity, 9), r.matches) for r in found.collect()} == {"a": (0.2, 2), "b": (-0.6, 1), "c": (0.0, 0)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_each_response_is_parsed_once(spark):
    raw = spark.createDataFrame([(1, "7", None, '{"7": {"success": false}}')], "fetch_id long, appid string, fetched_at timestamp_ntz, payload string")
    parsed = ingest.parse_app_details(raw)
    for used in (parsed, ingest.accepted_catalog(parsed), ingest.quarantine(parsed)):
        assert used._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
