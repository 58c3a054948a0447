"""All stages of the corpus pipeline on odd rows, which are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ludex.llm import pii

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, mix int, _text string, row string, kept int"


def rows():
    r = random.Random(3)
    words = [f"word{i}" for i in range(300)]
    made = [" ".join(r.choices(words, k=r.randrange(30, 90))) for _ in range(150)]
    made += [f"{t} you vile idiot" for t in made[:60]]
    made += [made[70], made[70] + " end", "please write to someone@example.org " + " ".join(r.choices(words, k=50)), None, "", " ", "x " * 20_000]
    texts = [(i, t, "en" if i % 9 else None, None if i % 11 == 0 else f"s{i % 4}", len(t or ""), "own", i, "own", None, 5) for i, t in enumerate(made)]
    return texts, [(i, 1, int(150 <= i < 210)) for i in range(215)]


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    """What each stage returns, the next one working on it."""
    root = str(tmp_path_factory.mktemp("corpus"))
    texts, labels = rows()
    spark.createDataFrame(texts, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    docs, out = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(f"{root}/{name}")
        docs = out[name] = spark.read.parquet(f"{root}/{name}")
    return texts, out


def test_stages_keep_columns_and_clean_documents(kept):
    texts, out = kept
    for name in list(out)[:-1]:
        assert out[name].columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert out[name].where("score <> 'own' or _text <> 'own' or kept <> 5 or row is not null or mix <> doc_id").count() == 0
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in out.items()}
    assert len(ids["toxicity"] & set(range(150))) >= 147 and len(ids["toxicity"] & set(range(150, 210))) <= 3
    assert ids["toxicity"] - ids["near_duplicates"] == {210, 211}
    assert ids["personal_data"] == ids["near_duplicates"]


def test_stages_take_effect_on_texts(kept):
    _, out = kept
    assert out["personal_data"].where("doc_id = 212").first().text.startswith("please write to [email] word")
    assert out["mixing"].where("n_chars <> length(text)").count() == 0
    packed = out["packing"]
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert packed.agg(F.sum("length")).first()[0] == packed.where("start = 0").agg(F.sum("doc_tokens")).first()[0]


def test_numbers_behind_addresses_are_no_addresses(spark):
    # Addresses and numbers are made up for the test.
    texts = [f"please contact us someone{i}@example.org" for i in range(30)] + ["please contact us 555 010 0000"]
    found = pii.find_personal_data(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.where("size(learned) > 0").count() == 0


def test_places_of_many_numbers_in_one_text(spark):
    # Numbers are made up for the test.
    numbers = [f"+1 555 {i:07d}" for i in range(20_000)]
    text = "; ".join(numbers)
    spans = spark.createDataFrame([(text,), ("",)], "text string").select(F.explode(pii.find_matches(F.col("text"), pii.PATTERNS["phone"])).alias("m")).select("m.*").collect()
    assert [s.value for s in spans] == numbers and all(text[s.start: s.end] == s.value for s in spans)
