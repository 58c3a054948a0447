"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import base64
import collections
import hashlib
import json
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludex.llm import (language_id, language_model, mixing, near_duplicates, nearest, packing, pii, quality, toxicity,
                       warc, words)
from ludex.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en", source="a"):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)], DOCS)


def prose(seed, n, vocabulary=400):
    r = random.Random(seed)
    return " ".join(f"w{int(r.paretovariate(0.8)) % vocabulary}" for _ in range(n))


ODD = [None, "", "   ", "\n\t", "a", "Same text twice", "Same text twice", "é́     x", "9" * 5000, "x " * 30_000, "a@b.c", prose(1, 200)]


def test_words_match_a_regular_expression():
    texts = [*ODD, "A\x0bB c\x1cd  E"]
    w = words.words(pa.array(texts))
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    expected = [WORD.findall((t or "").translate(low)) for t in texts]
    assert words.strings(w, np.arange(len(w.hashes))).to_pylist() == [x for t in expected for x in t]
    assert np.diff(w.bounds).tolist() == [len(t) for t in expected]
    assert len(set(w.hashes.tolist())) == len({x for t in expected for x in t})


def test_mix_reaches_targets_within_caps(spark):
    rows = [(i, prose(i, 5 + i % 40), None if i % 7 == 0 else "big" if i % 3 else f"s{i % 5}") for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, "empty"), (901, "", "empty")], "doc_id long, text string, source string")
    got = mixing.mix(spark, docs).select("source", "mix.*").toPandas()
    got["taken"] = got.whole * got["size"] + got.part
    assert len(got) == 302 and (got.taken <= 3 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert ((by.taken - by.target).abs() <= 1).all() and (by.target <= 3 * by["size"] + 1e-6).all()
    assert abs(by.target.sum() - by["size"].sum()) < 1e-6
    mixed = mixing.repeat_documents(mixing.mix(spark, docs))
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == by.taken.sum()
    assert mixing.mix(spark, docs.limit(0)).count() == 0


def test_bigram_model_matches_brute_force_and_adds_up_to_one(spark):
    train, test = [prose(i, 30, 50) for i in range(40)] + [None, ""], [prose(99, 30, 70), None, "never seen words"]
    model = language_model.fit(spark, documents(spark, train))
    tokens = [WORD.findall(t or "") + [0] for t in train]
    count = collections.Counter(w for t in tokens for w in t)
    pairs = collections.Counter(p for t in tokens for p in zip([0] + t, t))
    before = collections.Counter(b for _, b in pairs)
    after = collections.defaultdict(lambda: [0, 0, 0])
    for (a, _), n in pairs.items():
        after[a][min(n, 3) - 1] += 1
    assert (model.tokens, model.vocabulary, model.pairs) == (sum(count.values()), len(count), len(pairs))
    d, e = [0, *model.pair_discounts], [0, *model.word_discounts]
    left = sum(e[min(n, 3)] for n in before.values()) / len(pairs)

    def chance(a, b):
        alone = (before[b] - e[min(before[b], 3)]) / len(pairs) + left / (len(count) + 1)
        if a not in count:
            return alone
        n = pairs.get((a, b), 0)
        return (n - d[min(n, 3)]) / count[a] + alone * sum(x * y for x, y in zip(d[1:], after[a])) / count[a]
    assert math.isclose(sum(chance(0, b) for b in count) + chance(0, "never"), 1.0)
    for row in language_model.score(documents(spark, test), model).collect():
        t = WORD.findall(test[row.doc_id] or "") + [0]
        assert row.n_tokens == len(t) and row.n_known == sum(w in count for w in t)
        assert math.isclose(row.score, sum(math.log10(chance(a, b)) for a, b in zip([0] + t, t)), rel_tol=1e-9)
    nothing = language_model.fit(spark, documents(spark, ["x"]).limit(0))
    assert language_model.score(documents(spark, ODD), nothing).count() == len(ODD)


def test_archive_round_trip(spark):
    bodies = ["<p>é</p>", None, "", "<p>é</p>", "x" * 100_000]
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    path = scratch_path(spark, "archive")
    warc.write_archive(pages, path)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    index = {r.page_id: r for r in warc.read_index(spark, path).collect()}
    for i, b in enumerate(bodies):
        raw = (b or "").encode()
        assert index[i].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode() and index[i].payload_bytes == len(raw)
    assert {i: r.refers_to for i, r in index.items()} == {0: 3, 1: 2, 2: None, 3: None, 4: None}
    for r in warc.read_archive(spark, path).collect():
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(rest) - 4 and rest.endswith(b"\r\n\r\n")


def test_language_is_told_from_words_and_their_parts(spark):
    stems = {"xx": ["lorum", "ipsal", "dolet"], "yy": ["kwarz", "bwint", "zwolk"]}
    r = random.Random(3)
    rows = [(i, " ".join(r.choice(stems[k]) + r.choice("aeiou") for _ in range(8)), k) for i in range(60) for k in stems]
    model = language_id.fit(spark.createDataFrame(rows + [(999, None, "xx"), (1000, "text", None)], "doc_id long, text string, lang string"))
    test = documents(spark, ["lorumy ipsaly", "kwarzy zwolky", None, "123 456", "", "Kwarza kwarza"])
    assert [x.lang_pred for x in language_id.label(test, model).orderBy("doc_id").collect()] == ["xx", "yy", "und", "und", "und", "yy"]
    assert {x.lang_pred for x in language_id.label(test, language_id.fit(test.limit(0))).collect()} == {"und"}


def test_toxic_texts_are_told_from_held_out_ones(spark):
    # The insults are made up for the test.
    def text(i):
        return prose(i, 60) + (f" blurgh{'aeiou'[i % 5]} " + prose(i + 1, 20) + " snarfle" if i % 4 == 0 else "")
    docs = documents(spark, [text(i) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    languages = language_id.fit(docs)
    net = toxicity.fit(docs, labels, languages)
    got = toxicity.score(docs, net, languages).where("doc_id >= 400").toPandas()
    assert ((got.score >= toxicity.THRESHOLD) == (got.doc_id % 4 == 0)).mean() > 0.97
    odd = toxicity.score(documents(spark, ODD), net, languages).toPandas()
    assert len(odd) == len(ODD) and odd.score.between(0, 1).all()
    assert toxicity.fit(docs, labels.where("toxic = 0"), languages) is None


def test_toxicity_is_learned_from_all_labelled_texts_in_parts(spark, monkeypatch):
    # The insults are made up for the test. All toxic texts that can be learned from are long.
    def text(i):
        return prose(i, 60) + (" blurgh snarfle" if i % 4 == 0 else "") + " and so on" * (4200 if i % 4 == 0 and i < 300 else 1)
    docs = documents(spark, [text(i) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "PART", 100)
    languages = language_id.fit(docs)
    got = toxicity.score(docs, toxicity.fit(docs, labels, languages), languages).where("doc_id >= 300").toPandas()
    assert ((got.score >= toxicity.THRESHOLD) == (got.doc_id % 4 == 0)).mean() > 0.97


def test_personal_data_in_strict_form_and_learned_context(spark):
    # Numbers and addresses are made up for the test.
    texts = [f"please call me +1 (555) 010-{i:04d} today" for i in range(12)] + [f"please call me 555 010 {i:04d} today" for i in range(2)]
    texts += ["mail a.b@c.example.org, 4111 1111 1111 1111 and 10.0.0.256 or 10.0.0.25", *ODD]
    rows = {r.doc_id: r for r in pii.find_personal_data(spark, documents(spark, texts)).select(
        "kept.doc_id", pii.span_list(F.col("strict")).alias("strict"), pii.span_list(F.col("learned")).alias("learned"),
        pii.redact(F.lit(texts[14]), F.col("strict")).alias("redacted")).collect()}
    assert rows[0].strict == "phone:15:32" and rows[12].strict == "" and rows[12].learned == "phone:15:27"
    assert rows[14].strict == "email:5:22,card:24:43,ip:62:71"
    assert rows[14].redacted == "mail [email], [card] and 10.0.0.256 or [ip]"
    assert len(rows) == len(texts)


def test_trusted_values_raise_contexts_of_few_strict_forms(spark):
    # Numbers are made up for the test.
    texts = [f"please call me +1 (555) 010-{i:04d} today" for i in range(100)] + [f"please call me 555 011 {i:04d} today" for i in range(8)]
    texts += [f"or simply ring +1 (555) 012-{i:04d} today" for i in range(2)] + [f"or simply ring 555 011 {i:04d} today" for i in range(9)]
    texts += [f"order with number 555 013 {i:04d} today" for i in range(9)]
    found = pii.find_personal_data(spark, documents(spark, texts)).where(F.size("learned") > 0).select("kept.doc_id").collect()
    assert sorted(r.doc_id for r in found) == [*range(100, 108), *range(110, 119)]


def test_quality_measures_match_brute_force(spark):
    line = "one two three four five six seven eight nine\n"
    texts = [*ODD, line * 5, line + prose(4, 40) + "\n" + line + "# | <b>", *[prose(i, 100) for i in range(30)]]
    for r in quality.judge(spark, documents(spark, texts)).collect():
        t = texts[r.doc_id] or ""
        w = WORD.findall(t)
        windows = collections.Counter(tuple(w[i: i + 8]) for i in range(len(w) - 7))
        inside = {j for i in range(len(w) - 7) if windows[tuple(w[i: i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(w), sum(map(len, w)), len(inside), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 20 or 100 * len(inside) > 30 * len(w)) and not (r.kept and r.base_failed)


def test_quality_limits_are_learned_where_texts_differ(spark):
    texts = [prose(i, 100) for i in range(300)]
    texts += [" ".join(f"longword{k:02d}" for k in range(50)), *[prose(i, 100).replace(" ", "*** ") for i in range(20)]]
    rows = {r.doc_id: r for r in quality.judge(spark, documents(spark, texts)).collect()}
    assert all(rows[i].kept for i in range(300)) and not any(rows[i].kept for i in range(300, len(texts)))
    assert rows[0].max_word_length < 10


@pytest.mark.parametrize("copies", [0, 300])
def test_nearest_vectors_reach_brute_force(spark, copies):
    r = np.random.default_rng(2)
    x = np.r_[r.normal(size=(900, 16)), np.repeat(r.normal(size=(1, 16)), copies, 0)].astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0] * 3)]
    got = nearest.search(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    asked = range(0, len(x), 20)
    for q in asked:
        score = (x.astype(float) * x[q].astype(float)).sum(1)
        order = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != q][:20]
        own = got[got.query_id == q].sort_values("rank")
        assert np.allclose(own.score, score[own.vec_id], rtol=1e-12) and len(own) == 20
        hits += len(set(order) & set(own.vec_id))
    assert hits >= 0.95 * 20 * len(asked) and not set(got.query_id) - set(asked)


def test_packing_keeps_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        source = f.read()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(json.dumps(json.loads(source)))
    texts = [*ODD, *[prose(i, 20 + 13 * i) for i in range(120)]]
    got = packing.pack(documents(spark, texts), source).select("*", F.crc32("ids").alias("crc")).toPandas()
    for i, t in enumerate(texts):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        own = got[got.doc_id == i].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert all(zlib.crc32(ids[p.start: p.start + p.length].tobytes()) == p.crc for p in own.itertuples())
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048
    assert got.length.sum() > 0.9 * 2048 * got.sequence_id.nunique()


def test_near_duplicates_match_brute_force(spark):
    r = random.Random(8)
    texts = list(ODD)
    for i in range(60):
        w = prose(i, 150, 5000).split()
        texts.append(" ".join(w))
        for edits in range(i % 5):
            copy = list(w)
            for _ in range(edits):
                copy[r.randrange(len(copy))] = f"new{r.random()}"
            texts.append(" ".join(copy))
    sets = {i: {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} for i, t in enumerate(texts) if (w := WORD.findall((t or "").lower()))}
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    got = {x.doc_id: x.class_id for x in near_duplicates.group_near_duplicates(spark, documents(spark, texts)).collect()}
    assert got == {i: root(i) for i in range(len(texts))}


def test_near_duplicates_are_found_among_texts_with_a_common_passage(spark):
    passage = " ".join(f"common{i}" for i in range(170))
    texts = [" ".join([passage, *[f"pair{i // 2}x{k}" for k in range(14)], *[f"own{i}x{k}" for k in range(16)]]) for i in range(600)]
    got = {x.doc_id: x.class_id for x in near_duplicates.group_near_duplicates(spark, documents(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}
