"""Token alignment against a comparison of all tokens, on texts made up for the tests."""

import collections
import os
import random
from pathlib import Path

import numpy as np
import pytest

from ludex.llm import token_alignment

WORDS = ["the", "Straße", "naïve", "unbelievable", "x9", "3.14159", "don't", "e-mail", "Überraschung", "qwrtz", "<|endoftext|>", "</s>", "日本語", "“quoted”", "a b", "fin ", "\x1f", "😀"]
GAPS = [" ", " ", " ", "  ", "\n", "\n\n  ", "\t", "\r\n", "　", ""]


def texts():
    r = random.Random(8)
    made = ["".join(r.choice(WORDS) + r.choice(GAPS) for _ in range(r.randrange(1, 60))) for _ in range(120)]
    return [None, "", " ", "   ", "\n", "a", "a ", " a", "▁", "one ▁ two", "nul\x00byte", "same text", "same text", "x" * 5000, "word " * 3000, *made]


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def expected(files, text):
    """Groups of ids and links of ids of a whole text, tokenized as one."""
    known = token_alignment.piece_aligner(*files)
    a, b = known.a.encode(" " + (text or ""), add_special_tokens=False).ids, known.b.encode(text or "")
    table = [t.to_pylist() for t in known.bytes]
    if not text or any(b"".join(t[i] for i in ids) != (" " + text).encode() for t, ids in zip(table, (a, b))):
        return "", []
    spans = []
    for t, ids in zip(table, (a, b)):
        ends = np.cumsum([len(t[i]) for i in ids]).tolist()
        spans.append(list(zip(ids, [0, *ends], ends)))
    links = [(x, y) for x, s, e in spans[0] for y, u, v in spans[1] if s < v and u < e] if len(a) < 800 else None
    both, groups, start = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]}), [], 0
    for end in both:
        groups.append("|".join(",".join(str(x) for x, _, e in side if start < e <= end) for side in spans)) if len(a) < 800 else None
        start = end
    return (";".join(groups) if links is not None else None), links


def test_alignment_matches_brute_force(spark, files):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, pairs string").repartition(3)
    aligned = token_alignment.align_texts(docs, *files).cache()
    got = {r.doc_id: r for r in aligned.collect()}
    wanted = {i: expected(files, t) for i, t in rows}
    for i, (groups, links) in wanted.items():
        if links is not None:
            assert got[i].groups == groups, rows[i]
            sides = [g.split("|") for g in groups.split(";") if g]
            assert (got[i].n_groups, got[i].n_links) == (len(sides), len(links))
            assert [got[i].n_a, got[i].n_b] == [sum(len(s[k].split(",")) for s in sides) for k in (0, 1)]
    known = [i for i, (_, links) in wanted.items() if links is not None]
    counts = token_alignment.count_pairs(spark, aligned.where(aligned.doc_id.isin(known)), token_alignment.pair_numbers(*files))
    seen = collections.Counter(pair for i in known for pair in set(wanted[i][1]))
    best = collections.defaultdict(int)
    for (a, _), n in seen.items():
        best[a] = max(best[a], n)
    for r in token_alignment.weigh_links(aligned.where(aligned.doc_id.isin(known)), counts).collect():
        links = wanted[r.doc_id][1]
        assert (r.n_best, r.count_sum) == (sum(seen[x] == best[x[0]] for x in links), sum(seen[x] for x in links))


def test_ends_are_aligned_over_long_and_short_runs():
    r = np.random.default_rng(5)
    for share in (0.01, 0.3, 0.9):
        places = np.arange(1, 3001)
        a, b = (np.union1d(places[r.random(3000) > share * r.random()], [3000]) for _ in range(2))
        last_a, last_b, link_a, link_b = token_alignment.align_ends(a, b)
        assert a[last_a].tolist() == b[last_b].tolist() == np.intersect1d(a, b).tolist()
        starts = [np.r_[0, x[:-1]] for x in (a, b)]
        overlap = (starts[0][:, None] < b) & (starts[1] < a[:, None])
        assert np.stack([link_a, link_b], 1).tolist() == np.argwhere(overlap).tolist()


def test_alignment_of_an_empty_table(spark, files):
    none = token_alignment.align_texts(spark.createDataFrame([], "doc_id long, text string"), *files)
    counts = token_alignment.count_pairs(spark, none, token_alignment.pair_numbers(*files))
    assert none.count() == token_alignment.weigh_links(none, counts).count() == 0
