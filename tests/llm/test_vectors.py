"""Near-duplicate vectors and vector codes against brute force, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from ludex.llm import similar_vectors, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, n_links string, v int"


def frame(spark, rows):
    """With further columns named like those that the operators add."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], i % 3 if i % 5 else None, "own", 7) for i, v in rows], SCHEMA)


def expected_links(rows, threshold):
    good = [(i, np.array(v, float) / np.abs(v).max()) for i, v in rows if v is not None and len(v) and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    near = {i: set() for i, _ in rows}
    for i, a in good:
        for j, b in good:
            if i != j and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold:
                near[i].add(j)
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            for j in near[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        out[i] = (len(near[i]), min(seen))
    return out


@pytest.mark.parametrize("numbers", [1 << 20, 1 << 11])
def test_links_match_brute_force(spark, monkeypatch, numbers):
    monkeypatch.setattr(similar_vectors, "BLOCK_NUMBERS", numbers)
    r = np.random.default_rng(4)
    centres = r.normal(size=(12, 40))
    x = centres[r.integers(0, 12, 400)] * r.uniform(0.2, 1.5, (400, 1)) + r.normal(size=(400, 40)) * r.uniform(0, 0.5, (400, 1))
    rows = [(int(i), v.tolist()) for i, v in zip(r.permutation(400), x)]
    rows += [(1000 + i, rows[0][1]) for i in range(5)] + [(2000, None), (2001, []), (2002, [0.0] * 40), (2003, [float("nan")] * 40), (2004, [None] * 40),
             (2005, [1.0, 2.0]), (2006, [2.0, 4.0]), (2007, [1e200] * 40), (2008, [1e-200] * 40), (2009, [float("inf")] + [1.0] * 39)]
    got = {a.vec_id: (a.n_links, a.component_id) for a in similar_vectors.link_vectors(spark, frame(spark, rows), 0.9).collect()}
    assert got == expected_links(rows, 0.9)
    assert 3 < len({c for _, c in got.values()}) < 300


def test_links_at_the_threshold_are_decided_in_double_precision():
    # With 0.6 and 0.8 all products are known: a cosine of exactly 0.8 and ones a little beside it.
    r = np.random.default_rng(1)
    e = np.eye(32)
    x = np.array([e[0], 0.8 * e[0] + 0.6 * e[1], (0.8 - 1e-9) * e[0] + 0.6 * e[2], (0.8 + 1e-9) * e[0] + 0.6 * e[3]])
    block = similar_vectors.make_block(np.arange(4), np.ones(4, np.int64), x, np.linalg.qr(r.normal(size=(32, 32)))[0])
    ids, links, _ = similar_vectors.compare_blocks(block, block, True, float(similar_vectors.cosines(x[:1], x[1:2])[0]))
    assert dict(zip(ids.tolist(), links.tolist())) == {0: 2, 1: 1, 3: 1}


def test_many_links_are_thinned_but_stay_connected():
    r = np.random.default_rng(2)
    for share in (0.002, 0.02, 0.5, 1):
        linked = r.random((150, 170)) < share
        i, j = similar_vectors.spanning_pairs(linked)
        assert linked[i, j].all() and len(i) <= 4 * 320
        all_, few = np.arange(320), np.arange(320)
        similar_vectors.connect(all_, *(np.array(np.nonzero(linked)) + [[0], [150]]))
        similar_vectors.connect(few, i, 150 + j)
        assert (all_ == few).all()


def test_empty_table_of_vectors(spark):
    assert similar_vectors.link_vectors(spark, frame(spark, [])).collect() == []
    assert [tuple(r) for r in similar_vectors.link_vectors(spark, frame(spark, [(3, None)])).collect()] == [(3, 0, 3)]


def expected_codes(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and None not in v and all(map(math.isfinite, v)))
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * width: (p + 1) * width]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda p, part: min((away(part, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        of = [[near(p, c[p])[1] for c in cut.values()] for p in range(parts)]
        for p in range(parts):
            groups = [[c[p] for c, k in zip(cut.values(), of[p]) if k == e] for e in range(len(books[p]))]
            books[p] = [tuple(sum(x) // len(x) for x in zip(*g)) if g else old for g, old in zip(groups, books[p])]
    return books, {i: (bytes(near(p, c[p])[1] for p in range(parts)), sum(near(p, c[p])[0] for p in range(parts))) for i, c in cut.items()}


def test_codes_match_brute_force(spark):
    r = np.random.default_rng(6)
    centres = r.normal(size=(9, 12))
    # Coarse numbers give many equal distances; the last ones are copies.
    x = np.round((centres[r.integers(0, 9, 300)] + 0.2 * r.normal(size=(300, 12))) * 8) / 8
    rows = [(int(i), v.tolist()) for i, v in zip(r.permutation(300), x)] + [(900 + i, x[0].tolist()) for i in range(4)]
    odd = [(500, None), (501, [None] * 12), (502, [float("nan")] * 12), (503, [float("-inf")] * 12), (504, [0.0] * 12)]
    books, codes = expected_codes(rows + odd, 4, 40, 2)
    vectors = frame(spark, rows + odd + [(505, [])])
    found = vector_codes.fit_codebooks(vectors, parts=4, entries=40)
    assert found.tolist() == [[list(e) for e in b] for b in books]
    got = vector_codes.encode(vectors, found, keep=("vec_id", "n_links")).collect()
    assert {a.vec_id: (bytes(a.code), a.error) for a in got} == codes and {a.n_links for a in got} == {"own"}
    back = vector_codes.decode(codes[900][0], found)
    assert abs(((np.array(back) - x[0] - 0.5 / 256) ** 2).sum() * 256**2 - codes[900][1]) < 1e-6 * max(1, codes[900][1])


@pytest.mark.parametrize("spread", [1, 4, 1000, 1 << 24])
def test_tree_finds_the_nearest_entry_and_the_smaller_of_equals(spread):
    r = np.random.default_rng(spread)
    entries = r.integers(-spread, spread + 1, (100, 4))
    parts = np.concatenate([r.integers(-spread, spread + 1, (3000, 4)), entries])
    away = vector_codes.squared(parts, entries)
    number, best = vector_codes.nearest_entries(vector_codes.build_tree(entries), parts)
    assert (number == away.argmin(1)).all() and (best == away.min(1)).all()


def test_tree_leaves_out_far_subtrees(monkeypatch):
    r = np.random.default_rng(3)
    entries = r.integers(0, 10, (64, 4)) + 1000 * r.integers(0, 8, (64, 1))
    tree, compared = vector_codes.build_tree(entries), []
    monkeypatch.setattr(vector_codes, "squared", lambda a, b, f=vector_codes.squared: compared.append(len(a) * len(b)) or f(a, b))
    vector_codes.nearest_entries(tree, entries.repeat(10, 0))
    assert sum(compared) < 640 * 64 / 2


def test_codes_of_odd_tables(spark):
    assert vector_codes.fit_codebooks(frame(spark, [])) is None
    assert vector_codes.fit_codebooks(frame(spark, [(1, None), (2, [1.0, 2.0])])) is None
    few = frame(spark, [(4, [1e300] * 16), (5, [-1e300] * 16), (6, [1.0] * 32)])
    books = vector_codes.fit_codebooks(few)
    assert books.shape == (16, 2, 1) and {r.vec_id: bytes(r.code) for r in vector_codes.encode(few, books).collect()} == {4: bytes(16), 5: b"\x01" * 16}
