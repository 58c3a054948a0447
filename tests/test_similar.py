"""Similar items by cells and the coordinates of their graph, against NumPy on small made-up data."""

import numpy as np
import pytest

from ludex.operators.similar import most_similar
from ludex.operators.spectral import graph_coordinates


def _groups(rows, width=24, groups=40, seed=3):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(groups, width))[rng.integers(groups, size=rows)] + 0.6 * rng.normal(size=(rows, width))


def _exact(x, k):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    distance = 1 - unit @ unit.T
    np.fill_diagonal(distance, np.inf)
    return np.argsort(distance, axis=1, kind="stable")[:, :k], np.sort(distance, axis=1)[:, :k]


def _found(rows):
    lists = {}
    for r in sorted(rows.collect(), key=lambda r: (r["id"], r["rank"])):
        lists.setdefault(r["id"], []).append((r["neighbor"], r["distance"]))
    return lists


def test_cells_find_nearly_all_neighbours(spark):
    x = _groups(2500)
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id int, v array<double>")
    found = _found(most_similar(items, "id", "v", 5, cell_rows=128))
    near, distance = _exact(x, 5)
    assert all(len(found[i]) == 5 for i in range(len(x)))
    assert np.mean([len(set(near[i]) & {n for n, _ in found[i]}) / 5 for i in range(len(x))]) >= 0.9
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert all(d == pytest.approx(1 - unit[i] @ unit[n], abs=1e-9) for i in range(0, len(x), 50) for n, d in found[i])


def test_large_cells_and_copies_lose_no_item(spark):
    # Half of the items point nearly the same way, and a third of all are equal.
    x = _groups(1500)
    x[:750] = x[0] + 1e-3 * np.random.default_rng(1).normal(size=(750, x.shape[1]))
    x[1000:] = x[1000]
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id int, v array<double>")
    found = _found(most_similar(items, "id", "v", 3, cell_rows=64))
    assert all(len(found[i]) == 3 for i in range(len(x)))
    assert [n for n, _ in found[1400]] == [1000, 1001, 1002]
    assert [n for n, _ in found[1001]] == [1000, 1002, 1003]
    near, _ = _exact(x[:1000], 3)
    assert np.mean([len(set(near[i]) & {n for n, _ in found[i]}) / 3 for i in range(1000)]) >= 0.9


def test_vectors_without_direction_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [0.0, 2.0])]
    found = _found(most_similar(spark.createDataFrame(rows, "id int, v array<double>"), "id", "v", 5))
    assert {i: [n for n, _ in near] for i, near in found.items()} == {1: [2, 7], 2: [1, 7], 7: [2, 1]}
    assert most_similar(spark.createDataFrame([], "id int, v array<double>"), "id", "v", 5).count() == 0


def test_coordinates_are_the_leading_eigenvectors(spark):
    near, _ = _exact(_groups(150, groups=5), 6)
    adjacency = np.zeros((150, 150))
    for a, row in enumerate(near):
        adjacency[a, row] += 1
        adjacency[row, a] += 1
    degree = adjacency.sum(axis=1)
    values, vectors = np.linalg.eigh(adjacency / np.sqrt(np.outer(degree, degree)))
    links = spark.createDataFrame([(a, int(b)) for a, row in enumerate(near) for b in row], "a int, b int")
    found = np.array([r.coords for r in graph_coordinates(links, 3, steps=12).orderBy("id").collect()])
    found *= np.sqrt(degree / degree.sum())[:, None]
    assert np.allclose(found.T @ found, np.eye(3), atol=1e-6)
    matrix = adjacency / np.sqrt(np.outer(degree, degree))
    assert np.allclose(np.diag(found.T @ matrix @ found), values[::-1][1:4], atol=1e-6)
    assert np.allclose(matrix @ found, found * values[::-1][1:4], atol=1e-4)


def test_two_nodes_have_one_coordinate(spark):
    found = graph_coordinates(spark.createDataFrame([(1, 2)], "a int, b int"), 3).orderBy("id").collect()
    assert [len(r.coords) for r in found] == [3, 3]
    assert found[0].coords[0] == pytest.approx(-found[1].coords[0]) and found[0].coords[1:] == pytest.approx([0, 0])
