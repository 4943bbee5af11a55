"""Whitening and similarity search of embeddings, against numpy on all rows. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from salescope.llm import vector_links
from salescope.llm.whitening import principal_axes, whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int, x int, r int"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, label, 1, 2) for i, v, label in rows], SCHEMA).repartition(5)


def test_whitened_components_match_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    good[200:] = good[0]  # a third of the rows are equal
    rows = [(i, v.tolist(), None) for i, v in enumerate(good)]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    result = whiten(_table(spark, rows + [(1000 + i, v, 1) for i, v in enumerate(odd)]), components=4).toPandas()
    x = np.floor(64 * good.astype(float)) + 1_000_000
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    assert sorted(result.vec_id.unique()) == list(range(300)) and len(result) == 1200
    assert set(result.n) == {300} and result.identity_error.max() < 1e-12
    sums = x.sum(0)
    for k, part in result.sort_values("vec_id").groupby("component"):
        expected = centred @ vectors[:, -k] / np.sqrt(values[-k])
        assert np.abs(np.abs(part.whitened) - np.abs(expected)).max() < 1e-9
        assert abs(np.dot(part.whitened, expected)) == pytest.approx(300)
        assert part.explained.iloc[0] == pytest.approx(values[-k] / values.sum(), rel=1e-12)
        assert part.deviation.tolist() == ((300 * x - sums) ** 2).sum(1).astype(int).tolist()


def test_whitening_without_variance_or_rows(spark):
    assert whiten(_table(spark, [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)])).count() == 0
    assert whiten(_table(spark, [(1, None, 1)])).count() == 0
    assert {r["component"] for r in whiten(_table(spark, [(1, [1.0, 2.0], 1), (2, [1.0, 3.0], 1)])).collect()} == {1}


@pytest.mark.parametrize("shape", [(40, 40), (9, 30), (200, 3)])
def test_axes_of_equal_and_of_vanishing_values(shape):
    rng = np.random.default_rng(4)
    left, _, right = np.linalg.svd(rng.normal(size=shape), full_matrices=False)
    for data in (left @ right, np.repeat(np.eye(*shape), 2, 0), rng.normal(size=shape)):
        square = np.linalg.qr(np.vstack([np.zeros((shape[1],) * 2), data]), mode="r")[: shape[1]]
        values, axes = principal_axes(square, 99)
        assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
        assert np.allclose((axes * values) @ axes.T, data.T @ data, atol=1e-12)


def _linked(rows, cosine):
    """Expected result by comparing all pairs."""
    ok = [(i, np.array(v, float), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    others = {i: set() for i, _, _ in rows}
    for a, (i, x, same) in enumerate(ok):
        for j, y, label in ok[a + 1 :]:
            if same == label and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine:
                others[i].add(j)
                others[j].add(i)
    result = {}
    for i in sorted(others):
        if i not in result:
            reached, todo = {i}, [i]
            while todo:
                todo = [j for k in todo for j in others[k] - reached]
                reached.update(todo)
            result |= {k: (k, len(others[k]), i, k == i) for k in reached}
    return sorted(result.values())


@pytest.mark.parametrize("block", [2048, 40])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=8) for _ in range(150)]
    vectors += [vectors[0] + 0.05 * rng.normal(size=8) for _ in range(150)]  # a crowd of near copies
    vectors += [v + 0.4 * rng.normal(size=8) for v in vectors[:60]] + [vectors[7] * 3] * 40  # loose copies, exact ones
    angle = np.arange(0, 3, 0.3)
    vectors += [np.concatenate([[np.cos(a), np.sin(a)], np.zeros(6)]) for a in angle]  # a chain of links
    rows = [(int(i), v.astype(np.float32).tolist(), int(rng.integers(0, 5) == 0)) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    odd = [None, [], [0.0] * 8, [1.0, None, *[0.0] * 6], [float("nan")] * 8, [float("inf")] * 8, [1.0, 1.0], [1.0, 1.1]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    got = vector_links.link_vectors(_table(spark, rows), cosine=0.93).collect()
    assert sorted(map(tuple, got)) == _linked(rows, 0.93)


def test_links_of_nothing(spark):
    assert vector_links.link_vectors(_table(spark, [])).count() == 0
    assert [tuple(r) for r in vector_links.link_vectors(_table(spark, [(3, None, 1)])).collect()] == [(3, 0, 3, True)]
