"""Exact search and whitening against plain Python, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from lobbyspark.llm import topk, whitening

KIND = "vec_id long, embedding array<float>, label int, score double"
BAD = [(900, None), (901, [1.0, None, 2.0]), (902, [float("nan"), 1.0, 2.0]), (903, [1.0, float("-inf"), 2.0])]


def made_up(n, dimension=3, seed=5):
    """Vectors of few different entries, so that many scores are equal; the first third are copies of one."""
    values = np.random.default_rng(seed).integers(-3, 4, (n, dimension)) / 3
    values[:n // 3] = values[0]
    return [(i, row) for i, row in enumerate(values.astype(np.float32).tolist())]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 0, 0.5) for i, v in rows], KIND)


def integers(vector, dimension=3):
    return [int(np.floor(1024 * np.float64(np.float32(x)))) for x in vector] + [0] * (dimension - len(vector))


def found(spark, rows, every, k=10):
    vectors = frame(spark, rows)
    return sorted(map(tuple, topk.top_inner_products(vectors, vectors.where(f"vec_id % {every} = 0"), k).collect()))


def expected(rows, every, k=10):
    known = {i: integers(v) for i, v in rows}
    out = []
    for query in (i for i in known if i % every == 0):
        scores = sorted((-int(np.dot(known[query], v)), i) for i, v in known.items() if i != query)
        out += [(query, rank, i, -lost) for rank, (lost, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [7, 8192])
def test_search_equals_comparing_all(spark, monkeypatch, shard_rows):
    # 29 small shards need two rounds of merging.
    monkeypatch.setattr(topk, "SHARD_ROWS", shard_rows)
    rows = made_up(200)
    assert found(spark, rows + BAD, 10) == expected(rows, 10)


def test_search_is_exact_for_large_entries(spark):
    rows = [(i, [60000.0 + i % 4, 1.0 + i, -float(i % 3)]) for i in range(40)]
    assert found(spark, rows, 5) == expected(rows, 5)


def test_search_with_few_rows(spark):
    rows = [(0, [1.0, 2.0, 3.0]), (1, [1.0]), (2, [])]
    assert found(spark, rows, 100) == expected(rows, 100)
    assert found(spark, rows[:1], 100) == []
    assert found(spark, [], 100) == []
    # A repeated id counts once, by its smallest vector.
    assert found(spark, [*rows, (1, [5.0, 0.0, 0.0]), (0, [9.0, 9.0, 9.0])], 100) == expected(rows, 100)


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    rows = [(i, [a, b * 0.5 + a, c * 0.1, a + c]) for i, (a, b, c, _) in
            enumerate(np.random.default_rng(3).normal(size=(300, 4)).tolist())]
    x = np.array([integers(v, 4) for _, v in rows], object) + 100_000
    n = len(x)
    apart = n * x - x.sum(0)
    centred = apart.astype(float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    whitened = centred @ vectors / np.sqrt(values)
    got = whitening.whiten(frame(spark, rows + BAD), k=3).collect()
    assert len(got) == 3 * n
    signs = {r.component: np.sign(r.whitened * whitened[0, r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        assert r.n == n and r.deviation == (apart[r.vec_id] ** 2).sum()
        assert r.whitened * signs[r.component] == pytest.approx(whitened[r.vec_id, r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert 0 <= r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    line = whitening.whiten(frame(spark, [(i, [1.0, float(i), 2.0 * i]) for i in range(5)])).collect()
    assert {(r.component, round(r.explained, 9)) for r in line} == {(1, 1.0), (2, 0.0), (3, 0.0)}
    assert all(r.whitened == 0 for r in line if r.component > 1) and line[0].identity_error < 1e-9
    same = whitening.whiten(frame(spark, [(1, [1.0, 2.0])] * 3)).collect()
    assert [(r.whitened, r.deviation, r.n) for r in same] == [(0, 0, 3)] * 6
    assert whitening.whiten(frame(spark, BAD)).count() == 0
