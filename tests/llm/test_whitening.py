"""Whitening against numpy on small made-up vectors."""

from fractions import Fraction

import numpy as np

from quantlake.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, x int"


def check(spark, vectors, scale=1.0):
    ids = [2**60 + 1 + i for i in range(len(vectors))]
    rows = whitened_vectors(spark.createDataFrame([(i, v, 0) for i, v in zip(ids, vectors)], SCHEMA).repartition(3)).collect()
    lattice = {i: [int(np.floor(256 * float(np.float32(c)))) for c in v] for i, v in zip(ids, vectors)}
    distinct = np.array(sorted({tuple(x) for x in lattice.values()}), dtype=float)
    n, total = len(distinct), [sum(int(v[d]) for v in distinct) for d in range(distinct.shape[1])]
    covariance = np.cov(distinct.T, bias=True)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    assert len(rows) == len(vectors) * min(4, distinct.shape[1])
    expected, got = {}, {}
    for r in rows:
        x, e = lattice[r.vec_id], eigenvalues[-r.component]
        deviation = sum((n * a - s) ** 2 for a, s in zip(x, total))
        assert r.n == n and r.deviation == (deviation if deviation < 2**63 else None)
        assert abs(r.explained - e / np.trace(covariance)) < 1e-9 and r.identity_error < 1e-9
        centred = np.array([float(a - Fraction(s, n)) for a, s in zip(x, total)])
        expected.setdefault(r.component, []).append(centred @ eigenvectors[:, -r.component] / np.sqrt(e))
        got.setdefault(r.component, []).append(r.whitened)
    for component, values in got.items():
        want = np.array(expected[component])
        assert min(np.abs(np.array(values) - want).max(), np.abs(np.array(values) + want).max()) < 1e-6


def test_equal_to_numpy(spark):
    rng = np.random.default_rng(1)
    spread = rng.normal(size=(6, 6)) * [3, 2, 1, 0.5, 0.4, 0.3]
    vectors = (rng.normal(size=(400, 6)) @ spread + 5).tolist()
    check(spark, vectors + vectors[:50])
    check(spark, (rng.normal(size=(100, 3)) * [1e5, 2e4, 3e3]).tolist())


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0], 0), (2, None, 0), (3, [1.0, None], 0), (4, [float("nan"), 1.0], 0), (5, [float("inf"), 1.0], 0), (6, [], 0), (7, [1.0], 0), (8, [2.0, 2.0], 0), (8, [2.0, 2.0], 0)]
    out = sorted(tuple(r) for r in whitened_vectors(spark.createDataFrame(rows, SCHEMA)).select("vec_id", "component", "n", "deviation", "explained").collect())
    assert out == [(i, c, 2, 256**2, float(c == 1)) for i, c in [(1, 1), (1, 2), (8, 1), (8, 1), (8, 2), (8, 2)]]
    assert {r.whitened for r in whitened_vectors(spark.createDataFrame(rows, SCHEMA)).filter("component = 2").collect()} == {None}
    same = whitened_vectors(spark.createDataFrame(rows[:1], SCHEMA)).collect()
    assert [(r.whitened, r.explained, r.identity_error) for r in same] == [(None, None, None)] * 2
    assert whitened_vectors(spark.createDataFrame(rows[1:2], SCHEMA)).count() == 0
