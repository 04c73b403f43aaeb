"""Whitening against a full eigendecomposition, on small vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from placelens.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, x int, key int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 2) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def plain(vectors):
    """Distinct rounded vectors, their sums, variances and directions."""
    x = np.unique(np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(np.int64), axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    return x, x.sum(0), variances[::-1], directions[:, ::-1]


def test_components_are_those_of_the_covariance(spark, scratch):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((80, 6)) @ np.diag([3, 2, 1.5, 1, .5, .1])).tolist()
    good += [good[0]] * 40
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0] * 5]
    frame(spark, good + odd).write.parquet(f"{scratch}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, scratch).toPandas()
    x, sums, variances, directions = plain(good)
    assert len(got) == 4 * len(good) and set(got["n"]) == {len(x)} and got["identity_error"].max() < 1e-12
    for r in got.itertuples():
        c = r.component - 1
        v = np.floor(256 * np.array(good[r.vec_id], np.float32).astype(float)).astype(np.int64)
        assert r.deviation == sum(int(e) ** 2 for e in len(x) * v - sums)
        assert r.explained == pytest.approx(variances[c] / variances.sum(), rel=1e-12)
        assert abs(r.whitened) == pytest.approx(abs((v - sums / len(x)) @ directions[:, c]) / variances[c] ** .5, abs=1e-9)


def test_equal_variances_are_all_found(spark):
    corners = [[s if k == j else 0.0 for j in range(5)] for k in range(5) for s in (1.0, -1.0)]
    w = whitening.fit_whitener(whitening.rounded(frame(spark, corners)))
    assert w.error < 1e-12 and np.allclose(w.explained, 0.2) and w.components.shape == (5, 4)


@pytest.mark.parametrize("vectors, components", [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0), ([[0.0, 0.0], [1.0, 1.0]], 1), ([[1.0], [2.0]], 1)])
def test_directions_without_variance_give_no_rows(spark, vectors, components):
    x = whitening.rounded(frame(spark, vectors))
    w = whitening.fit_whitener(x)
    rows = whitening.whiten(x, w).collect()
    assert len(rows) == components * len([v for v in vectors if v])


def test_a_deviation_beyond_a_long_is_null(spark):
    x = whitening.rounded(frame(spark, [[0.0], [1e9], [2e9]]))
    got = {r["vec_id"]: r["deviation"] for r in whitening.whiten(x, whitening.fit_whitener(x)).collect()}
    assert got == {0: None, 1: 0, 2: None}
