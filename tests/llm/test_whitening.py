"""Whitened vectors against covariances of exact fractions."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from urlsift.llm import queries, whitening


def exact(vectors):
    """Integer vectors by row, the different ones, sums, and their covariance as fractions rounded once."""
    usable = {i: v for i, v in enumerate(vectors) if v and all(x is not None and math.isfinite(x) for x in v)}
    x = {i: tuple(math.floor(64 * c) + 1_000_000 for c in v) for i, v in usable.items()}
    fit = sorted(set(x.values()))
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    centred = [[Fraction(n * c - s, n) for c, s in zip(v, sums)] for v in fit]
    size = range(len(sums))
    return x, n, sums, np.array([[float(sum(v[i] * v[j] for v in centred) / n) for j in size] for i in size])


@pytest.mark.parametrize("scale", [1.0, 1e3])
def test_components_match_an_exact_covariance(spark, tmp_path, scale):
    pick = random.Random(8)
    vectors = [[pick.gauss(0, 1 + k) * scale for k in range(20)] for _ in range(300)]
    vectors += [vectors[0], vectors[0], None, [], [1.0, None] + [0.0] * 18, [float("nan")] * 20, [float("inf")] * 20]
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    x, n, sums, covariance = exact(vectors)
    assert {(r.vec_id, r.component) for r in found} == {(i, k) for i in x for k in range(1, 17)}
    variances, axes = np.linalg.eigh(covariance)
    signs = {}
    for r in found:
        k = len(sums) - r.component
        want = np.array([(n * c - s) / n for c, s in zip(x[r.vec_id], sums)]) @ axes[:, k] / math.sqrt(variances[k])
        signs.setdefault(r.component, r.whitened * want > 0)
        assert r.whitened == pytest.approx(want if signs[r.component] else -want, abs=1e-8)
        assert r.n == n and r.explained == pytest.approx(variances[k] / np.trace(covariance)) and r.identity_error < 1e-9
        assert r.deviation == sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums))


def test_odd_vectors_have_defined_results(spark):
    kind = "id long, v array<float>, row string, x int"
    def whiten(vectors):
        return whitening.whiten(spark.createDataFrame([(i, v, "r", 1) for i, v in enumerate(vectors)], kind), "v")
    assert whiten([]).count() == whiten([None, []]).count() == whiten([[1.0, 2.0]] * 3).count() == 0
    rows = whiten([[1.0, 2.0], [2.0, 4.0], [9.0], [3.0, 6.0]])
    assert rows.columns == ["id", "v", "row", "x", "white"]
    assert sorted((r.id, r.white.component, round(r.white.whitened ** 2, 9)) for r in rows.collect()) == [(0, 1, 1.5), (1, 1, 0.0), (3, 1, 1.5)]
    huge = whiten([[1e30, 0.0], [-1e30, 1.0], [0.0, 0.5]]).collect()
    assert len(huge) == 3 and all(math.isfinite(r.white.whitened) for r in huge)
