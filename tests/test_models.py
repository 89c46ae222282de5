"""Iterative models have no closed form: check them by their defining properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from urlsift.operators import evaluation as ev
from urlsift.operators import models
from urlsift.plans import linear, tuning
from urlsift.plans.bayes import fit_bayes
from urlsift.plans.workflow import featurize_tables


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    return featurize_tables(spark, f"{data_root}/sf0.01")


def _dense(rows, size):
    x = np.zeros((len(rows), size))
    for i, r in enumerate(rows):
        v = r.features
        x[i, v.indices] = v.values
    return x


def test_lr_scores_are_the_exported_linear_model(spark, fitted):
    run = linear.fit_lr(fitted)
    table = {r.token: r.coefficient for r in
             models.linear_table(spark, run.model, fitted.features).collect()}
    rows = fitted.test_vectors.select("row_id", "features").limit(200).collect()
    x = _dense(rows, fitted.features.size)
    w = np.array([table[t] for t in fitted.features.tokens])
    margins = x @ w + table[None]
    scored = {r.row_id: r.score for r in
              models.score_rows(run.model, fitted.test_vectors.where(
                  F.col("row_id").isin([r.row_id for r in rows])), ["row_id"]).collect()}
    for r, m in zip(rows, margins):
        assert math.isclose(scored[r.row_id], m, rel_tol=1e-9, abs_tol=1e-9)


def test_lr_is_at_its_minimum(spark, fitted):
    """The penalised log-loss gradient vanishes at the fitted weights."""
    run = linear.fit_lr(fitted)
    rows = fitted.train_vectors.select("label", "features").collect()
    x = _dense(rows, fitted.features.size)
    y = np.array([r.label for r in rows], dtype=float)
    w = run.model.coefficients.toArray()
    b = run.model.intercept
    sigma = x.std(axis=0, ddof=1)
    p = 1 / (1 + np.exp(-(x @ w + b)))
    lam = 0.3
    grad_w = x.T @ (p - y) / len(y) + lam * sigma ** 2 * w
    grad_b = np.mean(p - y)
    assert abs(grad_b) < 1e-4
    assert np.max(np.abs(grad_w)) < 1e-4
    history = [r.objective for r in models.objective_history(spark, run.model).collect()]
    assert all(b2 <= a + 1e-12 for a, b2 in zip(history, history[1:]))


def test_models_beat_chance(fitted):
    for run in (linear.fit_lr(fitted), linear.fit_svm(fitted), fit_bayes(fitted)):
        scored = models.score_rows(run.model, fitted.test_vectors, ["label"])
        assert ev.auc(scored).first().auc > 0.75


def test_cv_winner_has_highest_mean(spark, fitted):
    search = tuning.grid_search(fitted, settings=[(0.1, 0.0), (0.5, 0.2)], num_folds=3)
    means = search.means()
    assert len(search.fold_metrics) == 6
    assert search.best()[2] == max(m[2] for m in means)
    assert all(0.5 < m[3] <= 1.0 for m in search.fold_metrics)
