"""The model jobs' tables against exact fits and MLlib's own training summary."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.sql import functions as F

from tests.exact_fit import exact_logistic
from urlsift.operators import models
from urlsift.plans import linear, tuning
from urlsift.plans.workflow import featurize_tables


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def fitted(spark, tables):
    return featurize_tables(spark, tables)


@pytest.fixture(scope="module")
def sides(fitted):
    """Row keys, dense features and labels of the training and of the test rows."""
    def dense(frame):
        rows = frame.select("row_id", "label", "features").collect()
        return [r.row_id for r in rows], np.array([r.features.toArray() for r in rows]), np.array([r.label for r in rows], dtype=float)
    return dense(fitted.train_vectors), dense(fitted.test_vectors)


@pytest.fixture(scope="module")
def exact(sides):
    _, x, y = sides[0]
    return exact_logistic(x, y, 0.3, 0.0)


def close(found, want):
    return math.isclose(found, want, rel_tol=1e-3, abs_tol=1e-6)


def check_scores(rows, keys, margins):
    """Every scored row is right for its margin; copies of a row score alike."""
    want = dict(zip(keys, margins))
    assert sorted(r.row_id for r in rows) == sorted(keys)
    for r in rows:
        assert close(r.score, want[r.row_id]) and close(r.p_malicious, 1 / (1 + math.exp(-want[r.row_id])))
        assert r.prediction == (want[r.row_id] > 0) or abs(r.score) < 1e-3


def test_lr_weights_and_scores_match_an_exact_fit(spark, tables, fitted, sides, exact):
    intercept, weights = exact
    found = {r.token: r.coefficient for r in linear.lr_fit(spark, tables).collect()}
    want = {None: intercept, **dict(zip(fitted.features.tokens, weights))}
    assert found.keys() == want.keys() and all(close(found[t], want[t]) for t in want)
    keys, x, _ = sides[1]
    check_scores(linear.lr_predict(spark, tables).collect(), keys, x @ weights + intercept)


def test_coefficients_come_in_ascending_order(spark, tables, fitted, exact):
    rows = sorted(linear.lr_coefficients(spark, tables).collect())
    assert [r.rank for r in rows] == list(range(1, fitted.features.size + 1))
    assert [(r.coefficient, r.token) for r in rows] == sorted((r.coefficient, r.token) for r in rows)
    want = dict(zip(fitted.features.tokens, exact[1]))
    assert {r.token for r in rows} == want.keys() and all(close(r.coefficient, want[r.token]) for r in rows)


def test_objective_falls_to_that_of_the_exact_fit(spark, tables, sides, exact):
    _, x, y = sides[0]
    margin = x @ exact[1] + exact[0]
    least = np.mean(np.logaddexp(0, margin) - y * margin) + 0.15 * np.sum((exact[1] * x.std(axis=0, ddof=1)) ** 2)
    rows = sorted(linear.lr_objective_history(spark, tables).collect())
    objective = [r.objective for r in rows]
    assert [r.iteration for r in rows] == list(range(len(rows))) and len(rows) > 2
    assert objective == sorted(objective, reverse=True) and math.isclose(objective[-1], least, rel_tol=1e-6)


def test_training_curves_match_the_training_summary(spark, tables, fitted):
    summary = linear.fit_lr(fitted).model.summary
    assert linear.train_auc(spark, tables).first().auc == pytest.approx(summary.areaUnderROC, abs=1e-9)

    def points(frame, *columns):
        return {tuple(round(v, 6) for v in row) for row in frame.select(*columns).collect()}

    assert points(linear.roc_curve(spark, tables), "fpr", "tpr") == points(summary.roc, "FPR", "TPR")
    # MLlib adds a first point at recall 0.
    ours, theirs = points(linear.pr_curve(spark, tables).where("recall > 0"), "recall", "precision"), points(summary.pr.where("recall > 0"), "recall", "precision")
    assert ours == theirs
    assert points(linear.f1_by_threshold(spark, tables), "threshold", "f1") == points(summary.fMeasureByThreshold, "threshold", "F-Measure")


def test_svm_weights_and_scores_agree_and_come_near_a_long_fit(spark, tables, fitted, sides):
    found = {r.token: r.coefficient for r in linear.svm_fit(spark, tables).collect()}
    weights, intercept = np.array([found[t] for t in fitted.features.tokens]), found[None]
    assert len(found) == fitted.features.size + 1
    keys, x, _ = sides[1]
    want = dict(zip(keys, x @ weights + intercept))
    rows = linear.svm_predict(spark, tables).collect()
    assert sorted(r.row_id for r in rows) == sorted(keys)
    assert all(math.isclose(r.score, want[r.row_id], rel_tol=1e-6, abs_tol=1e-9) and r.prediction == (r.score > 0) for r in rows)

    _, x, y = sides[0]
    def objective(w, b):
        hinge = np.maximum(0, 1 - (2 * y - 1) * (x @ w + b))
        return hinge.mean() + 0.15 * np.sum((w * x.std(axis=0, ddof=1)) ** 2)
    train = fitted.train_vectors.select("features", F.col("label").cast("double").alias("label"))
    long = LinearSVC(maxIter=500, regParam=0.3, tol=1e-9).fit(train)
    best = objective(long.coefficients.toArray(), long.intercept)
    assert best - 1e-6 <= objective(weights, intercept) <= 1.05 * best < objective(0 * weights, 0)


def test_search_marks_one_best_of_nine_settings(spark, tables):
    rows = tuning.cv_grid_search(spark, tables).collect()
    assert {(r.reg_param, r.elastic_net_param) for r in rows} == {(a, b) for a in (0.1, 0.3, 0.5) for b in (0.0, 0.1, 0.2)}
    assert len(rows) == 9 and [r.mean_auc for r in rows if r.is_best] == [max(r.mean_auc for r in rows)]
    folds = tuning.cv_fold_metrics(spark, tables).groupBy("reg_param", "elastic_net_param").agg(F.avg("auc").alias("auc"), F.count("*").alias("n"))
    means = {(r.reg_param, r.elastic_net_param): r.auc for r in folds.where("n = 5").collect()}
    assert all(r.mean_auc == pytest.approx(means[r.reg_param, r.elastic_net_param], abs=1e-3) for r in rows)


def test_best_setting_scores_match_an_exact_fit(spark, tables, sides):
    rows = tuning.cv_best_predict(spark, tables).collect()
    settings = {(r.reg_param, r.elastic_net_param) for r in rows}
    assert len(settings) == 1
    (_, x, y), (keys, unseen, _) = sides
    intercept, weights = exact_logistic(x, y, *settings.pop())
    check_scores(rows, keys, unseen @ weights + intercept)


@pytest.mark.parametrize("penalty, l1_share", [(0.1, 0.0), (0.1, 0.1), (0.5, 0.2)])
def test_fits_are_exact_for_every_kind_of_penalty(spark, data_root, penalty, l1_share):
    fitted = featurize_tables(spark, f"{data_root}/sf0.01")
    rows = fitted.train_vectors.select("label", "features").collect()
    intercept, weights = exact_logistic(np.array([r.features.toArray() for r in rows]), np.array([r.label for r in rows], dtype=float), penalty, l1_share)
    model = models.fit_logistic_regression(fitted.fit_input(), regParam=penalty, elasticNetParam=l1_share)
    unseen = fitted.test_vectors.select("row_id", "features").collect()
    margins = np.array([r.features.toArray() for r in unseen]) @ weights + intercept
    check_scores(models.score_rows(model, fitted.test_vectors, ["row_id"]).collect(), [r.row_id for r in unseen], margins)
