"""Evaluation operators on a hand-worked scored table, and running totals at any bucketing."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from urlsift.operators import evaluation as ev
from urlsift.operators.cumulative import running_totals

# label, score; prediction is score > 0.5.
SCORED = [(1, 0.9), (1, 0.8), (1, 0.4), (0, 0.8), (0, 0.3), (0, 0.2), (0, 0.2), (0, 0.1)]


@pytest.fixture()
def scored(spark):
    df = spark.createDataFrame(SCORED, "label int, score double")
    return df.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def test_counts_and_metrics(scored):
    counts = ev.confusion_counts(scored)
    c = counts.first().asDict()
    assert c == {"tp": 2, "tn": 4, "fp": 1, "fn": 1, "total": 8}
    m = ev.binary_metrics(counts).first()
    assert m.accuracy == 0.75
    assert all(math.isclose(v, 2 / 3) for v in (m.precision, m.recall, m.f1))
    assert math.isclose(ev.auc_hard_label(counts).first()[0], 0.733333, abs_tol=1e-6)
    assert math.isclose(ev.rmse(scored).first()[0], 0.5)
    cells = {(r.label, r.prediction): r.n for r in ev.confusion_matrix(counts).collect()}
    assert cells == {(0, 0): 4, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    per = {r["class"]: r for r in ev.per_class_metrics(counts).collect()}
    assert per[1].support == 3 and per[0].support == 5
    assert math.isclose(per[0].precision, 0.8) and math.isclose(per[0].recall, 0.8)


def test_auc_and_thresholds(scored):
    assert math.isclose(ev.auc(scored).first().auc, 0.9)
    table = ev.threshold_counts(scored)
    f1 = {r.threshold: r.f1 for r in ev.f1_points(table).collect()}
    want = {0.9: 0.5, 0.8: 0.666667, 0.4: 0.857143, 0.3: 0.75, 0.2: 0.6, 0.1: 0.545455}
    assert f1.keys() == want.keys()
    assert all(math.isclose(f1[t], want[t], abs_tol=1e-6) for t in want)
    best = ev.best_f1(table).first()
    assert best.threshold == 0.4 and math.isclose(best.f1, 0.857143, abs_tol=1e-6)
    roc = ev.roc_points(table).collect()
    assert any(r.threshold is None and r.fpr == 0.0 and r.tpr == 0.0 for r in roc)
    lowest = min((r for r in roc if r.threshold is not None), key=lambda r: r.threshold)
    assert lowest.fpr == 1.0 and lowest.tpr == 1.0


def test_one_class_and_empty_give_null(spark):
    one = spark.createDataFrame([(1, 0.3), (1, 0.7)], "label int, score double")
    assert ev.auc(one).first().auc is None
    empty = spark.createDataFrame([], "label int, score double, prediction int")
    m = ev.binary_metrics(ev.confusion_counts(empty)).first()
    assert m.accuracy is None and m.precision is None and m.f1 is None


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_running_totals_match_brute_force(spark, buckets):
    rnd = random.Random(7)
    rows = [(g, float(s), rnd.randint(0, 3), rnd.randint(0, 3))
            for g in ("a", "b", "c") for s in rnd.sample(range(1000), 200 if g != "c" else 3)]
    df = spark.createDataFrame(rows, "g string, s double, x long, y long")
    got = {(r.g, r.s): (r.cum_x, r.cum_y, r.total_x)
           for r in running_totals(df, ["g"], "s", ["x", "y"], buckets=buckets).collect()}
    for g, s, _, _ in rows:
        above = [r for r in rows if r[0] == g and r[1] >= s]
        total = sum(r[2] for r in rows if r[0] == g)
        assert got[(g, s)] == (sum(r[2] for r in above), sum(r[3] for r in above), total)


def test_reduced_roc_keeps_ends_and_bounds_size(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 4)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "label int, score double")
    table = ev.threshold_counts(df)
    reduced = ev.reduced_roc(table, max_points=100).collect()
    assert len(reduced) <= 101
    lowest = min(r.threshold for r in table.collect())
    assert any(r.threshold == lowest for r in reduced)
    assert any(r.threshold is None for r in reduced)
    exact = ev.auc_from_counts(table).first().auc
    approx = ev.trapezoid_auc(ev.reduced_roc(table, max_points=100)).first().auc
    assert abs(exact - approx) < 0.002


def test_auc_of_billions_of_rows(spark):
    """Four billion rows per class, given as counts: half of each at one score, half at another."""
    half, whole = 2 * 10**9, 4 * 10**9
    table = spark.createDataFrame([(half, half, half, whole, whole), (half, half, whole, whole, whole)],
                                  "pos long, neg long, tp long, P long, N long")
    assert ev.auc_from_counts(table).first().auc == 0.5
