"""Reports for labelling, on made-up tables with known mistakes and on the shared ones."""

from __future__ import annotations

import random

import pytest

from urlsift.plans import labelling
from urlsift.plans.bayes import nb_holdout_report
from urlsift.sources.tables import LABELLED_URLS


def test_flipped_labels_are_suspect(spark, tmp_path):
    pick = random.Random(3)
    good, bad = [f"page{i}" for i in range(12)], [f"login{i}" for i in range(12)]
    rows, flipped = [], set()
    for i in range(1500):
        label = int(i % 3 == 0)
        words = pick.sample(bad if label else good, 5)
        if i % 40 == 0:
            flipped.add(i)
            label = 1 - label
        rows.append((i, f"http://{i}.example/" + "/".join(words), label, None, "feed", None, None))
    # Fifty reports of one URL that agree on a wrong label, and rows that cannot be used.
    rows += [(2000 + i, "http://x.example/" + "/".join(bad[:6]), 0, None, "feed", None, None) for i in range(50)]
    rows += [(3000, None, 1, None, None, None, None), (3001, "http://y.example", 2, None, None, None, None)]
    spark.createDataFrame(rows, LABELLED_URLS).repartition(4).write.parquet(f"{tmp_path}/labelled_urls.parquet")
    found = labelling.suspect_labels(spark, str(tmp_path), least=0.9).collect()
    assert {r.row_id for r in found} == flipped | set(range(2000, 2050)) and len(found) == len(flipped) + 50
    assert all(0.9 <= r.p_other <= 1 for r in found)


def test_more_labels_help(spark, data_root):
    tables = f"{data_root}/sf0.01"
    curve = sorted(labelling.learning_curve(spark, tables, shares=(0.1, 1.0)).collect())
    whole = nb_holdout_report(spark, tables).first()
    assert (curve[1].auc, curve[1].f1) == pytest.approx((whole.auc, whole.f1))
    assert 0.07 < curve[0].train_rows / curve[1].train_rows < 0.13 and curve[0].tokens < curve[1].tokens
    assert 0.5 < curve[0].auc < curve[1].auc
