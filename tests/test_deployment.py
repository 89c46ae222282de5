"""Reports on models in use: values from their definitions, computed in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import write_reports
from urlsift.plans import deployment, ingest, linear, scoring, workflow
from urlsift.plans.bayes import nb_holdout_report
from urlsift.sources.feed_csv import classify_by_header
from urlsift.sources.tables import incoming_urls


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def _area(rows: list[tuple[float, int]]) -> float:
    ones, zeros = ([s for s, label in rows if label == k] for k in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / len(ones) / len(zeros)


def test_real_mix_only_adds_benign_rows(spark, tables):
    report = {r.model: r for r in deployment.real_mix_report(spark, tables).collect()}
    for name, holdout in (("naive_bayes", nb_holdout_report), ("logistic_regression", linear.lr_holdout_report)):
        mixed, balanced = report[name], holdout(spark, tables).first()
        assert (mixed.tp, mixed.fn) == (balanced.tp, balanced.fn)
        assert mixed.fp >= balanced.fp and mixed.tn > balanced.tn
        assert mixed.precision == pytest.approx(mixed.tp / (mixed.tp + mixed.fp))
    assert len({r.total for r in report.values()}) == 1


def test_threshold_has_the_best_f1_on_training_rows(spark, tables):
    report = deployment.lr_threshold_report(spark, tables).first()
    run = linear.lr_run(spark, tables)

    def f1(rows, threshold):
        counts = Counter((r.label, r.p_malicious >= threshold) for r in rows)
        return 2 * counts[1, True] / (2 * counts[1, True] + counts[0, True] + counts[1, False])

    train, test = run.train_scores.collect(), run.test_scores.collect()
    best = max(f1(train, r.p_malicious) for r in train[::20])
    assert report.train_f1 == pytest.approx(f1(train, report.threshold - 1e-9), rel=1e-3)
    assert report.train_f1 >= best - 1e-9
    assert report.f1 == pytest.approx(f1(test, report.threshold - 1e-9), rel=5e-3)
    assert report.default_f1 == pytest.approx(f1(test, 0.5 + 1e-12), rel=5e-3)


def test_detectors_and_model_are_compared_on_test_rows(spark, tables):
    from urlsift.plans.bayes import bayes_run
    run = bayes_run(spark, tables)
    ours = {r.row_id: r for r in run.scores(deployment.unsampled_test_rows(run.fitted)).collect()}
    rows = defaultdict(list)
    for r in spark.read.parquet(f"{tables}/detector_scores.parquet").select("row_id", "detector", "score").collect():
        if r.row_id in ours and r.score is not None and not math.isnan(r.score):
            rows[r.detector].append((r.score, round(ours[r.row_id].score, 9), ours[r.row_id].label))
    for r in deployment.model_vs_detectors(spark, tables).collect():
        mine = rows[r.detector]
        assert (r.rows, r.positives) == (len(mine), sum(label for *_, label in mine))
        assert r.detector_auc == pytest.approx(_area([(s, label) for s, _, label in mine]))
        assert r.model_auc == pytest.approx(_area([(m, label) for _, m, label in mine]))


def test_backtest_learns_only_from_earlier_months(spark, tables, tmp_path):
    """Flipping every label of the last months leaves the models of earlier ones as they are."""
    labelled = spark.read.parquet(f"{tables}/labelled_urls.parquet").where("reported_at < '2026-05-01'")
    late = (F.col("reported_at") >= "2026-04-01") | (F.col("loaded_at") >= "2026-04-01")
    reports = []
    for name, label in (("as-is", F.col("label")), ("flipped", F.when(late & (F.col("reported_at") >= "2026-04-01"), 1 - F.col("label")).otherwise(F.col("label")))):
        labelled.withColumn("label", label.cast("int")).write.parquet(f"{tmp_path}/{name}/labelled_urls.parquet")
        reports.append({r.month.month: r for r in deployment.monthly_backtest(spark, f"{tmp_path}/{name}").collect()})
    before, after = reports
    assert before[2] == after[2] and before[3] == after[3]
    # April's model is the same, so its calls are too: only the labels they are held against are flipped.
    assert (before[4].tp, before[4].fp) == (after[4].fp, after[4].tp)


def test_backtest_stores_its_rows_once_for_all_months(spark, tmp_path, monkeypatch):
    write_reports(spark, str(tmp_path))
    names, store = [], workflow.stored
    monkeypatch.setattr(workflow, "stored", lambda df, name: names.append(name) or store(df, name))
    assert sorted(r.month.month for r in deployment.monthly_backtest(spark, str(tmp_path)).collect()) == [2, 3]
    assert len(names) == 1


def test_contributions_add_up_to_the_score(spark, tables):
    scores = {r.url_id: r for r in scoring.score_incoming_urls(spark, tables).collect()}
    sums = defaultdict(float)
    for r in scoring.explain_incoming_alerts(spark, tables).collect():
        sums[r.url_id] += r.contribution
    assert sums.keys() == {i for i, r in scores.items() if r.prediction == 1}
    assert all(total == pytest.approx(scores[i].score, abs=1e-6) for i, total in sums.items())


def test_weekly_drift_covers_every_incoming_row(spark, tables):
    weeks = scoring.incoming_drift_by_week(spark, tables).collect()
    assert sum(r.urls + r.null_urls for r in weeks) == incoming_urls(spark, tables).count()
    flagged = scoring.score_incoming_urls(spark, tables).where("prediction = 1").count()
    assert sum(r.flagged_share * r.urls for r in weeks if r.urls) == pytest.approx(flagged)
    assert all(r.week.weekday() == 0 and 0 <= (r.unknown_share or 0) <= 1 for r in weeks)


def test_columns_are_found_by_the_header_of_each_file(spark):
    # Feed files made up for this test.
    files = {"a": ["﻿Label,note,URL\r", '1,"x,y",http://a.example\r', "0,z", "", "2,,http://b.example", "0,,", ",,u", "x,,u"],
             "b": ["url,url,label", "u,u,1"], "c": ["url,label", "u,0"]}
    lines = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text)] + [("d", 2, "u,1")]
    found = classify_by_header(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    by_file = defaultdict(list)
    for r in found.orderBy("file_name", "line_no").collect():
        by_file[r.file_name].append((r.outcome, r.url, r.label))
    assert by_file["a"] == [("header", None, None), ("accepted", "http://a.example", 1), ("corrupt", None, None),
                            ("blank", None, None), ("bad_label", None, None), ("null_url", None, None),
                            ("null_label", None, None), ("corrupt", None, None)]
    assert by_file["b"] == [("bad_file", None, None)] * 2
    assert by_file["c"] == [("header", None, None), ("accepted", "u", 0)]
    assert by_file["d"] == [("bad_file", None, None)]


def test_report_from_csv_files_ignores_column_order(spark, tables, tmp_path):
    lines = spark.read.parquet(f"{tables}/feed_lines.parquet")
    swapped = F.regexp_replace("line", r"^([^,\"\r]*),([^,\"\r]*)(\r?)$", "$2,$1$3")
    # Lines with quotes or other numbers of fields would need a real swap; both runs go without them.
    plain = lines.where(F.col("line").rlike(r"^[^,\"\r]*,[^,\"\r]*\r?$"))
    plain.write.parquet(f"{tmp_path}/one/feed_lines.parquet")
    plain.withColumn("line", swapped).write.parquet(f"{tmp_path}/other/feed_lines.parquet")
    one, other = (ingest.csv_holdout_report(spark, f"{tmp_path}/{name}").first() for name in ("one", "other"))
    assert one == other and one.total == one.tp + one.tn + one.fp + one.fn > 0
