"""Reports without reference SQL, checked against plain-Python versions of their rules."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest

from tests.test_ingest import split_fields
from urlsift.operators.cumulative import running_totals
from tests.compare import write_reports
from urlsift.plans import audits, ingest, linear, preparation, workflow
from urlsift.sources.tables import detector_scores, feed_lines, labelled_urls


def py_tokens(url: str) -> list[str]:
    return [t for t in re.split(r"[^A-Za-z0-9_]+", url.lower()) if t]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tokenize_whole_table(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = sorted((r.row_id, tuple(r.tokens)) for r in preparation.tokenize(spark, tables).collect())
    want = sorted((r.row_id, tuple(py_tokens(r.url)))
                  for r in labelled_urls(spark, tables).collect() if r.url is not None)
    assert got == want


def test_csv_scan_raw(spark, data_root):
    tables = f"{data_root}/odd"
    got = sorted(tuple(r) for r in ingest.csv_scan_raw(spark, tables).collect())
    want = []
    for r in feed_lines(spark, tables).collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "":
            continue
        fields = split_fields(text)
        want.append((r.file_name, r.line_no, fields[0], fields[1] if len(fields) > 1 else None))
    assert got == sorted(want)


def test_audits(spark, data_root):
    tables = f"{data_root}/odd"
    labels = {}
    for r in labelled_urls(spark, tables).collect():
        if r.label in (0, 1):
            labels[r.row_id] = r.label
    bins = defaultdict(lambda: [0, 0.0, 0])
    for r in detector_scores(spark, tables).collect():
        if r.row_id in labels and r.score is not None and not math.isnan(r.score):
            b = bins[(r.detector, min(int(math.floor(r.score * 10)), 9))]
            b[0] += 1
            b[1] += r.score
            b[2] += labels[r.row_id]
    got = {(r.detector, r.bin): r for r in audits.detector_calibration(spark, tables).collect()}
    assert set(got) == set(bins)
    for key, (n, total, bad) in bins.items():
        assert got[key].rows == n
        assert math.isclose(got[key].mean_score, total / n, rel_tol=1e-9)
        assert math.isclose(got[key].malicious_share, bad / n, rel_tol=1e-9)

    per_host = defaultdict(lambda: [0, 0])
    for r in labelled_urls(spark, tables).collect():
        if r.url is not None and r.label in (0, 1) and r.host is not None:
            per_host[r.host.lower()][r.label] += 1
    want = {h: tuple(c) for h, c in per_host.items() if c[0] and c[1]}
    got = {r.host: (r.benign_reports, r.malicious_reports)
           for r in audits.host_label_conflicts(spark, tables).collect()}
    assert got == want


def test_repeated_holdout_round_zero_is_the_holdout(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rounds = {r["round"]: r for r in linear.repeated_holdout(spark, tables, rounds=2).collect()}
    single = linear.lr_holdout_report(spark, tables).first()
    assert math.isclose(rounds[0].auc, single.auc, rel_tol=1e-9)
    assert math.isclose(rounds[0].f1, single.f1, rel_tol=1e-9)
    assert math.isclose(rounds[None].auc, (rounds[0].auc + rounds[1].auc) / 2, rel_tol=1e-12)
    assert rounds[0].train_rows + rounds[0].test_rows == rounds[1].train_rows + rounds[1].test_rows


def test_repeated_holdout_stores_its_rows_once_for_all_rounds(spark, tmp_path, monkeypatch):
    write_reports(spark, str(tmp_path))
    names, store = [], workflow.stored
    monkeypatch.setattr(workflow, "stored", lambda df, name: names.append(name) or store(df, name))
    assert linear.repeated_holdout(spark, str(tmp_path), rounds=2).count() == 3
    assert len(names) == 1


def test_source_quality(spark, data_root):
    tables = f"{data_root}/odd"
    rows = labelled_urls(spark, tables).collect()
    by_source = defaultdict(lambda: [0, 0, 0])
    counts = defaultdict(lambda: [0, 0])
    for r in rows:
        usable = r.url is not None and r.label in (0, 1)
        s = by_source[r.source]
        s[0] += 1
        s[1] += 0 if usable else 1
        s[2] += 1 if usable and r.label == 1 else 0
        if usable:
            counts[(r.url, r.source)][r.label] += 1
    totals = defaultdict(lambda: [0, 0])
    for (url, _), (n0, n1) in counts.items():
        totals[url][0] += n0
        totals[url][1] += n1
    compared = defaultdict(int)
    disagree = defaultdict(int)
    for (url, source), (n0, n1) in counts.items():
        o0, o1 = totals[url][0] - n0, totals[url][1] - n1
        if o0 != o1:
            compared[source] += n0 + n1
            disagree[source] += n1 if o0 > o1 else n0
    got = {r.source: r for r in audits.source_quality(spark, tables).collect()}
    assert set(got) == set(by_source)
    for source, (n, bad, mal) in by_source.items():
        r = got[source]
        assert (r.rows, r.unusable_rows, r.compared_rows) == (n, bad, compared[source])
        assert math.isclose(r.unusable_share, bad / n)
        if compared[source]:
            assert math.isclose(r.disagreement, disagree[source] / compared[source])
        else:
            assert r.disagreement is None


def test_detector_auc_by_week(spark, data_root):
    import datetime as dt

    from urlsift.plans import detectors
    tables = f"{data_root}/odd"
    labels = {r.row_id: r.label for r in labelled_urls(spark, tables).collect()
              if r.label in (0, 1)}
    groups = defaultdict(lambda: ([], []))
    for r in detector_scores(spark, tables).collect():
        if r.row_id in labels and r.score is not None and not math.isnan(r.score):
            t = r.scored_at
            week = (t - dt.timedelta(days=t.weekday())).date()
            groups[(r.detector, week)][labels[r.row_id]].append(r.score)
    got = {(r.detector, r.week): r for r in detectors.detector_auc_by_week(spark, tables).collect()}
    assert set(got) == set(groups)
    for key, (neg, pos) in groups.items():
        r = got[key]
        assert (r.positives, r.negatives) == (len(pos), len(neg))
        if pos and neg:
            wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
            assert math.isclose(r.auc, wins / (len(pos) * len(neg)), rel_tol=1e-9)
        else:
            assert r.auc is None


def test_load_delay_profile(spark, data_root):
    tables = f"{data_root}/odd"
    delays = defaultdict(list)
    for r in labelled_urls(spark, tables).collect():
        delays[r.source].append((r.loaded_at - r.reported_at).total_seconds())
    got = {r.source: r for r in audits.load_delay_profile(spark, tables).collect()}
    assert set(got) == set(delays)
    for source, values in delays.items():
        r = got[source]
        values.sort()
        assert r.rows == len(values)
        assert math.isclose(r.max_delay_s, values[-1], abs_tol=1e-6)
        assert math.isclose(r.late_share, sum(v > 86_400 for v in values) / len(values))
        quartiles = [r.p25_delay_s, r.median_delay_s, r.p75_delay_s, r.p99_delay_s]
        assert quartiles == sorted(quartiles)
        assert values[0] - 1e-6 <= r.p25_delay_s and r.p99_delay_s <= values[-1] + 1e-6
        exact_median = values[(len(values) - 1) // 2]
        rank = sum(v <= r.median_delay_s for v in values)
        assert abs(rank - len(values) / 2) <= max(2, 0.001 * len(values)) or \
            r.median_delay_s == exact_median


def test_running_totals_keep_rows_without_a_group(spark):
    rows = spark.createDataFrame([(None, 1.0, 2), (None, 3.0, 5), ("a", 2.0, 7)], "g string, s double, n long")
    for buckets in (1, 3):
        found = running_totals(rows, ["g"], "s", ["n"], buckets=buckets).collect()
        assert {(r.g, r.s): (r.cum_n, r.total_n) for r in found} == {
            (None, 1.0): (7, 7), (None, 3.0): (5, 7), ("a", 2.0): (7, 7)}
