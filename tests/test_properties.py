"""Laws every preparation and report must keep, whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import rows_of_spark, same_bag
from urlsift.operators import evaluation as ev
from urlsift.plans import bayes, detectors, preparation
from urlsift.plans.workflow import prepare_tables


def test_split_and_rebalance_laws(spark, data_root):
    tables = f"{data_root}/odd"
    prep = prepare_tables(spark, tables)
    reb = prep.rebalanced
    # Every usable malicious row survives rebalancing, copies included.
    assert reb.where(F.col("label") == 1).count() == prep.positives
    # Train and test are disjoint by key and together are the rebalanced rows.
    sides = reb.groupBy("row_id").agg(F.countDistinct("split").alias("sides"))
    assert sides.where(F.col("sides") > 1).count() == 0
    assert prep.train.count() + prep.test.count() == reb.count()
    # Copies of a report are kept or dropped together.
    kept = reb.groupBy("row_id").count()
    usable = prep.usable.groupBy("row_id").count()
    joined = kept.join(usable, "row_id").where(kept["count"] != usable["count"])
    assert joined.count() == 0


def test_confusion_cells_sum_to_rows(spark, data_root):
    tables = f"{data_root}/odd"
    counts = bayes.confusion_counts(spark, tables).first()
    assert counts.tp + counts.tn + counts.fp + counts.fn == counts.total
    cells = sum(r.n for r in bayes.confusion_matrix(spark, tables).collect())
    assert cells == counts.total == prepare_tables(spark, tables).test.count()


def test_results_do_not_depend_on_partitioning(spark, data_root):
    tables = f"{data_root}/sf0.01"
    jobs = [bayes.nb_holdout_report, detectors.detector_auc, detectors.detector_roc_curve,
            preparation.train_test_split]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        first = [rows_of_spark(job(spark, tables)) for job in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        second = [rows_of_spark(job(spark, tables)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for job, a, b in zip(jobs, first, second):
        ok, message = same_bag(a, b, rel=1e-9)
        assert ok, f"{job.__name__}: {message}"


def test_roc_laws(spark, data_root):
    table = detectors.threshold_table(spark, f"{data_root}/odd")
    roc = ev.roc_points(table, ["detector"]).where(F.col("threshold").isNotNull())
    rows = sorted(roc.collect(), key=lambda r: (r.detector, -r.threshold))
    for prev, cur in zip(rows, rows[1:]):
        if prev.detector == cur.detector:
            assert cur.fpr >= prev.fpr and cur.tpr >= prev.tpr
    lowest = {}
    for r in rows:
        lowest[r.detector] = r
    assert all(r.fpr == 1.0 and r.tpr == 1.0 for r in lowest.values())


def test_model_comparison_rows_equal_single_reports(spark, data_root):
    from urlsift.plans import linear, tuning
    tables = f"{data_root}/sf0.01"
    rows = {r.model: r for r in tuning.model_comparison_report(spark, tables).collect()}
    assert set(rows) == {"logistic_regression", "tuned_logistic_regression", "naive_bayes",
                         "linear_svm"}
    for model, report in [("naive_bayes", bayes.nb_holdout_report),
                          ("logistic_regression", linear.lr_holdout_report)]:
        single = report(spark, tables).first().asDict()
        ok, message = same_bag([tuple(single.values())],
                               [tuple(rows[model][c] for c in single)], rel=1e-9)
        assert ok, f"{model}: {message}"


def test_binned_curve_is_a_subset_close_to_exact(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        full = {(r.detector, r.threshold): (r.fpr, r.tpr)
                for r in detectors.detector_roc_curve(spark, tables).collect()}
        binned = detectors.roc_curve_binned(spark, tables).collect()
        per_detector = {}
        for r in binned:
            per_detector.setdefault(r.detector, []).append(r)
            assert full[(r.detector, r.threshold)] == (r.fpr, r.tpr)
        lowest = {}
        for (d, t) in full:
            if t is not None and (d not in lowest or t < lowest[d]):
                lowest[d] = t
        for d, rows in per_detector.items():
            thresholds = {r.threshold for r in rows}
            assert len(rows) <= 1001 and None in thresholds and lowest[d] in thresholds
        exact = {r.detector: r.auc for r in detectors.detector_auc(spark, tables).collect()}
        for r in detectors.auc_binned(spark, tables).collect():
            assert abs(r.auc - exact[r.detector]) <= 0.002
