"""Quality of deployed URL detectors, from their score log and the report labels.

Plan shape at scale: the labels are reduced to one row per report
(``row_id``) by an aggregate whose hash partitioning on ``row_id`` is reused
by the join with the score log, so the label side is shuffled once. A report
scored very often (a hot ``row_id``) is split by adaptive execution's skew
join handling. Per-detector counts use partial aggregation, and the curves
use bucketed running totals, so one dominant detector never funnels through
a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsift.operators import evaluation as ev
from urlsift.sources.tables import detector_scores, labelled_urls

GROUP = ["detector"]


def report_labels(labelled: DataFrame) -> DataFrame:
    """One ``(row_id, label)`` per report whose label is 0 or 1 (copies agree)."""
    return (labelled.where(F.col("label").isin(0, 1))
            .groupBy("row_id").agg(F.max("label").alias("label")))


def labelled_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score log rows joined to their report's 0/1 label; replayed rows each count."""
    labels = report_labels(labelled_urls(spark, tables_dir))
    scores = detector_scores(spark, tables_dir).select("row_id", "detector", "score",
                                                       "prediction", "scored_at")
    return scores.join(labels, "row_id", "inner")


def threshold_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.threshold_counts(labelled_scores(spark, tables_dir), group_cols=GROUP)


def detector_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TP, TN, FP, FN and total of each detector's own 0/1 calls."""
    calls = labelled_scores(spark, tables_dir).where(F.col("prediction").isNotNull())
    return ev.confusion_counts(calls, group_cols=GROUP)


def detector_binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each detector's own calls."""
    return ev.binary_metrics(detector_confusion_counts(spark, tables_dir), GROUP)


def detector_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of each detector's scores, with its positive and negative counts."""
    return ev.auc_from_counts(threshold_table(spark, tables_dir), GROUP)


def detector_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FPR and TPR of each detector at every distinct score, plus the origin."""
    return ev.roc_points(threshold_table(spark, tables_dir), GROUP)


def detector_pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall and precision of each detector at every distinct score."""
    return ev.pr_points(threshold_table(spark, tables_dir), GROUP)


def detector_f1_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of each detector if it flagged every score at or above each threshold."""
    return ev.f1_points(threshold_table(spark, tables_dir), GROUP)


def threshold_confusion_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full confusion counts of each detector at every distinct score threshold."""
    return threshold_table(spark, tables_dir).select("detector", "threshold", "tp", "fp",
                                                     "fn", "tn")


def best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detector, the threshold of highest F1 with its precision and recall."""
    return ev.best_f1(threshold_table(spark, tables_dir), GROUP)


def detector_auc_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of each detector per calendar week (Monday start) of ``scored_at``.

    A detector whose weekly area falls is degrading; weeks where a detector
    saw only one class have a NULL area.
    """
    scored = labelled_scores(spark, tables_dir).withColumn(
        "week", F.to_date(F.date_trunc("week", "scored_at")))
    keys = ["detector", "week"]
    return ev.auc_from_counts(ev.threshold_counts(scored, group_cols=keys), keys)


def roc_curve_binned(spark: SparkSession, tables_dir: str, max_points: int = 1000
                     ) -> DataFrame:
    """Each detector's ROC curve reduced to at most ``max_points`` thresholds."""
    return ev.reduced_roc(threshold_table(spark, tables_dir), GROUP, max_points)


def auc_binned(spark: SparkSession, tables_dir: str, max_points: int = 1000) -> DataFrame:
    """Approximate ROC area per detector from the reduced curve (trapezoids)."""
    return ev.trapezoid_auc(roc_curve_binned(spark, tables_dir, max_points), GROUP)


# ------------------------------------------------------------ reference SQL
# DuckDB statements of the detector reports, for the tests.
DETECTOR_CURVE_SQL = """
WITH report_labels AS (
    SELECT row_id, max(label) AS label FROM labelled_urls WHERE label IN (0, 1) GROUP BY row_id
),
scored AS (
    SELECT s.detector, s.score, s.prediction, r.label
    FROM detector_scores s JOIN report_labels r USING (row_id)
),
per_threshold AS (
    SELECT detector, score AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
           count(*) FILTER (WHERE label = 0) AS neg
    FROM scored WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY detector, score
),
curve AS (
    SELECT *, (sum(pos) OVER w)::BIGINT AS tp, (sum(neg) OVER w)::BIGINT AS fp,
           (sum(pos) OVER (PARTITION BY detector))::BIGINT AS total_pos,
           (sum(neg) OVER (PARTITION BY detector))::BIGINT AS total_neg
    FROM per_threshold
    WINDOW w AS (PARTITION BY detector ORDER BY threshold DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
detector_calls AS (
    SELECT detector, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
           count(*) AS total
    FROM scored WHERE prediction IS NOT NULL GROUP BY detector
)"""

DETECTOR_CONFUSION_COUNTS_SQL = DETECTOR_CURVE_SQL + (
    "\nSELECT detector, tp, tn, fp, fn, total FROM detector_calls")

DETECTOR_BINARY_METRICS_SQL = DETECTOR_CURVE_SQL + """,
m AS (
    SELECT detector, (tp + tn) / nullif(total, 0)::DOUBLE AS accuracy,
           tp / nullif(tp + fp, 0)::DOUBLE AS precision, tp / nullif(tp + fn, 0)::DOUBLE AS recall
    FROM detector_calls
)
SELECT detector, accuracy, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
            WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m"""

DETECTOR_AUC_SQL = DETECTOR_CURVE_SQL + """
SELECT detector,
       CASE WHEN max(total_pos) > 0 AND max(total_neg) > 0
            THEN sum(neg * (tp - pos / 2.0)) / (max(total_pos) * max(total_neg)) END AS auc,
       max(total_pos) AS positives, max(total_neg) AS negatives
FROM curve GROUP BY detector"""

DETECTOR_ROC_CURVE_SQL = DETECTOR_CURVE_SQL + """
SELECT detector, threshold, fp / nullif(total_neg, 0)::DOUBLE AS fpr,
       tp / nullif(total_pos, 0)::DOUBLE AS tpr
FROM curve
UNION ALL
SELECT detector, NULL, CASE WHEN max(total_neg) > 0 THEN 0.0 END,
       CASE WHEN max(total_pos) > 0 THEN 0.0 END
FROM curve GROUP BY detector"""

DETECTOR_PR_CURVE_SQL = DETECTOR_CURVE_SQL + """
SELECT detector, threshold, tp / nullif(total_pos, 0)::DOUBLE AS recall,
       tp / nullif(tp + fp, 0)::DOUBLE AS precision
FROM curve
UNION ALL
SELECT detector, NULL, CASE WHEN max(total_pos) > 0 THEN 0.0 END,
       arg_max(tp / nullif(tp + fp, 0)::DOUBLE, threshold)
FROM curve GROUP BY detector"""

DETECTOR_F1_BY_THRESHOLD_SQL = DETECTOR_CURVE_SQL + """
SELECT detector, threshold,
       CASE WHEN total_pos > 0 THEN 2.0 * tp / (2 * tp + fp + (total_pos - tp)) END AS f1
FROM curve"""

THRESHOLD_CONFUSION_TABLE_SQL = DETECTOR_CURVE_SQL + """
SELECT detector, threshold, tp, fp, total_pos - tp AS fn, total_neg - fp AS tn FROM curve"""

BEST_F1_THRESHOLD_SQL = DETECTOR_CURVE_SQL + """,
f AS (
    SELECT detector, threshold, 2.0 * tp / (2 * tp + fp + (total_pos - tp)) AS f1,
           tp / nullif(tp + fp, 0)::DOUBLE AS precision, tp / total_pos::DOUBLE AS recall
    FROM curve WHERE total_pos > 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY detector ORDER BY f1 DESC, threshold DESC) AS r
    FROM f
)
SELECT detector, threshold, f1, precision, recall FROM ranked WHERE r = 1"""
