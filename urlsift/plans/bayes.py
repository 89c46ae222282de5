"""Naive Bayes: the minimum whole job and every report built on its test scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urlsift.operators import evaluation as ev
from urlsift.operators import models
from urlsift.operators.reports import merge_single_rows, top_ranked
from urlsift.plans.workflow import TRAIN_FEATURES_SQL, Featurized, featurize_tables

SCORED_KEEP = ["row_id", "url", "label", "host"]


@dataclass
class BayesRun:
    fitted: Featurized
    model: NaiveBayesModel

    def scores(self, rows: DataFrame) -> DataFrame:
        """Score any rows that carry ``tokens`` and the labelled-URL columns."""
        return models.score_rows(self.model, self.fitted.vectors(rows), SCORED_KEEP)

    @property
    def test_scores(self) -> DataFrame:
        return models.score_rows(self.model, self.fitted.test_vectors, SCORED_KEEP)


def fit_bayes(fitted: Featurized) -> BayesRun:
    fitted.require_both_classes()
    return BayesRun(fitted, models.fit_naive_bayes(fitted.train_vectors))


def bayes_run(spark: SparkSession, tables_dir: str) -> BayesRun:
    return fit_bayes(featurize_tables(spark, tables_dir))


def quality_row(scored: DataFrame, decimals: int = 9) -> DataFrame:
    """One row: confusion counts, metrics and exact ROC area of a scored table."""
    counts, area = ev.quality_counts(scored, decimals)
    return merge_single_rows([ev.with_metrics(counts), area.select("auc")],
                             ev.COUNT_COLUMNS + ev.METRIC_COLUMNS + ["auc"])


# ------------------------------------------------------------------ reports
def nb_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class priors (token NULL) and per-token log-probabilities of the trained model."""
    run = bayes_run(spark, tables_dir)
    return models.naive_bayes_table(spark, run.model, run.fitted.features)


def nb_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with margin, probability and predicted class."""
    return bayes_run(spark, tables_dir).test_scores.select(
        "row_id", "label", "score", "p_malicious", "prediction")


def nb_top_tokens(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` tokens that most favour each class (largest log-probability ratio)."""
    table = nb_fit(spark, tables_dir).where(F.col("token").isNotNull())
    wide = table.groupBy("token").pivot("class", [0, 1]).agg(F.first("log_prob"))
    ratios = wide.select("token", F.expr("stack(2, 0, `0` - `1`, 1, `1` - `0`) "
                                         "as (class, log_ratio)"))
    return top_ranked(ratios, ["class"], [F.desc("log_ratio"), F.asc("token")], n).select(
        F.col("class").cast("int"), "rank", "token", "log_ratio")


def nb_holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job in one row: test counts, accuracy, precision, recall, F1 and AUC."""
    return quality_row(bayes_run(spark, tables_dir).test_scores)


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and false positives and negatives of the test predictions."""
    return ev.confusion_counts(bayes_run(spark, tables_dir).test_scores)


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the test predictions, as fractions."""
    return ev.binary_metrics(confusion_counts(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2x2 confusion matrix as four ``(label, prediction, n)`` cells."""
    return ev.confusion_matrix(confusion_counts(spark, tables_dir))


def auc_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of the NB margin on the test rows."""
    return ev.auc(bayes_run(spark, tables_dir).test_scores).select("auc")


def auc_hard_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of the hard 0/1 prediction (balanced accuracy)."""
    return ev.auc_hard_label(confusion_counts(spark, tables_dir))


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of the 0/1 test predictions."""
    return ev.rmse(bayes_run(spark, tables_dir).test_scores)


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of each class."""
    return ev.per_class_metrics(confusion_counts(spark, tables_dir))


def filter_outcome(spark: SparkSession, tables_dir: str, actual: int = 1,
                   predicted: int = 0) -> DataFrame:
    """Test rows with label ``actual`` and prediction ``predicted`` (false negatives)."""
    scored = bayes_run(spark, tables_dir).test_scores
    return scored.where((F.col("label") == actual) & (F.col("prediction") == predicted)).select(
        "row_id", "url", "label", "prediction", "score")


def project_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored test table narrowed to key, label and predicted class."""
    return bayes_run(spark, tables_dir).test_scores.select("row_id", "label", "prediction")


def misclassified_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wrongly classified test URL with its host, as a false alarm or a miss."""
    scored = bayes_run(spark, tables_dir).test_scores
    wrong = scored.where(F.col("label") != F.col("prediction"))
    outcome = F.when(F.col("label") == 0, F.lit("false_positive")).otherwise(
        F.lit("false_negative"))
    return wrong.select("row_id", "url", "host", "label", "score", outcome.alias("outcome"))


def top_confident_benign(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` test URLs predicted benign with the most confidence."""
    scored = bayes_run(spark, tables_dir).test_scores.where(F.col("prediction") == 0)
    top = scored.orderBy(F.asc("score"), F.asc("row_id")).limit(n)
    order = Window.orderBy(F.asc("score"), F.asc("row_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "row_id", "url",
                      (F.lit(1.0) - F.col("p_malicious")).alias("p_benign"))


def top_confident_malicious(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` test URLs predicted malicious with the most confidence, for triage."""
    scored = bayes_run(spark, tables_dir).test_scores.where(F.col("prediction") == 1)
    top = scored.orderBy(F.desc("score"), F.asc("row_id")).limit(n)
    order = Window.orderBy(F.desc("score"), F.asc("row_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "row_id", "url",
                      "p_malicious")


# ------------------------------------------------------------ reference SQL
# Naive Bayes in closed form over the DuckDB feature chain, then every report.
NB_SCORES_SQL = TRAIN_FEATURES_SQL + """,
class_rows AS (
    SELECT c.label, count(r.occ) AS n
    FROM (VALUES (0), (1)) c(label)
    LEFT JOIN prepared r ON r.label = c.label AND r.split = 'train'
    GROUP BY c.label
),
class_token AS (
    SELECT c.label, i.token, coalesce(sum(w.tfidf), 0) AS s
    FROM (VALUES (0), (1)) c(label) CROSS JOIN idf i
    LEFT JOIN weights w ON w.token = i.token AND w.label = c.label AND w.split = 'train'
    GROUP BY c.label, i.token
),
class_total AS (SELECT label, sum(s) AS total FROM class_token GROUP BY label),
nb_model AS (
    SELECT ct.label AS class, ct.token,
           ln((ct.s + 1.0) / (t.total + (SELECT count(*) FROM vocabulary))) AS log_prob
    FROM class_token ct JOIN class_total t USING (label)
    UNION ALL
    SELECT label, NULL, ln((n + 1.0) / ((SELECT sum(n) FROM class_rows) + 2.0)) FROM class_rows
),
token_weight AS (
    SELECT token, max(log_prob) FILTER (WHERE class = 1)
                  - max(log_prob) FILTER (WHERE class = 0) AS w
    FROM nb_model WHERE token IS NOT NULL GROUP BY token
),
prior_gap AS (
    SELECT max(log_prob) FILTER (WHERE class = 1)
           - max(log_prob) FILTER (WHERE class = 0) AS b
    FROM nb_model WHERE token IS NULL
),
nb_margin AS (
    SELECT r.occ, r.row_id, r.url, r.label, r.host,
           (SELECT b FROM prior_gap) + coalesce(sum(w.tfidf * tw.w), 0) AS score
    FROM prepared r LEFT JOIN weights w ON w.occ = r.occ
    LEFT JOIN token_weight tw ON tw.token = w.token
    WHERE r.split = 'test'
    GROUP BY r.occ, r.row_id, r.url, r.label, r.host
),
nb_scored AS (
    SELECT *, 1.0 / (1.0 + exp(-score)) AS p_malicious, (score > 0)::INTEGER AS prediction
    FROM nb_margin
),
counts AS (
    SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
           count(*) AS total
    FROM nb_scored
),
metrics AS (
    SELECT *, (tp + tn) / nullif(total, 0)::DOUBLE AS accuracy,
           tp / nullif(tp + fp, 0)::DOUBLE AS precision,
           tp / nullif(tp + fn, 0)::DOUBLE AS recall
    FROM counts
),
score_groups AS (
    SELECT round(score, 9) AS s, count(*) FILTER (WHERE label = 1) AS pos,
           count(*) FILTER (WHERE label = 0) AS neg
    FROM nb_scored GROUP BY 1
),
cumulative AS (
    SELECT *, sum(pos) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS tp_at
    FROM score_groups
),
area AS (
    SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                THEN sum(neg * (tp_at - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
    FROM cumulative
)"""

_F1_SQL = ("CASE WHEN precision IS NULL OR recall IS NULL THEN NULL "
           "WHEN precision + recall = 0 THEN 0.0 "
           "ELSE 2 * precision * recall / (precision + recall) END")

NB_FIT_SQL = NB_SCORES_SQL + "\nSELECT class, token, log_prob FROM nb_model"

NB_PREDICT_SQL = NB_SCORES_SQL + (
    "\nSELECT row_id, label, score, p_malicious, prediction FROM nb_scored")

NB_TOP_TOKENS_SQL = NB_SCORES_SQL + """,
ratios AS (
    SELECT 1 AS class, token, w AS log_ratio FROM token_weight
    UNION ALL SELECT 0, token, -w FROM token_weight
),
ranked AS (
    SELECT class, (row_number() OVER (PARTITION BY class ORDER BY log_ratio DESC, token))::INTEGER
           AS rank, token, log_ratio
    FROM ratios
)
SELECT class, rank, token, log_ratio FROM ranked WHERE rank <= 20"""

NB_HOLDOUT_REPORT_SQL = NB_SCORES_SQL + f"""
SELECT tp, tn, fp, fn, total, accuracy, precision, recall, {_F1_SQL} AS f1, auc
FROM metrics, area"""

CONFUSION_COUNTS_SQL = NB_SCORES_SQL + "\nSELECT tp, tn, fp, fn, total FROM counts"

BINARY_METRICS_SQL = NB_SCORES_SQL + f"""
SELECT accuracy, precision, recall, {_F1_SQL} AS f1 FROM metrics"""

CONFUSION_MATRIX_SQL = NB_SCORES_SQL + """
SELECT 0 AS label, 0 AS prediction, tn AS n FROM counts
UNION ALL SELECT 0, 1, fp FROM counts
UNION ALL SELECT 1, 0, fn FROM counts
UNION ALL SELECT 1, 1, tp FROM counts"""

AUC_SCORE_SQL = NB_SCORES_SQL + "\nSELECT auc FROM area"

AUC_HARD_LABEL_SQL = NB_SCORES_SQL + """
SELECT (tp / nullif(tp + fn, 0)::DOUBLE + tn / nullif(tn + fp, 0)::DOUBLE) / 2 AS auc_hard
FROM counts"""

RMSE_SQL = NB_SCORES_SQL + """
SELECT sqrt(avg(((label - prediction) * (label - prediction))::DOUBLE)) AS rmse FROM nb_scored"""

PER_CLASS_METRICS_SQL = NB_SCORES_SQL + """,
per_class AS (
    SELECT 1 AS class, tp / nullif(tp + fp, 0)::DOUBLE AS precision,
           tp / nullif(tp + fn, 0)::DOUBLE AS recall, tp + fn AS support FROM counts
    UNION ALL
    SELECT 0, tn / nullif(tn + fn, 0)::DOUBLE, tn / nullif(tn + fp, 0)::DOUBLE, tn + fp FROM counts
)
SELECT class, precision, recall, """ + _F1_SQL + " AS f1, support FROM per_class"

FILTER_OUTCOME_SQL = NB_SCORES_SQL + """
SELECT row_id, url, label, prediction, score FROM nb_scored WHERE label = 1 AND prediction = 0"""

PROJECT_PREDICTIONS_SQL = NB_SCORES_SQL + "\nSELECT row_id, label, prediction FROM nb_scored"

MISCLASSIFIED_URLS_SQL = NB_SCORES_SQL + """
SELECT row_id, url, host, label, score,
       CASE WHEN label = 0 THEN 'false_positive' ELSE 'false_negative' END AS outcome
FROM nb_scored WHERE label <> prediction"""

TOP_CONFIDENT_BENIGN_SQL = NB_SCORES_SQL + """
SELECT (row_number() OVER (ORDER BY score, row_id))::INTEGER AS rank, row_id, url,
       1.0 - p_malicious AS p_benign
FROM nb_scored WHERE prediction = 0 ORDER BY score, row_id LIMIT 10"""

TOP_CONFIDENT_MALICIOUS_SQL = NB_SCORES_SQL + """
SELECT (row_number() OVER (ORDER BY score DESC, row_id))::INTEGER AS rank, row_id, url,
       p_malicious
FROM nb_scored WHERE prediction = 1 ORDER BY score DESC, row_id LIMIT 10"""
