"""Logistic regression and linear SVM jobs, with training diagnostics."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urlsift.operators import evaluation as ev
from urlsift.operators import models
from urlsift.operators.reports import merge_single_rows
from urlsift.operators.sampling import assign_split
from urlsift.plans.bayes import SCORED_KEEP, quality_row
from urlsift.plans.workflow import Featurized, featurize, featurize_tables, prepare_tables, stored_counts


@dataclass
class LinearRun:
    fitted: Featurized
    model: object

    def scores(self, rows: DataFrame) -> DataFrame:
        """Score any rows that carry ``tokens`` and the labelled-URL columns."""
        return models.score_rows(self.model, self.fitted.vectors(rows), SCORED_KEEP)

    @property
    def test_scores(self) -> DataFrame:
        return models.score_rows(self.model, self.fitted.test_vectors, SCORED_KEEP)

    @property
    def train_scores(self) -> DataFrame:
        return models.score_rows(self.model, self.fitted.train_vectors, SCORED_KEEP)


def fit_lr(fitted: Featurized, **params) -> LinearRun:
    fitted.require_both_classes()
    return LinearRun(fitted, models.fit_logistic_regression(fitted.fit_input(), **params))


def fit_svm(fitted: Featurized, **params) -> LinearRun:
    fitted.require_both_classes()
    return LinearRun(fitted, models.fit_linear_svm(fitted.fit_input(), **params))


def lr_run(spark: SparkSession, tables_dir: str) -> LinearRun:
    return fit_lr(featurize_tables(spark, tables_dir))


def svm_run(spark: SparkSession, tables_dir: str) -> LinearRun:
    return fit_svm(featurize_tables(spark, tables_dir))


def _probability_threshold(table: DataFrame) -> DataFrame:
    """Report margin thresholds on the probability scale, as a training summary does."""
    return table.withColumn("threshold", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("threshold"))))


def _train_threshold_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Ranked on the margin (probabilities saturate at 0 and 1), rounded to 9 places.
    return ev.threshold_counts(lr_run(spark, tables_dir).train_scores, decimals=9)


# ---------------------------------------------------------------- LR reports
def lr_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights per vocabulary token and the intercept (token NULL) of the L2 LR."""
    run = lr_run(spark, tables_dir)
    return models.linear_table(spark, run.model, run.fitted.features)


def lr_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with LR margin, probability and predicted class."""
    return lr_run(spark, tables_dir).test_scores.select(
        "row_id", "label", "score", "p_malicious", "prediction")


def lr_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LR weights in ascending order (rank from 1, ties by token), each with its token."""
    weights = lr_fit(spark, tables_dir).where(F.col("token").isNotNull())
    order = Window.orderBy(F.asc("coefficient"), F.asc("token"))
    return weights.select(F.row_number().over(order).cast("int").alias("rank"), "token",
                          "coefficient")


def lr_objective_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training objective after each optimiser iteration."""
    return models.objective_history(spark, lr_run(spark, tables_dir).model)


def train_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of the LR on its own training rows."""
    return ev.auc_from_counts(_train_threshold_table(spark, tables_dir)).select("auc")


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LR false and true positive rates on its training rows at every distinct score."""
    return _probability_threshold(ev.roc_points(_train_threshold_table(spark, tables_dir)))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LR precision and recall on its training rows at every distinct score."""
    return _probability_threshold(ev.pr_points(_train_threshold_table(spark, tables_dir)))


def f1_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LR F1 on its training rows at every distinct score threshold."""
    return _probability_threshold(ev.f1_points(_train_threshold_table(spark, tables_dir)))


def lr_holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole LR job in one row: test counts, metrics and ROC area."""
    return quality_row(lr_run(spark, tables_dir).test_scores)


def repeated_holdout(spark: SparkSession, tables_dir: str, rounds: int = 5,
                     base_seed: int = 100, parallelism: int = 5) -> DataFrame:
    """Rounds of fresh split, LR refit and test evaluation, plus their mean.

    Round ``r`` draws the split with seed ``base_seed + r``; rebalancing keeps
    its seed, so the rebalanced rows are tokenised and counted once. Features
    and model are refitted per round; rounds are fitted concurrently, each as
    its own series of Spark jobs.
    """
    shared = prepare_tables(spark, tables_dir)
    rows = stored_counts(shared.rebalanced, "holdout-rows")

    def one_round(r: int) -> DataFrame:
        prepared = replace(shared, rebalanced=assign_split(rows, seed=base_seed + r))
        run = fit_lr(featurize(prepared))
        sizes = prepared.rebalanced.agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"))
        quality = quality_row(run.test_scores).select("auc", "f1")
        row = merge_single_rows([sizes, quality], ["train_rows", "test_rows", "auc", "f1"])
        return row.select(F.lit(r).cast("int").alias("round"), "*")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(one_round, range(rounds)))
    per_round = rows[0]
    for other in rows[1:]:
        per_round = per_round.unionByName(other)
    mean = per_round.agg(F.avg("auc").alias("auc"), F.avg("f1").alias("f1")).select(
        F.lit(None).cast("int").alias("round"), F.lit(None).cast("bigint").alias("train_rows"),
        F.lit(None).cast("bigint").alias("test_rows"), "auc", "f1")
    return per_round.unionByName(mean)


# --------------------------------------------------------------- SVM reports
def svm_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights per vocabulary token and intercept of the ten-iteration linear SVM."""
    run = svm_run(spark, tables_dir)
    return models.linear_table(spark, run.model, run.fitted.features)


def svm_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with the SVM's signed margin and class."""
    return svm_run(spark, tables_dir).test_scores.select("row_id", "label", "score",
                                                         "prediction")


def svm_quality_row(scored: DataFrame) -> DataFrame:
    """One row: confusion counts, metrics, ROC area and RMSE of 0/1 predictions.

    The RMSE of a 0/1 prediction is the square root of the error rate, so it
    comes from the same counts.
    """
    counts, area = ev.quality_counts(scored)
    err = F.sqrt(F.try_divide((F.col("fp") + F.col("fn")).cast("double"), F.col("total")))
    return merge_single_rows([ev.with_metrics(counts).withColumn("rmse", err),
                              area.select("auc")],
                             ev.COUNT_COLUMNS + ev.METRIC_COLUMNS + ["auc", "rmse"])


def svm_holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole SVM job in one row: test counts, metrics, ROC area and RMSE."""
    return svm_quality_row(svm_run(spark, tables_dir).test_scores)
