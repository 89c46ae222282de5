"""Cross-validated tuning of logistic regression, and the side-by-side model report.

The training vectors are persisted once for the 45 fold fits and the refit.
Fits run concurrently from a small thread pool (each fit is its own series
of Spark jobs), and all 45 validation AUCs are computed in one grouped job
over the union of the scored validation folds. Only the 45 AUC values -- a
model-selection result, bounded by the grid -- come back to the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urlsift.operators import evaluation as ev
from urlsift.operators import models
from urlsift.operators.sampling import assign_folds
from urlsift.plans.bayes import fit_bayes, quality_row
from urlsift.plans.linear import LinearRun, fit_lr, fit_svm, svm_quality_row
from urlsift.plans.workflow import Featurized, featurize_tables

REG_PARAMS = (0.1, 0.3, 0.5)
ELASTIC_NET_PARAMS = (0.0, 0.1, 0.2)
NUM_FOLDS = 5
SEARCH_TOLERANCE = 1e-6    # enough to rank rows; the chosen setting is fitted again more closely
PARALLEL_FITS = 8    # each holds a copy of its training folds

FOLD_SCHEMA = T.StructType([
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("elastic_net_param", T.DoubleType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("auc", T.DoubleType()),
])


def grid(reg_params=REG_PARAMS, elastic_net_params=ELASTIC_NET_PARAMS):
    return [(float(r), float(a)) for r in reg_params for a in elastic_net_params]


@dataclass
class Search:
    fitted: Featurized
    fold_metrics: list[tuple[float, float, int, float | None]]

    def means(self) -> list[tuple[float, float, float | None]]:
        out = []
        for r, a in dict.fromkeys((r, a) for r, a, _, _ in self.fold_metrics):
            vals = [m for rr, aa, _, m in self.fold_metrics if (rr, aa) == (r, a)]
            out.append((r, a, None if any(v is None for v in vals) else sum(vals) / len(vals)))
        return out

    def best(self) -> tuple[float, float, float | None]:
        scored = [m for m in self.means() if m[2] is not None]
        if not scored:
            raise ValueError("no grid setting has a defined validation AUC")
        return max(scored, key=lambda m: m[2])


def grid_search(fitted: Featurized, settings=None, num_folds: int = NUM_FOLDS,
                parallelism: int = PARALLEL_FITS) -> Search:
    """K-fold cross-validated validation AUC of LR for every grid setting."""
    settings = settings or grid()
    fitted.require_both_classes()
    vectors = assign_folds(fitted.train_vectors, num_folds).select("row_id", "label", "fold",
                                                                   "features")
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tasks = [(r, a, f) for f in range(num_folds) for r, a in settings]

        def fit_one(task):
            r, a, f = task
            model = models.fit_logistic_regression(vectors.where(F.col("fold") != f),
                                                   regParam=r, elasticNetParam=a, tol=SEARCH_TOLERANCE)
            held_out = vectors.where(F.col("fold") == f)
            return models.score_rows(model, held_out, ["label"]).select(
                F.lit(r).alias("reg_param"), F.lit(a).alias("elastic_net_param"),
                F.lit(f).cast("int").alias("fold"), "label", "score")

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            scored = list(pool.map(fit_one, tasks))
        union = scored[0]
        for other in scored[1:]:
            union = union.unionByName(other)
        keys = ["reg_param", "elastic_net_param", "fold"]
        aucs = ev.auc_from_counts(ev.threshold_counts(union, group_cols=keys, decimals=9), keys)
        found = {(r["reg_param"], r["elastic_net_param"], r["fold"]): r["auc"]
                 for r in aucs.collect()}
    finally:
        vectors.unpersist()
    metrics = [(r, a, f, found.get((r, a, f))) for r, a, f in tasks]
    return Search(fitted=fitted, fold_metrics=metrics)


def search_tables(spark: SparkSession, tables_dir: str) -> Search:
    return grid_search(featurize_tables(spark, tables_dir))


def refit_best(search: Search) -> tuple[tuple[float, float, float], LinearRun]:
    r, a, mean = search.best()
    return (r, a, mean), fit_lr(search.fitted, regParam=r, elasticNetParam=a)


# ------------------------------------------------------------------ reports
def cv_fold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation ROC area for every grid setting and fold (45 rows)."""
    return spark.createDataFrame(search_tables(spark, tables_dir).fold_metrics, FOLD_SCHEMA)


def _grid_frame(spark: SparkSession, search: Search) -> DataFrame:
    best = search.best()
    rows = [(r, a, m, (r, a) == best[:2]) for r, a, m in search.means()]
    return spark.createDataFrame(rows, "reg_param double, elastic_net_param double, "
                                       "mean_auc double, is_best boolean")


def cv_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean validation ROC area of each of the nine settings, the best one marked."""
    return _grid_frame(spark, search_tables(spark, tables_dir))


def cv_best_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by the best setting, refitted on all training rows."""
    (r, a, _), run = refit_best(search_tables(spark, tables_dir))
    return run.test_scores.select(F.lit(r).alias("reg_param"),
                                  F.lit(a).alias("elastic_net_param"), "row_id", "label",
                                  "score", "p_malicious", "prediction")


def cv_tuned_lr_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole tuning job in one row: the chosen setting, its mean AUC and test quality."""
    (r, a, mean), run = refit_best(search_tables(spark, tables_dir))
    quality = quality_row(run.test_scores)
    return quality.select(F.lit(r).alias("reg_param"), F.lit(a).alias("elastic_net_param"),
                          F.lit(mean).cast("double").alias("mean_auc"), "*")


def model_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One test-quality row per model -- LR, tuned LR, NB and SVM -- on the same rows."""
    fitted = featurize_tables(spark, tables_dir).persist_vectors()
    try:
        lr = fit_lr(fitted)
        (r, a, _), tuned = refit_best(grid_search(fitted))
        nb = fit_bayes(fitted)
        svm = fit_svm(fitted)
        # Each quality table checkpoints its per-score aggregate while the
        # vectors are still persisted; afterwards they are released.
        rows = [quality_row(lr.test_scores).withColumn("model", F.lit("logistic_regression")),
                quality_row(tuned.test_scores)
                .withColumn("model", F.lit("tuned_logistic_regression")),
                quality_row(nb.test_scores).withColumn("model", F.lit("naive_bayes")),
                svm_quality_row(svm.test_scores).drop("rmse")
                .withColumn("model", F.lit("linear_svm"))]
    finally:
        fitted.release()
    out = rows[0]
    for other in rows[1:]:
        out = out.unionByName(other)
    return out.select("model", *ev.COUNT_COLUMNS, *ev.METRIC_COLUMNS, "auc")
