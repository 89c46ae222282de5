"""Would a model do well in use? Reports on the real class mix, past months and deployed detectors."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsift.operators import evaluation as ev
from urlsift.operators import sampling as smp
from urlsift.operators.features import with_tokens
from urlsift.operators.reports import merge_single_rows
from urlsift.plans.bayes import bayes_run, fit_bayes, quality_row
from urlsift.plans.detectors import GROUP, labelled_scores
from urlsift.plans.linear import fit_lr, lr_run
from urlsift.plans.workflow import Featurized, featurize, featurize_tables, prepare, stored_counts
from urlsift.sources.tables import detector_scores, labelled_urls

BACKTEST_SCHEMA = ("month date, train_rows bigint, test_rows bigint, tp bigint, tn bigint, fp bigint, "
                   "fn bigint, precision double, recall double, f1 double, auc double")


def unsampled_test_rows(fitted: Featurized) -> DataFrame:
    """Every usable row on the test side of the split, benign rows not sampled, with tokens."""
    return with_tokens(smp.assign_split(fitted.prepared.usable).where(F.col("split") == "test"))


def real_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of Naive Bayes and logistic regression on the class mix that users meet.

    Both are trained on rebalanced rows; only the test rows keep their mix, so
    precision is not flattered by the benign rows that rebalancing leaves out.
    """
    fitted = featurize_tables(spark, tables_dir)
    rows = unsampled_test_rows(fitted)
    bayes, regression = (quality_row(run.scores(rows)).select(F.lit(name).alias("model"), "*")
                         for name, run in (("naive_bayes", fit_bayes(fitted)),
                                           ("logistic_regression", fit_lr(fitted))))
    return bayes.unionByName(regression)


def model_vs_detectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of each deployed detector beside that of Naive Bayes on the same test rows."""
    run = bayes_run(spark, tables_dir)
    ours = (run.scores(unsampled_test_rows(run.fitted)).groupBy("row_id")
            .agg(F.max("score").alias("model_score")))  # copies of a report score alike
    theirs = labelled_scores(spark, tables_dir).where(F.col("score").isNotNull() & ~F.isnan("score"))
    both = theirs.join(ours, "row_id")
    detector = ev.auc(both, group_cols=GROUP, decimals=None).withColumnRenamed("auc", "detector_auc")
    model = ev.auc(both, "model_score", group_cols=GROUP).select(*GROUP, F.col("auc").alias("model_auc"))
    return (detector_scores(spark, tables_dir).select(*GROUP).distinct()
            .join(detector, GROUP, "left").join(model, GROUP, "left")
            .select(*GROUP, F.coalesce(F.col("positives") + F.col("negatives"), F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"), "detector_auc", "model_auc"))


def monthly_backtest(spark: SparkSession, tables_dir: str, parallelism: int = 4) -> DataFrame:
    """Naive Bayes retrained for each month on reports seen and loaded before it, tested on that month.

    Months without test rows, or whose training rows lack a class, are left
    out. ``parallelism`` months are fitted at once, all from rows that are
    tokenised and counted once.
    """
    usable = stored_counts(smp.usable_rows(labelled_urls(spark, tables_dir)), "backtest-rows")
    month_of = F.date_trunc("month", "reported_at")
    months = [r[0] for r in usable.select(month_of.cast("date")).distinct().collect()]

    def one_month(month) -> DataFrame | None:
        start = F.lit(month).cast("timestamp")
        prepared = prepare(usable.where((F.col("reported_at") < start) & (F.col("loaded_at") < start)),
                           train_fraction=1.0)
        if not prepared.positives or not prepared.negatives:
            return None
        fitted = featurize(prepared)
        if not all(fitted.train_classes) or not fitted.features.size:
            return None
        quality = quality_row(fit_bayes(fitted).scores(usable.where(month_of == start)))
        return quality.select(F.lit(month).alias("month"), F.lit(fitted.train_rows).cast("bigint").alias("train_rows"),
                              F.col("total").alias("test_rows"), "tp", "tn", "fp", "fn", "precision", "recall", "f1", "auc")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = [row for row in pool.map(one_month, sorted(months)) if row is not None]
    report = spark.createDataFrame([], BACKTEST_SCHEMA)
    for row in rows:
        report = report.unionByName(row)
    return report


def lr_threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test quality of logistic regression at the threshold with the best F1 on training rows.

    Rows are compared by margin, rounded to 9 places, and the threshold is
    given as a probability. ``default_f1`` is the F1 at probability one half.
    """
    run = lr_run(spark, tables_dir)
    best = ev.best_f1(ev.threshold_counts(run.train_scores, decimals=9)).first()
    scored = run.test_scores
    at_best = scored.withColumn("prediction", (F.round("score", 9) >= best["threshold"]).cast("int"))
    chosen = spark.range(1).select((1 / (1 + F.exp(F.lit(-best["threshold"])))).alias("threshold"),
                                   F.lit(best["f1"]).alias("train_f1"))
    default = ev.binary_metrics(ev.confusion_counts(scored)).select(F.col("f1").alias("default_f1"))
    return merge_single_rows([chosen, ev.with_metrics(ev.confusion_counts(at_best)), default],
                             ["threshold", "train_f1", *ev.COUNT_COLUMNS, *ev.METRIC_COLUMNS, "default_f1"])
