"""Quality of 0/1 predictions and of scores, returned as tables.

All counts of one report come from one conditional aggregate (one pass,
partial aggregation before the shuffle). Undefined ratios are NULL. Curves
and areas are built on ``threshold_counts``, whose prefix sums are spread
over buckets (see ``operators.cumulative``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urlsift.functions.ratios import f1_from_pr, safe_ratio
from urlsift.operators.cumulative import BUCKETS, running_totals
from urlsift.operators.partitioning import materialize

COUNT_COLUMNS = ["tp", "tn", "fp", "fn", "total"]
METRIC_COLUMNS = ["accuracy", "precision", "recall", "f1"]


def confusion_counts(scored: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction", group_cols: list[str] = ()
                     ) -> DataFrame:
    """``tp, tn, fp, fn, total`` (class 1 positive), per group if given."""
    y, p = F.col(label_col), F.col(prediction_col)
    aggs = [F.count_if((y == 1) & (p == 1)).alias("tp"),
            F.count_if((y == 0) & (p == 0)).alias("tn"),
            F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"),
            F.count(F.lit(1)).alias("total")]
    groups = list(group_cols)
    return scored.groupBy(*groups).agg(*aggs) if groups else scored.agg(*aggs)


def metric_columns(tp="tp", tn="tn", fp="fp", fn="fn", total="total"):
    precision = safe_ratio(F.col(tp), F.col(tp) + F.col(fp))
    recall = safe_ratio(F.col(tp), F.col(tp) + F.col(fn))
    return [safe_ratio(F.col(tp) + F.col(tn), F.col(total)).alias("accuracy"),
            precision.alias("precision"), recall.alias("recall"),
            f1_from_pr(precision, recall).alias("f1")]


def binary_metrics(counts: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """Accuracy, precision, recall and F1 as fractions, from confusion counts."""
    return counts.select(*group_cols, *metric_columns())


def with_metrics(counts: DataFrame) -> DataFrame:
    """Confusion counts followed by their metrics."""
    return counts.select("*", *metric_columns())


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Four rows ``(label, prediction, n)``: [[TN, FP], [FN, TP]], zeros included."""
    return counts.select(F.expr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (label, prediction, n)")
    ).select(F.col("label").cast("int"), F.col("prediction").cast("int"),
             F.col("n").cast("bigint"))


def per_class_metrics(counts: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support of each class, from confusion counts."""
    rows = counts.select(F.expr(
        "stack(2, 1, tp, fp, fn, 0, tn, fn, fp) as (class, hit, false_claim, missed)"))
    precision = safe_ratio(F.col("hit"), F.col("hit") + F.col("false_claim"))
    recall = safe_ratio(F.col("hit"), F.col("hit") + F.col("missed"))
    return rows.select(F.col("class").cast("int"), precision.alias("precision"),
                       recall.alias("recall"), f1_from_pr(precision, recall).alias("f1"),
                       (F.col("hit") + F.col("missed")).cast("bigint").alias("support"))


def auc_hard_label(counts: DataFrame) -> DataFrame:
    """ROC area of a 0/1 prediction, i.e. balanced accuracy; NULL when a class is absent."""
    tpr = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    tnr = safe_ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    return counts.select(((tpr + tnr) / 2.0).alias("auc_hard"))


def rmse(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction"
         ) -> DataFrame:
    """Root mean squared error of predictions against labels; NULL with no rows."""
    err = (F.col(label_col) - F.col(prediction_col)).cast("double")
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


# --------------------------------------------------------------------- curves
def score_groups(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                 group_cols: list[str] = (), decimals: int | None = None,
                 extra_keys: list[str] = ()) -> DataFrame:
    """Scored rows aggregated per group, extra keys and distinct score ``threshold``.

    ``pos``/``neg`` count rows of label 1/0 with a usable score (not NULL or
    NaN) -- the curve inputs; ``n1``/``n0``/``rows`` count every row -- the
    inputs of confusion counts. Rows without a usable score fall in the
    ``threshold`` NULL group. With ``decimals`` scores are rounded first, so
    float noise does not split equal scores. Validity is checked inside the
    aggregate, not in a filter, so no predicate on a model output is pushed
    below the model's inputs.
    """
    groups = list(group_cols) + list(extra_keys)
    raw = F.col(score_col).cast("double")
    valid = F.col(score_col).isNotNull() & ~F.isnan(F.col(score_col))
    s = F.round(raw, decimals) if decimals is not None else raw
    y = F.col(label_col)
    return (scored.groupBy(*groups, F.when(valid, s).alias("threshold"))
            .agg(F.count_if(valid & (y == 1)).alias("pos"),
                 F.count_if(valid & (y == 0)).alias("neg"),
                 F.count_if(y == 1).alias("n1"), F.count_if(y == 0).alias("n0"),
                 F.count(F.lit(1)).alias("rows")))


def counts_at_thresholds(per: DataFrame, group_cols: list[str] = (),
                         buckets: int = BUCKETS) -> DataFrame:
    """Threshold table from one row per group and distinct score with ``pos``/``neg``."""
    groups = list(group_cols)
    cum = running_totals(per.select(*groups, "threshold", "pos", "neg"), groups, "threshold",
                         ["pos", "neg"], descending=True, buckets=buckets)
    return cum.select(*groups, "threshold", "pos", "neg",
                      F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
                      (F.col("total_pos") - F.col("cum_pos")).alias("fn"),
                      (F.col("total_neg") - F.col("cum_neg")).alias("tn"),
                      F.col("total_pos").alias("P"), F.col("total_neg").alias("N"))


def threshold_counts(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                     group_cols: list[str] = (), decimals: int | None = None,
                     buckets: int = BUCKETS) -> DataFrame:
    """Confusion counts at every distinct score threshold, per group.

    Rows with a NULL or NaN score, or a label other than 0/1, are ignored.
    One row per group and distinct score ``threshold`` with ``pos``/``neg``
    (rows at exactly that score), ``tp``/``fp`` (rows at or above it),
    ``fn``, ``tn`` and the group's ``P``/``N``. The per-score aggregate is
    computed once and checkpointed; the quantile cuts, bucket totals and
    running sums all read it.
    """
    groups = list(group_cols)
    per = score_groups(scored.where(F.col(label_col).isin(0, 1)), score_col, label_col,
                       groups, decimals)
    per = materialize(per.where((F.col("pos") + F.col("neg")) > 0)
                      .select(*groups, "threshold", "pos", "neg"))
    return counts_at_thresholds(per, groups, buckets)


def quality_counts(scored: DataFrame, decimals: int | None = 9,
                   prediction_col: str = "prediction") -> tuple[DataFrame, DataFrame]:
    """Confusion counts and exact ROC area of a scored table from one pass over it.

    Returns ``(counts, area)``: one row ``tp, tn, fp, fn, total`` and one row
    ``auc, positives, negatives``. The rows are aggregated once per distinct
    (score, prediction); that small table is checkpointed and both reports are
    derived from it.
    """
    per = materialize(score_groups(scored, decimals=decimals, extra_keys=[prediction_col]))
    p = F.col(prediction_col)

    def total(cond, col):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("bigint")

    counts = per.agg(total(p == 1, "n1").alias("tp"), total(p == 0, "n0").alias("tn"),
                     total(p == 1, "n0").alias("fp"), total(p == 0, "n1").alias("fn"),
                     total(F.lit(True), "rows").alias("total"))
    thresholds = (per.groupBy("threshold").agg(F.sum("pos").alias("pos"),
                                               F.sum("neg").alias("neg"))
                  .where((F.col("pos") + F.col("neg")) > 0))
    return counts, auc_from_counts(counts_at_thresholds(thresholds))


def _group_totals(table: DataFrame, groups: list[str]) -> DataFrame:
    return table.groupBy(*groups).agg(F.max("P").alias("P"), F.max("N").alias("N"))


def roc_points(table: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """``(threshold, fpr, tpr)`` per threshold plus the origin row (threshold NULL)."""
    groups = list(group_cols)
    points = table.select(*groups, "threshold", safe_ratio("fp", "N").alias("fpr"),
                          safe_ratio("tp", "P").alias("tpr"))
    origin = _group_totals(table, groups).select(
        *groups, F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return points.unionByName(origin)


def pr_points(table: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """``(threshold, recall, precision)`` per threshold plus a first row at recall 0.

    The first row has threshold NULL and the precision of the highest threshold.
    """
    groups = list(group_cols)
    precision = safe_ratio("tp", F.col("tp") + F.col("fp"))
    points = table.select(*groups, "threshold", safe_ratio("tp", "P").alias("recall"),
                          precision.alias("precision"))
    top = (table.select(*groups, "threshold", "P", precision.alias("precision"))
           .groupBy(*groups)
           .agg(F.max_by("precision", "threshold").alias("precision"), F.max("P").alias("P")))
    first = top.select(*groups, F.lit(None).cast("double").alias("threshold"),
                       F.when(F.col("P") > 0, F.lit(0.0)).alias("recall"), "precision")
    return points.unionByName(first)


def f1_points(table: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """``(threshold, f1)`` with ``f1 = 2TP / (2TP + FP + FN)``; NULL when P is 0."""
    f1 = F.when(F.col("P") > 0, safe_ratio(2 * F.col("tp"),
                                           2 * F.col("tp") + F.col("fp") + F.col("fn")))
    return table.select(*group_cols, "threshold", f1.alias("f1"))


def best_f1(table: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """Per group with P > 0: the threshold of highest F1 (ties: higher threshold)."""
    groups = list(group_cols)
    f1 = safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    cand = table.where(F.col("P") > 0).select(
        *groups, F.struct(f1.alias("f1"), F.col("threshold").alias("threshold"),
                          safe_ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
                          safe_ratio("tp", "P").alias("recall")).alias("c"))
    best = cand.groupBy(*groups).agg(F.max("c").alias("c"))
    return best.select(*groups, "c.threshold", "c.f1", "c.precision", "c.recall")


def auc_from_counts(table: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """Exact ROC area: P(random positive outscores random negative), ties one half.

    Equal to the trapezoid area through all distinct thresholds. NULL when
    the group has no positives or no negatives. Also returns ``P`` and ``N``.
    """
    groups = list(group_cols)
    term = F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)
    aggs = [F.sum(term).alias("_area"), F.max("P").alias("P"), F.max("N").alias("N")]
    agg = table.groupBy(*groups).agg(*aggs)
    return agg.select(*groups, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                      F.col("_area") / F.col("P").cast("double") / F.col("N"))
                      .alias("auc"),
                      F.coalesce(F.col("P"), F.lit(0)).cast("bigint").alias("positives"),
                      F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("negatives"))


def auc(scored: DataFrame, score_col: str = "score", label_col: str = "label",
        group_cols: list[str] = (), decimals: int | None = 9) -> DataFrame:
    """Exact ROC area of a score, per group; scores rounded to ``decimals`` first."""
    table = threshold_counts(scored, score_col, label_col, group_cols, decimals)
    return auc_from_counts(table, group_cols)


def reduced_roc(table: DataFrame, group_cols: list[str] = (), max_points: int = 1000
                ) -> DataFrame:
    """ROC curve cut to at most ``max_points`` thresholds plus the origin row.

    Thresholds are binned by the number of rows scored at or above them
    (``tp + fp``) into ``max_points`` equal-count bins, and each bin keeps its
    lowest threshold, so the lowest threshold of the whole curve is always
    kept. Kept rows are exact curve points; as the curve is monotone, an
    omitted point always lies between its kept neighbours.
    """
    groups = list(group_cols)
    step = F.greatest(F.ceil((F.col("P") + F.col("N")) / F.lit(float(max_points - 1))),
                      F.lit(1))
    binned = table.withColumn("_bin", F.floor((F.col("tp") + F.col("fp")) / step))
    keep = (binned.groupBy(*groups, "_bin")
            .agg(F.min_by(F.struct("threshold", "tp", "fp", "P", "N"), "threshold").alias("k"))
            .select(*groups, "k.threshold", "k.tp", "k.fp", "k.P", "k.N"))
    return roc_points(keep, groups)


def trapezoid_auc(points: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """Trapezoid area under ROC points (origin row included), per group.

    The window runs over the points of one group; callers pass reduced
    curves (at most a thousand points per group).
    """
    groups = list(group_cols)
    order = Window.partitionBy(*groups).orderBy(F.asc_nulls_first("fpr"),
                                                F.asc_nulls_first("tpr"))
    stepped = points.select(
        *groups, "fpr", "tpr",
        F.lag("fpr").over(order).alias("pf"), F.lag("tpr").over(order).alias("pt"))
    area = (F.col("fpr") - F.col("pf")) * (F.col("tpr") + F.col("pt")) / 2.0
    undefined = F.col("tpr").isNull() | F.col("fpr").isNull()
    return (stepped.groupBy(*groups)
            .agg(F.sum(area).alias("_a"), F.count_if(undefined).alias("_nulls"))
            .select(*groups, F.when(F.col("_nulls") == 0, F.col("_a")).alias("auc")))
