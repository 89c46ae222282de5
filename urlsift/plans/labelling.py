"""Is labelling worth the effort, and where? Reports for the people who label URLs."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsift.functions.keyed import keyed_uniform
from urlsift.operators import models
from urlsift.operators.features import with_tokens
from urlsift.operators.partitioning import stored
from urlsift.operators.sampling import DEFAULT_SEED, assign_split
from urlsift.plans.bayes import fit_bayes, quality_row
from urlsift.plans.workflow import featurize, prepare_tables


def suspect_labels(spark: SparkSession, tables_dir: str, num_folds: int = 5, least: float = 0.999) -> DataFrame:
    """Usable reports whose label Naive Bayes contradicts with probability ``least`` or more.

    No model judges a URL that it was trained on: reports are dealt into folds
    by their URL text, so all reports of one URL share a fold, and each fold is
    judged by a model of the others. Columns: row_id, url, source, label, and
    ``p_other``, the probability of the other label.
    """
    prepared = prepare_tables(spark, tables_dir)
    everything = with_tokens(assign_split(prepared.usable, train_fraction=1.0))
    fitted = featurize(replace(prepared, rebalanced=everything))
    fitted.require_both_classes()
    fold = F.floor(F.lit(num_folds) * keyed_uniform("judge", "url", DEFAULT_SEED)).cast("int")
    vectors = fitted.train_vectors.withColumn("fold", fold)

    def judged(k: int) -> DataFrame:
        model = models.fit_naive_bayes(vectors.where(F.col("fold") != k))
        return models.score_rows(model, vectors.where(F.col("fold") == k), ["row_id", "url", "source", "label"])

    scored = reduce(DataFrame.unionByName, map(judged, range(num_folds)))
    against = F.when(F.col("label") == 1, -F.col("score")).otherwise(F.col("score"))
    other = 1 / (1 + F.exp(-against))
    return scored.select("row_id", "url", "source", "label", other.alias("p_other")).where(F.col("p_other") >= least)


def learning_curve(spark: SparkSession, tables_dir: str, shares: tuple[float, ...] = (0.05, 0.1, 0.25, 0.5, 1.0)) -> DataFrame:
    """Test quality of Naive Bayes trained on growing shares of the training rows: would more labels help?

    Each share contains the smaller ones. Vocabulary and weights are fitted on
    the same rows as the model; the test rows stay the same.
    """
    prepared = prepare_tables(spark, tables_dir)
    rows = stored(prepared.rebalanced, "curve-rows")
    draw = keyed_uniform("curve", "row_id", DEFAULT_SEED)

    def trained_on(share: float) -> DataFrame:
        fitted = featurize(replace(prepared, rebalanced=rows.where((F.col("split") == "test") | (draw < share))))
        quality = quality_row(fit_bayes(fitted).test_scores)
        return quality.select(F.lit(share).alias("share"), F.lit(fitted.train_rows).cast("bigint").alias("train_rows"),
                              F.lit(fitted.features.size).alias("tokens"), "precision", "recall", "f1", "auc")

    return reduce(DataFrame.unionByName, map(trained_on, shares))
