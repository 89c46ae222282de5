"""The hand-built operators agree with MLlib's own on the same rows."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer
from pyspark.sql import functions as F

from urlsift.operators import evaluation as ev
from urlsift.operators import features as feat
from urlsift.operators import models
from urlsift.plans import linear
from urlsift.plans.workflow import featurize_tables


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    return featurize_tables(spark, f"{data_root}/sf0.01")


def test_tokenizer_matches_regex_tokenizer(fitted):
    rows = fitted.prepared.rebalanced.select("row_id", "url", "tokens")
    mllib = RegexTokenizer(inputCol="url", outputCol="mllib", pattern="\\W").transform(rows)
    assert mllib.where(F.col("tokens") != F.col("mllib")).count() == 0


def test_vocabulary_and_idf_match_mllib(fitted):
    train = fitted.prepared.train
    cv = CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=10_000, minDF=5.0).fit(train)
    assert set(cv.vocabulary) == set(fitted.features.tokens)
    idf = IDF(inputCol="tf", outputCol="x").fit(cv.transform(train))
    theirs = dict(zip(cv.vocabulary, idf.idf.toArray()))
    ours = dict(zip(fitted.features.tokens, fitted.features.idf))
    assert all(math.isclose(ours[t], theirs[t], rel_tol=1e-12, abs_tol=1e-12) for t in ours)


def test_auc_and_rmse_match_evaluators(spark, fitted):
    run = linear.fit_lr(fitted)
    scored = models.score_rows(run.model, fitted.test_vectors, ["label"])
    ours = ev.auc(scored).first().auc
    raw = scored.select(F.col("label").cast("double").alias("label"), "score", "prediction")
    theirs = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                           numBins=0).evaluate(raw)
    assert math.isclose(ours, theirs, abs_tol=1e-9)
    err = RegressionEvaluator(predictionCol="p", labelCol="label", metricName="rmse").evaluate(
        raw.withColumn("p", F.col("prediction").cast("double")))
    assert math.isclose(ev.rmse(scored).first().rmse, err, rel_tol=1e-12)


def test_train_auc_matches_training_summary(spark, fitted):
    run = linear.fit_lr(fitted)
    ours = ev.auc(run.train_scores).first().auc
    assert abs(ours - run.model.summary.areaUnderROC) < 1e-3


def test_empty_vocabulary_is_reported(spark):
    docs = spark.createDataFrame([(1, ["a"]), (2, ["b"])], "id long, tokens array<string>")
    model = feat.fit_features(docs, min_df=5)
    assert model.size == 0
    with pytest.raises(ValueError, match="min_df"):
        model.vectors(docs)
