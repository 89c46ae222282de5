"""Classifiers on TF-IDF vectors: Naive Bayes, logistic regression, linear SVM.

Fitting uses MLlib: NB is one tree aggregation of per-class vector sums, LR
and SVM are iterative optimisers that broadcast the weights and tree-
aggregate gradients each step. No fit shuffles the rows. Every model scores
with the same columns -- ``score`` (the class-1 margin), ``p_malicious``
(NULL for the SVM) and an integer ``prediction`` -- in a per-row projection
with the model shipped to the tasks.

Model parameters are at most vocabulary-sized, so the tables built from them
here (coefficients, log-probabilities, objective history) are small by
construction.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import (LinearSVC, LinearSVCModel, LogisticRegression,
                                       LogisticRegressionModel, NaiveBayes, NaiveBayesModel)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urlsift.operators.features import FeatureModel

# At a tolerance of 1e-6 a fit with an L1 part stops where scores close to 0 are still off by
# over a thousandth. Some ten more iterations bring all scores within a ten-thousandth.
LR_DEFAULTS = dict(maxIter=10_000, regParam=0.3, elasticNetParam=0.0, tol=1e-10,
                   standardization=True, fitIntercept=True)
SVM_DEFAULTS = dict(maxIter=10, regParam=0.3, tol=1e-6, standardization=True,
                    fitIntercept=True)
NB_SMOOTHING = 1.0

_LABEL = "_label_d"


def _with_double_label(df: DataFrame, label_col: str) -> DataFrame:
    return df.withColumn(_LABEL, F.col(label_col).cast("double"))


# ------------------------------------------------------------------ fitting
def fit_naive_bayes(train: DataFrame, features_col: str = "features",
                    label_col: str = "label", smoothing: float = NB_SMOOTHING
                    ) -> NaiveBayesModel:
    """Multinomial NB with additive smoothing on the prior and the token weights."""
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol=features_col,
                    labelCol=_LABEL)
    return nb.fit(_with_double_label(train, label_col))


def logistic_regression(features_col: str = "features", **params) -> LogisticRegression:
    merged = dict(LR_DEFAULTS)
    merged.update(params)
    return LogisticRegression(family="binomial", featuresCol=features_col, labelCol=_LABEL,
                              **merged)


def fit_logistic_regression(train: DataFrame, features_col: str = "features",
                            label_col: str = "label", **params) -> LogisticRegressionModel:
    """Binomial LR, L2 by default (``regParam`` 0.3, ``elasticNetParam`` 0), standardised."""
    return logistic_regression(features_col, **params).fit(_with_double_label(train, label_col))


def fit_linear_svm(train: DataFrame, features_col: str = "features", label_col: str = "label",
                   **params) -> LinearSVCModel:
    """Hinge-loss linear SVM with an L2 penalty, at most ``maxIter`` (10) iterations."""
    merged = dict(SVM_DEFAULTS)
    merged.update(params)
    svm = LinearSVC(featuresCol=features_col, labelCol=_LABEL, **merged)
    return svm.fit(_with_double_label(train, label_col))


# ------------------------------------------------------------------ scoring
def score_rows(model, df: DataFrame, keep: list[str], features_col: str = "features"
               ) -> DataFrame:
    """``keep`` + ``score``, ``p_malicious``, ``prediction`` for any of the three models.

    ``score`` is the class-1 margin: ``s_1 - s_0`` of the NB log-scores, the
    LR log-odds, or the SVM's signed distance. ``prediction`` is 1 when the
    score is above 0 (a tie predicts 0).
    """
    m = model.copy()
    m.setFeaturesCol(features_col)
    for setter in ("setProbabilityCol", "setPredictionCol"):
        if hasattr(m, setter):
            getattr(m, setter)("")
    m.setRawPredictionCol("_raw")
    raw = vector_to_array(F.col("_raw"))
    scored = m.transform(df.select(*keep, features_col))
    score = (raw[1] - raw[0]) if isinstance(model, NaiveBayesModel) else raw[1]
    out = scored.select(*keep, score.alias("score"))
    p = (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("score"))))
    if isinstance(model, LinearSVCModel):
        p = F.lit(None).cast("double")
    return out.select(*keep, "score", p.alias("p_malicious"),
                      (F.col("score") > 0).cast("int").alias("prediction"))


# ------------------------------------------------------------------- tables
def naive_bayes_table(spark: SparkSession, model: NaiveBayesModel, features: FeatureModel
                      ) -> DataFrame:
    """``(class, token, log_prob)``: the prior (token NULL) and every token weight."""
    pi = model.pi.toArray().tolist()
    theta = model.theta.toArray()
    rows = []
    for k in range(len(pi)):
        rows.append((k, None, float(pi[k])))
        rows.extend((k, tok, float(theta[k][j])) for j, tok in enumerate(features.tokens))
    schema = "class int, token string, log_prob double"
    return spark.createDataFrame(rows, schema)


def linear_table(spark: SparkSession, model, features: FeatureModel) -> DataFrame:
    """``(token, coefficient)`` per vocabulary token plus the intercept (token NULL)."""
    coef = model.coefficients.toArray().tolist()
    rows = [(tok, float(c)) for tok, c in zip(features.tokens, coef)]
    rows.append((None, float(model.intercept)))
    return spark.createDataFrame(rows, "token string, coefficient double")


def objective_history(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """``(iteration, objective)`` of the training run, iteration 0 being the start."""
    hist = model.summary.objectiveHistory
    rows = [(i, float(v)) for i, v in enumerate(hist) if not math.isnan(v)]
    schema = T.StructType([T.StructField("iteration", T.IntegerType()),
                           T.StructField("objective", T.DoubleType())])
    return spark.createDataFrame(rows, schema)
