"""Scoring new, unlabelled URLs with a saved feature chain and Naive Bayes model.

Fitting and scoring are separate runs in production: the fitted vocabulary,
IDF weights and model are saved to shared storage, and the scoring job loads
them and applies them row by row (no shuffle), writing the scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsift.functions.ratios import safe_ratio
from urlsift.functions.text import with_token_runs
from urlsift.operators import models
from urlsift.operators.features import FeatureModel, explode_runs, with_tokens
from urlsift.plans.bayes import bayes_run
from urlsift.session import scratch_path
from urlsift.sources.tables import incoming_urls

SCORE_COLUMNS = ["url_id", "score", "p_malicious", "prediction"]


@dataclass
class SavedScorer:
    """A fitted feature chain and NB model, as saved under one folder."""

    features: FeatureModel
    model: NaiveBayesModel

    def save(self, spark: SparkSession, path: str) -> str:
        self.features.save(spark, f"{path}/features")
        self.model.write().save(f"{path}/naive_bayes")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SavedScorer":
        return cls(FeatureModel.load(spark, f"{path}/features"),
                   NaiveBayesModel.load(f"{path}/naive_bayes"))

    def score(self, rows: DataFrame, key_col: str = "url_id", url_col: str = "url",
              keep: tuple[str, ...] = ()) -> DataFrame:
        """``key, score, p_malicious, prediction`` for rows with a URL.

        ``keep`` names further columns to carry along, ``tokens`` among them.
        """
        present = with_tokens(rows.where(F.col(url_col).isNotNull()), url_col)
        return models.score_rows(self.model, self.features.vectors(present), [key_col, *keep])

    def token_weights(self, spark: SparkSession) -> DataFrame:
        """``(token, weight)``: what one occurrence adds to the score; the prior has token NULL."""
        benign, malicious = self.model.theta.toArray()
        prior = self.model.pi.toArray()
        rows = [(t, float(w * (m - b))) for t, w, m, b
                in zip(self.features.tokens, self.features.idf, malicious, benign)]
        return spark.createDataFrame([*rows, (None, float(prior[1] - prior[0]))], "token string, weight double")


def train_and_save(spark: SparkSession, tables_dir: str, path: str | None = None) -> str:
    """Fit features and NB on the labelled training rows; save them; return the folder."""
    run = bayes_run(spark, tables_dir)
    return SavedScorer(run.fitted.features, run.model).save(
        spark, path or scratch_path(spark, "scorer"))


def score_incoming_urls(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Score incoming URLs with the saved chain and model; write and return the scores.

    Beside the scores (``<out>/scores``) a one-row summary (``<out>/summary``)
    records how many rows were scored and how many were left out for a
    missing URL.
    """
    scorer = SavedScorer.load(spark, train_and_save(spark, tables_dir))
    incoming = incoming_urls(spark, tables_dir)
    target = out_dir or scratch_path(spark, "incoming-scores")
    scorer.score(incoming).write.parquet(f"{target}/scores")
    summary = incoming.agg(F.count_if(F.col("url").isNotNull()).alias("scored_rows"),
                           F.count_if(F.col("url").isNull()).alias("null_url_rows"))
    summary.coalesce(1).write.parquet(f"{target}/summary")
    return spark.read.parquet(f"{target}/scores")


def explain_incoming_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each known token, and the prior (token NULL), adds to the score of every flagged URL."""
    scorer = SavedScorer.load(spark, train_and_save(spark, tables_dir))
    flagged = (scorer.score(incoming_urls(spark, tables_dir), keep=("tokens",))
               .where(F.col("prediction") == 1))
    runs = explode_runs(with_token_runs(flagged.select("url_id", "tokens"), "tokens"), ["url_id"])
    weights = scorer.token_weights(spark)
    prior = weights.where(F.col("token").isNull()).first()["weight"]
    tokens = (runs.select("url_id", "r.token", F.col("r.tf").cast("bigint").alias("tf"))
              .join(F.broadcast(weights), "token")  # no larger than the vocabulary
              .select("url_id", "token", "tf", (F.col("tf") * F.col("weight")).alias("contribution")))
    return tokens.unionByName(flagged.select("url_id", F.lit(None).cast("string").alias("token"),
                                             F.lit(None).cast("bigint").alias("tf"),
                                             F.lit(prior).alias("contribution")))


def incoming_drift_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of ``seen_at``: URLs, share flagged malicious, share of tokens the model does not know."""
    scorer = SavedScorer.load(spark, train_and_save(spark, tables_dir))
    incoming = incoming_urls(spark, tables_dir).withColumn("week", F.to_date(F.date_trunc("week", "seen_at")))
    scored = scorer.score(incoming, keep=("week", "tokens"))
    urls = incoming.groupBy("week").agg(F.count("url").alias("urls"),
                                        F.count_if(F.col("url").isNull()).alias("null_urls"))
    flagged = scored.groupBy("week").agg(F.count_if(F.col("prediction") == 1).alias("flagged"),
                                         F.sum(F.size("tokens")).alias("tokens"))
    known = (scorer.features.long_form(scored.select("week", "tokens"), ["week"])
             .groupBy("week").agg(F.sum("tf").alias("known")))
    return (urls.join(flagged, "week", "left").join(known, "week", "left")
            .select("week", "urls", "null_urls", safe_ratio(F.coalesce("flagged", F.lit(0)), "urls").alias("flagged_share"),
                    safe_ratio(F.col("tokens") - F.coalesce("known", F.lit(0)), "tokens").alias("unknown_share")))
