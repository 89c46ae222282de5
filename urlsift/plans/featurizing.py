"""Feature reports: vocabulary, IDF, term counts and TF-IDF in long form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsift.operators import features as feat
from urlsift.plans.workflow import (ALL_ROWS_FEATURES_SQL, TRAIN_FEATURES_SQL, featurize,
                                    featurize_tables, prepare_tables)
from urlsift.session import scratch_path
from urlsift.sources.tables import token_docs


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 10,000 most frequent tokens found in at least five training rows."""
    train = prepare_tables(spark, tables_dir).train
    return feat.vocabulary_frame(train)


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(token, doc_freq, idf)`` of each vocabulary token over the training rows."""
    fitted = featurize_tables(spark, tables_dir)
    return fitted.features.table(spark).select("token", "doc_freq", "idf")


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row counts of vocabulary tokens for every rebalanced row, in long form."""
    fitted = featurize_tables(spark, tables_dir)
    return fitted.features.long_form(fitted.prepared.rebalanced, ["row_id"]).select(
        "row_id", "token", "tf")


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weights of every rebalanced row in long form, no length normalisation."""
    fitted = featurize_tables(spark, tables_dir)
    return fitted.features.long_form(fitted.prepared.rebalanced, ["row_id"]).select(
        "row_id", "token", "tfidf")


def _long_features(fitted) -> DataFrame:
    return fitted.features.long_form(fitted.prepared.rebalanced, ["row_id", "label", "split"]
                                     ).select("row_id", "label", "split", "token", "tf", "tfidf")


def fit_apply_features(spark: SparkSession, tables_dir: str,
                       model_path: str | None = None) -> DataFrame:
    """Fit tokens, vocabulary and IDF on training rows; apply to training and test rows.

    The fitted vocabulary and IDF are saved (under ``model_path``, or a fresh
    folder in the shared checkpoint folder) and reloaded, so the same chain
    is applied unchanged here and to any later table.
    """
    fitted = featurize_tables(spark, tables_dir)
    path = model_path or scratch_path(spark, "features")
    fitted.features.save(spark, path)
    fitted.features = feat.FeatureModel.load(spark, path)
    return _long_features(fitted)


def features_fit_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``fit_apply_features`` but fitted on all rebalanced rows before the split."""
    fitted = featurize(prepare_tables(spark, tables_dir), fit_on="all")
    return _long_features(fitted)


def pretokenized_tfidf(spark: SparkSession, tables_dir: str, vocab_size: int = 3,
                       min_df: float = 2.0) -> DataFrame:
    """Three-token vocabulary and TF-IDF weights of pre-tokenised documents.

    Tokens are taken as given (case-sensitive, the empty string counts, NULL
    elements are ignored); documents with a NULL token list are left out.
    """
    docs = token_docs(spark, tables_dir).where(F.col("words").isNotNull())
    model = feat.fit_features(docs, tokens_col="words", vocab_size=vocab_size, min_df=min_df)
    return model.long_form(docs, ["doc_id"], tokens_col="words").select(
        "doc_id", "token", "index", "tf", "tfidf")


# ------------------------------------------------------------ reference SQL
VOCABULARY_SQL = TRAIN_FEATURES_SQL + '\nSELECT token, "index", doc_freq, term_freq FROM vocabulary'

IDF_WEIGHTS_SQL = TRAIN_FEATURES_SQL + "\nSELECT token, doc_freq, idf FROM idf"

TERM_COUNTS_SQL = TRAIN_FEATURES_SQL + "\nSELECT row_id, token, tf FROM weights"

TFIDF_SQL = TRAIN_FEATURES_SQL + "\nSELECT row_id, token, tfidf FROM weights"

FIT_APPLY_FEATURES_SQL = TRAIN_FEATURES_SQL + (
    "\nSELECT row_id, label, split, token, tf, tfidf FROM weights")

FEATURES_FIT_ALL_SQL = ALL_ROWS_FEATURES_SQL + (
    "\nSELECT row_id, label, split, token, tf, tfidf FROM weights")

PRETOKENIZED_TFIDF_SQL = """
WITH docs AS (SELECT doc_id, words FROM token_docs WHERE words IS NOT NULL),
counts AS (
    SELECT doc_id, token, count(*) AS tf
    FROM (SELECT doc_id, unnest(list_filter(words, lambda w: w IS NOT NULL)) AS token FROM docs)
    GROUP BY doc_id, token
),
stats AS (SELECT token, count(*) AS doc_freq, sum(tf) AS term_freq FROM counts GROUP BY token),
vocab AS (
    SELECT token, (row_number() OVER (ORDER BY term_freq DESC, token) - 1)::INTEGER AS "index",
           doc_freq
    FROM stats WHERE doc_freq >= 2 ORDER BY term_freq DESC, token LIMIT 3
),
idf AS (SELECT v.*, ln(((SELECT count(*) FROM docs) + 1.0) / (v.doc_freq + 1.0)) AS idf
        FROM vocab v)
SELECT c.doc_id, c.token, i."index", c.tf, c.tf * i.idf AS tfidf
FROM counts c JOIN idf i USING (token)"""
