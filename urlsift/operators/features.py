"""TF-IDF features: vocabulary, document frequencies, long-form weights and vectors.

Plan shape at scale:

* Tokens and per-row term counts are computed inside each row
  (``functions.text``) -- no shuffle, and each copy of a repeated row is
  counted on its own.
* Fitting the vocabulary is one aggregation over ``(token, tf)`` pairs with
  map-side partial aggregation, so even a token present in every row
  shuffles one partial count per partition. The top ``vocab_size`` tokens
  are taken with a bounded top-k (``TakeOrderedAndProject``), never a full
  sort.
* The fitted vocabulary is at most ``vocab_size`` rows; it is the one thing
  that reaches the driver (as MLlib's own CountVectorizer does) and is
  broadcast back, a size bounded by the parameter rather than by the data.
* Applying the model never shuffles: long form is an explode plus a
  broadcast hash join; vectors are MLlib's per-row CountVectorizer and an
  element-wise IDF product, both JVM-side.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urlsift.functions.text import tokenize, with_token_runs

DEFAULT_VOCAB_SIZE = 10_000
DEFAULT_MIN_DF = 5.0

VOCAB_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("index", T.IntegerType()),
    T.StructField("doc_freq", T.LongType()),
    T.StructField("term_freq", T.LongType()),
    T.StructField("idf", T.DoubleType()),
])


def with_tokens(df: DataFrame, text_col: str = "url", tokens_col: str = "tokens") -> DataFrame:
    """Adds the token array of ``text_col``."""
    return df.withColumn(tokens_col, tokenize(text_col))


def explode_runs(df: DataFrame, keep: list[str], runs_col: str = "runs") -> DataFrame:
    """One row per ``(row, distinct token)``: ``keep`` + struct ``r`` of token and tf.

    ``explode_outer`` plus a filter on the generated column, rather than
    ``explode``: for ``explode`` the optimizer infers a non-empty-array filter
    and pushes it below the projections that build the runs, which would
    compute the in-row counting twice.
    """
    return (df.select(*keep, F.explode_outer(runs_col).alias("r"))
            .where(F.col("r").isNotNull()))


def token_stats(docs: DataFrame, tokens_col: str = "tokens", runs_col: str | None = None) -> DataFrame:
    """``(token, doc_freq, term_freq)`` over the rows of ``docs`` (copies counted).

    ``runs_col`` names term counts that the rows already carry (``with_token_runs``).
    """
    counted = docs if runs_col else with_token_runs(docs.select(tokens_col), tokens_col)
    exploded = explode_runs(counted, [], runs_col or "runs")
    return (exploded.groupBy(F.col("r.token").alias("token"))
            .agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("r.tf").alias("term_freq")))


def min_doc_count(min_df: float, rows: int) -> float:
    """A ``min_df`` of 1 or more is a row count; below 1 it is a fraction of the rows."""
    return float(min_df) if min_df >= 1.0 else float(min_df) * rows


def idf_value(rows: int, doc_freq: int) -> float:
    """Smoothed inverse document frequency ``ln((m + 1) / (df + 1))``."""
    return math.log((rows + 1.0) / (doc_freq + 1.0))


@dataclass
class FeatureModel:
    """A fitted vocabulary with its IDF weights, applicable to any table.

    ``tokens[i]`` is the token of feature index ``i``; ``fitted_rows`` is
    the number of rows the model was fitted on (copies counted).
    """

    tokens: list[str]
    doc_freq: list[int]
    term_freq: list[int]
    fitted_rows: int
    idf: list[float] = field(default_factory=list)

    def __post_init__(self) -> None:
        if not self.idf:
            self.idf = [idf_value(self.fitted_rows, d) for d in self.doc_freq]

    @property
    def size(self) -> int:
        return len(self.tokens)

    # ----------------------------------------------------------------- tables
    def table(self, spark: SparkSession) -> DataFrame:
        """``(token, index, doc_freq, term_freq, idf)``, one row per vocabulary token."""
        rows = [(t, i, d, f, w) for i, (t, d, f, w)
                in enumerate(zip(self.tokens, self.doc_freq, self.term_freq, self.idf))]
        return spark.createDataFrame(rows, VOCAB_SCHEMA)

    def long_form(self, df: DataFrame, keep: list[str], tokens_col: str = "tokens") -> DataFrame:
        """One row per input row and vocabulary token present in it.

        Columns: ``keep`` + ``token``, ``index``, ``tf``, ``tfidf``. Unknown
        tokens yield nothing; each copy of a repeated row yields its own rows.
        The vocabulary side is broadcast; its size is bounded by the vocabulary
        size, not by the data.
        """
        spark = df.sparkSession
        vocab = F.broadcast(self.table(spark).select("token", "index", "idf"))
        exploded = explode_runs(with_token_runs(df.select(*keep, tokens_col), tokens_col), keep)
        return (exploded.join(vocab, exploded["r.token"] == vocab["token"], "inner")
                .select(*[exploded[c] for c in keep], vocab["token"], vocab["index"],
                        exploded["r.tf"].alias("tf"),
                        (exploded["r.tf"] * vocab["idf"]).alias("tfidf")))

    # ---------------------------------------------------------------- vectors
    def vectorizer(self, tokens_col: str = "tokens", output_col: str = "features"):
        """The fitted chain as MLlib transformers: counts, then IDF scaling."""
        if not self.tokens:
            raise ValueError("the vocabulary is empty; lower min_df or add training rows")
        counts = CountVectorizerModel.from_vocabulary(self.tokens, inputCol=tokens_col,
                                                      outputCol=output_col + "_tf")
        scale = ElementwiseProduct(scalingVec=Vectors.dense(self.idf),
                                   inputCol=output_col + "_tf", outputCol=output_col)
        return counts, scale

    def vectors(self, df: DataFrame, tokens_col: str = "tokens",
                output_col: str = "features") -> DataFrame:
        """Adds a sparse TF-IDF vector column (no length normalisation)."""
        counts, scale = self.vectorizer(tokens_col, output_col)
        # Never hand the vectoriser a NULL array: filters on model outputs can be
        # pushed below the filter that removes NULL texts.
        present = F.filter(F.col(tokens_col), lambda t: t.isNotNull())
        clean = df.withColumn(tokens_col, F.coalesce(present, F.array().cast("array<string>")))
        return scale.transform(counts.transform(clean)).drop(output_col + "_tf")

    # ------------------------------------------------------------ persistence
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary table (Parquet) and the row count (JSON) under ``path``.

        Fails if they exist already: nothing under ``path`` is replaced.
        """
        self.table(spark).coalesce(1).write.parquet(f"{path}/vocabulary")
        meta = spark.createDataFrame([(json.dumps({"fitted_rows": self.fitted_rows}),)],
                                     "meta string")
        meta.coalesce(1).write.text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        rows = (spark.read.schema(VOCAB_SCHEMA).parquet(f"{path}/vocabulary")
                .orderBy("index").collect())
        return cls(tokens=[r["token"] for r in rows], doc_freq=[r["doc_freq"] for r in rows],
                   term_freq=[r["term_freq"] for r in rows], fitted_rows=meta["fitted_rows"],
                   idf=[r["idf"] for r in rows])


def vocabulary_frame(docs: DataFrame, tokens_col: str = "tokens",
                     vocab_size: int = DEFAULT_VOCAB_SIZE, min_df: float = DEFAULT_MIN_DF,
                     rows: int | None = None, runs_col: str | None = None) -> DataFrame:
    """The vocabulary as a DataFrame ``(token, index, doc_freq, term_freq)``.

    Tokens found in at least ``min_df`` rows, ranked by total occurrences
    descending, ties by token ascending (code-point order), first
    ``vocab_size`` kept; ``index`` is the rank minus one.

    The ranking is a top-k over already aggregated tokens: each partition of
    the token table sends its ``vocab_size`` best to the final merge. Adaptive
    execution keeps these partitions at tens of megabytes, a million tokens or
    more each, so the merge takes about a hundredth of the token table. The
    numbering is a window over at most ``vocab_size`` rows.
    """
    if min_df < 1.0 and rows is None:
        rows = docs.count()
    threshold = min_doc_count(min_df, rows or 0)
    eligible = token_stats(docs, tokens_col, runs_col).where(F.col("doc_freq") >= F.lit(threshold))
    top = eligible.orderBy(F.desc("term_freq"), F.asc("token")).limit(int(vocab_size))
    order = Window.orderBy(F.desc("term_freq"), F.asc("token"))
    return top.select("token", (F.row_number().over(order) - 1).cast("int").alias("index"),
                      "doc_freq", "term_freq")


def fit_features(docs: DataFrame, tokens_col: str = "tokens",
                 vocab_size: int = DEFAULT_VOCAB_SIZE, min_df: float = DEFAULT_MIN_DF,
                 rows: int | None = None, runs_col: str | None = None) -> FeatureModel:
    """Fit vocabulary and IDF on ``docs`` (copies counted as rows).

    ``rows`` is the number of rows of ``docs`` when the caller already knows it,
    ``runs_col`` the column of their term counts when they have one.
    """
    rows = docs.count() if rows is None else rows
    vocab = vocabulary_frame(docs, tokens_col, vocab_size, min_df, rows, runs_col).collect()
    vocab.sort(key=lambda r: r["index"])
    return FeatureModel(tokens=[r["token"] for r in vocab],
                        doc_freq=[int(r["doc_freq"]) for r in vocab],
                        term_freq=[int(r["term_freq"]) for r in vocab], fitted_rows=rows)
