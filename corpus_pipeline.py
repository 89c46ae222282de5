"""From raw documents to training sequences, in five stages over whole tables.

Documents in no known language go, one document of each near-duplicate group
stays, secrets are masked, sources are mixed to their target weights (documents
that are due twice come twice), and the texts are encoded as subword pieces.
Each stage is written before the next one reads it, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsift.llm import credentials, language, mixing, near_copies, subwords
from urlsift.llm.pieces import PieceTrie
from urlsift.session import scratch_path

LEAST_CERTAIN = 0.5    # posterior probability of a language, from which a document stays


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the labelled languages, and explained better by it than by chance."""
    model = language.fit(docs, PieceTrie())
    found = docs.withColumn("_found", language.identify_column("text", model))
    known = (F.col("_found.lang") != language.UNKNOWN) & (F.col("_found.score") >= LEAST_CERTAIN) & (F.col("_found.gain") > 0)
    return found.where(known).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies."""
    classes = near_copies.near_copies(docs, "doc_id", "text")
    return docs.join(classes.where("doc_id = class").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    masked = credentials.mask(docs, "doc_id", "text")
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight takes them."""
    taken = mixing.mix(docs, "doc_id", "source", mixing.word_count("text"))
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies")))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Subword pieces of each document."""
    return subwords.encode(docs, PieceTrie()).select("doc_id", "lang", "source", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each),
    ("secret masking", without_secrets),
    ("source mixing", mixed),
    ("subword encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
