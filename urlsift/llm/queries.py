"""Corpus jobs over whole tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsift.llm import byte_pairs, collocations, language, main_text, mixing, near_copies, near_vectors, passages, privacy, spans, subwords, whitening
from urlsift.llm.pieces import PieceTrie


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as subword pieces, and the text that the pieces decode to."""
    trie = PieceTrie()
    encoded = subwords.encode(_table(spark, tables_dir, "documents").select("doc_id", "text"), trie)
    return encoded.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).cast("long").alias("n_pieces"), "pieces",
                          subwords.decode_column("pieces", trie).alias("decoded"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside a held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(docs.where(~held_out), PieceTrie())
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify_column("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that brings every source to its target."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix(docs, "doc_id", "source", F.col("size"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers, and terms that disclose them, in every document."""
    found = privacy.find(_table(spark, tables_dir, "documents"), "doc_id", "text")
    found = found.withColumn("spans", spans.ordered(F.col("spans"), [*privacy.KINDS, privacy.TERM], kind_first=True))
    count = [F.size(spans.of_kinds(F.col("spans"), kind)).cast("long").alias(f"n_{kind}") for kind in privacy.KINDS]
    return found.select("doc_id", *count, spans.digest(spans.of_kinds(F.col("spans"), *privacy.KINDS)).alias("base_sha256"),
                        spans.written(F.col("spans")).alias("spans"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its words in passages that occur elsewhere."""
    stripped = passages.strip_repeated(_table(spark, tables_dir, "documents"), "doc_id", "text")
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest doc_id."""
    found = near_copies.near_copies(_table(spark, tables_dir, "documents"), "doc_id", "text")
    return found.select("doc_id", F.col("class").alias("class_id"), (F.col("doc_id") == F.col("class")).alias("kept"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and connected components among embeddings with a cosine of 0.95 or more."""
    found = near_vectors.near_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return found.select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"),
                        (F.col("vec_id") == F.col("component")).alias("kept"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, tables_dir, "pages")
    model = main_text.fit(pages)
    return (pages.select("page_id", "url", main_text.main_text_column("html", model).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def byte_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's byte-pair ids, and a digest of the bytes that they decode to."""
    model = byte_pairs.BytePairs()
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return byte_pairs.encode(docs, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(byte_pairs.packed_column("ids"), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode_column("ids", model), 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most often occur together."""
    return collocations.collocations(_table(spark, tables_dir, "documents"), "lang", "text")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 main components, scaled to unit variance; deviations that a long cannot hold are null."""
    found = whitening.whiten(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    return found.select("vec_id", "white.component", "white.n", F.col("white.deviation").try_cast("long").alias("deviation"),
                        "white.whitened", "white.explained", "white.identity_error")
