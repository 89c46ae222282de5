"""Readers for the URL tables, each with a declared schema.

Declaring the schema means no inference pass over the data, a stable result
type whatever the files hold, and early failure when a file does not match.
Only the columns a job selects are read: Parquet prunes the rest and takes
the job's filters as pushed-down predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LABELLED_URLS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("host", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TOKEN_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("words", T.ArrayType(T.StringType())),
])

DETECTOR_SCORES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("detector", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("scored_at", T.TimestampType()),
])

INCOMING_URLS = T.StructType([
    T.StructField("url_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("seen_at", T.TimestampType()),
    T.StructField("sensor", T.StringType()),
])

SCHEMAS = {
    "labelled_urls": LABELLED_URLS,
    "feed_lines": FEED_LINES,
    "token_docs": TOKEN_DOCS,
    "detector_scores": DETECTOR_SCORES,
    "incoming_urls": INCOMING_URLS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the URL tables from ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def labelled_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_urls")


def detector_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "detector_scores")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def token_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "token_docs")


def incoming_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incoming_urls")
