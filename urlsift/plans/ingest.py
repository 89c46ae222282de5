"""Feed ingest jobs: clean labelled rows, a quarantine, and outcome counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsift.plans.bayes import fit_bayes, quality_row
from urlsift.plans.workflow import featurize, prepare
from urlsift.session import scratch_path
from urlsift.sources import feed_csv
from urlsift.sources.tables import feed_lines


def ingest_labelled_csv(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Parse feed lines into clean ``(file_name, line_no, url, label)`` rows.

    Rejected lines go to a quarantine with their reason, and outcome counts
    are written beside the clean table (under ``out_dir``, or a fresh folder
    in the shared checkpoint folder). Returns the written clean table.
    """
    classified = feed_csv.classify_lines(feed_lines(spark, tables_dir))
    paths = feed_csv.write_ingest(classified, out_dir or scratch_path(spark, "ingest"))
    return spark.read.parquet(paths["clean"])


def ingest_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per ingest outcome: header, blank, accepted or a reject reason."""
    return feed_csv.outcome_counts(feed_csv.classify_lines(feed_lines(spark, tables_dir)))


def csv_scan_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header-less reading of the feeds: ``_c0``/``_c1`` text per non-empty line."""
    return feed_csv.raw_fields(feed_lines(spark, tables_dir))


def csv_holdout_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """From delivered CSV files to a quality report of Naive Bayes, in one row.

    The classified lines are written once, a folder per outcome, so that files
    and lines set aside can be inspected. Lines have no report key: the URL
    text takes its place, which keeps lines with equal URLs on one side of
    the split.
    """
    target = f"{out_dir or scratch_path(spark, 'csv-report')}/lines"
    feed_csv.classify_by_header(feed_lines(spark, tables_dir)).write.partitionBy("outcome").parquet(target)
    rows = spark.read.parquet(target).where(F.col("outcome") == "accepted")
    keyed = rows.select(F.col("url").alias("row_id"), "url", "label", F.lit(None).cast("string").alias("host"))
    return quality_row(fit_bayes(featurize(prepare(keyed))).test_scores)
