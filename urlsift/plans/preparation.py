"""Reports on the labelled data and its preparation (each takes ``(spark, tables_dir)``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urlsift.functions.keyed import keyed_uniform
from urlsift.operators import sampling as smp
from urlsift.operators.features import with_tokens
from urlsift.plans.workflow import (KEYED_DRAW_SQL, PREPARED_ROWS_SQL, ROW_COLUMNS, TOKENS_SQL,
                                    USABLE_ROWS_SQL, prepare_tables)
from urlsift.sources.tables import labelled_urls


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label value of the raw labelled table, NULL being a value of its own."""
    return smp.class_counts(labelled_urls(spark, tables_dir))


def positive_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of malicious rows among usable rows: the benign sampling fraction."""
    return smp.positive_ratio(smp.usable_rows(labelled_urls(spark, tables_dir)))


def filter_by_label(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """Usable rows of class ``k`` (malicious by default), every copy kept."""
    usable = smp.usable_rows(labelled_urls(spark, tables_dir))
    return smp.filter_by_label(usable, k).select(*ROW_COLUMNS)


def sample_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed Bernoulli sample of usable benign rows at the positive ratio."""
    usable = smp.usable_rows(labelled_urls(spark, tables_dir))
    p, n = smp.class_totals(usable)
    return smp.sample_negatives(usable, smp.sampling_fraction(p, n, "all")).select(*ROW_COLUMNS)


def union_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of the malicious rows and the sampled benign rows."""
    usable = smp.usable_rows(labelled_urls(spark, tables_dir))
    p, n = smp.class_totals(usable)
    sampled = smp.sample_negatives(usable, smp.sampling_fraction(p, n, "all"))
    return smp.union_classes(smp.filter_by_label(usable, 1), sampled).select(*ROW_COLUMNS)


def rebalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable malicious row plus benign rows sampled at positives / all rows."""
    usable = smp.usable_rows(labelled_urls(spark, tables_dir))
    return smp.rebalance(usable, ratio="all").select(*ROW_COLUMNS)


def rebalance_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebalance with benign rows sampled at positives / negatives (near 50/50)."""
    usable = smp.usable_rows(labelled_urls(spark, tables_dir))
    return smp.rebalance(usable, ratio="equal").select(*ROW_COLUMNS)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed 80/20 split of the rebalanced rows: ``row_id, url, label, split``."""
    return prepare_tables(spark, tables_dir).rebalanced.select("row_id", "url", "label", "split")


def cv_folds(spark: SparkSession, tables_dir: str, num_folds: int = 5) -> DataFrame:
    """Cross-validation fold (0..4) of each training row by a keyed draw."""
    train = prepare_tables(spark, tables_dir).train
    return smp.assign_folds(train, num_folds).select("row_id", "label", "fold")


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable, positive, negative, rebalanced, training and test totals in one row."""
    prep = prepare_tables(spark, tables_dir)
    split = prep.rebalanced.agg(
        F.count(F.lit(1)).alias("rebalanced_rows"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"))
    usable_rows = prep.positives + prep.negatives
    return split.select(F.lit(usable_rows).cast("bigint").alias("usable_rows"),
                        F.lit(prep.positives).cast("bigint").alias("positives"),
                        F.lit(prep.negatives).cast("bigint").alias("negatives"),
                        "rebalanced_rows", "train_rows", "test_rows")


def labelled_data_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts at each stage: raw, usable, rebalanced, train and test.

    One pass over the raw table: each row contributes to the stages it
    reaches, expressed as a conditional aggregate per label.
    """
    prep = prepare_tables(spark, tables_dir)
    raw = prep.raw
    usable = raw.url.isNotNull() & raw.label.isin(0, 1)
    frac = smp.sampling_fraction(prep.positives, prep.negatives, "all")
    kept = usable & ((F.col("label") == 1)
                     | (keyed_uniform("sample", "row_id") < F.lit(float(frac))))
    train = keyed_uniform("split", "row_id") < F.lit(0.8)
    per_label = raw.groupBy("label").agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(usable).alias("usable"),
        F.count_if(kept).alias("rebalanced"), F.count_if(kept & train).alias("train"),
        F.count_if(kept & ~train).alias("test"))
    stacked = per_label.select("label", F.expr(
        "stack(5, 'raw', raw, 'usable', usable, 'rebalanced', rebalanced, "
        "'train', train, 'test', test) as (stage, rows)"))
    return stacked.where((F.col("stage") == "raw") | (F.col("rows") > 0)).select(
        "stage", "label", F.col("rows").cast("bigint"))


def preview(spark: SparkSession, tables_dir: str, n: int = 5, width: int = 20) -> DataFrame:
    """The first ``n`` rows by key with URLs longer than ``width`` cut to fit."""
    raw = labelled_urls(spark, tables_dir)
    top = raw.select("row_id", "url", "label").orderBy("row_id").limit(n)
    cut = F.when(F.length("url") <= width, F.col("url")).otherwise(
        F.concat(F.substring("url", 1, width - 3), F.lit("...")))
    order = Window.orderBy("row_id")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "row_id",
                      cut.alias("url_cut"), "label")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of every URL (any label), one row per input row."""
    raw = labelled_urls(spark, tables_dir).where(F.col("url").isNotNull())
    return with_tokens(raw).select("row_id", "tokens")


def token_class_doc_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benign and malicious usable rows containing each token (a row counts once)."""
    usable = with_tokens(smp.usable_rows(labelled_urls(spark, tables_dir)))
    per_row = (usable.select("label", F.explode_outer(F.array_distinct("tokens")).alias("token"))
               .where(F.col("token").isNotNull()))
    return per_row.groupBy("token").agg(
        F.count_if(F.col("label") == 0).alias("docs_benign"),
        F.count_if(F.col("label") == 1).alias("docs_malicious"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the reports above return, for the tests.
ROW_COLUMNS_SQL = "row_id, url, label, host, source, reported_at, loaded_at"

CLASS_COUNTS_SQL = "SELECT label, count(*) AS rows FROM labelled_urls GROUP BY label"

POSITIVE_RATIO_SQL = "WITH " + USABLE_ROWS_SQL + """
SELECT positives, positives + negatives AS rows,
       CASE WHEN positives + negatives > 0
            THEN positives::DOUBLE / (positives + negatives) END AS ratio
FROM class_totals"""

FILTER_BY_LABEL_SQL = "WITH " + USABLE_ROWS_SQL + f"""
SELECT {ROW_COLUMNS_SQL} FROM usable WHERE label = 1"""

_FRACTION_ALL = ("CASE WHEN t.positives + t.negatives > 0 "
                 "THEN t.positives::DOUBLE / (t.positives + t.negatives) ELSE 0 END")
_FRACTION_EQUAL = ("CASE WHEN t.negatives > 0 "
                   "THEN least(1.0, t.positives::DOUBLE / t.negatives) ELSE 0 END")
_SAMPLE_DRAW = KEYED_DRAW_SQL.format(purpose="sample", seed=100, key="u.row_id")

SAMPLE_NEGATIVES_SQL = "WITH " + USABLE_ROWS_SQL + f"""
SELECT {ROW_COLUMNS_SQL} FROM usable u, class_totals t
WHERE u.label = 0 AND {_SAMPLE_DRAW} < {_FRACTION_ALL}"""

UNION_CLASSES_SQL = FILTER_BY_LABEL_SQL + "\nUNION ALL\n" + SAMPLE_NEGATIVES_SQL.split(
    USABLE_ROWS_SQL, 1)[1].strip()

REBALANCE_SQL = "WITH " + USABLE_ROWS_SQL + f"""
SELECT {ROW_COLUMNS_SQL} FROM usable u, class_totals t
WHERE u.label = 1 OR (u.label = 0 AND {_SAMPLE_DRAW} < {_FRACTION_ALL})"""

REBALANCE_EQUAL_SQL = "WITH " + USABLE_ROWS_SQL + f"""
SELECT {ROW_COLUMNS_SQL} FROM usable u, class_totals t
WHERE u.label = 1 OR (u.label = 0 AND {_SAMPLE_DRAW} < {_FRACTION_EQUAL})"""

TRAIN_TEST_SPLIT_SQL = PREPARED_ROWS_SQL + "\nSELECT row_id, url, label, split FROM prepared"

CV_FOLDS_SQL = PREPARED_ROWS_SQL + """
SELECT row_id, label, floor(5 * """ + KEYED_DRAW_SQL.format(
    purpose="fold", seed=100, key="row_id") + """)::INTEGER AS fold
FROM prepared WHERE split = 'train'"""

ROW_COUNTS_SQL = PREPARED_ROWS_SQL + """
SELECT t.positives + t.negatives AS usable_rows, t.positives, t.negatives,
       (SELECT count(*) FROM prepared) AS rebalanced_rows,
       (SELECT count(*) FROM prepared WHERE split = 'train') AS train_rows,
       (SELECT count(*) FROM prepared WHERE split = 'test') AS test_rows
FROM class_totals t"""

LABELLED_DATA_PROFILE_SQL = PREPARED_ROWS_SQL + """
SELECT 'raw' AS stage, label, count(*) AS rows FROM labelled_urls GROUP BY label
UNION ALL SELECT 'usable', label, count(*) FROM usable GROUP BY label
UNION ALL SELECT 'rebalanced', label, count(*) FROM prepared GROUP BY label
UNION ALL SELECT split, label, count(*) FROM prepared GROUP BY split, label"""

PREVIEW_SQL = """
SELECT (row_number() OVER (ORDER BY row_id))::INTEGER AS rank, row_id,
       CASE WHEN length(url) <= 20 THEN url ELSE substr(url, 1, 17) || '...' END AS url_cut,
       label
FROM labelled_urls ORDER BY row_id LIMIT 5"""

TOKEN_CLASS_DOC_FREQ_SQL = "WITH " + USABLE_ROWS_SQL + f""",
row_tokens AS (
    SELECT label, unnest(list_distinct({TOKENS_SQL.format(text='url')})) AS token FROM usable
)
SELECT token, count(*) FILTER (WHERE label = 0) AS docs_benign,
       count(*) FILTER (WHERE label = 1) AS docs_malicious
FROM row_tokens GROUP BY token"""
