"""The shared preparation chain behind every classifier report.

usable rows -> keyed rebalance -> keyed 80/20 split -> tokens -> features
fitted on the training rows -> vectors. Preparation is lazy. Before features
are fitted, the prepared rows are written once to the shared folder, so a
report reads its input twice (for class totals and for the rows), however many
steps follow. Reports that fit several models to parts of the same rows store
them once for all (``stored_counts``). The only values that reach the driver are a handful of counts
(class totals, fitted-row and training-class counts) and the fitted vocabulary
(bounded by its size parameter).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsift.functions.text import with_token_runs
from urlsift.operators import features as feat
from urlsift.operators import sampling as smp
from urlsift.operators.partitioning import stored
from urlsift.sources.tables import labelled_urls

ROW_COLUMNS = ["row_id", "url", "label", "host", "source", "reported_at", "loaded_at"]
RUNS = "token_runs"


@dataclass
class Prepared:
    """Labelled rows at every preparation stage."""

    raw: DataFrame
    usable: DataFrame
    rebalanced: DataFrame  # all columns + split + tokens
    positives: int
    negatives: int

    @property
    def train(self) -> DataFrame:
        return self.rebalanced.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rebalanced.where(F.col("split") == "test")


def stored_counts(rows: DataFrame, name: str) -> DataFrame:
    """Rows stored with their tokens and term counts, for several fits to parts of them.

    ``prepare`` and ``featurize`` neither compute nor store these again.
    """
    rows = rows if "tokens" in rows.columns else feat.with_tokens(rows)
    return stored(with_token_runs(rows, "tokens", RUNS), name)


def prepare(raw: DataFrame, ratio: str = "all", sample_seed: int = smp.DEFAULT_SEED,
            split_seed: int = smp.DEFAULT_SEED, train_fraction: float = 0.8) -> Prepared:
    """Usable rows, rebalanced and split by keyed draws, with URL tokens."""
    usable = smp.usable_rows(raw)
    positives, negatives = smp.class_totals(usable)
    reb = smp.rebalance(usable, ratio=ratio, seed=sample_seed, totals=(positives, negatives))
    reb = smp.assign_split(reb, train_fraction, seed=split_seed)
    reb = reb if RUNS in reb.columns else feat.with_tokens(reb)
    return Prepared(raw=raw, usable=usable, rebalanced=reb, positives=positives,
                    negatives=negatives)


def prepare_tables(spark: SparkSession, tables_dir: str, **kwargs) -> Prepared:
    return prepare(labelled_urls(spark, tables_dir), **kwargs)


@dataclass
class Featurized:
    """A prepared table with features fitted on its training rows (or on all rows).

    ``train_classes`` holds the training rows' (benign, malicious) counts,
    taken in the same pass that counts the rows the features are fitted on;
    ``cached`` is set while the rows' vectors are persisted for several fits.
    """

    prepared: Prepared
    features: feat.FeatureModel
    train_classes: tuple[int, int] = (0, 0)
    cached: DataFrame | None = None

    def require_both_classes(self) -> None:
        benign, malicious = self.train_classes
        if not benign or not malicious:
            raise ValueError(f"training rows need both classes; got {malicious} malicious "
                             f"and {benign} benign")

    def vectors(self, df: DataFrame) -> DataFrame:
        return self.features.vectors(df)

    def persist_vectors(self) -> "Featurized":
        """Keep every rebalanced row's vector (memory, then disk) for several fits.

        Lost blocks are recomputed from lineage. Release with ``release``.
        """
        self.cached = self.vectors(self.prepared.rebalanced).persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()
            self.cached = None

    def _split_vectors(self, side: str) -> DataFrame:
        if self.cached is not None:
            return self.cached.where(F.col("split") == side)
        return self.vectors(self.prepared.train if side == "train" else self.prepared.test)

    @property
    def train_vectors(self) -> DataFrame:
        return self._split_vectors("train")

    @property
    def train_rows(self) -> int:
        return sum(self.train_classes)

    def fit_input(self) -> DataFrame:
        """Training vectors for an iterative fit, with the parallelism of the input."""
        return self.train_vectors

    @property
    def test_vectors(self) -> DataFrame:
        return self._split_vectors("test")


def featurize(prepared: Prepared, fit_on: str = "train",
              vocab_size: int = feat.DEFAULT_VOCAB_SIZE,
              min_df: float = feat.DEFAULT_MIN_DF) -> Featurized:
    """Fit vocabulary and IDF on the training rows (``fit_on="train"``) or on
    every rebalanced row (``fit_on="all"``, which lets test rows shape the
    features)."""
    if fit_on not in ("train", "all"):
        raise ValueError(f"fit_on must be 'train' or 'all', not {fit_on!r}")
    runs_col = RUNS if RUNS in prepared.rebalanced.columns else None
    if not runs_col:
        prepared = replace(prepared, rebalanced=stored(prepared.rebalanced, "prepared-rows"))
    is_train = F.col("split") == "train"
    stats = prepared.rebalanced.agg(
        F.count(F.lit(1)).alias("all_rows"), F.count_if(is_train).alias("train_rows"),
        F.count_if(is_train & (F.col("label") == 0)).alias("benign"),
        F.count_if(is_train & (F.col("label") == 1)).alias("malicious")).first()
    docs = prepared.train if fit_on == "train" else prepared.rebalanced
    rows = stats["train_rows"] if fit_on == "train" else stats["all_rows"]
    model = feat.fit_features(docs, vocab_size=vocab_size, min_df=min_df, rows=rows, runs_col=runs_col)
    return Featurized(prepared=prepared, features=model,
                      train_classes=(int(stats["benign"]), int(stats["malicious"])))


def featurize_tables(spark: SparkSession, tables_dir: str, fit_on: str = "train",
                     **kwargs) -> Featurized:
    return featurize(prepare_tables(spark, tables_dir, **kwargs), fit_on=fit_on)


# ------------------------------------------------------------ reference SQL
# The same preparation in DuckDB SQL, used by the tests to check the Spark
# jobs. Copies of a report are told apart by ``occ`` (an occurrence number);
# the keyed draws and the tokeniser match the Spark expressions (DuckDB
# lower-cases a dotted capital I differently, so it is rewritten first).
KEYED_DRAW_SQL = "('0x' || substr(md5('{purpose}:{seed}:' || {key}::VARCHAR), 1, 8))::BIGINT / 4294967296.0"

TOKENS_SQL = ("list_filter(regexp_split_to_array(lower(replace({text}, 'İ', 'i' || chr(775))), "
              "'[^A-Za-z0-9_]+'), lambda t: t <> '')")

USABLE_ROWS_SQL = """
usable AS (
    SELECT * FROM labelled_urls WHERE url IS NOT NULL AND label IN (0, 1)
),
class_totals AS (
    SELECT count(*) FILTER (WHERE label = 1) AS positives,
           count(*) FILTER (WHERE label = 0) AS negatives FROM usable
)"""

PREPARED_ROWS_SQL = "WITH " + USABLE_ROWS_SQL + """,
rebalanced AS (
    SELECT u.* FROM usable u, class_totals t
    WHERE u.label = 1 OR (u.label = 0 AND """ + KEYED_DRAW_SQL.format(
    purpose="sample", seed=100, key="u.row_id") + """
          < CASE WHEN t.positives + t.negatives > 0
                 THEN t.positives::DOUBLE / (t.positives + t.negatives) ELSE 0 END)
),
prepared AS (
    SELECT *, row_number() OVER () AS occ,
           CASE WHEN """ + KEYED_DRAW_SQL.format(purpose="split", seed=100, key="row_id") + """ < 0.8
                THEN 'train' ELSE 'test' END AS split,
           """ + TOKENS_SQL.format(text="url") + """ AS tokens
    FROM rebalanced
)"""

FEATURES_SQL_TEMPLATE = """,
token_counts AS (
    SELECT occ, token, count(*) AS tf
    FROM (SELECT occ, unnest(tokens) AS token FROM prepared) GROUP BY occ, token
),
fit_rows AS (SELECT count(*) AS m FROM prepared WHERE {fit_filter}),
token_stats AS (
    SELECT c.token, count(*) AS doc_freq, sum(c.tf)::BIGINT AS term_freq
    FROM token_counts c JOIN prepared r USING (occ) WHERE {fit_filter} GROUP BY c.token
),
vocabulary AS (
    SELECT token, (row_number() OVER (ORDER BY term_freq DESC, token) - 1)::INTEGER AS "index",
           doc_freq, term_freq
    FROM token_stats WHERE doc_freq >= 5
    ORDER BY term_freq DESC, token LIMIT 10000
),
idf AS (
    SELECT v.*, ln((f.m + 1.0) / (v.doc_freq + 1.0)) AS idf FROM vocabulary v, fit_rows f
),
weights AS (
    SELECT r.occ, r.row_id, r.label, r.split, c.token, c.tf, c.tf * i.idf AS tfidf
    FROM token_counts c JOIN prepared r USING (occ) JOIN idf i USING (token)
)"""

TRAIN_FEATURES_SQL = PREPARED_ROWS_SQL + FEATURES_SQL_TEMPLATE.format(
    fit_filter="split = 'train'")
ALL_ROWS_FEATURES_SQL = PREPARED_ROWS_SQL + FEATURES_SQL_TEMPLATE.format(fit_filter="true")
