"""Class profiling, rebalancing and keyed splitting of labelled rows.

Every draw is a keyed hash of the row key (see ``functions.keyed``), so the
result does not depend on partitioning or row order, copies of a row are
kept or dropped together, and the only shuffle-free filter per row is
applied where the rows already are. The one number the rebalance needs -- the
sampling fraction -- is a single global aggregate that comes back to the
driver as a scalar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsift.functions.keyed import keyed_uniform
from urlsift.functions.ratios import safe_ratio

DEFAULT_SEED = 100


def usable_rows(df: DataFrame, url_col: str = "url", label_col: str = "label") -> DataFrame:
    """Rows a classifier can learn from: a URL is present and the label is 0 or 1.

    Repeated rows are kept, each counting once per occurrence. The predicate
    is pushed down to the Parquet scan.
    """
    return df.where(F.col(url_col).isNotNull() & F.col(label_col).isin(0, 1))


def class_counts(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per label value, NULL being a value of its own: ``(label, rows)``."""
    return df.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))


def positive_ratio(usable: DataFrame, label_col: str = "label") -> DataFrame:
    """One row: ``positives``, ``rows`` and ``ratio = positives / rows`` (NULL when empty)."""
    return (usable.agg(F.count_if(F.col(label_col) == 1).alias("positives"),
                       F.count(F.lit(1)).alias("rows"))
            .select("positives", "rows", safe_ratio("positives", "rows").alias("ratio")))


def class_totals(usable: DataFrame, label_col: str = "label") -> tuple[int, int]:
    """(positives, negatives) of usable rows, as driver-side integers."""
    row = usable.agg(F.count_if(F.col(label_col) == 1).alias("p"),
                     F.count_if(F.col(label_col) == 0).alias("n")).first()
    return int(row["p"]), int(row["n"])


def sampling_fraction(positives: int, negatives: int, ratio: str = "all") -> float:
    """Benign sampling fraction.

    ``ratio="all"`` is positives over all usable rows, the classic choice that
    leaves the result unbalanced (20% positives become about 56%).
    ``ratio="equal"`` is positives over negatives, capped at 1, for a near
    50/50 mix; with no negatives it is 0.
    """
    if ratio == "all":
        total = positives + negatives
        return positives / total if total else 0.0
    if ratio == "equal":
        return min(1.0, positives / negatives) if negatives else 0.0
    raise ValueError(f"ratio must be 'all' or 'equal', not {ratio!r}")


def filter_by_label(usable: DataFrame, k: int = 1, label_col: str = "label") -> DataFrame:
    """Usable rows of class ``k``, every copy kept."""
    return usable.where(F.col(label_col) == F.lit(k))


def sample_negatives(usable: DataFrame, fraction: float, key_col: str = "row_id",
                     label_col: str = "label", seed: int = DEFAULT_SEED) -> DataFrame:
    """Keyed Bernoulli sample of benign rows: keep when ``u('sample', key) < fraction``."""
    return usable.where((F.col(label_col) == 0)
                        & (keyed_uniform("sample", key_col, seed) < F.lit(float(fraction))))


def union_classes(positives: DataFrame, sampled_negatives: DataFrame) -> DataFrame:
    """Bag union by column name; repeats stay."""
    return positives.unionByName(sampled_negatives)


def rebalance(usable: DataFrame, ratio: str = "all", key_col: str = "row_id",
              label_col: str = "label", seed: int = DEFAULT_SEED,
              totals: tuple[int, int] | None = None) -> DataFrame:
    """Every malicious row plus a keyed sample of benign rows.

    Expressed as one filter rather than a union of two scans, so the table is
    read once; the result equals ``union_classes(filter_by_label(...),
    sample_negatives(...))``.
    """
    positives, negatives = totals if totals is not None else class_totals(usable, label_col)
    fraction = sampling_fraction(positives, negatives, ratio)
    keep_benign = keyed_uniform("sample", key_col, seed) < F.lit(float(fraction))
    return usable.where((F.col(label_col) == 1) | ((F.col(label_col) == 0) & keep_benign))


def assign_split(df: DataFrame, train_fraction: float = 0.8, key_col: str = "row_id",
                 seed: int = DEFAULT_SEED, split_col: str = "split") -> DataFrame:
    """Adds ``split`` = 'train' when ``u('split', key) < train_fraction`` else 'test'."""
    draw = keyed_uniform("split", key_col, seed)
    return df.withColumn(split_col, F.when(draw < F.lit(float(train_fraction)), F.lit("train"))
                         .otherwise(F.lit("test")))


def assign_folds(df: DataFrame, num_folds: int = 5, key_col: str = "row_id",
                 seed: int = DEFAULT_SEED, fold_col: str = "fold") -> DataFrame:
    """Adds ``fold = floor(num_folds * u('fold', key))``, an integer 0..num_folds-1."""
    return df.withColumn(fold_col, F.floor(F.lit(num_folds) * keyed_uniform("fold", key_col, seed))
                         .cast("int"))
