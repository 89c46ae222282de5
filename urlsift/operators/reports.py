"""Small helpers for shaping report tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_single_rows(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """Put the columns of several one-row tables side by side, without a join.

    Each frame supplies different columns; they are stacked by name (missing
    columns NULL) and folded with one global aggregate, so no cross join is
    planned.
    """
    stacked = frames[0]
    for other in frames[1:]:
        stacked = stacked.unionByName(other, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def top_ranked(df: DataFrame, group_cols: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with ``rank`` 1..n.

    The groups here are few (classes), and the window keeps a running top-n
    per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)
