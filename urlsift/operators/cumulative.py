"""Running totals over an ordered column, split so no group lands on one task.

ROC, precision-recall and F1 curves need, at every distinct threshold, the
number of positives and negatives scored at or above it: a prefix sum in
score order. A window ordered over a whole group runs on a single task, and a
group here (one detector, or all rows of a model) can hold a third of the
data. So the prefix sum is done in three steps:

1. cut each group's score range into ``buckets`` contiguous ranges at
   approximate quantiles (``percentile_approx``, one small row per group);
2. total each bucket and turn the totals into per-bucket offsets -- a window
   over ``groups x buckets`` rows only;
3. run the window inside each ``(group, bucket)`` and add the offset.

Step 3 shuffles the rows once, hashed on ``(group, bucket)``; the join that
brings the offsets and the window share that partitioning. Equal scores
always fall in the same bucket, because the bucket is a function of the
score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64


def _bucket_of(value: Column, bounds: Column) -> Column:
    """Number of cut points strictly below ``value``: 0 .. len(bounds)."""
    return F.size(F.filter(bounds, lambda b: b < value)).cast("int")


def _join_null_safe(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on equal keys, NULL being equal to NULL."""
    other = other.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return rows.join(other, same, "inner").drop(*[f"_other_{key}" for key in keys])


def running_totals(df: DataFrame, group_cols: list[str], order_col: str,
                   value_cols: list[str], descending: bool = True,
                   buckets: int = BUCKETS) -> DataFrame:
    """Adds ``cum_<v>`` and ``total_<v>`` for each value column.

    ``df`` must hold one row per ``(group, order value)``. ``cum_<v>`` is the
    sum of ``v`` over rows of the same group whose order value is at or above
    this row's (``descending=True``) or at or below it (``descending=False``);
    ``total_<v>`` is the group's sum. Each group is cut into ``buckets``
    parts, which are the most tasks that can share its window.
    """
    groups = list(group_cols)
    dummy = not groups
    if dummy:
        df = df.withColumn("_grp", F.lit(0))
        groups = ["_grp"]
    fractions = [i / buckets for i in range(1, buckets)]

    if fractions:
        cuts = df.groupBy(*groups).agg(
            F.percentile_approx(order_col, fractions, 10_000).alias("_bounds"))
        bucketed = (_join_null_safe(df, cuts, groups)
                    .withColumn("_bucket", _bucket_of(F.col(order_col), F.col("_bounds")))
                    .drop("_bounds"))
    else:
        bucketed = df.withColumn("_bucket", F.lit(0))

    sums = [F.sum(v).alias(f"_bt_{v}") for v in value_cols]
    bucket_totals = bucketed.groupBy(*groups, "_bucket").agg(*sums)
    bucket_order = F.desc("_bucket") if descending else F.asc("_bucket")
    before = (Window.partitionBy(*groups).orderBy(bucket_order)
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*groups)
    offsets = bucket_totals.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{v}").over(before), F.lit(0)).alias(f"_off_{v}")
          for v in value_cols],
        *[F.sum(f"_bt_{v}").over(whole).alias(f"total_{v}") for v in value_cols])

    joined = _join_null_safe(bucketed, offsets, groups + ["_bucket"])
    value_order = F.desc(order_col) if descending else F.asc(order_col)
    inside = (Window.partitionBy(*groups, "_bucket").orderBy(value_order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.select(
        *[c for c in joined.columns if not c.startswith("_off_") and c != "_bucket"],
        *[(F.sum(v).over(inside) + F.col(f"_off_{v}")).alias(f"cum_{v}") for v in value_cols])
    return out.drop("_grp") if dummy else out
