"""Audits of labels and detector scores that feed the classifiers.

Both are single aggregations with map-side partial aggregation, so a hot key
(one host holding a large share of reports, one dominant detector) is
collapsed per partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlsift.functions.ratios import safe_ratio
from urlsift.operators.sampling import usable_rows
from urlsift.plans.detectors import labelled_scores
from urlsift.sources.tables import labelled_urls


def detector_calibration(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per detector and score bin: rows, mean score and observed malicious share.

    Scores in [0, 1] fall in ``bins`` equal-width bins (a score of 1 joins the
    top bin). A well-calibrated detector has a malicious share close to its
    mean score in every bin.
    """
    scored = labelled_scores(spark, tables_dir).where(
        F.col("score").isNotNull() & ~F.isnan("score"))
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    return (scored.groupBy("detector", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
                 F.count_if(F.col("label") == 1).alias("malicious"))
            .select("detector", "bin", (F.col("bin") / bins).alias("bin_low"),
                    ((F.col("bin") + 1) / bins).alias("bin_high"), "rows", "mean_score",
                    safe_ratio("malicious", "rows").alias("malicious_share")))


def host_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts (case-folded) whose usable reports carry both labels, with counts per label."""
    usable = usable_rows(labelled_urls(spark, tables_dir)).where(F.col("host").isNotNull())
    per_host = usable.groupBy(F.lower("host").alias("host")).agg(
        F.count_if(F.col("label") == 0).alias("benign_reports"),
        F.count_if(F.col("label") == 1).alias("malicious_reports"))
    return per_host.where((F.col("benign_reports") > 0) & (F.col("malicious_reports") > 0))


def source_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting feed: unusable share, malicious share and label disagreement.

    ``disagreement`` is, over the feed's usable rows whose URL text other
    feeds also report, the share whose label differs from the label those
    other feeds give that URL most often (rows where the other feeds tie are
    not counted). Rows without a feed name form the NULL feed.
    """
    raw = labelled_urls(spark, tables_dir)
    usable_flag = F.coalesce(F.col("url").isNotNull() & F.col("label").isin(0, 1), F.lit(False))
    volume = raw.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~usable_flag).alias("unusable_rows"),
        F.count_if(usable_flag & (F.col("label") == 1)).alias("malicious_rows"))

    per_url_source = usable_rows(raw).groupBy("url", "source").agg(
        F.count_if(F.col("label") == 1).alias("n1"), F.count_if(F.col("label") == 0).alias("n0"))
    per_url = per_url_source.groupBy("url").agg(F.sum("n1").alias("t1"), F.sum("n0").alias("t0"))
    other1 = F.col("t1") - F.col("n1")
    other0 = F.col("t0") - F.col("n0")
    disagree = (F.when(other0 > other1, F.col("n1")).otherwise(F.lit(0))
                + F.when(other1 > other0, F.col("n0")).otherwise(F.lit(0)))
    comparable = F.when(other1 != other0, F.col("n1") + F.col("n0")).otherwise(F.lit(0))
    conflicts = (per_url_source.join(per_url, "url", "inner")
                 .groupBy("source").agg(F.sum(disagree).alias("disagreeing_rows"),
                                        F.sum(comparable).alias("compared_rows")))
    joined = volume.join(conflicts, volume["source"].eqNullSafe(conflicts["source"]), "left")
    return (joined.select(volume["source"], "rows", "unusable_rows", "malicious_rows",
                          "compared_rows", "disagreeing_rows")
            .select("source", "rows", "unusable_rows",
                    safe_ratio("unusable_rows", "rows").alias("unusable_share"),
                    safe_ratio("malicious_rows", F.col("rows") - F.col("unusable_rows"))
                    .alias("malicious_share"),
                    F.coalesce("compared_rows", F.lit(0)).alias("compared_rows"),
                    safe_ratio("disagreeing_rows", "compared_rows").alias("disagreement")))


def load_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting feed: how late its reports reach the table.

    Delay is ``loaded_at - reported_at`` in seconds (negative when the load
    clock runs behind). Quartiles, the 99th percentile and the maximum show
    how far back a stream's lateness allowance must reach; ``late_share`` is
    the exact share of rows loaded more than a day after being reported.
    Quantiles are approximate (``percentile_approx``, one sketch per feed).
    """
    delay = (F.unix_micros("loaded_at") - F.unix_micros("reported_at")) / F.lit(1_000_000.0)
    rows = labelled_urls(spark, tables_dir).select("source", delay.alias("delay_s"))
    q = F.percentile_approx("delay_s", [0.25, 0.5, 0.75, 0.99], 10_000)
    per = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q"), F.max("delay_s").alias("max_delay_s"),
        F.count_if(F.col("delay_s") > 86_400).alias("late_rows"))
    return per.select("source", "rows", F.col("q")[0].alias("p25_delay_s"),
                      F.col("q")[1].alias("median_delay_s"), F.col("q")[2].alias("p75_delay_s"),
                      F.col("q")[3].alias("p99_delay_s"), "max_delay_s",
                      safe_ratio("late_rows", "rows").alias("late_share"))
