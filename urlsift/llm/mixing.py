"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Its documents are due unequally
often: a document of twice the length counts ``PREFERENCE`` more, since long
texts carry more context, and no document is due more than ``most`` times. Whole
copies are certain, and the remaining fraction is the chance of one more. For
these last copies the documents of a source are ranked by the odds of a random
number divided by the odds of inclusion, and taken in that order until their
words reach what the target still lacks, so a source misses its target by less
than one document.

Random numbers are hashes of the document key, so a rerun takes the same
documents. No source is ever ordered as a whole: ranks are summed over
``RANGES`` ranges, and only documents of the one range in which the target is
reached are ranked one by one. What documents must know of their source is a
small table (a row per source and doubling of length), stored so that Spark
knows its size and can send it to the documents instead of moving them.

A null source is a source of its own. Documents of size 0 or null are never
due. Rows with equal keys draw the same number; ties are broken by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urlsift.llm.storage import stored

RANGES = 1 << 16
PREFERENCE = 0.25
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: str | Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Targets for a table of (source, source_size): ``share`` times all words, dealt by weight.

    Sources in order, null last, take the weights in turn. No target exceeds
    ``most`` times its source; what is over goes to the others by weight.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(named) - 1) % len(weights) + 1)
    # Sources reach their limit in the order of limit / weight. Once the first k have, the others
    # share what is left by weight, which holds when the next one stays within its limit.
    filling = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (sizes.withColumn("weight", turn.cast("double"))
            .withColumn("most", most * F.col("source_size"))
            .withColumn("fill", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", -F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", -F.col("level"))))
                        .over(Window.partitionBy())["col2"])
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("weight") * F.col("level"), F.col("most"))).alias("target")))


def _due(lengths: DataFrame, aims: DataFrame, most: float) -> DataFrame:
    """Copies due by source and length class: proportional to the class's preference up to ``most``, and exact in total words.

    ``lengths`` has the words of each (source, doubling), ``aims`` each source's target.
    """
    same = F.col("source").eqNullSafe(F.col("of"))
    rows = (lengths.join(aims.withColumnRenamed("source", "of"), same).drop("of")
            .withColumn("preference", 1 + PREFERENCE * F.col("doubling")))
    # The most preferred classes reach the limit first. Once k have, the others share what is left by preference,
    # which holds when the next one stays within the limit.
    order = Window.partitionBy("source").orderBy(F.desc("preference"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("target") - most * F.coalesce(F.sum("words").over(before), F.lit(0))
    unit = F.try_divide(left, F.sum(F.col("words") * F.col("preference")).over(after))
    rows = rows.withColumn("unit", unit).withColumn("unit", F.max(F.when(F.col("unit") * F.col("preference") <= most, F.col("unit")))
                                                    .over(Window.partitionBy("source")))
    due = F.least(F.lit(most), F.coalesce(F.col("unit") * F.col("preference"), F.lit(most)))
    return rows.select("source", "doubling", "words", "source_size", "target", F.when(F.col("words") > 0, due).otherwise(0.0).alias("due"))


def mix(docs: DataFrame, key: str, source: str, size: Column, weights: tuple[int, ...] = (5, 2, 1),
        share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The rows with a struct ``mix``: size, source_size, target, due (expected copies) and copies (how often the document is taken)."""
    draw = (F.pmod(F.xxhash64(F.lit("mix"), F.col(key)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), draw.alias("draw"))
    rows = rows.withColumn("doubling", F.when(F.col("size") > 0, F.floor(F.log2("size"))).otherwise(0).cast("int"))
    # Texts are measured once for all that is decided by source.
    sizes = stored(rows.select("source", "size", "doubling", "draw"), "document-sizes")
    lengths = stored(sizes.groupBy("source", "doubling").agg(F.sum("size").alias("words")), "source-lengths")
    aims = targets(lengths.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    plan = stored(_due(lengths, aims, most), "source-plan")
    same = F.col("source").eqNullSafe(F.col("of"))

    def ranked(part: DataFrame) -> DataFrame:
        """With what is due, and the odds as a number from 0 to 1 and its range; null where no further copy is possible."""
        chance = F.col("due") - F.floor("due")
        odds = F.col("draw") / (1 - F.col("draw")) * (1 - chance) / chance
        # With ==, Spark would add a filter on the doubling and measure each text again for it.
        return (part.join(plan.drop("words").toDF("of", "of_doubling", "source_size", "target", "due"),
                          same & F.col("doubling").eqNullSafe(F.col("of_doubling"))).drop("of", "of_doubling")
                .withColumn("rank", F.when((chance > 0) & (F.col("size") > 0), odds / (1 + odds))).withColumn("range", F.floor(F.col("rank") * RANGES)))

    lacking = plan.groupBy("source").agg(F.sum(F.col("words") * (F.col("due") - F.floor("due"))).alias("lacking")).withColumnRenamed("source", "of")
    so_far = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    reached = (ranked(sizes).where("range is not null").groupBy("source", "range").agg(F.sum("size").alias("words"))
               .withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
               .join(lacking, same).where(F.col("before") < F.col("lacking"))
               .groupBy("source").agg(F.max_by(F.struct("range", "before", "lacking"), "range").alias("last")))
    rows = ranked(rows).join(stored(reached, "source-limits").withColumnRenamed("source", "of"), same, "left").drop("of")

    def taken(part: DataFrame, extra: Column) -> DataFrame:
        copies = (F.when(F.col("size") > 0, F.floor("due")).otherwise(0) + F.when(extra, 1).otherwise(0)).cast("int")
        return part.select("doc.*", F.struct("size", "source_size", "target", "due", copies.alias("copies")).alias("mix"))

    edge = F.coalesce(F.col("range") == F.col("last.range"), F.lit(False))
    clear = taken(rows.where(~edge), F.coalesce(F.col("range") < F.col("last.range"), F.lit(False)))
    earlier = Window.partitionBy("source").orderBy("rank", "size").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("last.before") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    # The document that crosses the target is taken if that comes nearer to it.
    return clear.unionByName(taken(rows.where(edge).withColumn("ahead", ahead), F.col("ahead") + F.col("size") / 2 <= F.col("last.lacking")))
