"""Tokenising URLs and counting tokens inside a row, without leaving the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token of the URL tokeniser: a run of ASCII letters, digits and underscores.
# So 'a_b' stays whole, 'bücher' gives 'b', 'cher' and '%2F' gives '2f' (escapes
# are not decoded). Finding runs takes a fraction of the time of splitting
# between them.
WORD = "[A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lower-case (Unicode rules) and cut at every non-word character.

    There are no empty pieces; order and repeats are kept. An empty or
    punctuation-only text gives an empty array; NULL gives NULL.
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD), F.lit(0))


def sorted_tokens(tokens: Column | str) -> Column:
    """The tokens in ascending order, NULL elements removed (NULL array stays NULL)."""
    return F.array_sort(F.filter(_col(tokens), lambda t: t.isNotNull()))


def run_ends(ordered: Column | str) -> Column:
    """End positions of runs of equal neighbours in a sorted array.

    ``array<struct<cur: string, nxt: string, pos: int>>`` with one element per
    distinct token: the token, the token after it and its 1-based last
    position. Every lambda refers only to its own arguments, so the sorted
    array is read, never recomputed, per element.
    """
    s = _col(ordered)
    shifted = F.concat(F.slice(s, 2, F.greatest(F.size(s) - 1, F.lit(0))),
                       F.array(F.lit(None).cast("string")))
    pairs = F.zip_with(s, shifted, lambda a, b: F.struct(a.alias("cur"), b.alias("nxt")))
    placed = F.transform(pairs, lambda x, i: F.struct(x["cur"].alias("cur"),
                                                     x["nxt"].alias("nxt"),
                                                     (i + 1).alias("pos")))
    return F.filter(placed, lambda e: e["cur"].isNotNull()
                    & (e["nxt"].isNull() | (e["cur"] != e["nxt"])))


def runs_from_ends(ends: Column | str) -> Column:
    """``array<struct<token, tf>>`` from run ends: tf = this end minus the previous end."""
    e = _col(ends)
    positions = F.transform(e, lambda x: x["pos"])
    previous = F.slice(F.concat(F.array(F.lit(0)), positions), 1, F.size(e))
    return F.zip_with(e, previous, lambda x, p: F.struct(
        x["cur"].alias("token"), (x["pos"] - p).cast("bigint").alias("tf")))


def with_token_runs(df: DataFrame, tokens_col: str, runs_col: str = "runs") -> DataFrame:
    """Adds per-row term counts ``array<struct<token: string, tf: bigint>>``.

    The tokens are sorted inside the row and runs of equal neighbours are
    counted, so counting needs no shuffle and no per-occurrence row key: each
    row, and each copy of a repeated row, is counted on its own; O(n log n)
    per row. NULL elements are ignored; a NULL or empty array gives an empty
    array. Distinct tokens come out in ascending order.

    The sorted array and the run ends are separate projections: each is
    referenced more than once by the next step, so the optimizer keeps them
    as computed columns instead of inlining (and recomputing) them.
    """
    s_col, e_col = f"_{runs_col}_sorted", f"_{runs_col}_ends"
    empty = F.array().cast("array<struct<token:string,tf:bigint>>")
    return (df.withColumn(s_col, sorted_tokens(tokens_col))
            .withColumn(e_col, run_ends(s_col))
            .withColumn(runs_col, F.coalesce(runs_from_ends(e_col), empty))
            .drop(s_col, e_col))
