"""Comparisons of bucket members in blocks, so that few pairs leave a task.

A bucket whose members are to be compared with many others is cut into blocks
of bounded size. Each pair of blocks meets in one tile, whatever the bucket's
size. Tiles hold no texts but their word counts in a fixed number of bins,
which show how many words two texts differ by at least. Only pairs that this
bound leaves open are returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlsift.llm.batches import number_words, slices

BLOCK = 1024      # expected members of a block
BINS = 2048       # a multiple of FOLD
MOST = 15         # counts above this are taken as this, which only loosens the bound
FOLD = 128        # BINS / FOLD * MOST fits a byte
ASKS, LARGEST, OTHER = 0, 1, 2


def word_counts(text: Column) -> Column:
    """The number of words of a text, and how many fall into each bin."""
    @F.arrow_udf("struct<words: int, bins: binary>")
    def count(texts: pa.Array) -> pa.Array:
        lengths, bins = [], []
        for start, end in slices(texts):
            words, places, counts = number_words(t.split() for t in texts[start:end].to_pylist())
            hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)
            for row in np.split((hashes % np.uint64(BINS)).astype(np.int64)[places], np.cumsum(counts)[:-1]):
                lengths.append(len(row))
                bins.append(np.minimum(np.bincount(row, minlength=BINS), MOST).astype(np.uint8).tobytes())
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int32()), pa.array(bins, pa.binary())], ["words", "bins"])

    return count(text)


def least_distance(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A lower bound of the word edit distance between a text and others, given their bins."""
    common = np.minimum(others, one)
    while common.shape[1] > FOLD:
        half = common.shape[1] // 2
        common = common[:, :half] + common[:, half:]
    return np.maximum(one.sum(dtype=np.int64), others.sum(axis=1, dtype=np.int64)) - common.sum(axis=1, dtype=np.int64)


def _open_pairs(members: pa.StructArray, band: int, least: float) -> np.ndarray:
    """Pairs (a, b) of one tile that may be alike and first meet in this band."""
    ids, groups, roles, words = (members.field(k).to_numpy(zero_copy_only=False) for k in ("id", "group", "role", "words"))
    bins = np.frombuffer(b"".join(members.field("bins").to_pylist()), dtype=np.uint8).reshape(-1, BINS)
    bands = members.field("bands").flatten().to_numpy().reshape(len(ids), -1)
    answers = np.flatnonzero(roles != ASKS)
    found = [np.zeros((0, 2), dtype=np.int64)]
    for i in np.flatnonzero(roles == ASKS):
        due = answers[(groups[answers] != groups[i]) & ((roles[answers] == LARGEST) | (ids[answers] < ids[i]))]
        longer = np.maximum(words[due], words[i])
        due = due[least_distance(bins[i], bins[due]) <= (1 - least) * longer + 1e-9]
        due = due[(bands[due, :band] != bands[i, :band]).all(axis=1)]
        found.append(np.column_stack([np.full(len(due), ids[i]), ids[due]]))
    return np.concatenate(found)


def open_pairs(members: DataFrame, profiles: DataFrame, least: float, block: int = BLOCK) -> DataFrame:
    """Pairs (a, b) that share a bucket, are of different groups and may be alike by ``least``.

    ``members`` has a row per bucket (band, value) and id, with the id's group,
    whether that is the bucket's largest group (``in_largest``), and the
    bucket's number of ``members`` and of ``others``, those outside the largest
    group. No pair within the largest group is compared. ``profiles`` has each
    id's ``counts`` (see ``word_counts``) and its values in all ``bands``.
    """
    def blocks(count: str) -> Column:
        return F.ceil(F.col(count) / block)

    def rows(role: Column, own: str, opposite: str, asks: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), blocks(own))
        tile = F.explode(F.sequence(F.lit(0).cast("long"), blocks(opposite) - 1))
        chosen = members.where(~F.col("in_largest")) if asks else members
        placed = chosen.select("band", "value", "id", "group", role.alias("role"), mine.alias("mine"), tile.alias("opposite"))
        row, column = ("mine", "opposite") if asks else ("opposite", "mine")
        return placed.select("band", "value", F.col(row).alias("row"), F.col(column).alias("column"), "id", "group", "role")

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def compare(bands: pa.Array, tiles: pa.Array) -> pa.Array:
        found = [_open_pairs(tiles[k].values, bands[k].as_py(), least) for k in range(len(tiles))]
        pairs = np.concatenate(found) if found else np.zeros((0, 2), dtype=np.int64)
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in found])]).astype(np.int32)
        both = pa.StructArray.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(offsets), both)

    answers = F.when(F.col("in_largest"), LARGEST).otherwise(OTHER)
    placed = rows(F.lit(ASKS), "others", "members", True).union(rows(answers, "members", "others", False))
    member = F.struct("id", "group", "role", F.col("counts.words").alias("words"), F.col("counts.bins").alias("bins"), "bands")
    tiles = placed.join(profiles, "id").groupBy("band", "value", "row", "column").agg(F.collect_list(member).alias("tile"))
    return tiles.select(F.explode(compare("band", "tile")).alias("pair")).select("pair.a", "pair.b")
