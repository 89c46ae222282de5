"""Near-duplicate texts by Order MinHash and banded alignment.

A text's shingles are its runs of ``SHINGLE`` words, repeats numbered. For each
of several hash functions the two smallest shingles are kept in the order in
which they stand in the text, so a sketch agrees only if both content and
order do. ``ROWS`` such values make a band; texts that agree in a band are
candidates. A candidate pair is a link if an alignment finds the texts alike:
one less their word edit distance over the length of the longer is at least
``ALIKE``. Only a band of the alignment table as wide as that distance may be
is computed.

Equal texts are one class from the start and never paired. Within a bucket,
each class outside the largest group is compared with one member of that group,
a different one in each band and each of ``TURNS`` turns. This joins a group of
near-copies of any size with few comparisons. Classes that are then still
outside are compared with every class of the other groups in their buckets, so
no link between candidates is lost. That is done in blocks of ``block`` classes,
by word counts first; only pairs that these leave open are aligned.

Null and empty texts, and texts without words, have no near-copies but equal
ones (null counts as empty). Keys are integers. Rows that share a key but not
their text each get the class of their own text.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsift.llm.batches import bound_batches, number_words, slices
from urlsift.llm.blocks import BLOCK, open_pairs, word_counts
from urlsift.llm.components import components
from urlsift.llm.storage import stored

# Of two texts whose word edit distance is just within the limit, with scattered changes, 98 in 100 pairs become candidates.
SHINGLE = 3
ALIKE = 0.8
BANDS, ROWS = 30, 1
TURNS = 2
MOST_HASHES = 2_000_000    # held at once for one text
MIX = np.uint64(0xBF58476D1CE4E5B9)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


SEEDS = _scramble(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def sketch(words: np.ndarray) -> np.ndarray:
    """One number per band for a text given as word hashes; texts under a shingle's length count as one shingle."""
    n = max(1, len(words) - SHINGLE + 1)
    shingles = np.zeros(n, dtype=np.uint64)
    for k in range(min(SHINGLE, len(words))):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    order = np.argsort(shingles, kind="stable")
    same = np.concatenate([[False], shingles[order[1:]] == shingles[order[:-1]]])
    if same.any():  # number the repeats of a shingle in text order
        place = np.arange(n)
        shingles[order] += (place - np.maximum.accumulate(np.where(same, 0, place))).astype(np.uint64) * MIX
    early, late = (np.empty(len(SEEDS), dtype=np.uint64) for _ in range(2))
    step = max(1, MOST_HASHES // n)
    for at in range(0, len(SEEDS), step):
        hashed = _scramble(shingles[None, :] ^ SEEDS[at:at + step, None])
        each = np.arange(len(hashed))
        first = hashed.argmin(axis=1)
        lowest = hashed[each, first]
        hashed[each, first] = np.uint64(0xFFFFFFFFFFFFFFFF)
        second = hashed.argmin(axis=1)
        next_lowest = hashed[each, second]
        early[at:at + step] = np.where(first <= second, lowest, next_lowest)
        late[at:at + step] = np.where(first <= second, next_lowest, lowest)
    values = _scramble(early * np.uint64(3) + late).reshape(BANDS, ROWS)
    bands = values[:, 0]
    for k in range(1, ROWS):
        bands = _scramble(bands * np.uint64(5) + values[:, k])
    return bands.view(np.int64)


def edit_distance(a: list, b: list, most: int) -> int | None:
    """Word edit distance of two texts, or None if it is over ``most``.

    One column of the alignment table at a time, as the bits of an integer:
    +1 and -1 steps down the column within ``most`` cells of the diagonal.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    a, b = a[start:], b[start:]
    while a and b and a[-1] == b[-1]:
        a.pop()
        b.pop()
    if abs(len(a) - len(b)) > most:
        return None
    if not a or not b:
        return len(a) + len(b)
    places: defaultdict = defaultdict(int)
    for i, word in enumerate(a):
        places[word] |= 1 << i
    width = 2 * most + 1
    # Bit i of the band stands for row j - most + i of column j; rows above the table count as steps of +1.
    band = (1 << width) - 1
    up, down = band ^ ((1 << most) - 1), 0
    last = len(a)
    score = min(most, last)
    # Follow the band's lower edge until it leaves the table, then the table's last row.
    for j, word in enumerate(b):
        shift = j - most
        match = (places[word] >> shift if shift >= 0 else places[word] << -shift) & band if word in places else 0
        zero = ((((match & up) + up) ^ up) | match | down) & band
        right_up = (down | ~(zero | up)) & band
        right_down = zero & up
        if j + most < last:
            score += not zero >> (width - 1) & 1
        else:
            bit = last - 1 - j + most
            score += (right_up >> bit & 1) - (right_down >> bit & 1)
        up = (right_down | ~((zero >> 1) | right_up)) & band
        down = (zero >> 1) & right_up
    return score if score <= most else None


def alike(one: str, other: str, least: float = ALIKE) -> bool:
    a, b = one.split(), other.split()
    longer = max(len(a), len(b))
    return longer > 0 and edit_distance(a, b, int((1 - least) * longer + 1e-9)) is not None


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are alike."""
    @F.arrow_udf("boolean")
    def check(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([alike(x.as_py(), y.as_py()) for x, y in zip(left, right)], pa.bool_())

    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .where(check("text_a", "text_b")).select("a", "b"))


def _split_buckets(buckets: DataFrame, groups: DataFrame | None, turn: int) -> DataFrame:
    """Members of the buckets that hold several groups, with one member of the largest group as ``head``."""
    grouped = buckets.withColumn("group", F.col("id"))
    if groups is not None:
        grouped = buckets.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    largest = (grouped.groupBy("band", "value", "group").agg(F.count("*").alias("n"), F.min_by("id", F.xxhash64("id", "band", F.lit(turn))).alias("head"))
               .groupBy("band", "value").agg(F.max_by(F.struct("group", "head"), F.struct("n", "group")).alias("main"),
                                             F.sum("n").alias("members"), (F.sum("n") - F.max("n")).alias("others"))
               .where("others > 0"))
    return (grouped.join(largest, ["band", "value"])
            .select("band", "value", "id", "group", (F.col("group") == F.col("main.group")).alias("in_largest"),
                    F.col("main.head").alias("head"), "members", "others"))


def near_copies(docs: DataFrame, key: str, text: str, block: int = BLOCK) -> DataFrame:
    """(key, class): texts linked by near-copies share a class, named by its smallest key."""
    bound_batches(docs.sparkSession)

    @F.arrow_udf("array<long>")
    def sketches(texts: pa.Array) -> pa.Array:
        found = []
        for start, end in slices(texts):
            words, places, counts = number_words(t.split() for t in texts[start:end].to_pylist())
            hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)
            found += [sketch(row) if len(row) else None for row in np.split(hashes[places], np.cumsum(counts)[:-1])]
        return pa.array(found, pa.list_(pa.int64()))

    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).select("*", digest)
    # Rows may share a key, so each different text gets a number of its own, which storing fixes.
    classes = stored(rows.groupBy("digest").agg(F.min("key").alias("first")).withColumn("id", F.monotonically_increasing_id()), "different-texts")

    def of_each(part: DataFrame, chosen: DataFrame, column: str) -> DataFrame:
        """A column of ``part`` by number of the text, from one row of each text."""
        one = part.join(chosen.withColumnRenamed("digest", "of"), (F.col("digest") == F.col("of")) & (F.col("key") == F.col("first")))
        return one.groupBy("digest", "id").agg(F.first(column).alias(column)).drop("digest")

    # Sketches are cheaper to compute for all texts than texts are to move.
    sketched = stored(of_each(rows.select("key", "digest", sketches("text").alias("bands")), classes, "bands"), "text-sketches")
    buckets = sketched.select("id", F.posexplode("bands").alias("band", "value"))
    shared = buckets.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = stored(buckets.join(shared, ["band", "value"]), "text-buckets")
    # From here on only texts that share a bucket are read.
    texts = stored(of_each(rows, classes.join(buckets.select("id").distinct(), "id", "left_semi"), "text"), "texts-in-buckets")
    links, groups = None, None
    for turn in range(TURNS):
        split = _split_buckets(buckets, groups, turn)
        pairs = split.where(~F.col("in_largest")).select(F.col("id").alias("a"), F.col("head").alias("b"))
        found = stored(_verified(pairs.distinct(), texts), "near-copy-links")
        links = found if links is None else links.union(found)
        groups = components(links)
    split = stored(_split_buckets(buckets, groups, TURNS), "split-buckets")
    profiles = (texts.join(split.select("id").distinct(), "id", "left_semi")
                .select("id", word_counts(F.col("text")).alias("counts")).join(sketched, "id"))
    pairs = open_pairs(split, stored(profiles, "text-profiles"), ALIKE, block)
    groups = components(links.union(_verified(pairs, texts)))
    named = classes.join(groups, "id", "left").select("digest", "first", F.coalesce("component", "id").alias("component"))
    names = named.groupBy("component").agg(F.min("first").alias("class"))
    return rows.join(named.join(names, "component").select("digest", "class"), "digest").select(F.col("key").alias(key), "class")
