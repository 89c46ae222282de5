"""Removal of passages that occur more than once in a corpus.

A passage is a window of ``WINDOW`` consecutive words. The minimiser of a window
is the smallest hash of the ``GRAM`` consecutive words within it, so equal windows
have equal minimisers. Neighbouring windows with the same minimiser travel as
one packed string to the bucket of that minimiser, where all windows of the
bucket are sorted and counted exactly. Words covered by a window that occurs
again anywhere, the same document included, are removed.

Only minimisers that occur more than once can have repeated windows, so no
text moves for the others. Equal packed strings are counted before they move.
Windows of a minimiser with over ``CROWDED`` occurrences, as a phrase found in
many documents has, go to buckets by their own hash instead.

A null text has no words. Rows are told apart by key and text, so several rows
may share a key; equal rows repeat each other like any others.
"""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsift.llm.batches import bound_batches, number_words, slices, text_digest
from urlsift.llm.storage import stored

WINDOW = 35
GRAM = 8
CROWDED = 2_000
WORD = re.compile("[^ \t-\r]+")


def _runs(words: list[list[str]], window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: row, first word, number of windows, minimiser, how often it is in the run."""
    distinct, places, counts = number_words(words)
    hashes = pd.util.hash_array(np.array(distinct, dtype=object), categorize=False) if distinct else np.zeros(0, np.uint64)
    each = hashes[places]
    grams = np.zeros(max(0, len(each) - gram + 1), dtype=np.uint64)
    for k in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + each[k:k + len(grams)]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    low, width, wanted = grams, 1, window - gram + 1
    while 2 * width <= wanted:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if rest := wanted - width:
        low = np.minimum(low[:-rest], low[rest:])
    row = np.repeat(np.arange(len(words)), counts)
    starts = np.cumsum(counts) - counts
    place = np.arange(len(row)) - starts[row]
    at = np.flatnonzero(place + window <= counts[row])
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    new = np.concatenate([[True], (low[at[1:]] != low[at[:-1]]) | (row[at[1:]] != row[at[:-1]])])
    first = np.flatnonzero(new)
    n = np.diff(np.concatenate([first, [len(at)]]))
    first = at[first]
    spans = n + wanted - 1
    ends = np.cumsum(spans)
    inside = np.arange(ends[-1]) + np.repeat(first - (ends - spans), spans)
    times = np.add.reduceat((grams[inside] == np.repeat(low[first], spans)).astype(np.int64), ends - spans)
    return row[first], place[first], n, low[first].view(np.int64), times


def _split(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def _repeated_in(strings: list[str], times: list[int], window: int) -> list[list[int]]:
    """For packed strings of one bucket: the places of windows that occur more than once in all."""
    found = []
    for number, string in enumerate(strings):
        words = string.split(" ")
        found += [(" ".join(words[i:i + window]), number, i) for i in range(len(words) - window + 1)]
    found.sort()
    places: list[list[int]] = [[] for _ in strings]
    for _, same in groupby(found, key=lambda item: item[0]):
        same = list(same)
        if len(same) > 1 or times[same[0][1]] > 1:
            for _, number, at in same:
                places[number].append(at)
    return places


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    return texts.select(F.struct("key", text_digest("text").alias("copy")).alias("key"), "text")


def repeated(docs: DataFrame, key: str, text: str, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Repeated passages by document: (key, spans), spans being lists of first word and end.

    The key is a struct of the document's ``key`` and a digest of its ``text``.
    """
    bound_batches(docs.sparkSession)
    texts = _keyed(docs, key, text)
    kind = texts.schema["key"].dataType.simpleString()

    def runs(batches):
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start)
                row, first, n, minimiser, times = _runs([_split(t) for t in part["text"].to_pylist()], window, gram)
                yield pa.RecordBatch.from_arrays([part["key"].take(pa.array(row)), pa.array(first, pa.int32()), pa.array(n, pa.int32()),
                                                  pa.array(minimiser, pa.int64()), pa.array(times, pa.int32())],
                                                 ["key", "first", "n", "minimiser", "times"])

    def packed(batches):
        for batch in batches:
            for start, end in slices(batch["text"]):
                keys, firsts, buckets, strings = [], [], [], []
                for at in range(start, end):
                    words = _split(batch["text"][at].as_py())
                    for run in batch["runs"][at].as_py():
                        first, n = run["first"], run["n"]
                        # A crowded minimiser's windows travel one by one; bucket null asks for their own hash.
                        for begin, size in [(first + i, 1) for i in range(n)] if run["crowded"] else [(first, n)]:
                            keys.append(at)
                            firsts.append(begin)
                            buckets.append(None if run["crowded"] else run["minimiser"])
                            strings.append(" ".join(words[begin:begin + size + window - 1]))
                yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(keys, pa.int64())), pa.array(firsts, pa.int32()),
                                                  pa.array(buckets, pa.int64()), pa.array(strings, pa.string())],
                                                 ["key", "first", "bucket", "string"])

    def counted(batches):
        bucket, strings, times = None, [], []

        def done():
            places = _repeated_in(strings, times, window)
            some = [i for i, found in enumerate(places) if found]
            return pa.RecordBatch.from_pydict({"string": pa.array([strings[i] for i in some], pa.string()),
                                               "places": pa.array([places[i] for i in some], pa.list_(pa.int32()))})

        for batch in batches:
            for b, string, n in zip(*(column.to_pylist() for column in batch.columns)):
                if b != bucket and strings:
                    yield done()
                    strings, times = [], []
                bucket = b
                strings.append(string)
                times.append(n)
        yield done()

    found = stored(texts.mapInArrow(runs, f"key {kind}, first int, n int, minimiser long, times int"), "passage-runs")
    again = found.groupBy("minimiser").agg(F.sum("times").alias("total")).where("total > 1")
    chosen = (found.join(again, "minimiser")
              .groupBy("key").agg(F.collect_set(F.struct("first", "n", "minimiser", (F.col("total") > CROWDED).alias("crowded"))).alias("runs")))
    strings = stored(
        texts.join(chosen.withColumnRenamed("key", "of"), F.col("key") == F.col("of")).select("key", "text", "runs")
        .mapInArrow(packed, f"key {kind}, first int, bucket long, string string")
        .select("key", "first", F.coalesce("bucket", F.xxhash64("string")).alias("bucket"), "string", F.unhex(F.md5("string")).alias("digest")),
        "packed-passages")
    # Equal strings are counted, then sent to their bucket, in two steps, so that one shuffle's files go before the next.
    distinct = stored(strings.groupBy("bucket", "string").agg(F.count("*").alias("times")), "distinct-passages")
    places = stored(distinct.repartition("bucket").sortWithinPartitions("bucket")
                    .mapInArrow(counted, "string string, places array<int>")
                    .select(F.unhex(F.md5("string")).alias("digest"), "places"), "repeated-windows")
    # A string has the same windows wherever it stands, and lies in one bucket only.
    spans = F.transform("places", lambda at: F.struct((F.col("first") + at).alias("first"), (F.col("first") + at + window).alias("end")))
    return stored(strings.select("key", "first", "digest").join(places, "digest")
                  .groupBy("key").agg(F.flatten(F.collect_list(spans)).alias("spans")), "repeated-passages")


def strip_repeated(docs: DataFrame, key: str, text: str, window: int = WINDOW) -> DataFrame:
    """One row per document: key, n_words, n_removed, and ``kept``, the remaining words joined by single spaces."""
    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def strip(texts: pa.Array, spans: pa.Array) -> pa.Array:
        totals, removed, kept = [], [], []
        for text, found in zip(texts, spans):
            words = _split(text.as_py())
            totals.append(len(words))
            if found.is_valid and len(found.values):
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, found.values.field("first").to_numpy(), 1)
                np.add.at(edges, found.values.field("end").to_numpy(), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            removed.append(totals[-1] - len(words))
            kept.append(" ".join(words))
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                          ["n_words", "n_removed", "kept"])

    spans = repeated(docs, key, text, window).withColumnRenamed("key", "_spans_of")
    joined = _keyed(docs, key, text).join(spans, F.col("key") == F.col("_spans_of"), "left")
    return joined.select(F.col("key.key").alias(key), strip("text", "spans").alias("left")).select(key, "left.*")
