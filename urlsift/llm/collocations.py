"""Phrases whose words occur together more often than apart, by dynamic itemset counting.

The texts lie in shards that are scanned in turn, over and over. Single words
are counted from the first shard on. After each shard, a phrase joins the count
once both phrases that are shorter by one word at either end have been seen
``least`` times so far. It leaves when it has seen every shard once, wherever it
started, so its count is exact; if it is too rare by then, it is forgotten.
Phrases of all lengths are thus counted in the same scans.

What tasks must know of the phrases seen so far is when each reached the
threshold. That travels in a table of fixed size: a phrase has two cells, which
hold the scan from which it may be extended, and the later of the two counts.
Where cells are shared, some phrases are counted that need not be, for a full
cycle as well. So a crowded table costs time and never changes a count.

Texts are cut into words once. A scan reads runs of numbered words and sends on
phrases with their counts in each run.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urlsift.llm.batches import bound_batches, number_words, slices
from urlsift.llm.storage import Tables

LEAST = 30                 # occurrences of a phrase in its language
LONGEST = 4                # words of a phrase
SHARDS = 3
CELLS = 1 << 23            # for each length of phrase, one byte each
NEVER = 255
RUN_WORDS = 2_000_000      # words of a run
UNKNOWN = "und"
SALTS = 64

BREAK = b","
_FROM = bytes(range(ord("A"), ord("Z") + 1)) + b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(_FROM, _FROM[:26].lower() + BREAK * 10)


def _numbering() -> defaultdict:
    """Numbers words as they come, from 1; a break is 0."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[BREAK] = 0
    return numbers


def _runs(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Numbered words of many texts, by language: the different words, and their numbers in text order, -1 for a break."""
    made, held, size = TaskContext.get().partitionId(), {}, 0

    def done() -> Iterator[pa.RecordBatch]:
        nonlocal made
        for lang, (numbers, rows) in held.items():
            codes = np.concatenate(rows) - 1
            made += 1
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([made % shards], pa.int32()), "lang": pa.array([lang], pa.string()),
                "total": pa.array([np.count_nonzero(codes >= 0)], pa.int64()),
                "words": pa.array([[word.decode() for word in list(numbers)[1:]]], pa.list_(pa.string())),
                "codes": pa.array([codes], pa.list_(pa.int32()))})
        held.clear()

    for batch in batches:
        for start, end in slices(batch["text"]):
            for lang, text in zip(batch["lang"][start:end].to_pylist(), batch["text"][start:end].to_pylist()):
                if lang not in held:
                    held[lang] = (_numbering(), [])
                numbers, rows = held[lang]
                words = (text.encode().translate(PLAIN).replace(BREAK, b" , ") + b" ,").split()
                rows.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words)))
                size += len(words)
                if size >= RUN_WORDS:
                    yield from done()
                    size = 0
    yield from done()


def _extended(phrase: np.ndarray | np.uint64, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase with one more word."""
    with np.errstate(over="ignore"):
        mixed = (phrase * np.uint64(0x9E3779B97F4A7C15) + word) ^ (word >> np.uint64(32))
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def _hashes(words: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)


def _cells(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    return (hashes % np.uint64(cells)).astype(np.int64), ((hashes >> np.uint64(32)) % np.uint64(cells)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch], packed: bytes, lengths: int, scan: int, shards: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Phrases of up to ``longest`` words that this scan counts, with their first scan and their number in each run.

    ``packed`` is the compressed table of cells, for so many ``lengths`` of phrases.
    """
    known = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(lengths, -1)

    def rows(lang: str, words: pa.Array, codes: np.ndarray, at: np.ndarray, since: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
        key = codes[at].astype(np.int64)
        for k in range(1, size):
            if k > 1:
                key = pd.factorize(key)[0]
            key = key * len(words) + codes[at + k]
        number, different = pd.factorize(key)
        first = np.empty(len(different), dtype=np.int64)
        first[number[::-1]] = np.arange(len(at))[::-1]
        times = np.bincount(number, minlength=len(different))
        for k in range(0, len(first), 200_000):
            part = first[k:k + 200_000]
            phrase = pc.binary_join_element_wise(*[words.take(pa.array(codes[at[part] + i])) for i in range(size)], " ")
            yield pa.RecordBatch.from_pydict({
                "lang": pa.repeat(pa.scalar(lang), len(part)), "phrase": phrase,
                "since": pa.array(since[part], pa.int32()), "n": pa.array(times[k:k + 200_000], pa.int64())})

    def ready(size: int, hashes: np.ndarray) -> np.ndarray:
        one, other = _cells(hashes, known.shape[1])
        return np.maximum(known[size - 1][one], known[size - 1][other])

    for batch in batches:
        for lang, words, codes in zip(*(batch[name] for name in ("lang", "words", "codes"))):
            lang, words, codes = lang.as_py(), words.values, codes.values.to_numpy()
            if scan < shards:
                at = np.flatnonzero(codes >= 0)
                yield from rows(lang, words, codes, at, np.zeros(len(at), dtype=np.int32), 1)
            if longest == 1:
                continue
            word = np.append(_hashes(words.to_pylist()), np.uint64(0))    # the last entry stands for a break
            phrase = _extended(_hashes([lang])[0], word)
            since = ready(1, phrase)
            since[-1] = NEVER
            since, phrase = since[codes], phrase[codes]
            for size in range(2, longest + 1):
                since = np.maximum(since[:-1], since[1:])
                at = np.flatnonzero(since <= scan)
                due = at[since[at].astype(np.int32) > scan - shards]
                if len(due):
                    yield from rows(lang, words, codes, due, since[due], size)
                if size < longest:
                    phrase[at] = _extended(phrase[at], word[codes[at + size - 1]])
                    since = np.full(len(since), NEVER, dtype=np.uint8)
                    since[at] = ready(size, phrase[at])


def _cell_numbers(lang: str | Column, phrase: str | Column, cells: int) -> Column:
    """The two cells of a phrase, numbered through all lengths."""
    @F.arrow_udf("array<long>")
    def numbers(langs: pa.Array, phrases: pa.Array) -> pa.Array:
        words, places, counts = number_words(phrase.split(" ") for phrase in phrases.to_pylist())
        names, named, _ = number_words([langs.to_pylist()])
        word, first = _hashes(words)[places], np.cumsum(counts) - counts
        found = _hashes(names)[named]
        for k in range(counts.max(initial=0)):
            longer = np.flatnonzero(counts > k)
            found[longer] = _extended(found[longer], word[first[longer] + k])
        both = np.stack(_cells(found, cells), axis=1) + ((counts - 1) * cells)[:, None]
        return pa.array(both.tolist(), pa.list_(pa.int64()))

    return numbers(lang, phrase)


def _mark(known: np.ndarray, fresh: DataFrame, scan: int) -> set[int]:
    """Note in ``known`` that these phrases may be extended from ``scan`` on, if not before; gives the lengths of new ones.

    The driver receives one bit per cell at most.
    """
    cell = fresh.select(F.explode(_cell_numbers("lang", "phrase", known.shape[1])).alias("cell")).select((F.col("cell") + 1).alias("cell"))
    blocks = (cell.groupBy(F.bitmap_bucket_number("cell").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")).collect())
    flat, sizes = known.reshape(-1), set()
    for block in blocks:
        bits = np.unpackbits(np.frombuffer(block.bits, dtype=np.uint8), bitorder="little")
        found = (block.block - 1) * len(bits) + np.flatnonzero(bits)
        found = found[flat[found] == NEVER]
        flat[found] = scan
        sizes.update((found // known.shape[1] + 1).tolist())
    return sizes


def frequent_phrases(docs: DataFrame, lang: str, text: str, least: int = LEAST, longest: int = LONGEST,
                     shards: int = SHARDS, cells: int = CELLS) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, n) of phrases of up to ``longest`` words that occur ``least`` times or more, and (lang, total) words."""
    if longest * shards >= NEVER:
        raise ValueError("too many scans")
    bound_batches(docs.sparkSession)
    tables = Tables(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    runs = tables.store(texts.mapInArrow(lambda batches: _runs(batches, shards),
                                         "shard int, lang string, total long, words array<string>, codes array<int>"), "runs", by="shard")
    totals = tables.store(runs.groupBy("lang").agg(F.sum("total").alias("total")), "totals")
    known = np.full((longest - 1, cells), NEVER, dtype=np.uint8)
    latest = {0: 0}     # for each length, the last scan from which some phrase of it may be extended
    scan, counting, finished, words = 0, None, [], F.size(F.split("phrase", " "))
    while due := [size for size, since in latest.items() if since > scan - shards and size < longest]:
        packed = docs.sparkSession.sparkContext.broadcast(zlib.compress(known, 1))

        def count(batches, packed=packed, scan=scan, top=max(due) + 1):
            return _counted(batches, packed.value, longest - 1, scan, shards, top)

        seen = (runs.where(F.col("shard") == scan % shards).select("lang", "words", "codes")
                .mapInArrow(count, "lang string, phrase string, since int, n long"))
        if counting is not None:
            seen = seen.unionByName(counting)
        over = F.col("since") <= scan - shards + 1
        # A phrase has the same first scan everywhere.
        now = tables.store(seen.groupBy("lang", "phrase", "since").agg(F.sum("n").alias("n")).where(~over | (F.col("n") >= least)), f"scan-{scan}")
        packed.destroy()    # each scan has its own; none is needed once its counts are stored
        finished.append(tables.store(now.where(over).select("lang", "phrase", words.alias("size"), "n"), f"finished-{scan}"))
        if scan:
            tables.drop(f"scan-{scan - 1}")
        for size in _mark(known, now.where((F.col("n") >= least) & (words < longest)), scan + 1):
            latest[size] = scan + 1
        counting = now.where(~over)
        scan += 1
    tables.drop(f"scan-{scan - 1}")
    tables.drop("runs")
    phrases = finished[0]
    for part in finished[1:]:
        phrases = phrases.union(part)
    return phrases, totals


def _contained(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, longer): for each phrase of two words or more within longer ones, the highest count of these."""
    words, size = F.split("phrase", " "), F.col("size")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.array_join(F.slice(words, at, n), " "))))
    return (phrases.where("size > 2").select("lang", "n", F.explode(inner).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))


def collocations(docs: DataFrame, lang: str, text: str, top: int = 2000, scale: int = 2_000_000, covered: int = 80, **counting) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts occur together than apart.

    A phrase is cut in two where that gives the lowest score, ``scale`` times
    its count over the sum of its parts' counts. Phrases of which a longer one
    holds ``covered`` in 100 occurrences or more give way to it. Columns: lang,
    rank, phrase, its count a, those of its parts l and r, the words n of the
    language, and score.
    """
    phrases, totals = frequent_phrases(docs, lang, text, **counting)
    words, size = F.split("phrase", " "), F.col("size")
    cuts = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("first"), F.array_join(F.slice(words, k + 1, size - k), " ").alias("rest")))
    parts = phrases.select("lang", "phrase", "n")
    scored = (phrases.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.explode(cuts).alias("cut"))
              .select("lang", "phrase", "a", "cut.*")
              .join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
              .withColumn("score", F.expr(f"cast({scale} as decimal(18,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(20,0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("lowest")))
    wide = "decimal(19,0)"
    kept = (scored.join(_contained(phrases), ["lang", "phrase"], "left")
            .where(F.coalesce(F.lit(100) * F.col("longer").cast(wide) < F.lit(covered) * F.col("a").cast(wide), F.lit(True)))
            .select("lang", "phrase", "a", "lowest.*"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each of a few parts of a language first, so that no task sorts a whole language.
    salted = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    best = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
