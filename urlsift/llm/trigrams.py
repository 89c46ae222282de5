"""Boolean trigram queries of regular expressions, and an inverted index that answers them.

``required`` reads from a pattern which trigrams any match must contain. Its
answer is a list of alternatives, each a set of trigrams that occur together;
an empty list means that the pattern requires none. ``candidates`` indexes the
trigrams that a set of rules asks for and intersects their postings, so only
rows that can match need be searched. Everything is in lower case: the index
finds some rows too many, never too few.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_STRINGS = 64   # spellings of a part of a pattern that are followed one by one
BLOCKS = 1 << 16    # each trigram's postings come in so many parts

Alternatives = list[frozenset[str]]


def _strings(item) -> set[str] | None:
    """All strings that a part of a pattern can match, if they are few."""
    kind, value = item
    if kind is ops.LITERAL:
        return {chr(value).lower()}
    if kind is ops.IN and all(k is ops.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is ops.AT or kind in (ops.ASSERT, ops.ASSERT_NOT):
        return {""}
    if kind is ops.SUBPATTERN:
        return _joined(value[-1])
    if kind is ops.BRANCH:
        parts = [_joined(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[1] == 1:
        inner = _joined(value[2])
        return inner if inner is None or value[0] == 1 else inner | {""}
    return None


def _joined(items) -> set[str] | None:
    parts = [_strings(item) for item in items]
    if None in parts or reduce(lambda n, part: n * len(part), parts, 1) > MOST_STRINGS:
        return None
    return {"".join(strings) for strings in product(*parts)} if parts else {""}


def _both(left: Alternatives, right: Alternatives) -> Alternatives:
    return [a | b for a in left for b in right] if left and right else left or right


def _of_strings(strings: set[str]) -> Alternatives:
    """Trigrams of each string; none are required if one string is too short to have any."""
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    return [] if frozenset() in sets else [a for a in sets if not any(b < a for b in sets)]


def _required(items) -> Alternatives:
    found: Alternatives = []
    run = {""}  # spellings of the literal stretch that is being read
    for item in items:
        strings = _strings(item)
        if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
            run = {a + b for a in run for b in strings}
            continue
        found, run = _both(found, _of_strings(run)), strings or {""}
        if strings is None:
            kind, value = item
            if kind is ops.SUBPATTERN:
                found = _both(found, _required(value[-1]))
            elif kind is ops.BRANCH:
                parts = [_required(branch) for branch in value[1]]
                found = _both(found, [a for part in parts for a in part] if all(parts) else [])
            elif kind in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT) and value[0] >= 1:
                found = _both(found, _required(value[2]))
    found = _both(found, _of_strings(run))
    return [a for a in dict.fromkeys(found) if not any(b < a for b in found)]


def required(pattern: str) -> Alternatives:
    return _required(_parser.parse(pattern))


def candidates(docs: DataFrame, key: str, text: Column, queries: dict[str, Alternatives]) -> DataFrame:
    """Rows that can match each rule: (rule, key). Rules that require no trigram must not be asked for."""
    wanted = sorted({t for query in queries.values() for each in query for t in each})
    present = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in wanted]))
    postings = (docs.select(F.col(key).alias("key"), F.lower(text).alias("low"))
                .select("key", F.explode(present).alias("trigram"))
                .withColumn("block", F.pmod(F.xxhash64("key"), F.lit(BLOCKS)))
                .groupBy("block", "trigram").agg(F.collect_set(F.struct("key")).alias("keys"))
                .groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("postings")))

    def keys(trigram: str) -> Column:
        # A map without the trigram gives null, which would void the intersection.
        return F.coalesce(F.col("postings")[trigram], F.filter(F.map_values("postings")[0], lambda _: F.lit(False)))

    def answer(query: Alternatives) -> Column:
        return reduce(F.array_union, [reduce(F.array_intersect, map(keys, sorted(each))) for each in query])

    hits = F.array(*[F.struct(F.lit(rule).alias("rule"), answer(query).alias("keys")) for rule, query in queries.items()])
    return (postings.select(F.explode(hits).alias("hit"))
            .select("hit.rule", F.explode("hit.keys").alias("found")).select("rule", "found.key"))
