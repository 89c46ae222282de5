"""Columns over lists of spans: (kind, start, end), in code points, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"


def ordered(spans: Column, kinds: list[str], kind_first: bool) -> Column:
    """Spans by kind (in the order given) then start, or by start then kind."""
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(kinds) for x in (k, i)])

    def key(span: Column) -> Column:
        parts = [rank[span["kind"]].alias("kind_rank"), span["start"].alias("start")]
        return F.struct(*(parts if kind_first else parts[::-1]), span["end"].alias("end"), span["kind"].alias("kind"))

    return F.sort_array(F.transform(spans, key))


def written(spans: Column) -> Column:
    """The spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def digest(spans: Column) -> Column:
    """SHA-256 of the written spans, in lower-case hex."""
    return F.sha2(written(spans), 256)
