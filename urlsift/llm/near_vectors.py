"""Links between embedding vectors of high cosine similarity.

All vectors are compared, tile by tile. Vectors are unit-scaled and turned onto
their principal axes, which come in order of variance. Products over the first
``LEADING`` axes are taken for whole tiles at once; what the other axes can add
is at most the product of the norms of what is left there. Only pairs that can
still reach the threshold get their full product. Tiles are boxes on the first
``BOX_AXES`` axes, halved until each holds about ``TILE`` vectors. Boxes further
apart than similar vectors can be never meet.

A tile task returns numbers of links per vector and a forest with the
connections among its vectors, never its pairs. Equal vectors are compared as
one. Vectors that are null or zero, or hold nulls or non-finite numbers, link
with nothing, and neither do vectors of different lengths. Keys are integers;
several rows may share one, and each of them counts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlsift.llm.components import components

LEADING = 16
BOX_AXES = 6
TILE = 8192        # vectors
STRIP = 1024       # vectors of one tile that are multiplied with the other at once
DENSE = 0.02       # share of pairs left from which a whole product is cheaper than single ones
ROUNDING = 1e-9


def _axes(vectors: DataFrame, length: int) -> np.ndarray:
    """Principal axes as columns; any orthogonal basis serves when there is too little to learn from."""
    if vectors.limit(2).count() < 2:
        return np.eye(length)

    @F.arrow_udf("array<double>")
    def unit(rows: pa.Array) -> pa.Array:
        return pa.array(list(_unit(pa.chunked_array([rows]), length)) if len(rows) else [], pa.list_(pa.float64()))

    return PCA(k=length, inputCol="v", outputCol="p").fit(vectors.select(array_to_vector(unit("vector")).alias("v"))).pc.toArray()


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes below ``size`` tied to the smallest node that the links (a, b) connect them with."""
    label = np.arange(size)
    while len(a):
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(label, before):
            break
    tied = np.flatnonzero(label != np.arange(size))
    return tied, label[tied]


def _unit(rows: pa.ListArray | pa.ChunkedArray, length: int) -> np.ndarray:
    vectors = np.concatenate([np.asarray(c.flatten(), dtype=np.float64).reshape(-1, length) for c in rows.chunks])
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)   # so that squares neither vanish nor overflow
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def compare(x: np.ndarray, y: np.ndarray, axes: np.ndarray, least: float, same: bool):
    """Pairs of rows of x and y with a cosine of ``least`` or more, strip by strip of x."""
    def leading(z):
        turned = z @ axes
        return np.hstack([turned[:, :LEADING], np.linalg.norm(turned[:, LEADING:], axis=1, keepdims=True)])

    front_x, front_y = leading(x), leading(y)
    for at in range(0, len(x), STRIP):
        # The norms of the rest stand beside the leading axes, so one product gives sum and bound together.
        possible = front_x[at:at + STRIP] @ front_y.T >= least - ROUNDING
        if possible.mean() > DENSE:
            a, b = np.nonzero(x[at:at + STRIP] @ y.T >= least)
        else:
            a, b = np.nonzero(possible)
            found = np.einsum("ij,ij->i", x[at + a], y[b]) >= least
            a, b = a[found], b[found]
        a = a + at
        yield (a[a < b], b[a < b]) if same else (a, b)


def _box_column(halvings: list[tuple[np.ndarray, np.ndarray]]) -> Column:
    """The box of a row with leading coordinates ``at``; a halving has an axis and a cut for each box so far."""
    @F.arrow_udf("int")
    def box(rows: pa.Array) -> pa.Array:
        points = np.array(rows.to_pylist(), dtype=np.float64)
        found = np.zeros(len(points), dtype=np.int64)
        for axis, cut in halvings:
            found = 2 * found + (points[np.arange(len(points)), axis[found]] > cut[found])
        return pa.array(found, pa.int32())

    return box("at")


def _tiles(vectors: DataFrame, axes: np.ndarray, length: int, least: float) -> DataFrame:
    """Vectors with the pairs of tiles (x, y) that they take part in, and whether they are in x.

    The driver receives a few numbers per tile.
    """
    width = min(BOX_AXES, length)

    @F.arrow_udf("array<double>")
    def leading(rows: pa.Array) -> pa.Array:
        return pa.array(list(_unit(pa.chunked_array([rows]), length) @ axes[:, :width]) if len(rows) else [], pa.list_(pa.float64()))

    placed = vectors.withColumn("at", leading("vector")).checkpoint()
    halvings: list[tuple[np.ndarray, np.ndarray]] = []
    quartiles = F.array(*[F.percentile_approx(F.col("at")[k], [0.25, 0.5, 0.75], 1000) for k in range(width)])
    for level in range(max(0, placed.count() - 1).bit_length() - (TILE - 1).bit_length()):
        axis, cut = np.zeros(1 << level, dtype=np.int64), np.zeros(1 << level)
        for row in placed.groupBy(_box_column(halvings).alias("box")).agg(quartiles.alias("quartiles")).collect():
            low, middle, high = np.array(row.quartiles).T
            axis[row.box] = widest = np.argmax(high - low)
            cut[row.box] = middle[widest]
        halvings.append((axis, cut))
    placed = placed.withColumn("box", _box_column(halvings))
    ends = [F.array(*[end(F.col("at")[k]) for k in range(width)]) for end in (F.min, F.max)]
    boxes = placed.groupBy("box").agg(ends[0].alias("low"), ends[1].alias("high")).orderBy("box").collect()
    names, low, high = (np.array([row[k] for row in boxes]) for k in ("box", "low", "high"))
    reach = np.sqrt(2 - 2 * least) + ROUNDING

    @F.arrow_udf("array<struct<x:int,y:int,first:boolean>>")
    def meetings(rows: pa.Array) -> pa.Array:
        own, near = rows.to_pylist(), {}
        for t in set(own):
            at = np.searchsorted(names, t)
            gap = np.maximum(0, np.maximum(low - high[at], low[at] - high))
            # A pair of equal tiles comes once.
            near[t] = [{"x": min(t, o), "y": max(t, o), "first": t <= o} for o in names[(gap * gap).sum(axis=1) <= reach * reach].tolist()]
        return pa.array([near[t] for t in own], pa.list_(pa.struct([("x", pa.int32()), ("y", pa.int32()), ("first", pa.bool_())])))

    return placed.select("id", "copies", "vector", F.explode(meetings("box")).alias("tile")).select("id", "copies", "vector", "tile.*")


def _linked(vectors: DataFrame, length: int, least: float) -> DataFrame:
    """Rows (id, links, tied): links found for a vector in one pair of tiles, and an id it is connected with."""
    axes = _axes(vectors, length)

    def meet(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("first", "descending"), ("id", "ascending")])
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        unit = _unit(rows["vector"], length)
        same = rows["x"][0].as_py() == rows["y"][0].as_py()
        split = 0 if same else int(np.count_nonzero(rows["first"].to_numpy()))
        x, y = (unit, unit) if same else (unit[:split], unit[split:])
        links, ties = np.zeros(len(ids)), [(np.zeros(0, np.int64),) * 2]
        for a, b in compare(x, y, axes, least, same) if len(x) and len(y) else ():
            b = b + split
            links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            ties.append(_forest(a, b, len(ids)))
        node, head = _forest(*(np.concatenate(part) for part in zip(*ties)), len(ids))
        tied = ids.copy()
        tied[node] = ids[head]
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "tied": tied[some]})

    return _tiles(vectors, axes, length, least).groupBy("x", "y").applyInArrow(meet, "id long, links long, tied long")


def near_vectors(rows: DataFrame, key: str, vector: str, least: float = 0.95) -> DataFrame:
    """(key, links, component): other vectors linked with a vector, and the smallest key it is connected with."""
    given = rows.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = given.where(finite & F.exists("vector", lambda x: x != 0))
    # Rows may share a key, so each different vector gets a number of its own, which storing fixes.
    distinct = (usable.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    lengths = [row[0] for row in distinct.select(F.size("vector")).distinct().collect()]
    parts = [_linked(distinct.where(F.size("vector") == n), n, least) for n in sorted(lengths)]
    none = distinct.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("tied")).where("false")
    found = reduce(DataFrame.union, parts, none).checkpoint()
    groups = components(found.select(F.col("id").alias("a"), F.col("tied").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    each = (distinct.join(links, "id", "left").join(groups, "id", "left")
            .select("vector", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")))
    names = each.groupBy("component").agg(F.min("first").alias("name"))
    each = each.join(names, "component").select("vector", "links", "name")
    return (given.join(each, "vector", "left")
            .select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("name", "id").alias("component")))
