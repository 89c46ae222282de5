"""Whitening of embeddings on exact integer covariances.

Entries become integers, ``floor(STEPS * entry) + SHIFT``. Cross-products of
all dimensions are summed over the different integer vectors, each taken once:
every dimension, less its smallest value, is cut into bit planes that are
packed across rows, 64 to a word. The number of rows in which two bits are both
set is the popcount of the AND of their planes, and stands for a power of two
in the product. These numbers are added over all tasks as they are, so the
covariance is centred exactly, as integers of any size, before its eigenvectors
are taken.

Vectors that are null or hold nulls, NaN or infinite entries have no rows in the
result. Vectors of another length than most (of equally many, the shorter) have
none either, nor do empty ones. Entries beyond ``LIMIT`` steps count as that.
Components without variance are left out: equal vectors alone have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlsift.llm.batches import bound_batches, slices
from urlsift.llm.storage import stored

STEPS = 64
SHIFT = 1_000_000
LIMIT = 1 << 52
ROWS = 64 * 512            # rows whose planes are held at once
WORD = 16                  # bits; keeps sums of weighted popcounts within a long for 2**40 rows
FLAT = 1e-14               # share of the largest variance under which a component has none


@dataclass(frozen=True)
class Whitener:
    n: int                   # different vectors
    sums: list[int]          # of each dimension
    axes: np.ndarray         # a component per row
    variances: np.ndarray
    explained: np.ndarray    # share of the whole variance
    identity_error: float    # largest entry of the whitened covariance less the identity


def _planes(rows: np.ndarray, bits: list[int]) -> np.ndarray:
    """Bit planes of the columns of ``rows``, one after the other, packed across rows."""
    padded = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), dtype=np.int64)
    padded[:len(rows)] = rows
    planes = [np.packbits((padded[:, d] >> b & 1).astype(np.uint8)).view(np.uint64) for d, count in enumerate(bits) for b in range(count)]
    return np.stack(planes)


def _products(batches: Iterator[pa.RecordBatch], low: np.ndarray, bits: list[int]) -> Iterator[pa.RecordBatch]:
    """Sums of products for each pair of columns, as parts that count for ``n << WORD * part``."""
    column = np.repeat(np.arange(len(bits)), bits)
    power = np.concatenate([np.arange(count) for count in bits])
    sums = np.zeros((2 * max(bits) // WORD + 1, len(bits), len(bits)), dtype=np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch["x"][at:at + ROWS]
            rows = part.flatten().to_numpy().reshape(len(part), -1) - low
            # The first column is one everywhere: its products are the sums and the number of rows.
            planes = _planes(np.hstack([np.ones((len(rows), 1), dtype=np.int64), rows]), bits)
            for i, plane in enumerate(planes):
                common = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
                common[1:][column[i + 1:] == column[i]] *= 2    # both orders of two bits of one column
                both = power[i] + power[i:]
                np.add.at(sums, (both // WORD, column[i], column[i:]), common << both % WORD)
    part, one, other = np.nonzero(sums)
    yield pa.RecordBatch.from_pydict({"part": part, "one": one, "other": other, "n": sums[part, one, other]})


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_pydict({"column": np.arange(rows.shape[1]), "low": rows.min(axis=0), "high": rows.max(axis=0)})


def steps(vector: str | Column, size: int) -> Column:
    """Vectors of ``size`` finite entries as integers; null for others."""
    @F.arrow_udf("array<long>")
    def rounded(rows: pa.Array) -> pa.Array:
        found = []
        for start, end in slices(rows, 2_000_000):
            for row in rows[start:end]:
                entries = row.values.to_numpy(zero_copy_only=False).astype(np.float64) if row.is_valid else np.zeros(0)
                usable = 0 < len(entries) == size and np.isfinite(entries).all()
                found.append(np.clip(np.floor(STEPS * entries), -LIMIT, LIMIT).astype(np.int64) + SHIFT if usable else None)
        return pa.array(found, pa.list_(pa.int64()))

    return rounded.asNondeterministic()(vector)


def usual_size(rows: DataFrame, vector: str) -> int:
    """The number of entries that most vectors have; 0 if there are none."""
    sizes = rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).agg(F.count("*").alias("n"))
    most = sizes.agg(F.max_by("size", F.struct("n", -F.col("size")))).first()[0]
    return most or 0


def fit(rows: DataFrame, vector: str, components: int = 16) -> tuple[Whitener, int]:
    """The whitener of all different integer vectors, and the number of entries that vectors must have.

    The driver receives a range per dimension and a few numbers per pair of dimensions.
    """
    bound_batches(rows.sparkSession)
    size = usual_size(rows, vector)
    different = stored(rows.select(steps(F.col(vector), size).alias("x")).where("x is not null").distinct(), "different-vectors")
    ranges = (different.mapInArrow(_ranges, "column long, low long, high long")
              .groupBy("column").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("column").collect())
    if not ranges:
        return Whitener(0, [], np.zeros((0, size)), np.zeros(0), np.zeros(0), 0.0), size
    low = np.array([r.low for r in ranges])
    bits = [1] + [max(1, (r.high - r.low).bit_length()) for r in ranges]
    found = (different.mapInArrow(lambda batches: _products(batches, low, bits), "part long, one long, other long, n long")
             .groupBy("part", "one", "other").agg(F.sum("n").alias("n")).toPandas())
    products = np.zeros((size + 1, size + 1), dtype=object)    # integers of any size
    for part, one, other, n in found.itertuples(index=False):
        products[one, other] += int(n) << WORD * int(part)
    products = np.where(np.tri(size + 1, k=-1, dtype=bool), products.T, products)
    n, sums = products[0, 0], products[0, 1:]
    centred = n * products[1:, 1:] - np.outer(sums, sums)      # n * n times the covariance
    covariance = (centred / (n * n)).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    chosen = [k for k in np.argsort(-variances)[:components] if variances[k] > FLAT * variances[-1]]
    variances, axes = variances[chosen], axes[:, chosen].T
    axes = axes * np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    scaled = (axes / np.sqrt(variances)[:, None]).astype(np.longdouble)
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(axes))).max(initial=0.0)
    total = [int(s) + int(n) * int(least) for s, least in zip(sums, low)]
    return Whitener(int(n), total, axes, variances, variances / np.trace(covariance), float(error)), size


def whiten(rows: DataFrame, vector: str, components: int = 16) -> DataFrame:
    """A row per usable vector and component, with the columns of ``rows`` and a struct ``white``.

    It has the component's number, from 1 by falling variance, the vector's
    ``whitened`` value on it, the share of variance ``explained`` by it, and the
    same for all rows: ``n`` and ``identity_error`` of the fit (see ``Whitener``).
    ``deviation`` is the squared distance of the vector from the mean, times n
    squared; null from 38 digits on.
    """
    model, size = fit(rows, vector, components)
    scaled = (model.axes / np.sqrt(model.variances)[:, None]).T

    @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
    def project(vectors: pa.Array) -> pa.Array:
        deviations, values = [], []
        for start, end in slices(vectors, 1_000_000):
            part = vectors[start:end]
            away = part.flatten().to_numpy().reshape(len(part), -1).astype(object) * model.n - np.array(model.sums, dtype=object)
            values += list((away / max(model.n, 1)).astype(float) @ scaled)
            deviations += [Decimal(d) if d < 10 ** 38 else None for d in (away * away).sum(axis=1).tolist()]
        return pa.StructArray.from_arrays([pa.array(deviations, pa.decimal128(38, 0)), pa.array(values, pa.list_(pa.float64()))], ["deviation", "whitened"])

    given = F.struct(*[F.col(f"`{name}`") for name in rows.columns])
    usable = rows.select(given.alias("row"), steps(F.col(vector), size).alias("x")).where("x is not null")
    found = usable.select("row", project.asNondeterministic()("x").alias("found"))
    each = found.select("row", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return each.select("row.*", F.struct(
        (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error")).alias("white"))
