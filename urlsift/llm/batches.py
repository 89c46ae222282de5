"""Arrow batches of texts, taken in slices of bounded size, and the distinct words in them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 8_000_000


def bound_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python in batches of bounded size, however long the texts are.

    By default only the number of rows is bounded. The setting stays with the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SLICE_BYTES)


def text_digest(text: str | Column) -> Column:
    """128 bits that tell texts apart, in place of the text or of a key that several texts may share."""
    return F.unhex(F.md5(text))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a column of texts or lists into runs of rows of about ``most`` bytes or elements, one row at least."""
    measure = pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    ends = np.cumsum(pc.fill_null(measure(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, end
        start = end


def number_words(rows: Iterable[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Number the distinct words of several rows: the words, the number at each place, and words per row."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    rows = list(rows)
    counts = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
    places = np.fromiter(map(numbers.__getitem__, chain.from_iterable(rows)), dtype=np.int64, count=counts.sum())
    return list(numbers), places, counts


def lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Arrow lists of the given lengths over one flat array."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
