"""Keyed pseudo-random draws.

``randomSplit`` and ``sample`` with a seed pick different rows when the
partitioning changes, and no other engine can reproduce Spark's generator.
A draw computed from the row key instead is the same on every run, every
partitioning and every engine, and copies of a row (same key) always land on
the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_uniform(purpose: str, key: Column | str, seed: int = 100) -> Column:
    """Uniform draw in [0, 1) from the key.

    The first 8 hex digits of ``md5('<purpose>:<seed>:<key>')`` read as an
    unsigned 32-bit integer, divided by 2^32. Different purposes (``sample``,
    ``split``, ``fold``) give independent draws for the same key.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{purpose}:{seed}:"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)
