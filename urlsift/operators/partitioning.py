"""Computing shared inputs once, in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from urlsift.session import checkpoint_root, scratch_path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, in the shared checkpoint folder.

    For small aggregated tables that several later steps read: each reader
    then scans the checkpoint instead of recomputing the whole plan, and a
    lost executor costs a re-read, not a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table that later steps read instead.

    For large tables: each step reads only the columns it needs.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
