"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urlsift.session import scratch_path

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROW_GROUP = 32 << 20    # bytes; tables with large rows are read a row group at a time


def _written(rows: DataFrame, path: str, by: str | None = None) -> DataFrame:
    spark = rows.sparkSession
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        writer = rows.write.option("parquet.block.size", ROW_GROUP)
        (writer.partitionBy(by) if by else writer).parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read again.

    A lost executor then costs no step before this one. The shuffle files that
    led to the table are deleted at once, not when the driver next collects garbage.
    """
    return _written(rows, scratch_path(rows.sparkSession, name))


class Tables:
    """Tables of one job in a new folder of their own, which the job can drop once later steps no longer read them."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = scratch_path(spark, name)
        self.names: set[str] = set()

    def store(self, rows: DataFrame, name: str, by: str | None = None) -> DataFrame:
        """Like ``stored``; ``by`` names a column whose values get separate folders."""
        if name in self.names:
            raise ValueError(f"there is a table {name} already")
        self.names.add(name)
        return _written(rows, f"{self.folder}/{name}", by)

    def drop(self, name: str) -> None:
        self.names.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
