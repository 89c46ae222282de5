"""Session helpers: building a session for local runs and locating shared storage."""

from __future__ import annotations

import atexit
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and shuffle
# partition counts at run time (including skew splitting), ANSI mode makes bad
# casts fail loudly, UTC keeps timestamps stable across machines, and
# checkpoint files are removed once nothing references them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "urlsift", extra: dict | None = None) -> SparkSession:
    """A local session for development and tests, with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the session (the context's checkpoint directory or
    ``spark.checkpoint.dir``). Where neither is set, a folder under the
    session's warehouse directory -- the cluster's shared table storage -- is
    registered as the checkpoint directory. Jobs that write intermediate
    tables, stream checkpoints or fitted models put them under this folder,
    so every executor sees them and they outlive a lost executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(f"{warehouse}/_checkpoints")
        path = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


_scratch: dict[str, SparkSession] = {}    # folders of this process


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder.

    What is written there lasts as long as this Python process, because
    results may still be read from it; then it is deleted.
    """
    path = f"{checkpoint_root(spark)}/urlsift/{name}-{uuid.uuid4().hex[:12]}"
    _scratch[path] = spark
    return path


def delete_scratch(folder: str, inside: str = "") -> None:
    """Delete a folder named by ``scratch_path`` in this process, or one folder ``inside`` it."""
    spark = _scratch[folder]
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{inside}" if inside else folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@atexit.register
def _delete_all_scratch() -> None:
    try:
        for folder in list(_scratch):
            delete_scratch(folder)
    except Py4JError:
        pass    # Spark's own process has ended already
