"""Structured Streaming jobs that survive stops and restarts.

Each job takes a streaming source folder plus a sink and a checkpoint folder
(both on shared storage). Progress and state live in the checkpoint, so a
restarted query resumes exactly where the last committed micro-batch ended:

* running counts (labels, detector confusion cells) keep one state row per
  key; every micro-batch appends the keys it changed, tagged with its batch
  id, and the current counts are the latest row per key -- a replayed batch
  appends identical rows, so nothing is counted twice and nothing is
  overwritten;
* scoring is stateless per row and appends through Spark's file sink, whose
  commit log makes each input row land exactly once;
* ingest numbers the lines of the files in each micro-batch (files of any size
  are read in splits) and appends them with the batch id. A replayed batch
  appends the same lines again, and ``ingested_rows`` reads each line once.

No watermark is set on the counts: late rows must still be counted, and the
state is bounded by the number of keys, not by time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urlsift.operators import evaluation as ev
from urlsift.operators.partitioning import materialize
from urlsift.plans.detectors import report_labels
from urlsift.plans.scoring import SavedScorer
from urlsift.sources import feed_csv
from urlsift.sources.tables import SCHEMAS


def parquet_stream(spark: SparkSession, folder: str, table: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _append_batch_updates(sink: str):
    """Append each micro-batch's updated counts, tagged with its batch id.

    Nothing in the sink is ever replaced: a batch replayed after a failure
    appends the same rows under the same batch id again, and readers take,
    per key, the row of the highest batch id (``latest_counts``).
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(epoch_id).cast("bigint")).repartition(1) \
            .write.mode("append").parquet(sink)
    return write


def latest_counts(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The current running counts in a sink written by a counting stream."""
    updates = spark.read.parquet(sink)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _start(stream: DataFrame, checkpoint: str, once: bool, output_mode: str,
           path: str | None = None, batch_writer=None) -> StreamingQuery:
    """Start ``stream`` into a Parquet file sink at ``path`` or through ``batch_writer``.

    ``once`` drains what has arrived and stops (``availableNow``); otherwise
    the query keeps running with a 10-second trigger.
    """
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    if batch_writer is not None:
        writer = writer.foreachBatch(batch_writer)
    else:
        writer = writer.format("parquet").option("path", path)
    writer = (writer.trigger(availableNow=True) if once
              else writer.trigger(processingTime="10 seconds"))
    return writer.start()


def start_class_counts(stream: DataFrame, sink: str, checkpoint: str,
                       once: bool = True) -> StreamingQuery:
    """Running rows per label value (NULL a value of its own) of a labelled-URL stream."""
    counts = stream.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return _start(counts, checkpoint, once, "update",
                  batch_writer=_append_batch_updates(sink))


def start_detector_confusion(stream: DataFrame, labelled: DataFrame, sink: str,
                             checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running confusion counts per detector of a score-log stream.

    ``labelled`` is the static labelled table. Its one-label-per-report
    aggregate is computed once when the query starts and checkpointed, and
    each micro-batch joins its score rows to that snapshot (a stream-static
    join) instead of aggregating the labelled table again.
    """
    labels = materialize(report_labels(labelled))
    calls = (stream.where(F.col("prediction").isNotNull())
             .select("row_id", "detector", "prediction")
             .join(labels, "row_id", "inner"))
    counts = ev.confusion_counts(calls, group_cols=["detector"])
    return _start(counts, checkpoint, once, "update",
                  batch_writer=_append_batch_updates(sink))


def start_scoring(stream: DataFrame, scorer: SavedScorer, sink: str, checkpoint: str,
                  once: bool = True) -> StreamingQuery:
    """Append ``url_id, score, p_malicious, prediction`` for every arriving URL."""
    scores = scorer.score(stream)
    return _start(scores, checkpoint, once, "append", path=sink)


def feed_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                     name_from_folder: bool = False, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of delivered CSV files; a file arrives whole in one micro-batch.

    The file name is the file's own name, or with ``name_from_folder`` the
    value of a ``file_name=<name>`` folder holding the delivery. Micro-batches
    may be bounded by files or by bytes, not by both. Each has a fixed cost,
    so where small files arrive in great numbers, bytes are the better bound.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return feed_csv.raw_lines(reader, folder, name_from_folder)


def start_ingest(lines: DataFrame, clean_sink: str, quarantine_sink: str,
                 checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append the clean rows and the quarantine of a ``feed_line_stream``; read both with ``ingested_rows``."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        classified = feed_csv.classify_lines(feed_csv.number_lines(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:    # lines are classified once for both sinks
            for rows, sink in ((feed_csv.accepted_rows(classified), clean_sink),
                               (feed_csv.quarantine_rows(classified), quarantine_sink)):
                rows.withColumn("batch_id", F.lit(epoch_id).cast("bigint")).write.mode("append").parquet(sink)
        finally:
            classified.unpersist()

    return _start(lines, checkpoint, once, "append", batch_writer=write)


def ingested_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The rows of a sink of ``start_ingest``, each line of a file once."""
    return spark.read.parquet(sink).drop("batch_id").dropDuplicates(["file_name", "line_no"])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, then stop it."""
    query.awaitTermination()
    query.stop()
