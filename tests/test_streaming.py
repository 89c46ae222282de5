"""Streaming jobs stopped and restarted between arrivals lose and repeat nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from urlsift.sources.tables import LABELLED_URLS
from urlsift.streaming import jobs


def _labelled_rows(start: int, n: int):
    # Made-up reports: every fifth is malicious, some labels missing or invalid.
    out = []
    for i in range(start, start + n):
        label = None if i % 17 == 0 else (2 if i % 23 == 0 else int(i % 5 == 0))
        out.append((i, f"http://h{i % 7}.example/p{i}", label, f"h{i % 7}.example", "feed",
                    None, None))
    return out


def test_class_counts_survive_restart(spark, tmp_path):
    landing, sink, checkpoint = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    waves = [_labelled_rows(0, 300), _labelled_rows(250, 300)]  # overlapping keys: copies
    for rows in waves:
        spark.createDataFrame(rows, LABELLED_URLS).repartition(3).write.mode("append") \
            .parquet(landing)
        stream = jobs.parquet_stream(spark, landing, "labelled_urls", max_files_per_trigger=1)
        jobs.run_to_end(jobs.start_class_counts(stream, sink, checkpoint))
    got = {r.label: r.rows for r in jobs.latest_counts(spark, sink, ["label"]).collect()}
    every = waves[0] + waves[1]
    want = {}
    for r in every:
        want[r[2]] = want.get(r[2], 0) + 1
    assert got == want


def test_feed_ingest_survives_restart(spark, tmp_path):
    landing, clean, quarantine, checkpoint = (
        str(tmp_path / n) for n in ("landing", "clean", "quarantine", "ckpt"))
    # Made-up feed files: header, good lines, a bad label and a blank line.
    files = {"a.csv": ["url,label", "http://a.example,1", "http://b.example,7", ""],
             "b.csv": ["url,label\r", "http://c.example,0\r", ",1\r"]}
    for name, lines in files.items():
        df = spark.createDataFrame([(name, line) for line in lines], "file_name string, line string")
        df.coalesce(1).write.mode("append").partitionBy("file_name").text(landing)
        stream = jobs.feed_line_stream(spark, landing, name_from_folder=True)
        jobs.run_to_end(jobs.start_ingest(stream, clean, quarantine, checkpoint))
    got = sorted((r.file_name, r.line_no, r.url, r.label)
                 for r in jobs.ingested_rows(spark, clean).collect())
    assert got == [("a.csv", 2, "http://a.example", 1), ("b.csv", 2, "http://c.example", 0)]
    reasons = sorted((r.file_name, r.line_no, r.reason)
                     for r in jobs.ingested_rows(spark, quarantine).collect())
    assert reasons == [("a.csv", 3, "bad_label"), ("b.csv", 3, "null_url")]
    assert jobs.ingested_rows(spark, clean).where(F.col("url").isNull()).count() == 0


def test_large_files_are_split_and_replays_change_nothing(spark, tmp_path):
    landing, clean, quarantine = (str(tmp_path / n) for n in ("landing", "clean", "quarantine"))
    # Made-up feed files, read in splits of 300 bytes.
    names = {"long.csv": 400, "short.csv": 3}
    for name, n in names.items():
        rows = [(name, "url,label" if i == 0 else f"http://{name}.example/{i},{i % 3}") for i in range(n)]
        spark.createDataFrame(rows, "file_name string, line string").coalesce(1).write.mode("append").partitionBy("file_name").text(landing)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 300)
    try:
        for run in ("first", "replay"):    # a new checkpoint delivers every batch again
            stream = jobs.feed_line_stream(spark, landing, name_from_folder=True)
            jobs.run_to_end(jobs.start_ingest(stream, clean, quarantine, str(tmp_path / run)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    lines = {(name, i + 1): i % 3 for name, n in names.items() for i in range(1, n)}
    found = [(r.file_name, r.line_no, r.url, r.label) for r in jobs.ingested_rows(spark, clean).collect()]
    assert sorted(found) == sorted((name, i, f"http://{name}.example/{i - 1}", label) for (name, i), label in lines.items() if label < 2)
    assert jobs.ingested_rows(spark, quarantine).where("reason = 'bad_label'").count() == sum(label == 2 for label in lines.values())


def test_feed_batches_can_be_bounded_by_bytes(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # Made-up feed files, each of about 30 bytes.
    lines = [(f"{i}.csv", line) for i in range(10) for line in ("url,label", f"http://{i}.example,1")]
    spark.createDataFrame(lines, "file_name string, line string").coalesce(1).write.partitionBy("file_name").text(landing)
    batches = []
    for most in (1 << 20, 200):
        clean, quarantine, checkpoint = (str(tmp_path / f"{name}-{most}") for name in ("clean", "quarantine", "ckpt"))
        stream = jobs.feed_line_stream(spark, landing, name_from_folder=True, max_bytes_per_trigger=most)
        jobs.run_to_end(jobs.start_ingest(stream, clean, quarantine, checkpoint))
        assert sorted(r.url for r in spark.read.parquet(clean).collect()) == [f"http://{i}.example" for i in range(10)]
        batches.append(spark.read.parquet(clean).select("batch_id").distinct().count())
    assert batches[0] == 1 < batches[1] < 10
