"""Feed ingest against a plain-Python reading of the same rules, line by line."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from urlsift.plans import ingest
from urlsift.sources import feed_csv
from urlsift.sources.tables import feed_lines


def split_fields(text: str) -> list[str | None]:
    """Brute-force CSV field split: commas outside double quotes."""
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f if f != "" else None)
    return out


def classify(line_no: int, line: str) -> tuple[str, str | None, int | None]:
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1:
        return "header", None, None
    if text == "":
        return "blank", None, None
    fields = split_fields(text)
    label = fields[1] if len(fields) >= 2 else None
    if len(fields) != 2 or (label is not None and not re.fullmatch(r"-?[0-9]+", label)):
        return "corrupt", None, None
    if fields[0] is None:
        return "null_url", None, None
    if label is None:
        return "null_label", None, None
    if int(label) not in (0, 1):
        return "bad_label", None, None
    return "accepted", fields[0], int(label)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classification_matches_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {(r.file_name, r.line_no): (r.outcome, r.url, r.label)
           for r in feed_csv.classify_lines(feed_lines(spark, tables)).collect()}
    want = {(r.file_name, r.line_no): classify(r.line_no, r.line)
            for r in feed_lines(spark, tables).collect()}
    assert got == want
    summary = {r.outcome: r.lines for r in ingest.ingest_reject_summary(spark, tables).collect()}
    assert summary == dict(Counter(v[0] for v in want.values()))


def test_odd_lines(spark):
    # Made-up feed lines covering each rule.
    lines = [("f.csv", 1, "﻿url,label\r"), ("f.csv", 2, '"http://a.example/x,y",1'),
             ("f.csv", 3, "#frag.example,0"), ("f.csv", 4, "http://b.example/p,q,0"),
             ("f.csv", 5, ",1"), ("f.csv", 6, "http://c.example,"), ("f.csv", 7, "x,1.0"),
             ("f.csv", 8, "x,2"), ("f.csv", 9, "\r"), ("f.csv", 10, "url,label"),
             ("f.csv", 11, " http://d.example ,01"), ("f.csv", 12, "x,-1")]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.outcome, r.url, r.label)
           for r in feed_csv.classify_lines(df).collect()}
    assert got == {n: classify(n, text) for _, n, text in lines}
    assert got[2] == ("accepted", "http://a.example/x,y", 1)
    assert got[11] == ("accepted", " http://d.example ", 1)
    assert [got[n][0] for n in (4, 5, 6, 7, 8, 9, 10, 12)] == [
        "corrupt", "null_url", "null_label", "corrupt", "bad_label", "blank", "corrupt",
        "bad_label"]


def test_file_round_trip(spark, data_root, tmp_path):
    """Feed lines written as files and read back, in many splits per file, are unchanged."""
    lines = feed_lines(spark, f"{data_root}/sf0.01")
    target = str(tmp_path / "feeds")
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.partitionBy("file_name").text(target))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = feed_csv.read_feed_files(spark, target, name_from_folder=True)
        assert back.rdd.getNumPartitions() > 16
        got = sorted(back.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted(lines.collect())


@pytest.mark.parametrize("line, fields", [
    ('http://a"x,1"b,0', ['http://a"x', '1"b', "0"]),
    ('"a,b",1', ["a,b", "1"]),
    ('"say ""hi""",0', ['say "hi"', "0"]),
    ('"abc,1', ['"abc', "1"]),
    ('"a\u2028b",1', ["a\u2028b", "1"]),
    ("x,1\r\r", ["x", "1\r"]),
    (",1", [None, "1"]),
    ("a,", ["a", None]),
    ('""' * 50_000 + ",1", ['"' * 49_999, "1"]),
    ('"' * 100_001 + ",1", ['"' * 50_000, "1"]),
])
def test_fields_of_a_line(spark, line, fields):
    """Expected fields are written by hand; a line may hold any number of quotes."""
    rows = spark.createDataFrame([(line,)], "line string")
    got = rows.select(feed_csv.csv_fields(feed_csv.without_cr(rows.line)).alias("f")).first().f
    assert [f if f is None or len(f) < 100 else len(f) for f in got] == [f if f is None or len(f) < 100 else len(f) for f in fields]
