"""Tokenising and in-row term counting on small made-up rows, including odd ones."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from urlsift.functions.keyed import keyed_uniform
from urlsift.functions.text import tokenize, with_token_runs


def test_tokenize_edge_cases(spark):
    rows = [("HTTP://Login.Example.com/a_b-c?id=7&id=7",), ("http://192.0.2.1:8080/%2Fadmin",),
            ("http://bücher.example/straße",), ("İstanbul.example",), ("",), ("://",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "u string")
           .select(tokenize("u")).collect()]
    assert got == [["http", "login", "example", "com", "a_b", "c", "id", "7", "id", "7"],
                   ["http", "192", "0", "2", "1", "8080", "2fadmin"],
                   ["http", "b", "cher", "example", "stra", "e"],
                   ["i", "stanbul", "example"], [], [], None]


def test_runs_equal_brute_force_counts(spark):
    rows = [(1, ["b", "a", "b", None, "c", "a", "a"]), (2, []), (3, None), (4, ["x"]),
            (5, ["", "", "Z"]), (6, ["q"] * 500 + ["p"] * 3)]
    df = spark.createDataFrame(rows, "id long, w array<string>")
    got = {r.id: {x.token: x.tf for x in r.runs}
           for r in with_token_runs(df, "w").collect()}
    want = {i: dict(Counter(t for t in (w or []) if t is not None)) for i, w in rows}
    assert got == want


def test_keyed_draw_is_stable_and_uniform(spark):
    df = spark.range(0, 20000).select(keyed_uniform("split", "id").alias("u"))
    stats = df.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0.0 <= stats[0] and stats[1] < 1.0 and abs(stats[2] - 0.5) < 0.01
    again = spark.range(0, 20000).repartition(7).select(keyed_uniform("split", "id").alias("u"))
    assert sorted(df.collect()) == sorted(again.collect())
