"""Vocabulary fitting: any size is a prefix of the whole ranking, ties included."""

from __future__ import annotations

from urlsift.operators import features as feat
from urlsift.plans.workflow import prepare_tables


def test_small_vocabularies_start_the_whole_one(spark, data_root):
    train = prepare_tables(spark, f"{data_root}/sf0.01").train
    stats = feat.token_stats(train).where("doc_freq >= 5").collect()
    ranking = sorted(stats, key=lambda r: (-r.term_freq, r.token))
    for size in (10_000, 50, 7):
        found = feat.vocabulary_frame(train, vocab_size=size).orderBy("index").collect()
        assert found == [(r.token, i, r.doc_freq, r.term_freq) for i, r in enumerate(ranking[:size])]


def test_ties_are_broken_by_token(spark):
    # Made-up documents: b, c and d tie on three occurrences each.
    docs = spark.createDataFrame(
        [(1, ["a", "a", "b", "c", "d"]), (2, ["a", "b", "c", "d"]), (3, ["a", "b", "c", "d", "e"])],
        "id long, tokens array<string>")
    got = [(r["token"], r["index"]) for r in
           feat.vocabulary_frame(docs, vocab_size=3, min_df=1).orderBy("index").collect()]
    assert got == [("a", 0), ("b", 1), ("c", 2)]
