"""Mixing, page texts, vectors and components on small tables."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from urlsift.llm import main_text, mixing, near_vectors
from urlsift.llm.components import components


def test_mix_reaches_targets_and_repeats(spark):
    pick = random.Random(5)
    rows = [(i, ["a", "b", "c", None][i % 4], pick.randrange(0, 200)) for i in range(2000)] + [(9000, "empty", 0), (9001, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    def mixed():
        return mixing.mix(docs, "doc_id", "source", F.coalesce("size", F.lit(0)))
    found = mixed().select("doc_id", "source", "mix.*").withColumnRenamed("size", "n").collect()
    sizes, taken, target = {}, {}, {}
    for r in found:
        assert 0 <= r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r.n
        taken[r.source] = taken.get(r.source, 0) + r.n * r.copies
        target[r.source] = r.target
    assert math.isclose(sum(target.values()), 1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= 200 and target[s] <= 2 * sizes[s] for s in sizes)
    assert sorted(map(str, found)) == sorted(map(str, mixed().repartition(7).select("doc_id", "source", "mix.*").withColumnRenamed("size", "n").collect()))
    assert mixing.mix(docs.where("false"), "doc_id", "source", F.col("size")).count() == 0


def test_last_copies_follow_the_odds_of_inclusion(spark):
    """Over many documents, those of a length class are taken as often as they are due."""
    pick = random.Random(9)
    docs = spark.createDataFrame([(i, pick.choice(["a", "a", "b", "c"]), 2 ** pick.randrange(1, 9)) for i in range(40_000)], "doc_id long, source string, size long")
    found = (mixing.mix(docs, "doc_id", "source", F.col("size")).groupBy("source", "size")
             .agg(F.avg("mix.copies").alias("copies"), F.min("mix.due").alias("due"), F.max("mix.due").alias("most"), F.count("*").alias("n")).collect())
    for r in found:
        assert r.due == r.most <= 2 and abs(r.copies - r.due) < 4 * math.sqrt(0.25 / r.n) + 0.01
    for source in "bc":
        due = [r.due for r in sorted(found, key=lambda r: r["size"]) if r.source == source]
        assert due == sorted(due) and (due[0] < due[-1] or due[0] == 2)
    assert any(r.due < 2 for r in found)


def test_main_text_of_marked_and_unmarked_pages(spark):
    # All pages are made up for this test.
    marked = ("<nav><ul><li><a href=x>Home</a></ul></nav><article><h1>Title {0}</h1><p>Some words &amp; more of them, {0} times."
              "<p>A second part that says a little more.</article><footer>&copy; {0}</footer>")
    pages = spark.createDataFrame([(marked.format(i),) for i in range(60)] + [(None,), ("",)], "html string")
    model = main_text.fit(pages)
    texts = [r[0] for r in pages.select(main_text.main_text_column("html", model)).collect()]
    assert texts[3] == "Title 3\nSome words & more of them, 3 times.\nA second part that says a little more." and texts[-2:] == ["", ""]
    odd = "<article><p>Kept text of the page, long enough.<script>var a = '<p>no</p>'</script><div class='comments'><p>I do not agree at all.</div></article><!-- open"
    assert model.text(odd) == "Kept text of the page, long enough."


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 40)
    pick = random.Random(2)
    centres = [[pick.gauss(0, 1) for _ in range(20)] for _ in range(12)]
    vectors = [[x + pick.gauss(0, 0.15) for x in pick.choice(centres)] for _ in range(150)]
    vectors += [vectors[0], None, [0.0] * 20, [float("nan")] * 20, [1.0, None], [1.0, 2.0], [2.0, 4.0], []]
    docs = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    usable = {i: v for i, v in enumerate(vectors) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    cos = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
    near = {i: [j for j, w in usable.items() if i != j and len(v) == len(w) and cos(v, w) >= 0.95] for i, v in usable.items()}
    head = {i: i for i in range(len(vectors))}
    for _ in vectors:
        head |= {i: min([head[i], *(head[j] for j in near[i])]) for i in near}
    found = near_vectors.near_vectors(docs, "vec_id", "embedding").collect()
    assert {r.vec_id: (r.links, r.component) for r in found} == {i: (len(near.get(i, ())), head[i]) for i in head}


def test_components_of_chains_and_empty_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert components(links.where("false")).count() == 0
