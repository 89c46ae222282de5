"""Phrase counts and ranks equal those of a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from urlsift.llm import collocations


def plain(rows, least, top=2000):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    phrases = {p: a for p, a in count.items() if a >= least and len(p) > 2}
    found = {}
    for (lang, *words), a in phrases.items():
        cuts = [(2_000_000 * a // (l + r), k, l, r) for k in range(1, len(words))
                for l, r in [(count[(lang, *words[:k])], count[(lang, *words[k:])])]]
        score, _, l, r = min(cuts)
        found[lang, *words] = (score, a, l, r)
    for (lang, *words), a in phrases.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                inner = (lang, *words[i:i + n])
                if 100 * a >= 80 * phrases[inner]:
                    found.pop(inner, None)
    out = []
    for lang in total:
        best = sorted((-s, -a, " ".join(p[1:]).encode(), l, r) for p, (s, a, l, r) in found.items() if p[0] == lang)
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(best[:top], 1)]
    return sorted(out)


def made_up(seed: int, n: int):
    pick = random.Random(seed)
    words = ["The", "new", "york", "times", "É", "é", "of", "a\xa0b", "x", "Y", "ça"]
    ends = [" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n", "! "]
    rows = []
    for _ in range(n):
        text = "".join(pick.choice(["new york times", "state of the art", *words]) + pick.choice(ends) for _ in range(pick.randrange(30)))
        rows.append((pick.choice(["en", "en", "fr", None]), text))
    return [*rows, ("en", None), (None, ""), ("de", "only a few words"), ("en", "again and again " * 500)]


@pytest.mark.parametrize("shards, cells", [(3, 1 << 16), (1, 1 << 16), (4, 8)])
def test_phrases_match_a_plain_count(spark, monkeypatch, shards, cells):
    monkeypatch.setattr(collocations, "RUN_WORDS", 300)    # so that every shard has several runs
    rows = made_up(shards, 500)
    docs = spark.createDataFrame([(*row, i, "x") for i, row in enumerate(rows)], "lang string, text string, n int, phrase string").repartition(3)
    found = collocations.collocations(docs, "lang", "text", least=12, shards=shards, cells=cells)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 12)
    few = collocations.collocations(docs, "lang", "text", least=12, top=3, shards=shards, cells=cells)
    assert sorted(map(tuple, few.collect())) == plain(rows, 12, 3)


def test_no_texts_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string"), "lang", "text").count() == 0
