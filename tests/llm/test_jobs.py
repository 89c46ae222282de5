"""Whole-table jobs: columns, digests and decisions against plain Python over the same tables, with odd rows among them."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from urlsift.llm import near_copies, queries

WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet").collect()


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal(text: str) -> list[tuple[str, int, int]]:
    def spans(kind, pattern, fits):
        return [(kind, *m.span()) for m in re.finditer(pattern, text) if fits(m[0])]

    def digits(match):
        return re.sub("[^0-9]", "", match)

    return (spans("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True)
            + spans("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split(".")))
            + spans("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m)))
            + spans("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15))


def test_personal_data_columns(spark, tables, docs):
    found = queries.personal_data(spark, tables).collect()
    assert found[0].asDict().keys() >= {"doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"}
    want = Counter()
    for row in docs:
        spans = personal(row.text or "")
        count = Counter(kind for kind, _, _ in spans)
        want[row.doc_id, count["email"], count["ip"], count["card"], count["phone"], sha(",".join(f"{k}:{s}:{e}" for k, s, e in spans))] += 1
    assert Counter((r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in found) == want


def test_unrepeated_columns(spark, tables, docs):
    split = [WORD.findall(row.text or "") for row in docs]
    seen = Counter(tuple(words[i:i + 35]) for words in split for i in range(len(words) - 34))
    want = Counter()
    for row, words in zip(docs, split):
        gone = {i + k for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for k in range(35)}
        want[row.doc_id, len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone))] += 1
    assert Counter(map(tuple, queries.unrepeated_documents(spark, tables).collect())) == want


def test_languages_of_held_out_documents(spark, tables, docs):
    found = queries.document_languages(spark, tables).collect()
    assert Counter((r.doc_id, r.held_out) for r in found) == Counter((d.doc_id, zlib.crc32(str(d.doc_id).encode()) % 4 == 2) for d in docs)
    given = defaultdict(set)
    for row in docs:
        given[row.doc_id].add(row.lang)
    judged = [r.lang_pred in given[r.doc_id] for r in found if r.held_out and r.lang_pred != "und" and None not in given[r.doc_id]]
    assert sum(judged) > 0.95 * len(judged) and all(0 <= r.score <= 1 for r in found)


def test_mixed_words_come_near_their_targets(spark, tables, docs):
    found = queries.mixed_documents(spark, tables).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((d.doc_id, len(WORD.findall(d.text or ""))) for d in docs)
    taken, longest, target = Counter(), Counter(), {}
    source = defaultdict(set)
    for row in docs:
        source[row.doc_id].add(row.source)
    for r in found:
        assert r.taken in (0, r.size, 2 * r.size)
        if len(source[r.doc_id]) == 1:
            name, = source[r.doc_id]
            taken[name] += r.taken
            longest[name] = max(longest[name], r.size)
            target[name] = r.target
    if all(len(names) == 1 for names in source.values()):
        assert all(abs(taken[name] - target[name]) <= longest[name] for name in target)


def test_near_copies_join_all_clearly_alike_texts(spark, tables, docs):
    found = defaultdict(set)
    for r in queries.near_copy_classes(spark, tables).collect():
        found[r.doc_id].add(r.class_id)
        assert r.kept == (r.doc_id == r.class_id)
    once = {row.text: row.doc_id for row in docs if row.text and len(found[row.doc_id]) == 1}
    texts = sorted(once, key=lambda t: len(t.split()))[-150:]
    for i, one in enumerate(texts):
        for other in texts[i + 1:]:
            if len(one.split()) >= 0.9 * len(other.split()) and near_copies.alike(one, other, 0.9):
                assert found[once[one]] == found[once[other]]


def test_embedding_links_match_brute_force(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    usable = [r for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    unit = np.array([r.embedding for r in usable], dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cosine = unit @ unit.T
    if np.abs(cosine - 0.95).min() < 1e-12:
        pytest.skip("rounding decides a link")
    near = cosine >= 0.95
    component = np.array([r.vec_id for r in usable])
    for _ in usable:
        lowest = np.where(near, component, component.max()).min(axis=1)
        if (lowest == component).all():
            break
        component = lowest
    want = Counter((r.vec_id, int(n) - 1, int(c)) for r, n, c in zip(usable, near.sum(axis=1), component))
    chosen = set(map(id, usable))
    want.update((r.vec_id, 0, r.vec_id) for r in rows if id(r) not in chosen)
    found = queries.near_embeddings(spark, tables).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in found) == want


def test_texts_survive_encoding(spark, tables, docs):
    found = queries.encoded_documents(spark, tables).collect()
    assert Counter((r.doc_id, r.decoded) for r in found) == Counter((d.doc_id, d.text) for d in docs)


def test_page_texts_have_no_markup(spark, tables):
    for r in queries.page_texts(spark, tables).collect():
        assert r.n_chars == len(r.text) and "  " not in r.text and not re.search("</?(p|div|nav|article)>", r.text)
