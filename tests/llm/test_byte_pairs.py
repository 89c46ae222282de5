"""Byte-pair ids equal those of a public encoder and decode to the same bytes."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from urlsift.llm import byte_pairs, queries


@pytest.fixture(scope="module")
def model():
    return byte_pairs.BytePairs()


@pytest.fixture(scope="module")
def public(model):
    return tiktoken.Encoding("same", pat_str=byte_pairs.SPLIT, mergeable_ranks=model.ranks, special_tokens={})


def odd_texts() -> list[str | None]:
    pick = random.Random(4)
    parts = ["a", "b", " ", "  ", "the", "é", "ing", "漢字", "0", "🙂", "\n", "\t", "'s", "'", "!", "\0", "\x1c", " ", " ", "<|endoftext|>", "﻿"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.choice([1, 3, 9, 40, 200]))) for _ in range(600)]
    return [*texts, *texts[:5], None, "", "a" * 30_000, " " * 5_000 + "x", "word " * 40_000]


def test_ids_equal_the_public_encoder(spark, model, public):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, parts string")
    found = byte_pairs.encode(docs, model).withColumn("back", byte_pairs.decode_column("ids", model)).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        assert row.ids == (None if text is None else public.encode_ordinary(text))
        assert row.back == (None if text is None else text.encode())
    assert byte_pairs.encode(docs.where("false"), model).count() == 0


def test_long_and_short_parts_merge_alike(model):
    pick = random.Random(6)
    parts = [bytes(pick.choice(b"aeinrst") for _ in range(n)) for n in range(2, 64) for _ in range(5)]
    for part in parts:
        ids, lengths = model._merge_side_by_side([part, b"th"], 64)
        assert ids[:lengths[0]].tolist() == model._merge_alone(part)


def test_job_gives_digests_of_ids_and_bytes(spark, public, tmp_path):
    texts = odd_texts()[-8:]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.byte_encoded_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        ids = public.encode_ordinary(text or "")
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(),
                                  hashlib.sha256((text or "").encode()).hexdigest())
