"""SentencePiece encoding and decoding with the best unigram segmentation.

``encode_column`` finds, for each text, the sequence of vocabulary pieces with
the highest sum of log scores (Viterbi over a double-array trie). A text is
first cut before each run of spaces, which no piece can cross, so each
different word is segmented once per batch. ``decode_column`` turns piece
numbers back into exactly the text they came from: a marker stands for a
space, and characters without a piece, a literal marker among them, travel as
UTF-8 byte pieces.

A null text gives null, an empty text no pieces.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlsift.llm.batches import bound_batches, lists, number_words, slices
from urlsift.llm.pieces import MARK, PieceTrie, ragged_take

SPACED = re.compile(" +[^ ]*")


def _words(text: str | None) -> list[str]:
    """The text cut before each run of spaces, each part without its first space (which encoding adds in front)."""
    if not text:
        return []
    if "  " not in text and text[0] != " ":
        return text.split(" ")
    return [part[1:] for part in SPACED.findall(" " + text)]


def encode_column(text: str | Column, trie: PieceTrie) -> Column:
    """Piece numbers of a text column."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = []
        for start, end in slices(texts):
            rows = texts[start:end].to_pylist()
            words, places, counts = number_words(map(_words, rows))
            found, offsets = trie.segment([" " + word for word in words])
            values, lengths = ragged_take(found, offsets, places)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
            parts.append(lists(values, np.diff(bounds), pa.int32()))
        joined = pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
        return pa.ListArray.from_arrays(joined.offsets, joined.values, mask=texts.is_null()) if texts.null_count else joined

    return encode(text)


def decode_column(pieces: str | Column, trie: PieceTrie) -> Column:
    """The text that a column of piece numbers stands for."""
    raw = [text.replace(MARK, " ").encode() for text in trie.texts]
    for value, piece in enumerate(trie.byte_ids.tolist()):
        raw[piece] = bytes([value])

    @F.arrow_udf("string")
    def decode(numbers: pa.Array) -> pa.Array:
        texts = []
        for start, end in slices(numbers, 2_000_000):
            for row in numbers[start:end]:
                if not row.is_valid:
                    texts.append(None)
                    continue
                text = b"".join([raw[i] for i in row.values.to_numpy().tolist()]).decode("utf-8", "replace")
                texts.append(text.removeprefix(" "))
        return pa.array(texts, pa.string())

    return decode(pieces)


def encode(docs: DataFrame, trie: PieceTrie, text: str = "text", out: str = "pieces") -> DataFrame:
    """The rows with one more column, ``out``: the piece numbers of their text."""
    bound_batches(docs.sparkSession)
    return docs.withColumn(out, encode_column(F.col(text), trie))
