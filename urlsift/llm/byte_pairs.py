"""Byte-level BPE encoding and decoding.

A text is split by a public pattern, and the bytes of each part are merged pair
by pair: always the pair with the lowest rank, of equal ones the leftmost. A
segment tree over the byte positions keeps that pair at its root. A merge
changes three leaves (the merged pair and those to its left and right), so it
costs a logarithmic number of steps, however long the part is.

Different parts of a batch are encoded once. Short ones share one array of
trees and take their merges side by side; each long one has a tree of its own.

A null text gives null, an empty text no ids. Decoding gives the exact bytes.
"""

from __future__ import annotations

import base64
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlsift.llm.batches import bound_batches, lists, number_words, slices
from urlsift.llm.pieces import ragged_take

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHORT = 64                 # bytes of the longest part that shares an array of trees
CELLS = 4_000_000          # tree nodes held at once
NO_PAIR = 1 << 62          # in a tree of Python integers
NONE_SHORT = 2**31 - 1     # in an array of trees


def rank_file(path: str | None = None) -> str:
    """The file of ranked byte strings: ``path``, or the English one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class BytePairs:
    """Ranks of byte strings; a string's rank is also its id."""

    def __init__(self, path: str | None = None, split: str = SPLIT):
        with open(rank_file(path), "rb") as lines:
            self.ranks = {base64.b64decode(text): int(rank) for text, rank in map(bytes.split, lines)}
        self.split = split
        self.texts = [b""] * (max(self.ranks.values()) + 1)
        for text, rank in self.ranks.items():
            self.texts[rank] = text
        pairs = {}
        for text, rank in self.ranks.items():
            for cut in range(1, len(text)):
                left, right = self.ranks.get(text[:cut]), self.ranks.get(text[cut:])
                if left is not None and right is not None:
                    pairs[left * len(self.texts) + right] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[key] for key in self.keys.tolist()], dtype=np.int32)
        self.bytes = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int32)

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """What a leaf holds for each pair of ids; -1 to the right stands for no neighbour, and is in no pair."""
        key = left.astype(np.int64) * len(self.texts) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0), self.merged[at] * width + place, NONE_SHORT)

    def _merge_side_by_side(self, parts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts of at most ``width`` bytes (a power of two) in a row, and the number of ids of each.

        Trees lie in rows: node 1 is the root, the leaf of position p is node
        width + p. A node holds rank * width + position of its lowest pair.
        """
        n = len(parts)
        size = np.fromiter(map(len, parts), dtype=np.int32, count=n)
        live = np.arange(width) < size[:, None]
        ids = np.full((n, width + 1), -1, dtype=np.int32)    # the last column stands for no neighbour
        ids[:, :width][live] = self.bytes[np.frombuffer(b"".join(parts), dtype=np.uint8)]
        after = np.tile(np.arange(1, width + 2, dtype=np.int32), (n, 1))
        before = np.tile(np.arange(-1, width, dtype=np.int32), (n, 1))
        after[np.arange(n), size - 1] = width
        tree = np.full((n, 2 * width), NONE_SHORT, dtype=np.int32)
        place = np.flatnonzero(np.pad(live[:, 1:], ((0, 0), (0, 2))))
        leaf = place // (width + 1) * 2 * width + width + place % (width + 1)
        # From here on the arrays are read and written by position in memory, which is faster than by row and column.
        rows = np.arange(n, dtype=np.int64)
        flat_ids, flat_after, flat_before, flat_tree, flat_live = (x.reshape(-1) for x in (ids, after, before, tree, live))
        flat_tree[leaf] = self._leaves(flat_ids[place], flat_ids[place + 1], place % (width + 1), width)
        for level in range(width.bit_length() - 2, -1, -1):
            first = 1 << level
            tree[:, first:2 * first] = np.minimum(tree[:, 2 * first:4 * first:2], tree[:, 2 * first + 1:4 * first:2])
        while True:
            lowest = flat_tree[rows * 2 * width + 1]
            some = lowest < NONE_SHORT
            rows, lowest = rows[some], lowest[some]
            if not len(rows):
                break
            at, merged, line = lowest % width, lowest // width, rows * (width + 1)
            gone = flat_after[line + at]
            right, left = flat_after[line + gone], flat_before[line + at]
            flat_ids[line + at] = merged
            flat_live[rows * width + gone] = False
            flat_after[line + at], flat_before[line + right] = right, at
            root = rows * 2 * width
            flat_tree[root + width + gone] = NONE_SHORT
            flat_tree[root + width + at] = self._leaves(merged, flat_ids[line + right], at, width)
            some = np.flatnonzero(left >= 0)
            left = left[some]
            flat_tree[root[some] + width + left] = self._leaves(flat_ids[line[some] + left], merged[some], left, width)
            root = np.concatenate([root, root, root[some]])
            node = width + np.concatenate([at, gone, left])
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                child = root + 2 * node
                flat_tree[root + node] = np.minimum(flat_tree[child], flat_tree[child + 1])
        return ids[:, :width][live], live.sum(axis=1)

    def _merge_alone(self, part: bytes) -> list[int]:
        """Ids of one part of any length."""
        n, times, pairs = len(part), len(self.texts), self.pairs
        ids = self.bytes[np.frombuffer(part, dtype=np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n))
        width = 1 << (n - 1).bit_length()
        tree = [NO_PAIR] * (2 * width)
        for at in range(n - 1):
            rank = pairs.get(ids[at] * times + ids[at + 1])
            if rank is not None:
                tree[width + at] = rank * width + at
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(at: int, rank: int | None) -> None:
            node = width + at
            tree[node] = NO_PAIR if rank is None else rank * width + at
            while node > 1:
                node >>= 1
                lowest = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == lowest:
                    break
                tree[node] = lowest

        while tree[1] < NO_PAIR:
            merged, at = divmod(tree[1], width)
            gone, left = after[at], before[at]
            right = after[gone]
            ids[at], ids[gone] = merged, -1
            after[at], before[right] = right, at
            update(gone, None)
            update(at, pairs.get(merged * times + ids[right]) if right < n else None)
            if left >= 0:
                update(left, pairs.get(ids[left] * times + merged))
        return [i for i in ids if i >= 0]

    def encode_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in a row, and each part's number of ids. A part that has a rank itself is one id."""
        order, known, by_width = [], [], {}
        for i, part in enumerate(parts):
            rank = self.ranks.get(part)
            if rank is None:
                by_width.setdefault(1 << (len(part) - 1).bit_length(), []).append(i)
            else:
                order.append(i)
                known.append(rank)
        ids, lengths = [np.array(known, dtype=np.int32)], [np.ones(len(known), dtype=np.int64)]
        for width, members in by_width.items():
            order += members
            for k in range(0, len(members), max(1, CELLS // width)):
                chosen = [parts[i] for i in members[k:k + max(1, CELLS // width)]]
                if width <= SHORT:
                    found, each = self._merge_side_by_side(chosen, width)
                else:
                    alone = [self._merge_alone(part) for part in chosen]
                    found, each = np.array(list(chain.from_iterable(alone)), dtype=np.int32), np.array(list(map(len, alone)), dtype=np.int64)
                ids.append(found)
                lengths.append(each)
        place = np.empty(len(parts), dtype=np.int64)
        place[order] = np.arange(len(parts))
        return joined(np.concatenate(ids), np.concatenate(lengths), place)


def joined(values: np.ndarray, lengths: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Picked runs of ``values``, one after the other, and the length of each; ``lengths`` are those of all runs."""
    return ragged_take(values, np.concatenate([[0], np.cumsum(lengths)]), pick)


def sums(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each group of neighbouring ``lengths``; ``counts`` are the groups' sizes."""
    return np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])])


def _stretches(text: str | None) -> list[str]:
    """The text cut before each single space. No part crosses such a cut; other texts stay whole."""
    if not text:
        return []
    if "  " in text or "\0" in text:
        return [text]
    return [stretch for stretch in text.replace(" ", "\0 ").split("\0") if stretch]


def encode_column(text: str | Column, model: BytePairs) -> Column:
    """Ids of a text column."""
    parts_of = regex.compile(model.split).findall

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        columns = []
        for start, end in slices(texts):
            stretches, places, per_text = number_words(map(_stretches, texts[start:end].to_pylist()))
            parts, inside, per_stretch = number_words(map(parts_of, stretches))
            ids, lengths = model.encode_parts([part.encode() for part in parts])
            ids, lengths = joined(ids, lengths, inside)
            ids, lengths = joined(ids, sums(lengths, per_stretch), places)
            columns.append(lists(ids, sums(lengths, per_text), pa.int32()))
        rows = pa.concat_arrays(columns) if columns else pa.array([], pa.list_(pa.int32()))
        return pa.ListArray.from_arrays(rows.offsets, rows.values, mask=texts.is_null()) if texts.null_count else rows

    # Otherwise Spark may run it once for each column that is derived from the ids.
    return encode.asNondeterministic()(text)


def decode_column(ids: str | Column, model: BytePairs) -> Column:
    """The bytes that a column of ids stands for."""
    flat = np.frombuffer(b"".join(model.texts), dtype=np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(text) for text in model.texts])])

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        columns = []
        for start, end in slices(rows, 2_000_000):
            part = rows[start:end]
            found, lengths = ragged_take(flat, offsets, part.flatten().to_numpy())
            per_row = sums(lengths, part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            ends = np.concatenate([[0], np.cumsum(per_row)])
            valid = pa.array(part.is_valid()).buffers()[1] if part.null_count else None
            columns.append(pa.Array.from_buffers(pa.binary(), len(part), [valid, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(found)]))
        return pa.concat_arrays(columns) if columns else pa.array([], pa.binary())

    return decode(ids)


def packed_column(ids: str | Column) -> Column:
    """Ids as little-endian unsigned 32-bit integers in a row, the form in which training reads them."""
    @F.arrow_udf("binary")
    def pack(rows: pa.Array) -> pa.Array:
        return pa.array([None if not row.is_valid else row.values.to_numpy().astype("<u4").tobytes() for row in rows], pa.binary())

    return pack(ids)


def encode(docs: DataFrame, model: BytePairs, text: str = "text", out: str = "ids") -> DataFrame:
    """The rows with one more column, ``out``: the ids of their text."""
    bound_batches(docs.sparkSession)
    return docs.withColumn(out, encode_column(F.col(text), model))
