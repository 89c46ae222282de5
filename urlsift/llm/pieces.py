"""Subword pieces in a double-array trie, and sums and maxima over all segmentations of a word.

A :class:`PieceTrie` is built once from a public SentencePiece vocabulary file
and travels to the tasks with the function that uses it; its size is that of
the vocabulary. All methods take many distinct words at once, so a task pays
for each different word of a batch once, however often the word occurs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np

MARK = "▁"            # stands for a space inside pieces
UNKNOWN_PENALTY = 10.0     # how far below the worst piece a character outside the vocabulary scores
BLOCK_CHARS = 1_000_000    # characters whose lattices are held at once
LONGEST_WORD = 25          # characters; products of so many probabilities of even the rarest pieces stay within a double
SCALE = 12.0               # per character, for the same reason


def vocabulary_file(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the 32k one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceTrie:
    """Pieces of a vocabulary with log scores.

    Unigram vocabulary files carry log probabilities, which are used as they
    are. Merge-ranked files carry only ranks; there a piece's log score follows
    Zipf's law, ``-log(rank + 1)`` less the log of the sum of all weights.
    """

    def __init__(self, path: str | None = None):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file(path))
        size = model.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.full(256, model.unk_id(), dtype=np.int32)
        plain = []
        for i, text in enumerate(self.texts):
            if model.is_byte(i):
                self.byte_ids[int(text[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                plain.append(i)
        if any(MARK in self.texts[i].lstrip(MARK) for i in plain):
            raise ValueError("the vocabulary has pieces that span several words")
        given = np.array([model.get_score(i) for i in plain])
        if np.all(given == np.round(given)):
            weight = 1.0 / (np.arange(len(plain)) + 1.0)
            given = np.log(weight / weight.sum())
        self.size = size
        # Two more rows: a character outside the vocabulary, and no piece at all.
        self.scores = np.full(size + 2, -np.inf)
        self.scores[plain] = given
        self.scores[size] = given.min() - UNKNOWN_PENALTY
        self._build(plain)

    def _build(self, plain: list[int]) -> None:
        """Lay the trie out in two arrays: the child of node n by code c is base[n] + c if check says n."""
        letters = sorted({c for i in plain for c in self.texts[i]})
        self.codes = np.zeros(0x110000, dtype=np.int16)
        for k, letter in enumerate(letters, 1):
            self.codes[ord(letter)] = k
        code = {letter: k for k, letter in enumerate(letters, 1)}
        children: list[dict[int, int]] = [{}]
        ends = {}
        for i in plain:
            node = 0
            for letter in self.texts[i]:
                node = children[node].setdefault(code[letter], len(children))
                if node == len(children):
                    children.append({})
            ends[node] = i
        self.longest = max(len(self.texts[i]) for i in plain)
        room = 2 * len(children) + 2 * len(letters) + 2
        taken = bytearray(room)
        taken[0] = 1
        base, check, piece = (np.full(room, fill, dtype=np.int32) for fill in (0, -1, -1))
        slot, first_free = {0: 0}, 1
        for node, kids in enumerate(children):  # parents come before their children
            if not kids:
                continue
            wanted = sorted(kids)
            first_free = taken.index(0, first_free)
            at = max(first_free, wanted[0])
            while taken[at] or any(taken[at - wanted[0] + c] for c in wanted):
                at = taken.index(0, at + 1)
            base[slot[node]] = at - wanted[0]
            for c in wanted:
                to = at - wanted[0] + c
                taken[to] = 1
                check[to] = slot[node]
                slot[kids[c]] = to
                piece[to] = ends.get(kids[c], -1)
        self.base, self.check, self.piece = base, check, piece
        # A space in a text is the marker; a marker in a text is an ordinary unknown character.
        self.codes[ord(" ")] = self.codes[ord(MARK)]
        self.codes[ord(MARK)] = 0

    def lattices(self, words: list[str]) -> Iterator[tuple[np.ndarray, list[int], np.ndarray, list[tuple]]]:
        """Blocks of words, longest first: their numbers, how many reach each position, lengths, and pieces.

        The last part lists, for each position, tuples (characters, rows,
        pieces): the pieces that end there, by their length. A row is a word's
        place in the block, so the words that reach a position are always the
        first ones of the block.
        """
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        order = np.argsort(-lengths, kind="stable")
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths[order]) // BLOCK_CHARS)) + 1
        for block in np.split(order, cuts):
            size = lengths[block]
            block, size = block[size > 0], size[size > 0]
            if not len(block):
                continue
            text = "".join([words[i] for i in block])
            letters = self.codes[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)]
            row = np.repeat(np.arange(len(block)), size)
            position = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            live = np.searchsorted(-size, -np.arange(size[0]), side="left")
            first = np.concatenate([[0], np.cumsum(live)])
            slot = first[position] + row
            code = np.zeros(len(row) + 1, dtype=np.int64)
            code[slot] = letters
            after = np.full(len(row) + 1, len(row))
            after[slot[:-1]] = np.where(row[1:] == row[:-1], slot[1:], len(row))
            found = [[] for _ in live]
            at = np.arange(len(row))
            node = np.zeros(len(row), dtype=np.int64)
            for depth in range(self.longest):
                letter = code[at]
                to = self.base[node] + letter
                ok = (letter > 0) & (self.check[to] == node)
                piece = np.where(ok, self.piece[to], -1)
                if depth == 0:  # every character can stand alone
                    piece[piece < 0] = self.size
                ends = at
                hit = np.flatnonzero(piece >= 0)
                if depth:
                    hit = hit[np.argsort(ends[hit], kind="stable")]
                bounds = np.searchsorted(ends[hit], first)
                for p in np.flatnonzero(np.diff(bounds)).tolist():
                    part = hit[bounds[p]:bounds[p + 1]]
                    found[p].append((depth + 1, ends[part] - first[p], piece[part]))
                at, node = after[at[ok]], to[ok]
                if not len(at):
                    break
            yield block, live.tolist(), size, found

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The best segmentation of each word: all piece numbers in a row, and each word's offsets.

        Of segmentations with equal scores the one with the shorter last piece
        wins. Characters outside the vocabulary become their UTF-8 byte pieces.
        """
        parts: list = [[] for _ in words]
        for block, live, size, found in self.lattices(words):
            best, chosen, steps = [np.zeros(live[0])], [], []
            for count, pieces in zip(live, found):
                top, last, step = np.full(count, -np.inf), np.zeros(count, np.int64), np.zeros(count, np.int64)
                for chars, rows, piece in pieces:
                    total = best[-chars][rows] + self.scores[piece]
                    better = total > top[rows]
                    rows = rows[better]
                    top[rows], last[rows], step[rows] = total[better], piece[better], chars
                best.append(top)
                chosen.append(last.tolist())
                steps.append(step.tolist())
            for row, (word, at) in enumerate(zip(block.tolist(), size.tolist())):
                out = parts[word]
                while at:
                    piece = chosen[at - 1][row]
                    if piece == self.size:
                        out.extend(self.byte_ids[b] for b in reversed(words[word][at - 1].encode()))
                    else:
                        out.append(piece)
                    at -= steps[at - 1][row]
                out.reverse()
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int64)
        return np.fromiter(chain.from_iterable(parts), dtype=np.int32, count=offsets[-1]), offsets

    def _forward(self, live, found, chances: np.ndarray) -> list[np.ndarray]:
        ahead = [np.ones((live[0], chances.shape[1]))]
        for count, pieces in zip(live, found):
            total = np.zeros((count, chances.shape[1]))
            for chars, rows, piece in pieces:
                total[rows] += ahead[-chars][rows] * chances[piece] * SCALE ** chars
            ahead.append(total)
        return ahead

    def log_likelihood(self, words: list[str], chances: np.ndarray) -> np.ndarray:
        """Log probability of each word summed over all its segmentations, one column per model.

        ``chances`` has the probability of each piece (rows as in ``scores``)
        in each model. Words have at most ``LONGEST_WORD`` characters.
        """
        out = np.zeros((len(words), chances.shape[1]))
        for block, live, size, found in self.lattices(words):
            ahead = self._forward(live, found, chances)
            for p, rows in _by_length(size):
                out[block[rows]] = np.log(ahead[p][rows]) - p * np.log(SCALE)
        return out

    def expected_counts(self, words: list[str], weights: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, per model; ``weights`` counts each word in each model."""
        counts = np.zeros(chances.shape)
        for block, live, size, found in self.lattices(words):
            ahead = self._forward(live, found, chances)
            # Starts at weight / probability of the word, so that products below are expected counts.
            behind = [np.zeros((live[0], chances.shape[1]))] + [np.zeros((n, chances.shape[1])) for n in live]
            for p, rows in _by_length(size):
                behind[p][rows] = weights[block[rows]] / ahead[p][rows]
            for p in range(len(live), 0, -1):
                for chars, rows, piece in found[p - 1]:
                    term = behind[p][rows] * chances[piece] * SCALE ** chars
                    behind[p - chars][rows] += term
                    share = term * ahead[p - chars][rows]
                    for k in range(chances.shape[1]):
                        counts[:, k] += np.bincount(piece, share[:, k], len(chances))
        return counts


def _by_length(size: np.ndarray):
    """Each length that occurs, with the slice of rows that have it; ``size`` falls."""
    lengths = np.unique(size)
    for n in lengths.tolist():
        yield n, slice(np.searchsorted(-size, -n, side="left"), np.searchsorted(-size, -n, side="right"))


def ragged_take(values: np.ndarray, offsets: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the picked slices of ``values``; also gives the length of each."""
    lengths = (offsets[1:] - offsets[:-1])[pick]
    ends = np.cumsum(lengths)
    shift = np.repeat(offsets[:-1][pick] - (ends - lengths), lengths)
    return values[np.arange(len(shift)) + shift], lengths
