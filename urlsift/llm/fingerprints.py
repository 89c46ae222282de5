"""Document fingerprints that show what changed between two versions.

A fingerprint is an invertible Bloom lookup table of a text's paragraphs: each
paragraph's digest is added to one cell in each of three rows. Subtracting the
tables of two versions leaves the paragraphs that only one of them has, and
peeling cells that hold a single digest recovers those. Tables fold: adding the
two halves of each row gives the table of half the size, so tables of different
sizes can be subtracted.

A table that cannot be peeled on its own is built anew at twice the size. Where
two versions differ too much to peel their difference, each is peeled by itself,
so they can always be compared. Paragraphs are lines, cut after sentence ends and after 100
characters without one, so that a text of one line can be compared as well.
Repeats of a paragraph are numbered. Equal texts have equal fingerprints. Null counts as the empty text, which has
no paragraphs; two such texts are alike (1.0).
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import Counter
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH = re.compile(r"[^\n.!?]{0,100}[.!?]*\n?")
SMALLEST = 4           # cells in a row
WORD = (1 << 64) - 1

#: Three rows of cells: how many digests each cell holds, and their XOR with their checks beside them.
Table = tuple[list[int], list[int]]


def _checked(digest: int) -> int:
    return digest << 64 | (digest * 0x9E3779B97F4A7C15 ^ digest >> 29) & WORD


def _places(digest: int, width: int) -> tuple[int, int, int]:
    """The cell in each row; halving the width keeps the low bits of the place."""
    low = width - 1
    return digest & low, width + (digest >> 21 & low), 2 * width + (digest >> 42 & low)


def digests(text: str | None) -> list[int]:
    """One number per paragraph; the n-th repeat of a paragraph has a number of its own."""
    seen: Counter = Counter()
    found = []
    for paragraph in PARAGRAPH.findall(text or ""):
        if paragraph := paragraph.strip():
            seen[paragraph] = nth = seen[paragraph] + 1
            found.append(int.from_bytes(blake2b(f"{nth}:{paragraph}".encode(), digest_size=8).digest(), "little"))
    return found


def table(numbers: list[int], width: int) -> Table:
    counts, sums = [0] * (3 * width), [0] * (3 * width)
    for number in numbers:
        checked = _checked(number)
        for at in _places(number, width):
            counts[at] += 1
            sums[at] ^= checked
    return counts, sums


def peel(cells: Table) -> tuple[set[int], set[int]] | None:
    """Digests that were added, and those that were subtracted; None if some cannot be told apart."""
    counts, sums = list(cells[0]), list(cells[1])
    width = len(counts) // 3
    added, removed = set(), set()
    waiting = [at for at, count in enumerate(counts) if count in (1, -1)]
    while waiting:
        at = waiting.pop()
        count, checked = counts[at], sums[at]
        number = checked >> 64
        if count not in (1, -1) or checked != _checked(number):
            continue
        (added if count == 1 else removed).add(number)
        for at in _places(number, width):
            counts[at] -= count
            sums[at] ^= checked
            if counts[at] in (1, -1):
                waiting.append(at)
    return None if any(sums) or any(counts) else (added, removed)


def fold(cells: Table, width: int) -> Table:
    """The same content in rows of a smaller width."""
    counts, sums = cells
    while len(counts) > 3 * width:
        half = len(counts) // 6
        pairs = [(2 * row * half + i, (2 * row + 1) * half + i) for row in range(3) for i in range(half)]
        counts, sums = [counts[a] + counts[b] for a, b in pairs], [sums[a] ^ sums[b] for a, b in pairs]
    return counts, sums


def fingerprint(text: str | None) -> str:
    numbers = digests(text)
    width = SMALLEST
    while 2 * width < len(numbers):
        width *= 2
    while peel(cells := table(numbers, width)) is None:
        width *= 2
    return base64.b64encode(array("i", cells[0]).tobytes() + b"".join([x.to_bytes(16, "little") for x in cells[1]])).decode()


def _read(written: str) -> Table:
    raw = base64.b64decode(written)
    size = len(raw) // 20
    return array("i", raw[:4 * size]).tolist(), [int.from_bytes(raw[at:at + 16], "little") for at in range(4 * size, len(raw), 16)]


def difference(one: str, other: str) -> tuple[int, set[int], set[int]]:
    """How many paragraphs the first version has, and the digests that only the first and only the second have."""
    first, second = _read(one), _read(other)
    size = sum(first[0][:len(first[0]) // 3])
    width = min(len(first[0]), len(second[0])) // 3
    a, b = fold(first, width), fold(second, width)
    if found := peel(([x - y for x, y in zip(a[0], b[0])], [x ^ y for x, y in zip(a[1], b[1])])):
        return size, *found
    mine, theirs = peel(first)[0], peel(second)[0]
    return size, mine - theirs, theirs - mine


def likeness(one: str, other: str) -> float:
    """Shared paragraphs as a part of all paragraphs of both versions."""
    if one == other:
        return 1.0
    size, mine, theirs = difference(one, other)
    return (size - len(mine)) / (size + len(theirs))


def fingerprint_column(text: str | Column) -> Column:
    @F.arrow_udf("string")
    def build(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py()) for text in texts], pa.string())

    return build(text)


def compare_column(text: str | Column, *versions: str | Column) -> Column:
    """Fingerprints of a text and of other versions of it, and how alike these are to it: structs (fingerprint, near)."""
    @F.arrow_udf("array<struct<fingerprint:string,near:double>>")
    def compare(*columns: pa.Array) -> pa.Array:
        recent = lru_cache(maxsize=4)(fingerprint)    # a version is often the next row's text
        rows = []
        for texts in zip(*columns):
            found = [recent(text.as_py()) for text in texts]
            rows.append([{"fingerprint": x, "near": likeness(found[0], x)} for x in found])
        return pa.array(rows, pa.list_(pa.struct([("fingerprint", pa.string()), ("near", pa.float64())])))

    return compare(text, *versions)
