"""Word hashes of whole texts as numpy arrays.

Words are maximal runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. A word's hash is a polynomial over its
bytes, so one multiplication and one segmented sum give the hashes of a
million characters at once; sequences of words are hashed the same way, which
makes the hash of any run of words a difference of two prefix sums.

Texts are worked through in blocks of bounded size, so a very long text needs
eight bytes per word and no more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_WORD_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = np.asarray(values, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=8)
def _grown_powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    found = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps))
    return found[0], found[1]


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of an odd base modulo 2**64, and of its inverse."""
    return _grown_powers(base, max(BLOCK, 1 << max(0, n - 1).bit_length()))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[SPACE] = 0
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


def word_hashes(data: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first byte) of every word in UTF-8 bytes; ``fold_case`` ignores the case of A-Z."""
    hashes, firsts, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):
            spaces = np.flatnonzero(SPACE[data[at:end]])
            if not len(spaces):
                spaces = end - at + np.flatnonzero(SPACE[data[end:]])[:1]
            end = at + int(spaces[-1]) + 1 if len(spaces) else len(data)
        block = data[at:end]
        solid = ~SPACE[block]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        starts = np.flatnonzero(first)
        if len(starts):
            up, down = powers(_BASE, len(block))
            values = _VALUES[fold_case][block]
            values *= up[: len(block)]
            hashes.append(mix(np.add.reduceat(values, starts) * down[starts]))
            firsts.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(firsts)


class Runs:
    """Hashes of runs of words: ``runs(lo, hi)`` for arrays of bounds into one word array."""

    def __init__(self, words: np.ndarray, which: int = 0):
        up, self._down = powers(_WORD_BASES[which], len(words) + 1)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * up[: len(words)], out=self._sums[1:])

    def __call__(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        return mix((self._sums[hi] - self._sums[lo]) * self._down[lo] + (hi - lo).astype(np.uint64))


def column_texts(column: pa.Array | pa.ChunkedArray) -> Iterator[str | None]:
    """The texts of an Arrow column, a few at a time, so that a task holds them as strings only while it reads them."""
    for at in range(0, len(column), 256):
        yield from column.slice(at, 256).to_pylist()


def joined(texts: Iterable[str | None], limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in pieces of about ``limit`` bytes: (index of the first text, bytes, each text's first byte).

    Texts are joined by line feeds, so no word and no line spans two of them.
    """
    first, held, size = 0, [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1]) + 1
        if size >= limit:
            yield _piece(first, held)
            first, held, size = first + len(held), [], 0
    if held:
        yield _piece(first, held)


def _piece(first: int, held: list[bytes]) -> tuple[int, np.ndarray, np.ndarray]:
    starts = np.zeros(len(held), np.int64)
    np.cumsum([len(x) + 1 for x in held[:-1]], out=starts[1:])
    return first, np.frombuffer(b"\n".join(held), np.uint8), starts
