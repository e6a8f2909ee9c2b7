"""Stretches of a text that repeat themselves with a fixed period, found by seeds and diagonals.

A run is a stretch of consecutive words in which words one period apart are
equal, over at least two periods and ``MIN_RUN`` words, and which no neighbouring
word extends. Runs are typical of broken pages and looping generators; what
follows a run's first period adds nothing.

Shifted by its period (its lag), a run meets itself in a diagonal of matches, and
the run's least length says how many there are at least. Lags are worked through
in classes that double. For each class that least overlap fixes how long a seed
may be and how far apart seeds may start, so that no diagonal is missed. Equal
seeds of one document, as far apart as the class allows, give a place on a
diagonal, which is extended both ways; a table with the furthest word covered at
each lag skips the other seeds of the same diagonal. A seed meets at most about
four others for each word between seeds, however often it occurs, so the work
grows with n log n even for a text that is one word over and over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkprofile.llm.text_arrays import Runs, joined, word_hashes

MIN_RUN = 12
#: Texts are searched together in pieces of about this many bytes; a longer text is a piece of its own.
PIECE_BYTES = 1 << 22
_SLOTS = 1 << 21
_OWNER = np.uint64(0x9E3779B97F4A7C15)

_FOUND = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def _agreeing(runs: Runs, left: np.ndarray, right: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from two places on (or before them) are equal, ``most`` at most."""
    low, high = np.zeros_like(most), most.copy()
    while (open_ := low < high).any():
        half = np.where(open_, (low + high + 1) >> 1, low)
        a, b = (left, right) if forward else (left - half, right - half)
        equal = runs(a, a + half) == runs(b, b + half)
        low, high = np.where(equal, half, low), np.where(equal, high, half - 1)
    return low


def _seed_pairs(runs: Runs, places: np.ndarray, owner: np.ndarray, size: int, step: int, first: int, last: int):
    """(place, lag) of all equal stretches of ``size`` words in one text whose lag is ``first`` to ``last``.

    The left one starts at a multiple of ``step``.
    """
    keys = runs(places, places + size) ^ owner * _OWNER
    # Most stretches occur once: those that share no slot with a seed go, then those alone in their slot.
    slots = (keys & np.uint64(_SLOTS - 1)).astype(np.int32)
    seen = np.zeros(_SLOTS, bool)
    seen[slots[places % step == 0]] = True
    near = np.flatnonzero(seen[slots])
    near = near[np.bincount(slots[near], minlength=_SLOTS)[slots[near]] > 1]
    places, keys = places[near], keys[near]
    order = np.lexsort((places, keys))
    places, keys = places[order], keys[order]
    if not len(places):
        return places, places
    span = int(places.max()) + last + 2
    line = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0) * span
    at, seeds = line + places, places % step == 0
    low = np.searchsorted(at, at[seeds] + first)
    found = np.searchsorted(at, at[seeds] + last + 1) - low
    left = np.repeat(places[seeds], found)
    right = places[np.repeat(low - np.cumsum(found) + found, found) + np.arange(len(left))]
    return left, right - left


def find_runs(words: np.ndarray, bounds: np.ndarray, min_run: int = MIN_RUN) -> np.ndarray:
    """(start, end, period) of all runs in the word hashes of several texts, by start, then period.

    Text i has the words from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    runs, lengths = Runs(words), np.diff(bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    found, first = [np.zeros((0, 3), np.int64)], 1
    while first * 2 <= lengths.max(initial=0):
        last = max(2 * first, min_run) - 1
        overlap = min(max(min_run - lag, lag) for lag in range(first, min(last, min_run) + 1)) if first < min_run else first
        step = max(1, overlap // 2)
        size = overlap - step + 1
        places = np.flatnonzero((lengths >= max(min_run, 2 * first))[text])
        places = places[places + size <= bounds[text[places] + 1]]
        place, lag = _seed_pairs(runs, places, text[places].astype(np.uint64), size, step, first, last)
        # One line a text and lag, with its seeds in order; each turn extends the first open seed of every line.
        order = np.lexsort((place, lag, text[place]))
        place, lag = place[order], lag[order]
        line = np.cumsum((np.diff(lag, prepend=0) != 0) | (np.diff(text[place], prepend=-1) != 0)) * (len(words) + 1)
        at = line + place
        turn = np.flatnonzero(np.diff(line, prepend=-1))
        while len(turn):
            i, q, own = place[turn], lag[turn], text[place[turn]]
            start = i - _agreeing(runs, i, i + q, i - bounds[own], False)
            covered = i + _agreeing(runs, i, i + q, bounds[own + 1] - i - q, True)
            found.append(np.stack([start, covered + q, q], axis=1)[covered - start >= np.maximum(min_run - q, q)])
            following = np.searchsorted(at, line[turn] + covered)
            inside = following < len(at)
            turn = following[inside][line[following[inside]] == line[turn][inside]]
        first = last + 1
    every = np.concatenate(found)
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    # The same stretch also repeats at multiples of its smallest period.
    every = every[np.any(np.diff(every[:, :2], axis=0, prepend=-1) != 0, axis=1)]
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def _collapsed(text: str, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> bytes:
    words = text.encode("utf-8", "surrogatepass").split()
    if len(start):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, end, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def _searched(min_run: int):
    def search(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts, rows, collapsed = [], [], []
            for first, data, starts in joined(texts, PIECE_BYTES):
                words, firsts = word_hashes(data)
                bounds = np.append(np.searchsorted(firsts, starts), len(words))
                runs = find_runs(words, bounds, min_run)
                cuts = np.searchsorted(runs[:, 0], bounds)
                runs[:, :2] -= np.repeat(bounds[:-1], np.diff(cuts))[:, None]
                counts.append(np.diff(cuts))
                rows.append(runs)
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]), first):
                    collapsed.append(None if texts[i] is None else _collapsed(texts[i], *runs[a:b].T))
            offsets = np.zeros(len(texts) + 1, np.int32)
            np.cumsum(np.concatenate(counts or [np.zeros(0, np.int32)]), out=offsets[1:])
            start, end, period = np.concatenate(rows or [np.zeros((0, 3), np.int64)]).T
            spans = pa.StructArray.from_arrays([pa.array(x) for x in (start, end - start, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), spans), pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=[*batch.schema.names, "runs", "collapsed"],
            )

    return search


def periodic_runs(docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """``docs`` (text and any others) with two more columns: ``runs`` and ``collapsed``.

    ``runs`` holds the start (word number from 0), length and smallest period, in
    words, of every run of the whole text, by start, then period. ``collapsed`` is
    the text without the words that a run contains after its first period, the
    others joined by single spaces. Texts without words have no runs and an empty
    ``collapsed``; for null text it is null. Every row is looked at by itself, so
    repeated rows get the same result; existing columns of the two names are
    replaced, all others pass through.
    """
    rows = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")))
    schema = StructType([*rows.schema.fields, *StructType.fromDDL(_FOUND).fields])
    return rows.mapInArrow(_searched(min_run), schema)
