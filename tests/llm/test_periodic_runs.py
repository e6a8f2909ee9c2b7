"""Periodic runs against a search that tries every period at every word."""

import random

import numpy as np

from sparkprofile.llm.periodic_runs import find_runs, periodic_runs
from sparkprofile.llm.text_arrays import mix


def _every_run(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at - start + period >= max(least, 2 * period):
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted((start, end, period) for (start, end), period in found.items())


def _made_up_words(draw):
    """Words from a few or many, with some stretches made periodic."""
    words = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.choice([0, 1, 11, 12, 13, 40, 200]))]
    for _ in range(draw.randint(0, 3) if len(words) > 20 else 0):
        at, period = draw.randrange(len(words)), draw.randint(1, len(words) // 2)
        for i in range(at + period, min(len(words), at + draw.randint(period, 3 * period + 12))):
            words[i] = words[i - period]
    return words


def test_runs_of_several_texts_match_the_plain_search():
    draw = random.Random(3)
    for _ in range(150):
        texts = [_made_up_words(draw) for _ in range(draw.randint(1, 5))]
        bounds = np.cumsum([0] + [len(t) for t in texts])
        got = find_runs(mix(np.array([w for t in texts for w in t], np.uint64) + np.uint64(9)), bounds)
        wanted = [(s + b, e + b, p) for t, b in zip(texts, bounds) for s, e, p in _every_run(t)]
        assert sorted(map(tuple, got.tolist())) == sorted(wanted)


def test_a_text_of_one_word_is_one_run():
    assert find_runs(np.full(200_000, 7, np.uint64), np.array([0, 200_000])).tolist() == [[0, 200_000, 1]]


def test_odd_rows_keep_their_columns(odd_documents, no_documents, words_of):
    rows = periodic_runs(odd_documents).collect()
    assert len(rows) == odd_documents.count() and rows[0].place in ("y", None)
    for r in rows:
        words = words_of(r.text)
        if len(words) < 1000:
            wanted = _every_run(words)
            assert [(x.start, x.start + x.length, x.period) for x in r.runs] == sorted(wanted, key=lambda x: (x[0], x[2]))
            dropped = {i for s, e, p in wanted for i in range(s + p, e)}
            assert r.collapsed == (None if r.text is None else " ".join(w for i, w in enumerate(words) if i not in dropped))
        else:
            assert [tuple(x) for x in r.runs] == [(0, 120_000, 50_000)] and len(words_of(r.collapsed)) == 50_000
    assert periodic_runs(no_documents).count() == 0
    assert periodic_runs(periodic_runs(odd_documents)).columns == [*odd_documents.columns, "runs", "collapsed"]
