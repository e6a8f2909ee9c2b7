"""Log probability of texts under a hidden Markov model of their words.

The model walks through latent states and emits one word from each. Baum-Welch
fits it: every pass, all tasks add up how often they expect each state to emit
each word and to follow another, and the sums of all partitions give the next
pass its probabilities. Scaled forward recursion then gives the exact likelihood
of a whole text.

Words are counted over the whole corpus, however many there are. Those with more
than ``OWN_SHARE`` of all tokens, about a million at most, have a probability of their own
in each state; so what every task needs has a fixed size. All others are emitted as
"some other word", whose probability depends on the state, and then drawn by their
count. This second part doesn't touch the recursion: it is added up by a join with
the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprofile.llm.storage import stored
from sparkprofile.llm.text_arrays import joined, word_hashes

STATES = 8
PASSES = 6
OWN_SHARE = 2.0**-20
#: Baum-Welch goes through texts in stretches of this many tokens, side by side.
STRETCH = 64
#: Expected tokens that a state owes to the corpus as a whole.
PRIOR = 50.0
SEED = 5
#: Stands for the end of a text among the hashes of its words.
END = np.uint64(0)
_TOKENS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class HiddenMarkov:
    """Probabilities of the first state, of the next state (rows: from) and of symbols (rows: symbols)."""

    first: np.ndarray
    follow: np.ndarray
    emit: np.ndarray


def _tokens(texts: list[str | None]):
    """(index of the first text, token hashes, bounds) for pieces of ``texts``; every text ends with ``END``."""
    for first, data, starts in joined(texts):
        words, firsts = word_hashes(data, fold_case=True)
        ends = np.append(np.searchsorted(firsts, starts[1:]), len(words))
        yield first, np.insert(words, ends, END), np.append(0, ends + np.arange(1, len(ends) + 1))


def _counted(batches):
    for batch in batches:
        for _, tokens, _ in _tokens(batch.column("text").to_pylist()):
            words, counts = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _encoded(own: np.ndarray):
    """Texts as symbols: the places of their words in the sorted ``own``, or the number after the last for others."""

    def encode(batches):
        for batch in batches:
            rows = batch.select(["row", "doc_id", "training"])
            for first, tokens, bounds in _tokens(batch.column("text").to_pylist()):
                at = np.minimum(np.searchsorted(own, tokens), max(0, len(own) - 1))
                known = own[at] == tokens if len(own) else np.zeros(len(tokens), bool)
                others = np.append(0, np.cumsum(~known))[bounds]
                yield pa.RecordBatch.from_arrays(
                    [
                        *rows.slice(first, len(bounds) - 1).columns,
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.where(known, at, len(own)).astype(np.int32))),
                        pa.ListArray.from_arrays(pa.array(others.astype(np.int32)), pa.array(tokens[~known].view(np.int64))),
                    ],
                    names=[*rows.schema.names, "symbols", "others"],
                )

    return encode


def _sequences(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    bounds = column.offsets.to_numpy().astype(np.int64)
    return column.values.to_numpy()[bounds[0] : bounds[-1]], bounds - bounds[0]


def log10_likelihood(model: HiddenMarkov, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Exact log10 probability of every sequence; sequence i is ``symbols[bounds[i]:bounds[i + 1]]``, never empty."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, open_ = bounds[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    logs, state = np.zeros(len(order)), np.tile(model.first, (len(order), 1))
    for t, n in enumerate(open_):
        state = (state[:n] @ model.follow if t else state) * model.emit[symbols[starts[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        logs[:n] += np.log10(scale)
    found = np.empty(len(order))
    found[order] = logs
    return found


def expected_counts(model: HiddenMarkov, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, opening: np.ndarray):
    """Expected uses of (first states, following states, symbols by state) in stretches, the longest first.

    ``opening`` has the probabilities of each stretch's first state.
    """
    open_ = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    forward, emitted, scales = [], [], []
    for t, n in enumerate(open_):
        emitted.append(model.emit[symbols[starts[:n] + t]])
        state = (forward[-1][:n] @ model.follow if t else opening) * emitted[-1]
        scales.append(state.sum(axis=1, keepdims=True))
        forward.append(state / scales[-1])
    follow, uses = np.zeros_like(model.follow), np.empty((int(lengths.sum()), model.emit.shape[1]), model.emit.dtype)
    used, at = np.empty(len(uses), symbols.dtype), 0
    backward = np.ones_like(forward[-1])
    for t in range(len(open_) - 1, -1, -1):
        n = open_[t]
        if t + 1 < len(open_):
            ahead = emitted[t + 1] * backward / scales[t + 1]
            follow += forward[t][: len(ahead)].T @ ahead
            backward = np.concatenate([ahead @ model.follow.T, np.ones((n - len(ahead), ahead.shape[1]), ahead.dtype)])
        uses[at : at + n] = forward[t] * backward
        used[at : at + n] = symbols[starts[:n] + t]
        at += n
    return uses[at - open_[0] :], follow * model.follow, used, uses


def _expected(model: HiddenMarkov, shares: np.ndarray):
    """Expected counts of a task: symbols from 0, following states from -1 down, first states last."""

    def expect(batches):
        states = len(shares)
        first, follow, emit = np.zeros(states), np.zeros((states, states)), np.zeros((len(model.emit), states))
        for batch in batches:
            symbols, bounds = _sequences(batch.column("symbols"))
            cuts = -(-np.diff(bounds) // STRETCH)
            begins = np.repeat(np.cumsum(cuts) - cuts, cuts) == np.arange(cuts.sum())
            starts = np.repeat(bounds[:-1], cuts) + STRETCH * (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts))
            lengths = np.minimum(STRETCH, np.repeat(bounds[1:], cuts) - starts)
            for a in range(0, len(starts), _TOKENS_AT_ONCE // STRETCH):
                part = slice(a, a + _TOKENS_AT_ONCE // STRETCH)
                order = np.argsort(-lengths[part], kind="stable")
                opens = begins[part][order]
                opening = np.where(opens[:, None], model.first, shares).astype(model.emit.dtype)
                began, followed, used, uses = expected_counts(model, symbols, starts[part][order], lengths[part][order], opening)
                first += began[opens].sum(axis=0)
                follow += followed
                for s in range(states):
                    emit[:, s] += np.bincount(used, weights=uses[:, s], minlength=len(emit))
        seen = np.flatnonzero(emit.any(axis=1))
        rows = np.concatenate([emit[seen], follow, first[None]])
        keys = np.concatenate([seen, -1 - np.arange(states + 1)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.astype(np.int32)), *(pa.array(rows[:, s].astype(np.float32)) for s in range(states))],
            names=["symbol", *(f"s{s}" for s in range(states))],
        )

    return expect


def fit_states(
    symbols: DataFrame, prior: np.ndarray, unseen: np.ndarray, states: int = STATES, passes: int = PASSES, seed: int = SEED
) -> HiddenMarkov:
    """Baum-Welch over all rows of ``symbols``.

    ``prior`` has the corpus's share of every symbol, ``unseen`` what is added to its
    count; states share that by size, so a new word is as likely as by counts alone.
    """
    draw = np.random.default_rng(seed)
    emit = prior[:, None] * draw.uniform(0.5, 1.5, (len(prior), states))
    shares = np.full(states, 1 / states)
    model = HiddenMarkov(shares, np.full((states, states), 0.2 / states) + 0.8 * np.eye(states), emit / emit.sum(axis=0))
    columns = [f"s{s}" for s in range(states)]
    for _ in range(passes):
        narrow = HiddenMarkov(*(x.astype(np.float32) for x in (model.first, model.follow, model.emit)))
        sums = (
            symbols.select("symbols").mapInArrow(_expected(narrow, shares), "symbol int, " + ", ".join(f"{c} float" for c in columns))
            .groupBy("symbol").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
        )
        keys, rows = sums.column("symbol").to_numpy(), np.stack([sums.column(c).to_numpy() for c in columns], axis=1)
        emit, follow, first = np.zeros_like(model.emit), np.zeros((states, states)), np.zeros(states)
        emit[keys[keys >= 0]] = rows[keys >= 0]
        for key, row in zip(keys[keys < 0], rows[keys < 0]):
            if key == -1 - states:
                first += row
            else:
                follow[-1 - key] += row
        shares = (emit.sum(axis=0) + 1) / (emit.sum() + states)
        emit += PRIOR * prior[:, None] + unseen[:, None] * shares
        follow += PRIOR * shares
        first += shares
        model = HiddenMarkov(first / first.sum(), follow / follow.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def _scored(model: HiddenMarkov, prior: np.ndarray):
    def score(batches):
        known = len(prior) - 1
        for batch in batches:
            symbols, bounds = _sequences(batch.column("symbols"))
            own = np.add.reduceat(symbols < known, bounds[:-1]) if len(bounds) > 1 else bounds[:-1]
            shares = np.where(symbols < known, np.log10(prior)[symbols], 0.0)
            base = np.add.reduceat(shares, bounds[:-1]) if len(bounds) > 1 else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.select(["row", "doc_id", "training"]).columns, pa.array(np.diff(bounds)), pa.array(own.astype(np.int64)),
                    pa.array(base), pa.array(log10_likelihood(model, symbols, bounds)),
                ],
                names=["row", "doc_id", "training", "n_tokens", "own", "base", "path"],
            )

    return score


def score_texts(docs: DataFrame, training: Column, states: int = STATES, passes: int = PASSES, own_share: float = OWN_SHARE) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) with a model learnt from the rows where ``training`` is true.

    Tokens are the words, with A-Z in lower case, and one end; null text is empty,
    so it has one token. Columns: doc_id, training, n_tokens, n_known (tokens that
    occur in training texts), train_tokens (all tokens of those), base_score (log10
    probability if every token is drawn by its count, plus a half, alone) and score
    (log10 probability of the model). A word that training texts lack counts half a
    time in both. Repeated rows are scored each. Without training texts both scores
    rest on that half alone. Other columns are ignored.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(training, F.lit(False)).alias("training"), "text")
    kept = f"row long, doc_id {dict(docs.dtypes)['doc_id']}, training boolean"
    counts = stored(
        texts.where("training").select("text").mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") > total * own_share).toArrow()
    own, n = frequent.column("word").to_numpy().view(np.uint64), frequent.column("n").to_numpy()
    own, n = own[np.argsort(own)], n[np.argsort(own)]
    everything = total + 0.5 * (distinct + 1)
    others = everything - (n + 0.5).sum()
    prior = np.append(n + 0.5, others) / everything
    unseen = np.append(np.full(len(n), 0.5), others - (total - n.sum()))
    symbols = stored(texts.mapInArrow(_encoded(own), f"{kept}, symbols array<int>, others array<long>"), "text-symbols")
    model = fit_states(symbols.where("training"), prior, unseen, states, passes)
    found = symbols.mapInArrow(_scored(model, prior), f"{kept}, n_tokens long, own long, base double, path double")
    drawn = (
        symbols.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
        .groupBy("row").agg(F.count("*").alias("n_others"), F.count("n").alias("n_counted"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"))
    )
    some = lambda c: F.coalesce(c, F.lit(0))
    return found.join(drawn, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("own") + some("n_counted")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + some("logs") - some("n_others") * float(np.log10(everything))).alias("base_score"),
        (F.col("path") + some("logs") - some("n_others") * float(np.log10(others))).alias("score"),
    )
