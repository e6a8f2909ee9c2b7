"""The hidden Markov model against sums over all state paths, and its scores against plain counts."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkprofile.llm.hidden_markov import HiddenMarkov, expected_counts, log10_likelihood, score_texts


@pytest.fixture(scope="module")
def model():
    draw = np.random.default_rng(2)
    share = lambda *size: (lambda x: x / x.sum(axis=-1, keepdims=True))(draw.uniform(0.1, 1, size))
    return HiddenMarkov(share(3), share(3, 3), share(3, 5).T)


def _paths(model, symbols):
    """Probability of every path of states together with the symbols."""
    for path in itertools.product(range(3), repeat=len(symbols)):
        p = model.first[path[0]] * math.prod(model.emit[s, k] for s, k in zip(symbols, path))
        yield path, p * math.prod(model.follow[a, b] for a, b in itertools.pairwise(path))


def test_likelihood_is_the_sum_over_all_paths(model):
    texts = [[0, 1, 4, 4, 2], [3], [2, 2, 0]]
    bounds = np.cumsum([0] + [len(t) for t in texts])
    got = log10_likelihood(model, np.concatenate(texts), bounds)
    assert np.allclose(got, [math.log10(sum(p for _, p in _paths(model, t))) for t in texts])


def test_expected_counts_are_posterior_means(model):
    texts = [[0, 1, 4, 4, 2], [2, 2, 0], [3]]
    starts = np.array([0, 5, 8])
    first, follow, used, uses = expected_counts(model, np.concatenate(texts), starts, np.array([5, 3, 1]), np.tile(model.first, (3, 1)))
    wanted_first, wanted_follow, wanted_uses = np.zeros((3, 3)), np.zeros((3, 3)), np.zeros((5, 3))
    for i, text in enumerate(texts):
        total = sum(p for _, p in _paths(model, text))
        for path, p in _paths(model, text):
            wanted_first[i, path[0]] += p / total
            for a, b in itertools.pairwise(path):
                wanted_follow[a, b] += p / total
            for s, k in zip(text, path):
                wanted_uses[s, k] += p / total
    got_uses = np.zeros((5, 3))
    np.add.at(got_uses, used, uses)
    assert np.allclose(first, wanted_first) and np.allclose(follow, wanted_follow) and np.allclose(got_uses, wanted_uses)


def test_base_scores_match_plain_counts(odd_documents, words_of):
    """Also with half of the words left to the join, and a training row's words unknown to others."""
    training = F.coalesce(F.col("doc_id") != 2, F.lit(True))
    rows = odd_documents.where("doc_id is null or doc_id <> 8")
    texts = [(r.doc_id, [*(w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for w in words_of(r.text)), None]) for r in rows.collect()]
    counts = Counter(w for i, t in texts if i != 2 for w in t)
    total, kinds = counts.total(), len(counts)
    wanted = sorted(
        (len(t), sum(w in counts for w in t), round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in t), 6)) for _, t in texts
    )
    for own_share in (0.0, 0.02, 1.0):
        got = score_texts(rows, training, states=2, passes=2, own_share=own_share).collect()
        assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == wanted
        assert all(r.train_tokens == total and r.score < 0 for r in got)


def test_states_predict_held_out_texts_better_than_counts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    base, score, tokens = score_texts(docs, ~held_out).where("not training").agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert score / tokens > base / tokens + 0.1


def test_empty_tables_and_no_training_texts(odd_documents, no_documents):
    assert score_texts(no_documents, F.lit(True)).count() == 0
    rows = score_texts(odd_documents, F.lit(None).cast("boolean")).collect()
    assert len(rows) == odd_documents.count() and all(r.n_known == 0 and r.train_tokens == 0 and abs(r.base_score) + abs(r.score) < 1e-6 for r in rows)
