"""The Markov model against exact sums over all state paths, and word counts against plain Python."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelterstar.llm import markov_model as mm


def small_model(symbols: int = 5, states: int = 2) -> mm.MarkovModel:
    draw = np.random.default_rng(1)
    return mm._fitted(mm.MarkovModel(draw.random(states), draw.random((states, states)), draw.random((symbols, states))))


def test_forward_recursion_is_exact():
    model = small_model()
    texts = [np.array(t) for t in ([0], [1, 2, 3, 0], [4, 4, 1, 0, 2, 0], [2, 0])]
    for text, got in zip(texts, mm.log_probabilities(model, texts)):
        total = 0.0
        for path in itertools.product(range(2), repeat=len(text)):
            p = model.start[path[0]]
            for a, b in itertools.pairwise(path):
                p *= model.moves[a, b]
            total += p * math.prod(model.emits[x, s] for x, s in zip(text, path))
        assert math.isclose(got, math.log10(total), rel_tol=1e-9)


def test_each_round_raises_the_likelihood():
    draw = np.random.default_rng(2)
    texts = [draw.integers(0, 5, draw.integers(1, 40)) for _ in range(50)]
    model, before = small_model(), -math.inf
    for _ in range(6):
        now = mm.log_probabilities(model, texts).sum()
        assert now >= before - 1e-2
        before, counts = now, mm.expected_counts(model, texts)
        assert math.isclose(counts.emits.sum(), sum(map(len, texts)))
        assert math.isclose(counts.moves.sum(), sum(len(t) - 1 for t in texts))
        model = mm._fitted(counts)


def test_base_scores_equal_plain_counts(spark):
    draw = random.Random(3)
    common, rare = [f"w{k}" for k in range(50)], [f"r{k}" for k in range(5000)]
    rows = [(k, " ".join(draw.choices(common, k=draw.randrange(80)) + draw.choices(rare, k=9)), "x") for k in range(300)]
    rows += [(300, None, None), (301, "", None), (302, "W1 w1\x0bÄ unseen", None), (302, "W1 w1\x0bÄ unseen", None), (None, "w2", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = mm.scored(docs, F.col("doc_id") % 7 != 0).collect()
    split = lambda t: (t or "").encode().lower().split() + ["end"]
    counts = Counter(w for k, t, _ in rows if k is not None and k % 7 for w in split(t))
    n, v = counts.total(), len(counts)
    want = Counter()
    for k, t, _ in rows:
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in split(t))
        want[k, len(split(t)), sum(counts[w] > 0 for w in split(t)), n, round(base, 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = mm.scored(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert mm.scored(docs.where("doc_id > 1"), F.lit(True)).count() == 0
