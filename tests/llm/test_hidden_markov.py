"""Text probabilities against plain Python, all walks through the states, and texts that were not learnt from."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import hidden_markov as hmm

SYLLABLES = {"a": ["ba", "be", "bi", "bo"], "b": ["su", "sa", "lo", "li", "la"]}


def invented(draw: random.Random, language: str) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randrange(1, 5))) for _ in range(draw.randrange(5, 60)))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(6)
    texts = [invented(draw, draw.choice("ab")) for _ in range(400)]
    odd = [None, "", " \n", "Ba bA\x0bba", "never É seen", "ba " * 3000, texts[0], texts[0]]
    return [(i, t, i % 10 == 0, 1.5, "x") for i, t in enumerate(texts + odd)] + [(None, "ba", None, 1.5, "x"), (7, "ba", False, 1.5, "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, score double, _row string").repartition(3)


def key(row) -> tuple:
    return (row.doc_id is None, row.doc_id or 0, row.n_tokens)


def test_sums_equal_plain_python_and_unseen_texts_gain(docs, rows, monkeypatch):
    found = sorted(hmm.score_texts(docs, ~F.col("held_out")).collect(), key=key)
    learnt = Counter()
    for _, text, held_out, *_ in rows:
        if held_out is False:
            learnt.update([*hmm.words_of((text or "").encode()), None])
    total, words = sum(learnt.values()), len(learnt)
    expected = []
    for doc, text, held_out, *_ in rows:
        tokens = [*hmm.words_of((text or "").encode()), None]
        base = sum(math.log10((learnt[t] + 0.1) / (total + 0.1 * (words + 1))) for t in tokens)
        expected.append((doc, held_out, len(tokens), sum(t in learnt for t in tokens), total, pytest.approx(base)))
    assert [tuple(r)[:6] for r in found] == sorted(expected, key=lambda r: (r[0] is None, r[0] or 0, r[2]))
    assert found[0].asDict().keys() == {"doc_id", "held_out", *hmm.COLUMNS}
    unseen = [r for r in found if r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.1 * sum(r.n_tokens for r in unseen)
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)

    # Looking rare words up gives what remembering them gives.
    monkeypatch.setattr(hmm, "REMEMBERED", 60)
    monkeypatch.setattr(hmm, "SYMBOLS", hmm.CLASSES + 20)
    looked_up = sorted(hmm.score_texts(docs, ~F.col("held_out")).collect(), key=key)
    monkeypatch.setattr(hmm, "REMEMBERED", 10_000)
    remembered = sorted(hmm.score_texts(docs, ~F.col("held_out")).collect(), key=key)
    for a, b, c in zip(looked_up, remembered, found, strict=True):
        assert tuple(a)[:5] == tuple(b)[:5] == tuple(c)[:5]
        assert a.base_score == pytest.approx(b.base_score) == pytest.approx(c.base_score)
        assert a.score == pytest.approx(b.score, rel=1e-4)


def test_forward_recursion_sums_over_all_walks():
    draw = np.random.default_rng(1)
    expected = draw.random((hmm.SYMBOLS + hmm.STATES + 1, hmm.STATES))
    model = hmm.model_of(expected, np.full(hmm.SYMBOLS, 1 / hmm.SYMBOLS))
    assert np.allclose(model.emit.sum(0), 1, atol=1e-3) and np.allclose(model.move.sum(1), 1) and np.isclose(model.start.sum(), 1)
    texts = [np.array(t, np.uint16) for t in ([5], [5, 9, 0], [7, 7, 7, 0])]
    for text, found in zip(texts, hmm.log_probabilities(model, texts), strict=True):
        total = 0.0
        for walk in itertools.product(range(hmm.STATES), repeat=len(text)):
            p = float(model.start[walk[0]]) * float(model.emit[text[0], walk[0]])
            for before, now, symbol in zip(walk, walk[1:], text[1:]):
                p *= float(model.move[before, now]) * float(model.emit[symbol, now])
            total += p
        assert found == pytest.approx(math.log10(total), rel=1e-4)


def test_expected_counts_equal_summing_over_all_walks():
    draw = np.random.default_rng(2)
    model = hmm.model_of(draw.random((hmm.SYMBOLS + hmm.STATES + 1, hmm.STATES)) ** 4, np.full(hmm.SYMBOLS, 1 / hmm.SYMBOLS))
    texts = [[4, 9, hmm.END], [3, hmm.END]]
    expected = np.zeros((hmm.SYMBOLS + hmm.STATES + 1, hmm.STATES))
    for text in texts:
        walks = {}
        for walk in itertools.product(range(hmm.STATES), repeat=len(text)):
            steps = [float(model.start[walk[0]])] + [float(model.move[a, b]) for a, b in zip(walk, walk[1:])]
            walks[walk] = math.prod(steps) * math.prod(float(model.emit[s, k]) for s, k in zip(text, walk, strict=True))
        total = sum(walks.values())
        for walk, p in walks.items():
            expected[-1, walk[0]] += p / total
            for symbol, state in zip(text, walk, strict=True):
                expected[symbol, state] += p / total
            for before, now in zip(walk, walk[1:]):
                expected[hmm.SYMBOLS + before, now] += p / total
    found = np.zeros_like(expected)
    hmm.add_expected(found, model, np.array(sum(texts, []), np.uint16))
    assert np.allclose(found, expected, atol=1e-4)


def test_nothing_to_learn_from(spark, docs):
    found = hmm.score_texts(docs, F.lit(False)).collect()
    assert len(found) == docs.count() and {r.n_known for r in found} == {r.train_tokens for r in found} == {0}
    assert hmm.score_texts(docs.limit(0), ~F.col("held_out")).count() == 0
