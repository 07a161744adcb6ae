"""Training and scores of the language model, against slow and plain computations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import language_model


def _plain_loss(own, own_surplus, noise, noise_surplus, times, predicted) -> float:
    """Each token is taken for real, and every noise sample beside it for noise."""
    passes = lambda x: 1 / (1 + math.exp(-x))
    loss = 0.0
    for k, context in enumerate(predicted):
        loss -= math.log(passes(own[k] @ context + own_surplus[k]))
        for vector, surplus, n in zip(noise, noise_surplus, times):
            loss -= n * math.log(1 - passes(vector @ context + surplus))
    return loss


def test_training_errors_are_the_slopes_of_the_loss():
    rng = np.random.default_rng(5)
    own, noise, predicted = (rng.normal(size=(n, 4)) for n in (6, 3, 6))
    own_surplus, noise_surplus, times = rng.normal(size=6), rng.normal(size=3), np.array([1, 4, 2])
    error, noise_error = language_model.contrast_errors(own, own_surplus, noise, noise_surplus, times, predicted)
    step = 1e-6
    slope = lambda a, b: (_plain_loss(own, own_surplus + a, noise, noise_surplus + b, times, predicted)
                          - _plain_loss(own, own_surplus - a, noise, noise_surplus - b, times, predicted)) / (2 * step)
    assert error == pytest.approx([slope(step * e, 0) for e in np.eye(6)], abs=1e-5)
    assert noise_error.sum(axis=1) == pytest.approx([slope(0, step * e) for e in np.eye(3)], abs=1e-5)


def test_scores_match_a_plain_computation():
    counts = np.arange(60.0, 0, -1)
    model, rng = language_model.LogBilinear(counts), np.random.default_rng(1)
    tokens, near, far = model.contexts([rng.integers(0, 60, 5000), np.array([3])])
    model.fit(tokens, near, far, {}, rng)
    found = model.log_probabilities(tokens, near, far)
    share = lambda scores, k: math.exp(scores[k]) / sum(map(math.exp, scores))
    for k in (0, 1, 77, 5000):
        predicted = model.near[near[k]] + model.far[far[k]]
        group = int(np.searchsorted(model.edges, tokens[k], side="right")) - 1
        words = range(model.edges[group], model.edges[group + 1])
        plain = share([float(v @ predicted + b) for v, b in zip(model.group, model.group_bias)], group) * share(
            [float(model.out[w] @ predicted + model.out_bias[w]) for w in words], tokens[k] - words[0])
        assert found[k] == pytest.approx(math.log(plain), abs=1e-4)


def test_made_up_words_score_below_likely_ones(spark):
    # Made-up language of syllables; unseen words join the same syllables or draw letters at random.
    rng = random.Random(8)
    joined = lambda: "".join(rng.choices(["ka", "to", "mi", "ra", "sul", "ben"], k=4))
    texts = [" ".join(joined() for _ in range(200)) for _ in range(30)]
    seen = {w for t in texts for w in t.split()}
    unseen = [w for w in (joined() for _ in range(20_000)) if w not in seen][:50]
    drawn = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=len(w))) for w in unseen]
    rows = [*enumerate(texts), (100, texts[0][: len(" ".join(unseen))]), (101, " ".join(unseen)), (102, " ".join(drawn)), (103, "zq" * 40_000)]
    found = {r["doc_id"]: r for r in language_model.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert found[101]["n_known"] == found[102]["n_known"] == 1
    per_token = [found[k]["score"] / found[k]["n_tokens"] for k in (100, 101, 102)]
    assert per_token[0] > per_token[1] + 0.5 > per_token[2] + 3
    assert -1e6 < found[103]["score"] < -1000


def test_spelling_is_a_probability():
    model = language_model.Spelling(*np.unique(np.concatenate(language_model.Spelling.cells([b"abab", b"aba", b"b"])), return_counts=True))
    every = [bytes([k]) for k in range(256) if k != language_model.END[0]]
    # A word of one byte ends after it; all longer words share what is left.
    assert 0 < (10 ** model.log10(every)).sum() < 1
    assert model.log10([b"abab"])[0] > model.log10([b"aabb"])[0] > model.log10([b"xyzw"])[0]
    assert len(model.log10([])) == 0
