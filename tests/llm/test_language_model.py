"""Tests for GRU numerics and for language model training and scoring on Spark."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from oddsmill.llm import gru
from oddsmill.llm.language_model import train_language_model
from tests.llm.texts import (
    sort_by_doc_id,
    documents,
    ascii_lower,
    random_text,
    table,
    with_colliding_columns,
    split_words,
)

COUNTS = np.array([9, 50, 30, 20, 9, 8, 5, 3, 2, 1])


@pytest.fixture
def network() -> gru.Network:
    untrained = gru.Network.untrained(COUNTS, hidden=4, classes=4, seed=1)
    return untrained.with_flat(
        np.random.default_rng(2).normal(0, 0.7, len(untrained.flat()))
    )


def reference_recurrence(network: gru.Network, tokens) -> float:
    """Compute the log-likelihood of ``tokens`` with a reference GRU, one token at a time."""
    weights, class_bounds = network
    log_likelihood = 0.0
    prev_token = gru.END_TOKEN
    state = np.zeros(4)
    for token in tokens:
        state = state * (prev_token != gru.END_TOKEN)
        input_proj = (
            weights["input"] @ weights["embedding"][prev_token]
            + weights["gate_bias"][:, 0]
        )
        input_proj = input_proj.reshape(3, -1)
        hidden_proj = (weights["recurrent"] @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(class_bounds, token, "right") - 1
        class_scores = np.exp(weights["class"] @ state + weights["class_bias"][:, 0])
        word_scores = np.exp(weights["word"] @ state + weights["word_bias"][:, 0])
        log_likelihood += math.log(class_scores[class_id] / class_scores.sum())
        log_likelihood += math.log(
            word_scores[token]
            / word_scores[class_bounds[class_id] : class_bounds[class_id + 1]].sum()
        )
        prev_token = token
    return log_likelihood


def test_hidden_state_carries_across_windows(network):
    rng = random.Random(1)
    sequences = [
        [*rng.choices(range(1, 10), k=size), gru.END_TOKEN]
        for size in (3, 0, 500, 64, 63, 129)
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    actual = network.log_likelihoods(np.concatenate(sequences), offsets)
    assert actual == pytest.approx(
        [reference_recurrence(network, tokens) for tokens in sequences]
    )


def test_sequence_probabilities_sum_to_one(network):
    pairs = np.array(list(itertools.product(range(10), repeat=2)))
    probabilities = [
        np.exp(network.log_likelihoods(pair, np.array([0, 2]))) for pair in pairs
    ]
    assert np.sum(probabilities) == pytest.approx(1)


def test_gradients_match_finite_differences(network):
    sequences = [[3, 9, 0, 1, 5, 5], [7, 2, 8, 0]]
    targets = np.array([sequences[0], sequences[1] + [gru.PADDING_TOKEN] * 2]).T
    inputs = np.vstack([[gru.END_TOKEN] * 2, targets[:-1].clip(0)])
    params = network.flat()
    gradient = np.zeros_like(network.flat())
    weight_grads = network.with_flat(gradient).weights
    network.backpropagate(inputs, targets, network.blank_state(2), weight_grads)

    def compute_loss(vector):
        return -sum(
            reference_recurrence(network.with_flat(vector), tokens)
            for tokens in sequences
        )

    perturbations = np.eye(len(params)) * 1e-6
    expected = [
        (compute_loss(params + delta) - compute_loss(params - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_learns_word_order_that_unigram_baseline_misses(spark):
    def make_text(seed):
        keys = random.Random(seed).choices("abcd", k=25)
        return " ".join(f"open{key} and close{key}" for key in keys)

    model = train_language_model(
        documents(spark, map(make_text, range(1500))).repartition(2)
    )
    unseen = make_text("unseen")
    mismatched = unseen.replace("closea", "closeb").replace("closec", "closed")
    matched_row, mismatched_row = sort_by_doc_id(
        model.score(documents(spark, [unseen, mismatched]))
    )
    assert matched_row.score > 0.5 * matched_row.base_score
    assert mismatched_row.score < matched_row.score - 5


def test_counts_are_exact_for_listed_and_joined_words_and_edge_case_rows(spark):
    train_texts = [random_text(seed, 30, 2 + seed) for seed in range(60)] + [
        None,
        "",
        "É é " + "x" * 99,
    ]
    model = train_language_model(
        documents(spark, train_texts), known_words=5, listed_words=20
    )
    assert 5 < len(model.listed) <= 20
    counts = Counter(
        word for text in train_texts for word in [*split_words(ascii_lower(text)), ""]
    )
    smoothed_total = counts.total() + len(counts) + 1

    rows = [
        (0, None),
        (1, ""),
        (2, "W1 new É"),
        (2, "W1 new É"),
        (3, "X" * 99),
        (None, random_text(1, 5000, 80)),
    ]
    docs = with_colliding_columns(table(spark, rows, "doc_id long, text string"))
    for (_, text), row in zip(rows, sort_by_doc_id(model.score(docs)), strict=True):
        token_counts = [counts[word] for word in [*split_words(ascii_lower(text)), ""]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0

    rare_words = [
        word
        for word in counts
        if word and word.encode() not in model.listed[:5].to_pylist()
    ]
    scores = [
        row.score
        for row in model.score(documents(spark, [*rare_words, "unseen"])).collect()
    ]
    oov_log_likelihood = model.network.log_likelihoods(
        np.array([1, gru.END_TOKEN]), np.array([0, 2])
    )[0]
    assert sum(10**score for score in scores) == pytest.approx(
        math.exp(oov_log_likelihood), rel=1e-4
    )


def test_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, ["a b"])).first()[:4] == (0, 3, 0, 0.0)
