"""Test the GRU against finite differences and a reference forward pass, and document scores against unigram counts."""

from collections import Counter
from math import log10

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    lower_ascii,
    generate_text,
    split_words,
)
from tillgauge.llm.gru import EOS_TOKEN, PAD_TOKEN, Network
from tillgauge.llm.lm_scoring import (
    TrainingConfig,
    score_documents,
    train_language_model,
)


@pytest.fixture
def network():
    base_network = Network.from_frequencies(
        np.array([900, 50, 9, 8, 7, 3, 2, 1, 1]), 4, 3, 0
    )
    return base_network.with_weights(
        np.random.default_rng(0).normal(0, 0.8, len(base_network.flat))
    )


def reference_log_likelihood(network, tokens):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, log_likelihood = np.zeros(network.width), 0
    for prev_token, token in zip([EOS_TOKEN, *tokens], tokens):
        input_proj = np.split(
            network.from_input @ network.embedding[prev_token] + network.bias[:, 0], 3
        )
        state_proj = np.split(network.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        hidden = np.append(state, 1)
        class_id = network.class_of[token]
        start, end = network.class_offsets[class_id : class_id + 2]
        log_likelihood += log_softmax(network.to_class @ hidden)[class_id]
        log_likelihood += log_softmax(network.to_token[start:end] @ hidden)[
            token - start
        ]
    return log_likelihood


def tokens_of(text):
    return [*split_words(lower_ascii(text)), None]


def reference_unigram_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    smoothed_total = counts.total() + len(counts) + 1
    for tokens in map(tokens_of, texts):
        score = sum(log10((counts[token] + 1) / smoothed_total) for token in tokens)
        yield len(tokens), sum(token in counts for token in tokens), pytest.approx(
            score, rel=1e-10
        )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    inputs = rng.integers(0, 9, (6, 4))
    targets = rng.integers(PAD_TOKEN, 9, (6, 4))
    state = rng.normal(size=(3, 4))
    gradient = network.with_weights(np.zeros_like(network.flat))
    network.read(inputs, targets, state, gradient)

    def compute_loss(delta):
        return (
            -network.with_weights(network.flat + delta)
            .read(inputs, targets, state)[0]
            .sum()
        )

    expected = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in np.eye(len(network.flat)) * 1e-6
    ]
    assert gradient.flat == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("scale", [1, 500])
def test_next_token_probabilities_sum_to_one(network, scale):
    network.to_class[:] *= scale
    network.to_token[:] *= scale
    log_probs, _ = network.read(
        np.full((1, 9), 4), np.arange(9)[None], np.full((3, 9), 0.3)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


@pytest.mark.parametrize("lanes", [1, 64])
def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, lanes
):
    rng = np.random.default_rng(2)
    documents = [
        [*rng.integers(1, 9, length), EOS_TOKEN]
        for length in (0, 5, 9_000, 1, 300, 4_000, 0, 7)
    ]
    actual = network.log_likelihoods(
        np.concatenate(documents), np.array(list(map(len, documents))), lanes
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, tokens) for tokens in documents], rel=1e-6
    )


@pytest.mark.parametrize("common_words", [1 << 18, 20])
def test_counts_are_exact_and_untrained_network_matches_unigram_model(
    table, common_words
):
    training_texts = [generate_text(seed, 30, 10 + seed * 9) for seed in range(40)] + [
        *EDGE_CASE_TEXTS,
        "One ONE </s>",
        "One ONE </s>",
    ]
    texts = [*training_texts, "never seen", generate_text(99, 30_000, 500)]
    config = TrainingConfig(common_words=common_words, vocabulary=15, shares=0)
    model = train_language_model(table(DOCS_SCHEMA, enumerate(training_texts)), config)
    docs_df = table(DOCS_SCHEMA, [(None, text) for text in texts]).selectExpr(
        "*", "text AS row", "1 AS work", "2 AS score"
    )
    actual = score_documents(docs_df, model).collect()
    assert Counter((row.row, row.work) for row in actual) == Counter(
        (text, 1) for text in texts
    )
    expected = reference_unigram_scores(training_texts, [row.row for row in actual])
    assert [(row.n_tokens, row.n_known, row.base_score) for row in actual] == list(
        expected
    )
    assert [row.score for row in actual] == pytest.approx(
        [row.base_score for row in actual], rel=1e-5
    )


def test_training_learns_long_range_dependency(table):
    def make_text(seed, closing_id):
        return f"open{seed % 2} {generate_text(seed, 4, 12)} then close{closing_id}"

    training_df = table(
        DOCS_SCHEMA, [(seed, make_text(seed, seed % 2)) for seed in range(12_000)]
    ).coalesce(2)
    model = train_language_model(
        training_df, TrainingConfig(lanes=8, window=12, classes=4, shares=3)
    )
    held_out = [
        (closing_id == seed % 2, make_text(seed, closing_id))
        for seed in range(20_000, 20_050)
        for closing_id in (0, 1)
    ]
    actual = score_documents(
        table("fits boolean, text string", held_out), model
    ).collect()
    assert min(row.score for row in actual if row.fits) > max(
        row.score for row in actual if not row.fits
    )
    assert all(row.base_score + 3 < row.score < 0 for row in actual if row.fits)


def test_empty_tables(table):
    model = train_language_model(table(DOCS_SCHEMA))
    assert score_documents(table(DOCS_SCHEMA), model).collect() == []
    assert score_documents(table(DOCS_SCHEMA, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0)
    ]
