"""Tests for the RNN against a reference implementation, and RNN/unigram scores on unseen text."""

from dataclasses import replace
from unittest.mock import patch

import duckdb
import numpy as np
import pytest

from headwater.llm import queries, ragged, recurrent_network
from headwater.llm.language_model import LanguageModel
from headwater.llm.learning import Adam
from headwater.llm.recurrent_network import SYMBOLS, RecurrentNetwork
from headwater.llm.statements import UNIGRAM_SCORES
from headwater.llm.vocabulary import Vocabulary
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    TextGenerator,
    documents,
    make_numbered_documents,
    make_edge_case_rows,
)
from tests.llm.gradients import assert_gradient
from tests.rows import make_arrow_table

RNG = np.random.default_rng(0)


@pytest.fixture
def network() -> RecurrentNetwork:
    untrained = RecurrentNetwork.untrained(np.ones(SYMBOLS), end=0)
    perturbed_weights = untrained.weights.flat + RNG.normal(
        0, 0.3, len(untrained.weights.flat)
    )
    return replace(untrained, weights=untrained.weights.holding(perturbed_weights))


def compute_log_likelihoods(network: RecurrentNetwork, sequences: list) -> np.ndarray:
    return network.log_likelihoods(
        np.concatenate(sequences), ragged.lengths_to_offsets(list(map(len, sequences)))
    )


def train_scorer(train_df, **options):
    vocabulary = Vocabulary.count(train_df, **options)
    model = LanguageModel.fit(vocabulary, vocabulary.encode(train_df))
    return lambda df: model.score(vocabulary.encode(df))


def reference_log_likelihood(network: RecurrentNetwork, sequence: np.ndarray) -> float:
    weights = network.weights
    state = network.empty_state(1)[0]
    total = 0.0
    for previous, symbol in zip([0, *sequence], sequence):
        input_proj = (
            weights["embedding"][previous] @ weights["input"]
            + weights["gate_bias"][:, 0]
        )
        hidden_proj = state @ weights["recurrent"]
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        exp_logits = np.exp(weights["output"] @ state + weights["output_bias"][:, :, 0])
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        total += np.log((probs[:-1] * probs[-1, :, None]).ravel()[symbol])
    return total


def test_hidden_state_persists_within_sequences_and_resets_between_them(network):
    lengths = [0, 1, 700, *RNG.integers(0, 70, 300)]
    sequences = [np.append(RNG.integers(1, SYMBOLS, length), 0) for length in lengths]
    assert compute_log_likelihoods(network, sequences) == pytest.approx(
        [reference_log_likelihood(network, seq) for seq in sequences]
    )


@patch.object(recurrent_network, "_RUN", 8)
def test_gradient_matches_finite_differences(network):
    sequences = [np.append(RNG.integers(1, 99, length), 0) for length in (3, 5, 9)]
    stream = np.concatenate(sequences)
    inputs = np.roll(stream, 1).reshape(2, 10).T
    targets = stream.reshape(2, 10).T
    gradient, _ = network.gradient(inputs, targets, network.empty_state(2))
    param_names = (
        "embedding",
        "input",
        "gate_bias",
        "recurrent",
        "output",
        "output_bias",
    )

    def compute_loss() -> float:
        return -compute_log_likelihoods(network, sequences).sum() / len(stream)

    assert_gradient(network.weights, gradient, compute_loss, *param_names)


def test_network_learns_long_range_dependency():
    def make_sequence(first: int, last: int) -> np.ndarray:
        return np.array([first, 5, 5, 5, 5, 5, last, 0])

    network = RecurrentNetwork.untrained(np.ones(SYMBOLS), end=0)
    optimizer = Adam(network.weights)
    for first_symbols in np.random.default_rng(0).integers(1, 3, (30, 900)):
        network.learn(
            np.concatenate([make_sequence(n, n + 40) for n in first_symbols]),
            optimizer,
            0.01,
        )
    match_score, mismatch_score = compute_log_likelihoods(
        network, [make_sequence(1, 41), make_sequence(1, 42)]
    )
    assert match_score > np.log(0.3) and mismatch_score < np.log(0.02)


@pytest.mark.parametrize("broadcast_words", [1 << 18, 5])
def test_unigram_scores_are_exact_regardless_of_broadcast_limit(spark, broadcast_words):
    generator = TextGenerator(1)
    train_rows = [
        (doc_id, *row[1:]) for doc_id, row in enumerate(make_edge_case_rows())
    ]
    unseen_rows = [(100 + i, f"{generator.text(i)} Unheard É é") for i in range(40)]
    scores_df = train_scorer(documents(train_rows), broadcast_words=broadcast_words)(
        documents(train_rows + unseen_rows)
    )
    with duckdb.connect() as connection:
        connection.register("training", make_arrow_table(DOCUMENT_SCHEMA, train_rows))
        connection.register(
            "documents", make_arrow_table(DOCUMENT_SCHEMA, train_rows + unseen_rows)
        )
        expected = connection.sql(UNIGRAM_SCORES).to_arrow_table()
    assert_rows_equal(
        scores_df.filter("score < 0 AND score > -1e9").drop("score"), expected
    )


def test_word_order_affects_network_score_but_not_unigram_score(spark):
    words = TextGenerator().vocabulary[:12]
    scorer = train_scorer(
        make_numbered_documents(" ".join(words * (1 + i % 40)) for i in range(200))
    )
    forward_row, reversed_row = sorted(
        scorer(make_numbered_documents(map(" ".join, [words, words[::-1]]))).collect()
    )
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert forward_row.score > forward_row.base_score > reversed_row.score


def test_save_load_round_trip_preserves_scores(spark, tmp_path):
    generator = TextGenerator(2)
    train_df, unseen_df = (
        make_numbered_documents(generator.text(200) for _ in range(20))
        for _ in range(2)
    )
    vocabulary = Vocabulary.count(train_df, broadcast_words=100)
    model = LanguageModel.fit(vocabulary, vocabulary.encode(train_df))
    model.save(spark, str(tmp_path))
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert_rows_equal(
        *(lm.score(lm.vocabulary.encode(unseen_df)) for lm in (loaded, model))
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    untrained_scorer = train_scorer(documents([]))
    scores_df = untrained_scorer(documents([(None, "a b"), (1, None), (1, None)])).drop(
        "score"
    )
    assert_rows_equal(scores_df, [(None, 3, 0, 0.0), (1, 1, 0, 0.0), (1, 1, 0, 0.0)])
    assert untrained_scorer(documents([])).isEmpty()


def test_network_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.document_likelihoods(spark, sample_dir).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.3
    )
