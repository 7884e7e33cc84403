import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shiftledger.llm import gru, queries
from shiftledger.llm.gru import END, Gru
from shiftledger.llm.language_model import train_and_score
from shiftledger.llm.ragged import Ragged
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    lower,
    generate_random_words,
    read_table_rows,
    split_words,
)

TINY_GRU = Gru(units=3, classes=3, members=4)


def random_vector(seed):
    return np.random.default_rng(seed).normal(
        0, 0.7, len(TINY_GRU.initial_vector(np.ones(TINY_GRU.symbols), 0))
    )


def reference_log_likelihood(params, symbols):
    """Compute the log-likelihood with the standard GRU equations, one symbol at a time."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    weights = TINY_GRU.weights(params)
    total = 0
    prev_symbol = END
    for symbol in symbols:
        if prev_symbol == END:
            state = np.zeros(TINY_GRU.units)
        input_proj = np.split(
            weights.input_gates @ weights.embedding[prev_symbol]
            + weights.gate_bias[:, 0],
            3,
        )
        state_proj = np.split(weights.state_gates @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_index, member_index = divmod(symbol, TINY_GRU.members)
        total += log_softmax(weights.class_output @ [*state, 1])[class_index]
        total += log_softmax(weights.member_output[class_index] @ [*state, 1])[
            member_index
        ]
        prev_symbol = symbol
    return total


def assert_unigram_columns(scores, rows, is_held_out):
    tokenized_docs = [
        (doc_id, [*split_words(lower(text)), ""]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    expected_rows = [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            sum(
                log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]
    assert len(scores) == len(expected_rows)
    for actual, expected in zip(
        *(
            sorted(records, key=lambda row: repr(row[:5]))
            for records in (scores, expected_rows)
        )
    ):
        assert actual[:5] == expected[:5]
        assert actual.base_score == pytest.approx(expected[5], rel=1e-9, abs=1e-9)
        assert -np.inf < actual.score < 0


def test_gradient_matches_finite_differences():
    params = random_vector(1)
    sequences = [[3, 7, 11, 0, 5, 5, 0], [1, 2, 9, 4]]
    targets = np.array([sequences[0], sequences[1] + [-1] * 3]).T
    inputs = np.vstack(([END, END], targets[:-1].clip(0)))
    gradient, _ = TINY_GRU.gradient(
        params, inputs, targets, np.zeros((TINY_GRU.units, 2))
    )

    def loss(perturbed_params):
        return -sum(
            reference_log_likelihood(perturbed_params, sequence)
            for sequence in sequences
        )

    numerical_gradient = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(params))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_hidden_state_carries_across_all_scoring_windows(monkeypatch):
    monkeypatch.setattr(gru, "_TOKENS_PER_SCORING_WINDOW", 7)
    params, rng = random_vector(2), random.Random(2)
    sequences = [
        [*rng.choices(range(1, TINY_GRU.symbols), k=length), END]
        for length in (5, 0, 300, 40, 40, 1)
    ]
    packed = Ragged.of_lengths(
        np.concatenate(sequences).astype(np.uint16), list(map(len, sequences))
    )
    assert TINY_GRU.log_likelihoods(params, packed) == pytest.approx(
        [reference_log_likelihood(params, seq) for seq in sequences]
    )


def test_learns_word_order_from_training_documents_only(spark):
    rng = random.Random(3)
    cycle = generate_random_words(rng, 12)
    forward = " ".join(cycle * 5)
    backward = " ".join(cycle[::-1] * 5)
    rows = [(doc_id, forward if doc_id < 700 else backward) for doc_id in range(1500)]
    model, scores_df = train_and_score(
        make_documents(spark, rows), col("doc_id") >= 699, rounds=2
    )
    forward_row, backward_row = sorted(
        scores_df.where("doc_id IN (699, 700)").collect()
    )
    assert forward_row.base_score == pytest.approx(backward_row.base_score)
    assert (
        backward_row.score < forward_row.base_score
        and forward_row.score > 0.2 * forward_row.base_score
    )
    assert model.score(
        make_documents(spark, [(1, forward)])
    ).first().score == pytest.approx(forward_row.score, rel=1e-3)


def test_edge_case_rows_and_rare_word_count_join(spark):
    rng = random.Random(4)
    rows = [
        (
            doc_id,
            " ".join(generate_random_words(rng, 50_000 if doc_id < 2 else 200, "aBc")),
        )
        for doc_id in range(30)
    ]
    _, scores_df = train_and_score(
        make_documents(spark, rows + EDGE_CASE_ROWS),
        col("doc_id") % 3 == 1,
        frequent_words=1024,
    )
    assert_unigram_columns(
        scores_df.collect(),
        rows + EDGE_CASE_ROWS,
        lambda doc_id: doc_id is not None and doc_id > 0 and doc_id % 3 == 1,
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_empty_training_set(spark, rows):
    _, scores_df = train_and_score(make_documents(spark, rows), lit(True), rounds=1)
    assert_unigram_columns(scores_df.collect(), rows, lambda doc_id: True)


def test_model_outperforms_unigram_baseline_on_held_out_sample_documents(
    spark, data_dir
):
    sample_dir = data_dir / "sf0.01"
    scores = queries.document_likelihoods(spark, str(sample_dir)).collect()
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_unigram_columns(
        scores, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.9
