"""A NumPy GRU language model for next-token prediction, with a class-factored softmax.

Token `s` is member `s % members` of class `s // members`. Its probability is P(class) * P(member | class), which needs
two small softmaxes instead of one over the full vocabulary. Token 0 marks the end of a document; as an input, it
resets the hidden state for the next document.

Hidden states have shape (units, batch_size), so that each gate is a contiguous slice.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from shiftledger.llm.ragged import Ragged

END = 0

_TOKENS_PER_SCORING_WINDOW = 8192
# Hidden states are in [-1, 1], so clipping the output weights prevents softmax overflow without subtracting the max.
_MAX_LOGIT = 64
_HALF = np.array(0.5, np.float32)
# Adam decay rates (beta1, beta2).
_MOMENTUM, _SQUARES = 0.9, 0.99


class Weights(NamedTuple):
    """Views into a flat parameter vector.

    Gate rows are ordered update, reset, candidate. The last column of each output matrix is its bias.
    """

    embedding: np.ndarray
    input_gates: np.ndarray
    state_gates: np.ndarray
    gate_bias: np.ndarray
    class_output: np.ndarray
    member_output: np.ndarray


@dataclass(frozen=True)
class Gru:
    """GRU dimensions and training hyperparameters. Backpropagation through time is truncated to `window` tokens."""

    units: int = 16
    classes: int = 32
    members: int = 32
    window: int = 16
    most_lanes: int = 512
    learning_rate: float = 0.01

    @property
    def symbols(self) -> int:
        return self.classes * self.members

    def weights(self, params: np.ndarray) -> Weights:
        shapes = self._shapes()
        parts = np.split(params, np.cumsum([prod(shape) for shape in shapes[:-1]]))
        return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def initial_vector(self, token_counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialize the embedding and gate weights randomly, and the output layer to the unigram distribution."""
        params = np.zeros(sum(map(prod, self._shapes())), np.float32)
        weights = self.weights(params)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.input_gates, weights.state_gates):
            matrix[:] = rng.normal(0, self.units**-0.5, matrix.shape)
        # Spread the update gate biases so that initial memory timescales range from one token to dozens.
        weights.gate_bias[: self.units, 0] = np.linspace(-2, 4, self.units)
        counts = np.maximum(token_counts, 1e-6).reshape(self.classes, self.members)
        weights.class_output[:, -1] = np.log(counts.sum(1) / counts.sum())
        weights.member_output[:, :, -1] = np.log(counts / counts.sum(1, keepdims=True))
        return params

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's negative log-likelihood and the final hidden state.

        `inputs` and `targets` have shape (time_steps, batch_size). Negative targets are treated as padding.
        """
        weights = self.weights(params)
        flat_grad = np.zeros_like(params)
        grads, units = self.weights(flat_grad), self.units
        embeddings = weights.embedding.take(inputs, axis=0)
        input_projs = weights.input_gates @ embeddings.transpose(0, 2, 1)
        input_projs += weights.gate_bias
        state_mask = (inputs != END).astype(params.dtype)
        cache = []
        states = np.ones((*inputs.shape, units + 1), params.dtype)
        for t, input_proj in enumerate(input_projs):
            prev_state = state * state_mask[t]
            state, *gates = _forward_step(weights, input_proj, prev_state)
            cache.append((prev_state, *gates))
            states[t, :, :-1] = state.T

        state_grads = self._output_slopes(
            weights, grads, states.reshape(-1, units + 1), targets.ravel()
        )
        state_grads = state_grads.reshape(embeddings.shape)
        input_proj_grads = np.empty_like(input_projs)
        hidden_grad = np.zeros_like(state)
        for t in reversed(range(len(cache))):
            prev_state, update, reset, candidate, hidden_proj = cache[t]
            hidden_grad += state_grads[t].T
            direct_grad = hidden_grad * update
            gate_grad = input_proj_grads[t]
            gate_grad[2 * units :] = (hidden_grad - direct_grad) * (
                1 - candidate * candidate
            )
            hidden_proj_grad = gate_grad[2 * units :] * reset
            gate_grad[units : 2 * units] = hidden_proj_grad * hidden_proj * (1 - reset)
            gate_grad[:units] = direct_grad * (prev_state - candidate) * (1 - update)
            recurrent_grad = np.concatenate((gate_grad[: 2 * units], hidden_proj_grad))
            grads.state_gates[:] += recurrent_grad @ prev_state.T
            hidden_grad = (
                direct_grad + weights.state_gates.T @ recurrent_grad
            ) * state_mask[t]

        grads.gate_bias[:, 0] = input_proj_grads.sum(0).sum(1)
        grads.input_gates[:] = (input_proj_grads @ embeddings).sum(0)
        for unit, unit_grads in enumerate(
            (weights.input_gates.T @ input_proj_grads).transpose(1, 0, 2)
        ):
            grads.embedding[:, unit] = np.bincount(
                inputs.ravel(), unit_grads.ravel(), self.symbols
            )
        return flat_grad, state

    def train(
        self, params: np.ndarray, streams: Iterator[np.ndarray], pace: float = 1
    ) -> tuple[np.ndarray, int]:
        """Run one epoch of Adam over streams of whole documents. Return the updated parameters and the token count.

        Each stream is reshaped into a batch of parallel sequences whose hidden states carry over between windows.
        `pace` scales the learning rate.
        """
        params, first_moment, second_moment = (
            params.copy(),
            np.zeros_like(params),
            np.zeros_like(params),
        )
        weights = self.weights(params)
        max_weight = _MAX_LOGIT / self.units
        num_tokens = num_updates = 0
        for stream in streams:
            batch_size = int(
                np.clip(len(stream) // (128 * self.window), 1, self.most_lanes)
            )
            padding = (0, -len(stream) % batch_size)
            tokens = stream.astype(np.intp)
            inputs = (
                np.pad(np.roll(tokens, 1), padding).reshape(batch_size, -1).T.copy()
            )
            targets = (
                np.pad(tokens, padding, constant_values=-1)
                .reshape(batch_size, -1)
                .T.copy()
            )
            state = np.zeros((self.units, batch_size), params.dtype)
            for start in range(0, len(inputs), self.window):
                window = slice(start, start + self.window)
                grad, state = self.gradient(
                    params, inputs[window], targets[window], state
                )
                num_updates += 1
                first_moment += (1 - _MOMENTUM) * (grad - first_moment)
                second_moment += (1 - _SQUARES) * (grad * grad - second_moment)
                lr = (
                    pace
                    * self.learning_rate
                    * (1 - _SQUARES**num_updates) ** 0.5
                    / (1 - _MOMENTUM**num_updates)
                )
                params -= lr * first_moment / (np.sqrt(second_moment) + 1e-2)
                for output_weights in (
                    weights.class_output[..., :-1],
                    weights.member_output[..., :-1],
                ):
                    output_weights.clip(-max_weight, max_weight, out=output_weights)
            num_tokens += len(stream)
        return params, num_tokens

    def log_likelihoods(self, params: np.ndarray, documents: Ragged) -> np.ndarray:
        """Return the natural log-likelihood of each document, including its end token.

        Documents are batched as packed sequences, longest first. Each keeps its hidden state across scoring windows.
        """
        weights = self.weights(params)
        token_projs = weights.embedding @ weights.input_gates.T + weights.gate_bias.T
        order = np.argsort(-documents.lengths, kind="stable")
        lengths = documents.lengths[order]
        starts = documents.offsets[order]
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths[0]))
        window_ids = (
            np.cumsum(batch_sizes) - batch_sizes
        ) // _TOKENS_PER_SCORING_WINDOW
        totals = np.zeros(len(documents))
        state = np.zeros((self.units, len(documents)), params.dtype)
        for start_step, end_step in pairwise(
            [*np.flatnonzero(np.diff(window_ids, prepend=-1)), len(batch_sizes)]
        ):
            window_batch_sizes = batch_sizes[start_step:end_step]
            step_offsets = np.concatenate(([0], np.cumsum(window_batch_sizes)))
            batch_indices = np.arange(step_offsets[-1]) - np.repeat(
                step_offsets[:-1], window_batch_sizes
            )
            positions = starts[batch_indices] + np.repeat(
                np.arange(start_step, end_step), window_batch_sizes
            )
            # A document's first input is the previous document's END token; index -1 wraps to the last document's.
            input_projs = token_projs.take(documents.values[positions - 1], axis=0)
            states = np.ones((len(positions), self.units + 1), params.dtype)
            for start, end in pairwise(step_offsets.tolist()):
                state = _forward_step(
                    weights, input_projs[start:end].T.copy(), state[:, : end - start]
                )[0]
                states[start:end, :-1] = state.T
            log_probs = self._log_probabilities(
                weights, states, documents.values[positions]
            )
            totals[order[: window_batch_sizes[0]]] += np.bincount(
                batch_indices, log_probs
            )
        return totals

    def _shapes(self) -> list[tuple[int, ...]]:
        gate_rows = 3 * self.units
        return [
            (self.symbols, self.units),
            (gate_rows, self.units),
            (gate_rows, self.units),
            (gate_rows, 1),
            (self.classes, self.units + 1),
            (self.classes, self.members, self.units + 1),
        ]

    def _by_class(
        self, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[slice]]:
        """Sort non-padding targets by class. Return their indices, class IDs, member IDs and one slice per class."""
        classes = (targets // self.members).astype(np.int16)
        order = np.argsort(classes, kind="stable")[np.count_nonzero(classes < 0) :]
        classes = classes[order]
        slices = [
            slice(*bounds)
            for bounds in pairwise(
                np.searchsorted(classes, np.arange(self.classes + 1)).tolist()
            )
        ]
        return order, classes, targets[order] % self.members, slices

    def _odds(
        self, weights: Weights, states: np.ndarray, class_slices: list[slice]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unnormalized probabilities over all classes and the target class's members, one column per state."""
        class_logits = weights.class_output @ states.T
        member_logits = np.empty((self.members, len(states)), states.dtype)
        for class_slice, output_weights in zip(class_slices, weights.member_output):
            np.matmul(
                output_weights, states[class_slice].T, out=member_logits[:, class_slice]
            )
        return np.exp(class_logits, out=class_logits), np.exp(
            member_logits, out=member_logits
        )

    def _log_probabilities(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        order, classes, members, class_slices = self._by_class(targets)
        columns = np.arange(len(order))
        log_probs = np.empty(len(order))
        factors = zip(
            self._odds(weights, states.take(order, axis=0), class_slices),
            (classes, members),
        )
        log_probs[order] = sum(
            np.log(scores[labels, columns] / scores.sum(0))
            for scores, labels in factors
        )
        return log_probs

    def _output_slopes(
        self, weights: Weights, grads: Weights, states: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Write the output layer's gradients into `grads` and return the hidden state gradients."""
        order, classes, members, class_slices = self._by_class(targets)
        states = states.take(order, axis=0)
        columns = np.arange(len(order))
        class_logit_grads, member_logit_grads = self._odds(
            weights, states, class_slices
        )
        for logit_grads, labels in (
            (class_logit_grads, classes),
            (member_logit_grads, members),
        ):
            logit_grads *= 1 / logit_grads.sum(0)
            logit_grads[labels, columns] -= 1

        grads.class_output[:] = class_logit_grads @ states
        sorted_grads = class_logit_grads.T @ weights.class_output[:, :-1]
        for class_id, class_slice in enumerate(class_slices):
            logit_grads = member_logit_grads[:, class_slice]
            grads.member_output[class_id] = logit_grads @ states[class_slice]
            sorted_grads[class_slice] += (
                logit_grads.T @ weights.member_output[class_id, :, :-1]
            )
        inverse_order = np.zeros(len(targets), np.intp)
        inverse_order[order] = columns
        state_grads = sorted_grads.take(inverse_order, axis=0)
        state_grads[targets < 0] = 0
        return state_grads


def _forward_step(
    weights: Weights, input_proj: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next hidden state and the intermediate values needed for backpropagation."""
    units = len(state)
    recurrent = weights.state_gates @ state
    gates = recurrent[: 2 * units]
    hidden_proj = recurrent[2 * units :]
    # In-place sigmoid, computed via tanh to avoid overflow.
    gates += input_proj[: 2 * units]
    gates *= _HALF
    np.tanh(gates, out=gates)
    gates *= _HALF
    gates += _HALF
    update, reset = gates[:units], gates[units:]
    candidate = np.tanh(input_proj[2 * units :] + reset * hidden_proj)
    return (
        candidate + update * (state - candidate),
        update,
        reset,
        candidate,
        hidden_proj,
    )
