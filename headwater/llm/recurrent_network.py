"""A GRU (Cho et al., 2014) for next-token prediction over a vocabulary of size ``SYMBOLS``.

The output is a two-level hierarchical softmax: first over classes, then over the class's tokens.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from headwater.llm.learning import Adam, Weights, softmax, cross_entropy_gradient

_CLASSES = _CLASS_SIZE = 32
SYMBOLS = _CLASSES * _CLASS_SIZE
_EMBEDDING, _HIDDEN = 16, 24
_WINDOW = 32
_FEWEST_LANES, _MOST_LANES = 4, 256
_STEPS_PER_STREAM = 48
_RUN = 1024


class _StepCache(NamedTuple):
    """Activations from one forward step, cached for the backward pass."""

    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    held: np.ndarray


@dataclass(frozen=True)
class RecurrentNetwork:
    """GRU weights and the end-of-text token, which resets the hidden state when read."""

    weights: Weights
    end: int

    @classmethod
    def untrained(cls, counts: np.ndarray, end: int, seed: int = 0) -> Self:
        """Initialize a network to the unigram distribution of ``counts``, which must be positive."""
        weights = Weights(
            {
                "embedding": (SYMBOLS, _EMBEDDING),
                "input": (3, _EMBEDDING, _HIDDEN),
                "gate_bias": (3, 1, _HIDDEN),
                "recurrent": (3, _HIDDEN, _HIDDEN),
                # One softmax head per class, plus a final head over the classes.
                "output": (_CLASSES + 1, _CLASS_SIZE, _HIDDEN),
                "output_bias": (_CLASSES + 1, _CLASS_SIZE, 1),
            }
        )
        rng = np.random.default_rng(seed)
        for name, std in (("embedding", 0.5), ("input", 0.25), ("recurrent", 0.1)):
            weights[name] = rng.normal(0, std, weights[name].shape)
        # Vary the update gate bias so that units start with a range of memory timescales.
        weights["gate_bias"][0] = np.linspace(-2, 3, _HIDDEN)
        counts_by_class = counts.reshape(_CLASSES, _CLASS_SIZE)
        table = np.vstack([counts_by_class, counts_by_class.sum(axis=1)])
        weights["output_bias"] = np.log(table / table.sum(axis=1, keepdims=True))[
            :, :, None
        ]
        return cls(weights, end)

    def learn(self, stream: np.ndarray, optimizer: Adam, learning_rate: float) -> None:
        """Train for one epoch on ``end``-terminated texts, by truncated backpropagation through time.

        The stream is reshaped into a batch. Hidden state carries across windows; gradients do not.
        """
        batch_size = np.clip(
            len(stream) // (_WINDOW * _STEPS_PER_STREAM), _FEWEST_LANES, _MOST_LANES
        )
        shape = (batch_size, -(-len(stream) // batch_size))
        inputs = np.resize(np.roll(stream, 1), shape).T
        targets = np.resize(stream, shape).T
        state = self.empty_state(batch_size)
        for start in range(0, len(inputs), _WINDOW):
            window = slice(start, start + _WINDOW)
            gradient, state = self.gradient(inputs[window], targets[window], state)
            optimizer.step(gradient, learning_rate)

    def log_likelihoods(self, stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-likelihood (natural log) of each text in the stream.

        Texts are batched by length, and each keeps its own hidden state from start to end.
        """
        lengths = np.diff(offsets)
        totals = np.zeros(len(offsets) - 1)
        order = np.argsort(-lengths, kind="stable")
        table = self._input_table()
        for batch_start in range(0, len(order), _MOST_LANES):
            batch = order[batch_start : batch_start + _MOST_LANES]
            state, start = self.empty_state(len(batch)), 0
            while len(batch := batch[lengths[batch] > start]):
                stop = min(
                    start + _WINDOW * _MOST_LANES // len(batch), lengths[batch[0]]
                )
                steps = np.arange(start, stop)[:, None]
                valid_mask = steps < lengths[batch]
                positions = offsets[batch] + steps * valid_mask
                states = self._run(table, stream[positions - 1], state[: len(batch)])
                log_probs = self._log_probabilities(states, stream[positions])
                totals[batch] += (log_probs * valid_mask).sum(axis=0)
                state, start = states[-1], stop
        return totals

    def empty_state(self, batch_size: int) -> np.ndarray:
        """Return the all-zero initial hidden state."""
        return np.zeros((batch_size, _HIDDEN), self.weights.flat.dtype)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradient of one window's mean cross-entropy, and the final hidden state."""
        weights = self.weights
        gradient = self.weights.zeros()
        caches = []
        states = self._run(self._input_table(), inputs, state, caches)
        order, groups = _group_softmax_targets(targets.ravel())
        sorted_states = states.reshape(-1, _HIDDEN).take(order, axis=0)
        grad_sorted_states = np.zeros_like(sorted_states)
        for head, rows, labels in groups:
            grad_logits = cross_entropy_gradient(
                softmax(self._logits(head, sorted_states[rows])), labels
            )
            gradient["output"][head] += grad_logits @ sorted_states[rows]
            gradient["output_bias"][head] += grad_logits.sum(axis=1, keepdims=True)
            grad_sorted_states[rows] += grad_logits.T @ weights["output"][head]

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        grad_output = grad_sorted_states.take(inverse_order, axis=0).reshape(
            states.shape
        )
        grad_embedded = (
            self._backward(grad_output, inputs, caches, gradient)
            .reshape(-1, _EMBEDDING)
            .T
        )
        tokens = inputs.ravel().astype(np.intp)
        gradient["embedding"] = np.stack(
            [np.bincount(tokens, grad_dim, SYMBOLS) for grad_dim in grad_embedded], 1
        )
        gradient.flat /= len(order)
        return gradient, states[-1]

    def _input_table(self) -> np.ndarray:
        return (
            self.weights["embedding"] @ self.weights["input"]
            + self.weights["gate_bias"]
        )

    def _run(
        self,
        table: np.ndarray,
        inputs: np.ndarray,
        state: np.ndarray,
        caches: list | None = None,
    ) -> np.ndarray:
        """Run the forward pass on ``inputs`` of shape (time, batch) and return all hidden states."""
        recurrent = self.weights["recurrent"]
        boundary_masks = self._cleared_lanes(inputs)
        states = np.empty((*inputs.shape, _HIDDEN), state.dtype)
        half = state.dtype.type(0.5)
        for step, tokens in enumerate(inputs.astype(np.intp)):
            if step in boundary_masks:
                state = state.copy()
                state[boundary_masks[step]] = 0
            input_proj = table.take(tokens, axis=1)
            hidden_proj = state @ recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            # Compute the sigmoid in place using tanh.
            gates += hidden_proj[:2]
            gates *= half
            np.tanh(gates, out=gates)
            gates *= half
            gates += half
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            gated_delta = gates[0] * (state - candidate)
            if caches is not None:
                caches.append(
                    _StepCache(state, *gates, hidden_proj[2], candidate, gated_delta)
                )
            state = np.add(candidate, gated_delta, out=states[step])
        return states

    def _backward(
        self,
        grad_output: np.ndarray,
        inputs: np.ndarray,
        caches: list[_StepCache],
        gradient: Weights,
    ) -> np.ndarray:
        """Accumulate gate gradients into ``gradient`` and return the embedded inputs' gradient."""
        recurrent_weights_t, input_weights_t = (
            np.ascontiguousarray(self.weights[name].transpose(0, 2, 1))
            for name in ("recurrent", "input")
        )
        embedded = self.weights["embedding"].take(inputs, axis=0)
        grad_embedded = np.empty_like(embedded)
        boundary_masks = self._cleared_lanes(inputs)
        grad_gates = np.empty((3, *grad_output.shape[1:]), grad_output.dtype)
        batch_ones = np.ones((1, inputs.shape[1]), grad_output.dtype)
        grad_state = 0
        grad_input, grad_bias, grad_recurrent = (
            gradient[n] for n in ("input", "gate_bias", "recurrent")
        )
        for step in reversed(range(len(caches))):
            prev_state, update, reset, hidden_proj, candidate, gated_delta = caches[
                step
            ]
            grad_state = grad_state + grad_output[step]
            grad_carry = grad_state * update
            grad_candidate = grad_state - grad_carry
            np.multiply(grad_candidate, gated_delta, out=grad_gates[0])
            np.multiply(grad_candidate, 1 - candidate * candidate, out=grad_gates[2])
            grad_hidden_proj = grad_gates[2] * reset
            np.multiply(grad_hidden_proj * hidden_proj, 1 - reset, out=grad_gates[1])
            grad_input += embedded[step].T @ grad_gates
            grad_bias += batch_ones @ grad_gates
            grad_embedded[step] = (grad_gates @ input_weights_t).sum(axis=0)

            grad_gates[2] = grad_hidden_proj
            grad_recurrent += prev_state.T @ grad_gates
            grad_state = grad_carry + (grad_gates @ recurrent_weights_t).sum(axis=0)
            if step in boundary_masks:
                grad_state[boundary_masks[step]] = 0
        return grad_embedded

    def _cleared_lanes(self, inputs: np.ndarray) -> dict[int, np.ndarray]:
        """Map each step with a text boundary to a mask of the sequences that start a new text."""
        is_boundary = inputs == self.end
        return {
            step: is_boundary[step]
            for step in np.flatnonzero(is_boundary.any(axis=1)).tolist()
        }

    def _logits(self, head: int, states: np.ndarray) -> np.ndarray:
        logits = self.weights["output"][head] @ states.T
        logits += self.weights["output_bias"][head]
        return logits

    def _log_probabilities(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        order, groups = _group_softmax_targets(targets.ravel())
        sorted_states = states.reshape(-1, _HIDDEN).take(order, axis=0)
        target_probs = np.ones(len(order))
        for head, rows, labels in groups:
            head_probs = softmax(self._logits(head, sorted_states[rows]))
            target_probs[rows] *= head_probs[labels, np.arange(len(labels))]
        log_probs = np.empty(len(order))
        log_probs[order] = np.log(np.maximum(target_probs, 1e-70))
        return log_probs.reshape(targets.shape)


def _group_softmax_targets(
    targets: np.ndarray,
) -> tuple[np.ndarray, list[tuple[int, slice, np.ndarray]]]:
    """Sort targets by class; return the sort order and (softmax head, row slice, labels) groups."""
    order = np.argsort(targets // _CLASS_SIZE, kind="stable")
    classes, within_class = np.divmod(targets[order], _CLASS_SIZE)
    offsets = np.searchsorted(classes, np.arange(_CLASSES + 1)).tolist()
    groups = []
    for head, (start, stop) in enumerate(pairwise(offsets)):
        if start < stop:
            groups.append((head, slice(start, stop), within_class[start:stop]))
    # Chunk the class-level softmax too, so that it fits in the CPU cache.
    chunks = (slice(start, start + _RUN) for start in range(0, len(order), _RUN))
    return order, [*groups, *((_CLASSES, chunk, classes[chunk]) for chunk in chunks)]
