"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

Both directions are computed in the same arrays. Shapes in comments use T (time), G (gate: update,
reset, candidate), D (direction), B (batch of windows), H (hidden unit) and L (label).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. It leaves the hidden state unchanged and gets no label.
PADDING = 256
_VOCAB_SIZE = 257
_CLOSED_GATE_LOGIT = -1e4

_ADAM_DECAYS = (0.9, 0.99)
_MAX_GRADIENT_NORM = 1.0


class Network(NamedTuple):
    """GRU weights. Inputs are one-hot bytes, so the input projection is an embedding lookup."""

    inputs: np.ndarray  # G, D * vocabulary size, H
    recurrent: np.ndarray  # G, D, H, H
    outputs: np.ndarray  # D, L, H
    bias: np.ndarray  # L, 1

    @classmethod
    def initial(
        cls, n_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> Network:
        inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, hidden_size))
        # Vary the update gate bias so initial memory spans range from a few bytes to a full window.
        inputs[0] += np.linspace(-1.5, 0.5, hidden_size)
        inputs[0, PADDING::_VOCAB_SIZE] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 1 / np.sqrt(hidden_size), (2, n_labels, hidden_size))
        weights = (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-position label probabilities (T, L, B) for the input symbols (T, B)."""
        states = (step.state for step in self._steps(_input_rows(windows)))
        return self._labels(states, windows)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Return the mean per-position cross-entropy gradient, by backpropagation through time."""
        indices = _input_rows(windows)
        steps = list(self._steps(indices))
        states = np.stack([step.state for step in steps])  # T, D, B, H
        valid_mask = windows != PADDING
        d_logits = self._labels(states, windows)
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= int(valid_mask.sum())
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)  # T, D, L, B
        d_state_from_logits = d_direction_logits.swapaxes(2, 3) @ self.outputs

        d_gates = np.empty((len(steps), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        recurrent_transposed = self.recurrent.swapaxes(2, 3).copy()
        for t in reversed(range(len(steps))):
            prev_state, (update, reset, candidate), candidate_proj, _ = steps[t]
            d_state += d_state_from_logits[t]
            d_gates[t, 0] = (
                d_state * (candidate - prev_state) * 2 * update * (1 - update)
            )
            d_gates[t, 2] = d_state * update * (1 - candidate * candidate)
            d_gates[t, 1] = d_gates[t, 2] * candidate_proj * 2 * reset * (1 - reset)
            d_hidden_proj = d_gates[t].copy()
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * (1 - update) + (
                d_hidden_proj @ recurrent_transposed
            ).sum(axis=0)

        flat_indices = (
            np.arange(self.inputs.size)
            .reshape(self.inputs.shape)[:, indices]
            .swapaxes(0, 1)
        )
        d_inputs = np.bincount(flat_indices.ravel(), d_gates.ravel(), self.inputs.size)
        return Network(
            d_inputs.reshape(self.inputs.shape).astype(states.dtype),
            d_recurrent,
            (d_direction_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _steps(self, indices: np.ndarray) -> Iterator[_Step]:
        state = np.zeros((*indices.shape[1:], self.inputs.shape[2]), self.inputs.dtype)
        for step_indices in indices:
            gates = self.inputs.take(step_indices, axis=1)
            hidden_proj = state @ self.recurrent
            # Compute the sigmoid using tanh, which is faster.
            sigmoid_gates = gates[:2]
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            update, reset, candidate = gates
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            next_state = candidate - state
            next_state *= update
            next_state += state
            yield _Step(state, gates, hidden_proj[2], next_state)
            state = next_state

    def _labels(self, states: Iterable[np.ndarray], windows: np.ndarray) -> np.ndarray:
        direction_logits = np.stack(
            [self.outputs @ state.swapaxes(1, 2) for state in states]
        )
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((windows != PADDING) / exp_logits.sum(axis=1))[:, None]


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train the network in place, with one Adam step per batch of windows and labels."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    beta1, beta2 = _ADAM_DECAYS
    for step, (lr, batch) in enumerate(
        zip(learning_rates, batches, strict=False), start=1
    ):
        grads = network.gradient(*batch)
        norm = sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        step_size = float(lr) * (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad /= max(1.0, norm / _MAX_GRADIENT_NORM)
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad * grad - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def _input_rows(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights for each time step and direction (T, D, B)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)
