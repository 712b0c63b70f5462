"""A bidirectional gated recurrent unit (GRU) network that labels every byte of a window.

Arrays are laid out as (position, gate, direction, window, unit), omitting the axes that do not apply. The gates are
reset, update and candidate. The first two use the hard sigmoid, with slope and offset folded into the weights, and
the candidate uses softsign. Both activations are much cheaper than sigmoid and tanh.
"""

from typing import NamedTuple

import numpy as np

# Pads the last window of a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF


class Network(NamedTuple):
    """Network weights. `embedding` has 256 rows for each direction."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (label, position, window) for bytes of shape (position, window)."""
        return self._classify(self._states(_embedding_indices(windows)))

    def gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the mean per-byte cross-entropy against the window labels, and its gradient.

        The gradient is computed by backpropagation through time.
        """
        input_ids, cache = _embedding_indices(windows), []
        states = self._states(input_ids, cache)
        probabilities = self._classify(states)
        loss_weights = (
            (windows != PADDING) / np.count_nonzero(windows != PADDING)
        ).astype(states.dtype)
        targets = (np.arange(len(self.bias))[:, None] == labels)[:, None]
        loss = -float((np.log(probabilities + 1e-30) * targets * loss_weights).sum())

        grad_logits = ((probabilities - targets) * loss_weights).transpose(1, 2, 0)
        grad_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_output = grad_logits @ self.output
        recurrent_transposed = np.ascontiguousarray(self.recurrent.swapaxes(2, 3))
        grad_inputs = np.empty((3, *grad_from_output.shape), states.dtype)
        grad_recurrent = 0
        grad_state = 0
        for t in reversed(range(len(windows))):
            (reset, update, candidate), candidate_projection = cache[t]
            grad_state = grad_state + grad_from_output[t]
            grad_gates = grad_inputs[:, t]
            grad_gates[2] = grad_state * update * np.square(1 - np.abs(candidate))
            grad_gates[1] = (
                grad_state * (candidate - states[t]) * ((update > 0) & (update < 1))
            )
            grad_gates[0] = (
                grad_gates[2] * candidate_projection * ((reset > 0) & (reset < 1))
            )
            grad_projections = grad_gates.copy()
            grad_projections[2] *= reset
            grad_recurrent = (
                grad_recurrent + states[t].swapaxes(1, 2) @ grad_projections
            )
            grad_state = grad_state * (1 - update) + (
                grad_projections @ recurrent_transposed
            ).sum(axis=0)

        hidden_size = self.embedding.shape[2]
        flat_indices = (
            input_ids[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        grad_embedding = [
            np.bincount(flat_indices, grad_gate.ravel(), 512 * hidden_size).reshape(
                512, hidden_size
            )
            for grad_gate in grad_inputs
        ]
        grad_output = (grad_logits.swapaxes(2, 3) @ states[1:]).sum(axis=0)
        return loss, Network(
            np.array(grad_embedding),
            grad_recurrent,
            grad_output,
            grad_logits[:, 0].sum(axis=(0, 1)),
        )

    def _states(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the initial zero state and the hidden state after each byte, in each direction's own reading order."""
        states = np.zeros(
            (len(input_ids) + 1, *input_ids.shape[1:], self.embedding.shape[2]),
            self.embedding.dtype,
        )
        for t, step_ids in enumerate(input_ids):
            gates = self.embedding.take(step_ids, axis=1)
            projections = states[t] @ self.recurrent
            state = states[t + 1]
            reset, update, candidate = gates
            gates[:2] += projections[:2]
            gates[:2].clip(0, 1, out=gates[:2])
            candidate += np.multiply(reset, projections[2], out=state)
            candidate /= np.add(np.abs(candidate, out=state), 1, out=state)
            np.subtract(candidate, states[t], out=state)
            state *= update
            state += states[t]
            if cache is not None:
                cache.append((gates, projections[2]))
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states[1:].swapaxes(2, 3)
        logits = (
            np.add(
                direction_logits[:, 0].swapaxes(0, 1),
                direction_logits[::-1, 1].swapaxes(0, 1),
                order="C",
            )
            + self.bias[:, None, None]
        )
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


def init_network(
    hidden_size: int,
    num_labels: int,
    rng: np.random.Generator,
    dtype: type = np.float32,
) -> Network:
    """Initialise small random weights, with update gates biased to cover short to long time scales."""
    embedding = (
        rng.normal(0, 1, (3, 512, hidden_size))
        * np.array([0.02, 0.02, 0.3])[:, None, None]
    )
    embedding[0] += 0.7
    embedding[1] += np.geomspace(0.08, 0.9, hidden_size)
    recurrent = (
        rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
        * np.array([0.05, 0.05, 0.7])[:, None, None, None]
    )
    weights = (
        embedding,
        recurrent,
        rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size)),
        np.zeros(num_labels),
    )
    return Network(*[values.astype(dtype) for values in weights])


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.04,
) -> Network:
    """Train a network deterministically with Adam on class-balanced batches. Labels must be numbered from 0."""
    rng = np.random.default_rng(0)
    label_counts = np.bincount(labels)
    network = init_network(hidden_size, len(label_counts), rng)
    # The hard sigmoid saturates outside a unit interval, so its weights use a lower learning rate.
    gate_lr_scale = np.array([0.15, 0.15, 1.0])
    lr_scales = [
        gate_lr_scale[:, None, None],
        0.5 * gate_lr_scale[:, None, None, None],
        1.0,
        1.0,
    ]
    first_moments = [0.0] * len(network)
    second_moments = [0.0] * len(network)
    batches = rng.choice(
        len(labels),
        (steps, batch_size),
        p=1 / (label_counts[labels] * len(label_counts)),
    )
    for step, batch_indices in enumerate(batches, start=1):
        _, gradient = network.gradient(windows[:, batch_indices], labels[batch_indices])
        clip_divisor = max(
            1.0, sum(float((grad * grad).sum()) for grad in gradient) ** 0.5
        )
        step_size = (
            learning_rate
            * min(1, 2 * (1 - step / (steps + 1)))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for i, weights in enumerate(network):
            first_moments[i] = 0.9 * first_moments[i] + 0.1 * gradient[i] / clip_divisor
            second_moments[i] = (
                0.99 * second_moments[i] + 0.01 * (gradient[i] / clip_divisor) ** 2
            )
            weights -= (
                step_size
                * lr_scales[i]
                * first_moments[i]
                / (np.sqrt(second_moments[i]) + 1e-8)
            )
    return network


def _embedding_indices(windows: np.ndarray) -> np.ndarray:
    """Return the embedding row indices for both directions at each time step."""
    forward_ids = windows.astype(np.intp)
    return np.stack([forward_ids, forward_ids[::-1] + 256], axis=1)
