"""A small BiLSTM-CRF for sequence tagging.

The gates and cell use hard (piecewise linear) sigmoid and tanh activations, which are several times
cheaper than the smooth versions. Arrays are batch-last with both directions stacked, so one time
step over a thousand sequences takes one matrix product and a few passes over contiguous memory.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Score assigned to disallowed tag transitions.
_FORBIDDEN_SCORE = -1e4


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF weights. Tag 0 is the "outside" tag, which also serves as the start and end state."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(
        cls,
        vocab_size: int,
        allowed: np.ndarray,
        rng: np.random.Generator,
        width: int,
        hidden: int,
    ) -> "Tagger":
        """Create a randomly initialised tagger. ``allowed[a, b]`` is true if tag ``b`` may follow ``a``.

        The rows of ``recurrent`` are the input, forget and output gates and the cell candidate.
        Its columns correspond to the previous hidden state, the symbol embedding and the bias.
        """
        recurrent = rng.normal(0, 0.08, (2, 4 * hidden, hidden + width + 1))
        recurrent[:, 3 * hidden :] *= 2.5
        recurrent[:, :, -1] = np.repeat([0.5, 0.7, 0.6, 0.0], hidden)
        params = (
            rng.normal(0, 0.7, (width, vocab_size)),
            recurrent,
            rng.normal(0, 0.3, (2, len(allowed), hidden)),
            2 * np.eye(len(allowed), 1),
            np.where(allowed, 0, _FORBIDDEN_SCORE),
        )
        return cls(*(param.astype(np.float32) for param in params))

    @property
    def arrays(self) -> list[np.ndarray]:
        """All weight arrays, in field order."""
        return [
            self.embedding,
            self.recurrent,
            self.output,
            self.output_bias,
            self.transitions,
        ]

    def states(self, symbols: np.ndarray) -> np.ndarray:
        """Return both directions' hidden states per position for ``symbols`` of shape (length, batch)."""
        length, batch_size = symbols.shape
        states = np.empty(
            (length, 2, self.output.shape[-1], batch_size), self.output.dtype
        )
        for t, (*_, hidden) in enumerate(self._steps(symbols)):
            states[t, 0], states[length - 1 - t, 1] = hidden
        return states.reshape(length, -1, batch_size)

    def emissions(self, states: np.ndarray) -> np.ndarray:
        """Return emission scores of shape (length, tags, batch)."""
        return np.hstack(self.output) @ states + self.output_bias

    def _steps(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's inputs, gates, cell and hidden state. Buffers are reused between steps."""
        hidden_size = self.output.shape[-1]
        batch_size = symbols.shape[1]
        dtype = self.output.dtype
        inputs = np.ones((2, self.recurrent.shape[-1], batch_size), dtype)
        gates = np.empty((2, 4 * hidden_size, batch_size), dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        cell, hidden = np.zeros((2, 2, hidden_size, batch_size), dtype)
        sigmoid_gates = gates[:, : 3 * hidden_size]
        zero = dtype.type(0)
        one = dtype.type(1)
        for step_symbols in zip(symbols, symbols[::-1]):
            inputs[:, :hidden_size] = hidden
            for direction, ids in enumerate(step_symbols):
                self.embedding.take(
                    ids, axis=1, out=inputs[direction, hidden_size:-1], mode="clip"
                )
            np.matmul(self.recurrent, inputs, out=gates)
            sigmoid_gates.clip(zero, one, out=sigmoid_gates)
            candidate.clip(-one, one, out=candidate)
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=hidden)
            cell.clip(-one, one, out=hidden)
            hidden *= output_gate
            yield inputs, gates, cell, hidden

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the negative log-likelihood of the tags and its gradient for each of ``arrays``."""
        activations = [
            [array.copy() for array in step] for step in self._steps(symbols)
        ]
        inputs, gates, cells, hidden = map(np.stack, zip(*activations))
        projections = self.output @ hidden
        scores = projections[:, 0] + projections[::-1, 1] + self.output_bias
        loss, d_scores, d_transitions = _crf_loss_and_gradients(
            scores, self.transitions, tags
        )

        d_projections = np.stack([d_scores, d_scores[::-1]], axis=1).astype(
            hidden.dtype
        )
        d_gates = self._through_time(gates, cells, self.output.mT @ d_projections)
        d_embedded = self.recurrent[:, :, hidden.shape[2] : -1].mT @ d_gates
        symbol_ids = np.stack([symbols, symbols[::-1]], axis=1).ravel()
        d_embedding = [
            np.bincount(symbol_ids, row.ravel(), self.embedding.shape[1])
            for row in np.moveaxis(d_embedded, 2, 0)
        ]
        return loss, [
            np.array(d_embedding),
            (d_gates @ inputs.mT).sum(axis=0),
            (d_projections @ hidden.mT).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]

    def _through_time(
        self, gates: np.ndarray, cells: np.ndarray, d_hidden: np.ndarray
    ) -> np.ndarray:
        """Backpropagate through time from the hidden states to the gate pre-activations."""
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        hidden_size = cells.shape[2]
        unsaturated = np.abs(gates) < 1
        unsaturated[:, :, : 3 * hidden_size] &= gates[:, :, : 3 * hidden_size] > 0
        d_gates = (
            np.concatenate([candidate, prev_cells, cells.clip(-1, 1), input_gate], 2)
            * unsaturated
        )
        dh_dc = output_gate * (np.abs(cells) < 1)
        hidden_weights = self.recurrent[:, :, :hidden_size].mT.copy()

        d_cell = np.zeros_like(cells[0])
        d_state = np.zeros_like(cells[0])
        for t in reversed(range(len(gates))):
            d_state += d_hidden[t]
            d_cell += d_state * dh_dc[t]
            d_gates[t] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
            d_state = hidden_weights @ d_gates[t]
            d_cell *= forget_gate[t]
        return d_gates

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most likely tags, with shape (length, batch)."""
        states = self.states(symbols)
        candidates = np.flatnonzero(self._best_span_bound(states) >= 0)
        tags = np.zeros(symbols.shape, np.uint8)
        if len(candidates):
            tags[:, candidates] = viterbi(
                self.emissions(states.take(candidates, 2)), self.transitions
            )
        return tags

    def _best_span_bound(self, states: np.ndarray) -> np.ndarray:
        """Return a per-sequence upper bound on the score gain of any tagged span over "outside".

        If the bound is negative, the all-"outside" path is optimal and Viterbi can be skipped. The
        bound assumes each tag follows its best predecessor, so it tracks only one score per sequence.
        """
        weights = np.hstack(self.output)
        gains = self.transitions - self.transitions[0, 0]
        weight_diffs = weights[1:] - weights[0]
        bias = self.output_bias[1:] - self.output_bias[0]
        start_gain = gains[0, 1:, None] + bias
        extend_gain = gains[1:, 1:].max(axis=0)[:, None] + bias
        running = best = np.full(states.shape[2], _FORBIDDEN_SCORE, states.dtype)
        for state in states:
            running = (
                weight_diffs @ state + np.maximum(running + extend_gain, start_gain)
            ).max(axis=0)
            best = np.maximum(best, running)
        return best + gains[1:, 0].max()


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each sequence's highest-scoring tag path, with "outside" as the start and end state."""
    best = np.empty(scores.shape, scores.dtype)
    best[0] = transitions[0][:, None] + scores[0]
    for t in range(1, len(scores)):
        best[t] = (best[t - 1][:, None] + transitions[:, :, None]).max(axis=0) + scores[
            t
        ]
    tags = np.zeros((len(scores) + 1, scores.shape[2]), np.uint8)
    for t in reversed(range(len(scores))):
        tags[t] = (best[t] + transitions[:, tags[t + 1]]).argmax(axis=0)
    return tags[:-1]


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using scaled forward-backward."""
    length, num_tags, batch_size = scores.shape
    outside = np.zeros((1, num_tags, batch_size))
    outside[:, 0] = 1
    shifted = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
    potentials = np.concatenate([outside, np.exp(shifted), outside])
    exp_transitions = np.exp(transitions.astype(np.float64))

    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.ones((length + 2, 1, batch_size))
    for t in range(1, length + 2):
        forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    potentials /= scales
    for t in reversed(range(length + 1)):
        backward[t] = exp_transitions @ (potentials[t + 1] * backward[t + 1])

    one_hot = np.concatenate(
        [outside, tags[:, None] == np.arange(num_tags)[:, None], outside]
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (potentials * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot[1:-1] * shifted).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        float(loss),
        (forward * backward - one_hot)[1:-1],
        expected_counts - observed_counts,
    )


def train(
    tagger: Tagger,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    lr: float = 0.02,
) -> None:
    """Train the tagger in place on ``(symbols, tags)`` batches using Adam with learning rate decay."""
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in tagger.arrays] for _ in range(2)
    )
    # Scale the learning rate per parameter: gates saturate in a narrow range, but scores must grow large.
    lr_scales = (2, 0.4, 3, 1, 1)
    for step, (symbols, tags) in zip(range(1, num_steps + 1), batches):
        _, gradients = tagger.loss_and_gradients(symbols, tags)
        norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients)) + 1e-9
        step_size = lr * min(1, 2 * (1 - step / num_steps) + 0.02)
        step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, gradient, m, v, lr_scale in zip(
            tagger.arrays, gradients, first_moments, second_moments, lr_scales
        ):
            m += 0.1 * (gradient / norm - m)
            v += 0.01 * ((gradient / norm) ** 2 - v)
            param -= lr_scale * step_size * m / (np.sqrt(v) + 1e-8)
