"""A bidirectional gated recurrent unit (GRU) network for byte-level sequence labelling (Cho et al. 2014).

A batch is an array of byte values with shape (position, lane), where a lane is one sequence in the batch. ``PAD_ID``
resets the hidden state, so several independent texts can be packed into one lane. Both directions are computed
together, so states have shape (direction, lane, unit). Gates are stacked on a leading axis: reset, update, candidate.

Gates and candidates use the softsign activation, x / (1 + |x|) (Glorot and Bengio 2010). It needs only basic
arithmetic, whereas tanh dominates the step time on CPUs for which NumPy has no optimised implementation.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np

PAD_ID = 256
# Number of positions per block when summing label probabilities.
BLOCK_SIZE = 32
# Padding the lane count to a multiple of this makes a lane's floating-point rounding independent of its batch.
LANE_MULTIPLE = 16
# Bytes of context used to estimate a hidden state, and the per-unit rounding tolerance for comparing two states.
WARMUP_STEPS = 256
STATE_TOLERANCE = 1e-6
_VOCAB_SIZE = 257
# Pre-activations that clear the hidden state: reset gate 0, update gate 1, candidate 0.
_STATE_RESET_INPUTS = (-1e30, 1e30, 0.0)


@dataclass
class ByteGru:
    """Byte-level GRU weights. ``inputs`` holds each byte's precomputed gate projections, including the bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_units: int, n_labels: int, rng: np.random.Generator
    ) -> ByteGru:
        """Initialise a network with small random weights. The input weights for ``PAD_ID`` are fixed."""

        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.3, 3, 2, _VOCAB_SIZE, n_units)
        inputs[1] -= 0.5
        inputs[:, :, PAD_ID] = np.reshape(_STATE_RESET_INPUTS, (3, 1, 1))
        recurrent = sample_normal(n_units**-0.5 / 2, 3, 2, n_units, n_units)
        return cls(
            inputs,
            recurrent,
            sample_normal(n_units**-0.5, 2, n_labels, n_units),
            sample_normal(0, n_labels),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.readout, self.bias]

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (position, label, lane). Padded positions are all zero."""
        return self._probabilities(
            windows, (state for state, *_ in self._steps(windows))
        )

    def sum_labels(self, lanes: np.ndarray, max_lanes: int) -> np.ndarray:
        """Sum the :meth:`label` probabilities per ``BLOCK_SIZE`` positions, treating the lanes as one sequence.

        A long text spans many lanes, which are processed in batches of ``max_lanes``. The states at each lane
        boundary are first estimated from nearby bytes, then compared with the final states of the adjacent lanes.
        Lanes with a mismatched initial state are recomputed until all boundaries agree. The result therefore matches
        a single sequential pass even with long-range dependencies; shorter ones only speed up convergence.
        """
        boundaries = np.flatnonzero(lanes[-1, :-1] != PAD_ID)
        initial_states = self._no_state(lanes)
        final_states = self._no_state(lanes)
        for batch in _iter_lane_batches(boundaries, max_lanes):
            context = np.concatenate(
                [lanes[-WARMUP_STEPS:, batch], lanes[:WARMUP_STEPS, batch + 1]]
            )
            state = self._no_state(context)
            deque(islice(self._steps(context, state), len(context) // 2), maxlen=0)
            initial_states[0, batch + 1], initial_states[1, batch] = state

        sums = np.empty(
            (len(lanes) // BLOCK_SIZE, len(self.bias), lanes.shape[1]),
            initial_states.dtype,
        )
        is_pending = np.ones(lanes.shape[1], bool)
        while is_pending.any():
            for batch in _iter_lane_batches(np.flatnonzero(is_pending), max_lanes):
                state = initial_states.take(batch, axis=1)
                sums[:, :, batch] = self._sweep(
                    np.ascontiguousarray(lanes[:, batch]), state
                )
                final_states[:, batch], is_pending[batch] = state, False
            for direction, (src, dst) in enumerate(
                [(boundaries, boundaries + 1), (boundaries + 1, boundaries)]
            ):
                is_stale = (
                    np.abs(
                        final_states[direction, src] - initial_states[direction, dst]
                    )
                    > STATE_TOLERANCE
                ).any(axis=1)
                initial_states[direction, dst[is_stale]], is_pending[dst[is_stale]] = (
                    final_states[direction, src[is_stale]],
                    True,
                )
        return sums

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy for :attr:`weights` by backpropagation through time.

        ``labels`` holds either one label per lane or one per (position, lane).
        """
        steps = [[values.copy() for values in step] for step in self._steps(windows)]
        states = np.stack([state for state, *_ in steps])
        mask = windows != PAD_ID
        d_logits, (positions, lanes) = self._probabilities(windows, states), np.indices(
            windows.shape
        )
        d_logits[positions, labels, lanes] -= mask
        d_logits /= mask.sum()
        d_outputs = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_outputs.swapaxes(2, 3) @ self.readout

        d_inputs = np.empty((len(steps), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for t in reversed(range(len(steps))):
            _, (reset, update, candidate), candidate_proj = steps[t]
            prev_state = states[t - 1] if t else np.zeros_like(reset)
            d_state = d_state + d_states[t]
            d_gates = d_inputs[t]
            d_gates[2] = d_state * update * (1 - np.abs(candidate)) ** 2
            d_gates[1] = (
                d_state
                * (candidate - prev_state)
                * 2
                * np.minimum(update, 1 - update) ** 2
            )
            d_gates[0] = (
                d_gates[2] * candidate_proj * 2 * np.minimum(reset, 1 - reset) ** 2
            )
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * (1 - update) + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(0)

        rows = _input_rows(windows, 0, len(windows)).ravel()
        grads_by_unit = d_inputs.reshape(len(rows), -1).T
        d_table = np.stack(
            [
                np.bincount(rows, unit_grads, 6 * _VOCAB_SIZE)
                for unit_grads in grads_by_unit
            ],
            axis=1,
        )
        d_table[PAD_ID::_VOCAB_SIZE] = 0
        return [
            d_table.reshape(self.inputs.shape),
            d_recurrent,
            (d_outputs @ states).sum(0),
            d_logits.sum((0, 2)),
        ]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        n_steps: int,
        learning_rate: float = 0.04,
    ) -> None:
        """Run ``n_steps`` steps of Adam with gradient clipping and a learning rate that decays to zero."""
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in self.weights] for _ in range(2)
        )
        for step, (windows, labels) in zip(range(1, n_steps + 1), batches):
            gradients = self.gradients(windows, labels)
            clip_divisor = max(
                1.0, sum((gradient**2).sum() for gradient in gradients) ** 0.5
            )
            step_size = (
                learning_rate
                * min(1.0, 2 * (1 - (step - 1) / n_steps))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, gradient, m, v in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient / clip_divisor - m)
                v += 0.01 * ((gradient / clip_divisor) ** 2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)

    def _no_state(self, windows: np.ndarray) -> np.ndarray:
        return np.zeros((2, windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype)

    def _sweep(self, lanes: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Return one batch's per-block probability sums, advancing ``state`` in place to the final states."""
        outputs = np.empty((BLOCK_SIZE, 2, len(self.bias), lanes.shape[1]), state.dtype)
        state_by_unit = state.swapaxes(1, 2)
        logits = np.zeros((len(lanes) // BLOCK_SIZE, *outputs[:, 0].shape), state.dtype)
        steps = self._steps(lanes, state)
        for forward_block, backward_block in zip(logits, logits[::-1, ::-1]):
            for output, _ in zip(outputs, steps):
                np.matmul(self.readout, state_by_unit, out=output)
            forward_block += outputs[:, 0]
            backward_block += outputs[:, 1]
        blocks = zip(logits, np.split(lanes != PAD_ID, len(logits)))
        return np.stack(
            [
                (softmax(block + self.bias[:, None]) * mask[:, None]).sum(axis=0)
                for block, mask in blocks
            ]
        )

    def _steps(
        self, windows: np.ndarray, state: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the new state, the gate activations and the candidate's recurrent projection at each position.

        Buffers are reused to stay in the CPU cache, so each step overwrites the previously yielded arrays.
        """
        state = self._no_state(windows) if state is None else state
        table = self.inputs.reshape(-1, state.shape[-1])
        gates, hidden_proj = np.empty((2, 3, *state.shape), table.dtype)
        reset_update, (reset, update, candidate) = gates[:2], gates
        gate_buffer, (scratch, _, candidate_proj) = hidden_proj[:2], hidden_proj
        one, half = (np.array(value, table.dtype) for value in (1, 0.5))
        for rows in (
            step
            for start in range(0, len(windows), BLOCK_SIZE)
            for step in _input_rows(windows, start, BLOCK_SIZE)
        ):
            table.take(rows, axis=0, out=gates, mode="clip")
            np.matmul(state, self.recurrent, out=hidden_proj)
            reset_update += gate_buffer
            reset_update /= np.add(
                np.abs(reset_update, out=gate_buffer), one, out=gate_buffer
            )
            reset_update += one
            reset_update *= half
            candidate += np.multiply(reset, candidate_proj, out=scratch)
            candidate /= np.add(np.abs(candidate, out=scratch), one, out=scratch)
            state += np.multiply(
                update, np.subtract(candidate, state, out=scratch), out=scratch
            )
            yield state, gates, candidate_proj

    def _probabilities(
        self, windows: np.ndarray, states: Iterable[np.ndarray]
    ) -> np.ndarray:
        outputs = np.stack([self.readout @ state.swapaxes(1, 2) for state in states])
        return (
            softmax(outputs[:, 0] + outputs[::-1, 1] + self.bias[:, None])
            * (windows != PAD_ID)[:, None]
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax along axis 1."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return np.divide(exp_logits, exp_logits.sum(axis=1, keepdims=True), out=exp_logits)


def _iter_lane_batches(
    lane_indices: np.ndarray, max_lanes: int
) -> Iterator[np.ndarray]:
    """Split lane indices into even batches, each padded with repeats to a multiple of ``LANE_MULTIPLE``."""
    for batch in (
        np.array_split(lane_indices, ceil(len(lane_indices) / max_lanes))
        if len(lane_indices)
        else ()
    ):
        yield np.resize(batch, ceil(len(batch) / LANE_MULTIPLE) * LANE_MULTIPLE)


def _input_rows(windows: np.ndarray, start: int, n_steps: int) -> np.ndarray:
    """Return row indices into the flattened input table for a range of steps, shaped (step, gate, direction, lane)."""
    bidirectional = np.array(
        [windows[start : start + n_steps], windows[::-1][start : start + n_steps]],
        np.intp,
        order="C",
    )
    return np.add(
        bidirectional.swapaxes(0, 1)[:, None],
        _VOCAB_SIZE * np.arange(6).reshape(3, 2, 1),
        order="C",
    )
