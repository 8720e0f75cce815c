"""A small gated recurrent network with a class-factored softmax, for use inside tasks.

A token's probability is that of its frequency class times its share of the class, so a step costs
two short softmaxes instead of one over the vocabulary (Mikolov et al., 2011). Arrays keep the
parallel *lanes* of text on their last axis, where numpy is fastest.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

END_TOKEN = 0
"""The token after a text's last word. As an input it begins the next text and clears the state."""

PADDING_TOKEN = -1

TRUNCATION_STEPS = 16
"""How far back gradients flow. The state itself is carried on from window to window."""

_WINDOW_TOKENS = 8192
_MAX_WINDOW_STEPS = 64
_UPDATES_PER_STREAM = 200
_MIN_LANES = 8

Weights = dict[str, np.ndarray]


class _ForwardCache(NamedTuple):
    """What a window's forward pass leaves for the backward pass; time is the first axis."""

    embedded: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    before: np.ndarray
    after: np.ndarray


def compute_frequency_classes(counts: np.ndarray, classes: int) -> np.ndarray:
    """Bounds of consecutive tokens with equal sums of the square roots of their counts."""
    mass = np.cumsum(np.sqrt(counts))
    cuts = np.searchsorted(mass, mass[-1] * np.arange(1, classes) / classes) + 1
    return np.unique(np.minimum([0, 1, 2, *cuts, len(counts)], len(counts)))


class Network(NamedTuple):
    """The weights, and the first token of each class followed by the size of the vocabulary."""

    weights: Weights
    class_bounds: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, hidden: int, classes: int, seed: int
    ) -> Network:
        """A network that predicts about the positive token ``counts``, whatever came before."""
        bounds = compute_frequency_classes(counts, classes)
        random = np.random.default_rng(seed)
        weights = {
            "embedding": random.normal(0, 0.3, (len(counts), hidden)),
            "input": random.normal(0, hidden**-0.5, (3 * hidden, hidden)),
            "recurrent": random.normal(0, hidden**-0.5, (3 * hidden, hidden)),
            "gate_bias": np.repeat([-1.0, 0.0, 0.0], hidden)[:, None],
            "class": random.normal(0, 0.05, (len(bounds) - 1, hidden)),
            "class_bias": np.log(np.add.reduceat(counts, bounds[:-1]) / counts.sum())[
                :, None
            ],
            "word": random.normal(0, 0.05, (len(counts), hidden)),
            "word_bias": np.log(counts / counts.sum())[:, None],
        }
        return cls(
            {name: array.astype(np.float32) for name, array in weights.items()}, bounds
        )

    def flat(self) -> np.ndarray:
        """A copy of all weights as one vector."""
        return np.concatenate([array.ravel() for array in self.weights.values()])

    def with_flat(self, vector: np.ndarray) -> Network:
        """A network of the same shape whose weights are views of ``vector``."""
        pieces = np.split(
            vector, np.cumsum([array.size for array in self.weights.values()])
        )
        shaped = zip(self.weights.items(), pieces, strict=False)
        return self._replace(
            weights={name: new.reshape(old.shape) for (name, old), new in shaped}
        )

    def blank_state(self, lanes: int) -> np.ndarray:
        """The state before any input."""
        recurrent = self.weights["recurrent"]
        return np.zeros((recurrent.shape[1], lanes), recurrent.dtype)

    def log_likelihoods(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The natural log of the probability of each whole text, its closing :data:`END` included.

        Every text has a lane. The longest come first, so the lanes in use only ever shrink.
        """
        order = np.argsort(-np.diff(bounds), kind="stable")
        starts = bounds[:-1][order]
        lengths = np.diff(bounds)[order]
        previous = np.append(END_TOKEN, tokens[:-1])
        totals = np.zeros(len(order))
        state = self.blank_state(len(order))
        done = 0
        while lanes := int(np.count_nonzero(lengths > done)):
            width = min(max(_WINDOW_TOKENS // lanes, 1), _MAX_WINDOW_STEPS)
            steps = np.arange(done, done + width)[:, None]
            inside = steps < lengths[:lanes]
            places = np.where(inside, starts[:lanes] + steps, 0)
            after = self._unroll(previous[places], state[:, :lanes]).after
            scores, _ = self._predict(
                after, np.where(inside, tokens[places], PADDING_TOKEN)
            )
            totals[order[:lanes]] += scores.sum(axis=0, dtype=np.float64)
            state, done = after[-1], done + width
        return totals

    def backpropagate(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        slopes: Weights,
    ) -> np.ndarray:
        """Add the gradient of a window's log loss to ``slopes`` and return the last state."""
        weights, hidden = self.weights, len(state)
        trace = self._unroll(inputs, state)
        _, from_outputs = self._predict(trace.after, targets, slopes)
        by_gates, carried = np.empty_like(trace.gates), 0
        for step in reversed(range(len(inputs))):
            update, reset, proposal = trace.gates[step].reshape(3, hidden, -1)
            by_update, by_reset, by_proposal = by_gates[step].reshape(3, hidden, -1)
            by_state = from_outputs[step] + carried
            taken = by_state * update
            kept = by_state - taken
            np.multiply(taken, 1 - proposal * proposal, out=by_proposal)
            np.multiply(kept * update, proposal - trace.before[step], out=by_update)
            by_recalled = by_proposal * reset
            np.multiply(by_recalled * trace.recalled[step], 1 - reset, out=by_reset)
            by_recurrence = np.concatenate([by_update, by_reset, by_recalled])
            slopes["recurrent"] += by_recurrence @ trace.before[step].T
            carried = kept + weights["recurrent"].T @ by_recurrence
            carried[:, inputs[step] == END_TOKEN] = 0
        slopes["input"] += (by_gates @ trace.embedded).sum(axis=0)
        slopes["gate_bias"] += by_gates.sum(axis=0).sum(axis=1, keepdims=True)
        by_embedded = weights["input"].T @ by_gates
        tokens = inputs.ravel().astype(np.intp)
        for unit, column in enumerate(slopes["embedding"].T):
            column += np.bincount(tokens, by_embedded[:, unit].ravel(), len(column))
        return trace.after[-1]

    def _unroll(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        weights, hidden = self.weights, len(state)
        embedded = weights["embedding"].take(inputs, axis=0)
        gates = weights["input"] @ embedded.transpose(0, 2, 1)
        gates += weights["gate_bias"]
        recalled, before, after = np.empty((3, len(inputs), *state.shape), state.dtype)
        for step, goes_on in enumerate((inputs != END_TOKEN).astype(state.dtype)):
            state = np.multiply(state, goes_on, out=before[step])
            recurrence = weights["recurrent"] @ state
            switches = gates[step, : 2 * hidden]
            proposal = gates[step, 2 * hidden :]
            switches += recurrence[: 2 * hidden]
            # The logistic function, by way of the faster tanh.
            switches *= 0.5
            np.tanh(switches, out=switches)
            switches *= 0.5
            switches += 0.5
            recalled[step] = recurrence[2 * hidden :]
            proposal += switches[hidden:] * recalled[step]
            np.tanh(proposal, out=proposal)
            state = np.add(
                state, switches[:hidden] * (proposal - state), out=after[step]
            )
        return _ForwardCache(embedded, gates, recalled, before, after)

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, slopes: Weights | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Each target's log probability and, when ``slopes`` are kept, the gradient by state."""
        bounds = self.class_bounds
        hidden = states.shape[1]
        order = np.argsort(targets.ravel().astype(np.int16), kind="stable")
        order = order[np.count_nonzero(targets == PADDING_TOKEN) :]
        tokens = targets.ravel()[order]
        rows = states.transpose(0, 2, 1).reshape(-1, hidden).take(order, axis=0)
        scores = np.zeros(len(order), rows.dtype)
        by_rows = np.zeros_like(rows)

        def softmax(layer: str, units: slice, own: slice, chosen: np.ndarray) -> None:
            matrix = self.weights[layer][units]
            logits = matrix @ rows[own].T
            logits += self.weights[f"{layer}_bias"][units]
            logits -= logits.max(axis=0)
            picks = chosen.astype(np.intp) * len(chosen) + np.arange(len(chosen))
            picked = logits.take(picks)
            totals = np.exp(logits, out=logits).sum(axis=0)
            scores[own] += picked - np.log(totals)
            if slopes is not None:
                logits *= 1 / totals
                logits.ravel()[picks] -= 1
                slopes[layer][units] += logits @ rows[own]
                slopes[f"{layer}_bias"][units] += logits.sum(axis=1, keepdims=True)
                by_rows[own] += logits.T @ matrix

        firsts = np.searchsorted(tokens, bounds)
        classes = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
        softmax("class", slice(None), slice(None), classes)
        for (low, first), (high, end) in itertools.pairwise(
            zip(bounds, firsts, strict=True)
        ):
            if high - low > 1 and end > first:
                softmax(
                    "word", slice(low, high), slice(first, end), tokens[first:end] - low
                )

        def in_place(values: np.ndarray) -> np.ndarray:
            placed = np.zeros((targets.size, *values.shape[1:]), values.dtype)
            placed[order] = values
            return placed.reshape(*targets.shape, *values.shape[1:])

        by_states = (
            None if slopes is None else in_place(by_rows).transpose(0, 2, 1).copy()
        )
        return in_place(scores), by_states


def train(
    network: Network, streams: Iterable[np.ndarray], rate: float
) -> tuple[np.ndarray, int]:
    """One pass of Adam over streams of whole texts; returns the flat weights and the tokens seen.

    A stream is cut into equal lanes, fewer for a short one so that it still gives many updates.
    """
    flat = network.flat()
    gradient, mean, square = np.zeros((3, len(flat)), flat.dtype)
    network, slopes = network.with_flat(flat), network.with_flat(gradient).weights
    seen = updates = 0
    for tokens in streams:
        lanes = len(tokens) // (TRUNCATION_STEPS * _UPDATES_PER_STREAM)
        lanes = min(max(lanes, _MIN_LANES), _WINDOW_TOKENS // TRUNCATION_STEPS)
        spare = -len(tokens) % lanes
        inputs = (
            np.pad(tokens[:-1], (1, spare), constant_values=END_TOKEN)
            .reshape(lanes, -1)
            .T.copy()
        )
        targets = (
            np.pad(tokens, (0, spare), constant_values=PADDING_TOKEN)
            .reshape(lanes, -1)
            .T.copy()
        )
        state = network.blank_state(lanes)
        for first in range(0, len(inputs), TRUNCATION_STEPS):
            window = slice(first, first + TRUNCATION_STEPS)
            gradient[:] = 0
            state = network.backpropagate(
                inputs[window], targets[window], state, slopes
            )
            updates += 1
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            correction = (1 - 0.99**updates) ** 0.5 / (1 - 0.9**updates)
            flat -= rate * correction * mean / (np.sqrt(square) + 1e-3)
        seen += len(tokens)
    return flat, seen
