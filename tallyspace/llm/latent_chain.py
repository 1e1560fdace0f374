"""Hidden Markov chains in NumPy: expected counts for training and exact likelihoods.

Sequences run side by side, longest first, one position at a time, so a step is one small matrix
product over all sequences that are still running.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """``start`` (states), ``move`` (states by states) and ``emit`` (symbols by states)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class _Layout:
    """Positions of sequences reordered so that equal steps of all sequences are neighbours."""

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(s) for s in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        lengths = lengths[self.order]
        width = int(lengths[0])
        running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(width), "right")
        self.steps = np.concatenate([[0], np.cumsum(running)])
        self.symbols = np.empty(self.steps[-1], np.int64)
        for row, k in enumerate(self.order):
            self.symbols[self.steps[: lengths[row]] + row] = sequences[k]


def log_likelihoods(chain: Chain, sequences: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each sequence (none is empty), by the scaled forward recursion."""
    layout = _Layout(sequences)
    total = np.zeros(len(sequences))
    state = None
    for t in range(len(layout.steps) - 1):
        seen = chain.emit[layout.symbols[layout.steps[t] : layout.steps[t + 1]]]
        state = seen * (chain.start if state is None else state[: len(seen)] @ chain.move)
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[: len(seen)] += np.log(scale)
    out = np.empty(len(sequences))
    out[layout.order] = total
    return out


def expected_counts(chain: Chain, sequences: list[np.ndarray]) -> Chain:
    """Baum-Welch counts of starts, moves and emissions, summed over the sequences."""
    layout, states = _Layout(sequences), len(chain.start)
    forward = np.empty((len(layout.symbols), states), chain.emit.dtype)
    scales = np.empty(len(layout.symbols), chain.emit.dtype)
    spans = [slice(a, b) for a, b in zip(layout.steps[:-1], layout.steps[1:])]
    state = None
    for span in spans:
        seen = chain.emit[layout.symbols[span]]
        state = seen * (chain.start if state is None else state[: len(seen)] @ chain.move)
        scales[span] = scale = state.sum(axis=1)
        state /= scale[:, None]
        forward[span] = state
    moves = np.zeros((states, states))
    after = None  # what follows a step, given each state: 1 at the end of a sequence
    for t in range(len(spans) - 1, -1, -1):
        span = spans[t]
        weight = np.ones_like(forward[span])
        if after is not None:
            weight[: len(after)] = after @ chain.move.T
            moves += forward[span][: len(after)].T @ after
        after = weight * chain.emit[layout.symbols[span]] / scales[span][:, None]
        forward[span] *= weight
    emits = [np.bincount(layout.symbols, forward[:, k], len(chain.emit)) for k in range(states)]
    return Chain(forward[spans[0]].sum(axis=0, dtype=float), moves * chain.move, np.column_stack(emits))
