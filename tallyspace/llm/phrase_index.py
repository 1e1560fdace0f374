"""FM-index over word ids: counts and locates phrases without scanning the text.

The text is a sequence of small integers in which 0 separates independent runs. The index keeps the
Burrows-Wheeler transform of the sequence as a wavelet matrix (one bit vector per bit of an id) and
the text positions of some suffixes. Phrases are matched backwards, all at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


class BitVector:
    """A bit vector that counts the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class WaveletMatrix:
    """A sequence of integers that answers how often a value occurs before a position."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            ones = (values >> shift & 1).astype(bool)
            self.levels.append((shift, BitVector(ones), int(len(values) - np.count_nonzero(ones))))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of ``value[i]`` before position ``at[i]``."""
        first = np.zeros_like(at)
        for shift, vector, zeros in self.levels:
            one = (value >> shift & 1).astype(bool)
            ones_first, ones_at = vector.ones(first), vector.ones(at)
            first = np.where(one, zeros + ones_first, first - ones_first)
            at = np.where(one, zeros + ones_at, at - ones_at)
        return at - first

    def get(self, at: np.ndarray) -> np.ndarray:
        """The values at positions ``at``."""
        value = np.zeros_like(at)
        for shift, vector, zeros in self.levels:
            one, ones = vector.get(at), vector.ones(at)
            value |= one.astype(at.dtype) << shift
            at = np.where(one, zeros + ones, at - ones)
        return value


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in sorted order; every 0 is smaller than all that follow it.

    Sorts by prefixes of doubling length. As separators never tie, the rounds needed follow the
    longest repeat within a run.
    """
    breaks = text == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, text.astype(np.int64) + np.count_nonzero(breaks))
    step, size = 1, len(text)
    while True:
        after = np.zeros(size, np.int64)
        after[: size - step] = rank[step:] + 1 if step < size else 0
        key = rank * (int(rank.max(initial=0)) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(size, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if size == 0 or new[order[-1]] == size - 1:
            return order
        rank, step = new, 2 * step


class PhraseIndex:
    """FM-index of one text; ``text`` starts and ends with the separator 0."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        self.size = len(text)
        before = text[order - 1].astype(np.int64)
        self.transform = WaveletMatrix(before, max(1, int(text.max(initial=0)).bit_length()))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        # Starts of runs are sampled too, so a walk to the left never meets a separator.
        sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.sampled = BitVector(sampled)
        self.positions = order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges ``[low, high)`` of the suffixes that begin with each phrase (one per row)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        for k in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[:, k].astype(np.int64)
            known = symbol < len(self.first) - 1
            symbol = np.where(known, symbol, 0)
            low = self.first[symbol] + self.transform.rank(symbol, low)
            high = np.where(known, self.first[symbol] + self.transform.rank(symbol, high), low)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: walk to the left until a sampled row."""
        found, steps = np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            here = self.sampled.get(rows)
            found[open_[here]] = self.positions[self.sampled.ones(rows[here])] + steps
            open_, rows = open_[~here], rows[~here]
            symbol = self.transform.get(rows)
            rows = self.first[symbol] + self.transform.rank(symbol, rows)
            steps += 1
        return found
