"""Double-array trie over byte strings, walked for many texts at once.

A state is an index into three arrays: taking byte b from state s leads to ``base[s] + b + 1``, if
that entry's ``check`` names s. ``value`` holds the number of the string that ends there, or -1.
"""

from __future__ import annotations

import numpy as np

_WINDOW = 1024  # free places tried at once; more than the bytes' 256 codes


class DoubleArrayTrie:
    def __init__(self, strings: list[bytes]):
        """Build the trie; a string's value is its place in the list."""
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for number, string in enumerate(strings):
            node = 0
            for byte in string:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = number
        taken = np.zeros(2 * len(children) + _WINDOW, bool)
        taken[0] = True
        places, bases = np.zeros(len(children), np.int64), np.zeros(len(children), np.int64)
        open_at = 257  # no base is negative
        for node, below in enumerate(children):
            if not below:
                continue
            codes = np.fromiter(below, np.int64) + 1
            while taken[open_at]:
                open_at += 1
            start, fits = open_at, []
            while not len(fits):
                if start + 2 * _WINDOW > len(taken):
                    taken = np.append(taken, np.zeros(len(taken), bool))
                free = np.flatnonzero(~taken[start : start + _WINDOW]) + start
                fits = free[~taken[free[:, None] + (codes - codes[0])].any(axis=1)]
                start += _WINDOW
            bases[node] = fits[0] - codes[0]
            places[list(below.values())] = bases[node] + codes
            taken[bases[node] + codes] = True
        size = len(taken) + _WINDOW  # any step from any state stays inside the arrays
        self.base, self.check, self.value = (np.full(size, fill, np.int32) for fill in (0, -1, -1))
        self.base[places], self.value[places] = bases, ends
        for node, below in enumerate(children):
            self.check[places[list(below.values())]] = places[node]

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Next states for byte codes (byte + 1), -1 where there is none."""
        after = self.base[states] + codes
        return np.where(self.check[after] == states, after, -1)
