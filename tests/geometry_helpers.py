"""Brute-force reference implementations for small point sets."""

from __future__ import annotations

import itertools
import math


def sqdist(a, b):
    total = 0.0
    for x, y in zip(a, b):
        total += (x - y) * (x - y)
    return total


def farthest_first(points: dict[int, list[float]], k: int, first: int) -> list[int]:
    chosen = [first]
    near = {i: sqdist(v, points[first]) for i, v in points.items()}
    while len(chosen) < k:
        best = max(near.items(), key=lambda kv: (kv[1], -kv[0]))
        if best[1] <= 0:
            break
        chosen.append(best[0])
        for i, v in points.items():
            near[i] = min(near[i], sqdist(v, points[best[0]]))
    return chosen


def greedy_matching(points: dict[int, list[float]], k: int) -> list[int]:
    ids = sorted(points)
    if k >= len(ids):
        return ids
    used: list[int] = []
    for _ in range(k // 2):
        best = None
        for a, b in itertools.combinations(ids, 2):
            if a in used or b in used:
                continue
            key = (-sqdist(points[a], points[b]), a, b)
            if best is None or key < best:
                best = key
        used += [best[1], best[2]]
    if k % 2:
        used.append(min(i for i in ids if i not in used))
    return used


def diameter(points: dict[int, list[float]]) -> float:
    return max((math.sqrt(sqdist(a, b)) for a, b in itertools.combinations(points.values(), 2)), default=0.0)
