"""How to cut rolls of one size into ordered pieces with little waste: column generation for a length histogram."""

from __future__ import annotations

import numpy as np

#: The linear program is solved to within this share of its optimum.
GAP = 0.005


def best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable set of pieces that fits a roll, by dynamic programming: (its worth, pieces of each size)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if fitting[room]:
            values = best[room - sizes[: fitting[room]]] + worth[: fitting[room]]
            top = values.argmax()
            if values[top] > best[room]:
                best[room], last[room] = values[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return best[capacity], pattern


def _relaxed(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns, one in each column, and how often to use each when fractions are allowed."""
    patterns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    while True:
        used = inverse @ demand
        worth = inverse.sum(axis=0)
        value, pattern = best_pattern(sizes, worth, capacity)
        if value <= 1 + GAP:
            return patterns, np.maximum(used, 0)
        change = inverse @ pattern
        grows = change > 1e-9
        ratio = np.where(grows, used / np.where(grows, change, 1), np.inf)
        leaving = int(ratio.argmin())
        patterns[:, leaving] = pattern
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row


def cutting_plan(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """(pieces of each size, rolls cut so) that together give exactly the pieces in ``demand``.

    The fractional solution is rounded down; what is then missing fills further rolls, largest first.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    left = np.array([demand[s] for s in sizes.tolist()], dtype=np.int64)
    patterns, used = _relaxed(sizes, left.astype(float), capacity)
    plan = []
    for pattern, times in zip(patterns.T.astype(np.int64), np.floor(used + 1e-6).astype(np.int64), strict=True):
        held = pattern > 0
        times = min(int(times), int((left[held] // pattern[held]).min()))
        if times:
            plan.append((pattern, times))
            left -= pattern * times
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        held = pattern > 0
        times = int((left[held] // pattern[held]).min())
        plan.append((pattern, times))
        left -= pattern * times
    return [({int(s): int(n) for s, n in zip(sizes, pattern, strict=True) if n}, times) for pattern, times in plan]
