"""Cover trees over points with whole-number coordinates, and the nearest entries of whole subtrees."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Nodes of at most so many points are not split.
LEAF = 16


@dataclass
class Level:
    """Nodes of one level. Each holds the points ``start`` to ``end`` of the tree's order, within ``radius`` of its centre."""

    parent: np.ndarray
    start: np.ndarray
    end: np.ndarray
    centre: np.ndarray
    radius: np.ndarray


@dataclass
class Tree:
    """``points`` in the order of the tree, their positions in the input, and sums over all points before each."""

    points: np.ndarray
    order: np.ndarray
    levels: list[Level]

    @property
    def sums(self) -> np.ndarray:
        return np.concatenate([np.zeros((1, self.points.shape[1]), np.int64), self.points.cumsum(axis=0, dtype=np.int64)])


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of rows of ``a`` and ``b``, exact for coordinates below 2**25."""
    difference = a.astype(np.int64) - b
    return np.einsum("...i,...i->...", difference, difference)


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All positions from each start to its end, one range after another."""
    sizes = end - start
    return np.arange(sizes.sum()) + np.repeat(start - np.concatenate([[0], sizes.cumsum()[:-1]]), sizes)


def _level(parent: np.ndarray, start: np.ndarray, end: np.ndarray, centre: np.ndarray, points: np.ndarray) -> Level:
    """The level of these nodes, whose ranges follow each other, with the radius that their points need."""
    far = squared(points[_ranges(start, end)], np.repeat(centre, end - start, axis=0))
    radius = np.sqrt(np.maximum.reduceat(far, np.concatenate([[0], (end - start).cumsum()[:-1]])))
    return Level(parent, start, end, centre, radius)


def cover_tree(points: np.ndarray) -> Tree:
    """A tree over one or more points.

    From level to level the covering radius halves. The children of a node are a net of its points: each point
    lies within the radius of its child's centre, and the centres of siblings lie farther apart than that.
    """
    points, order = points.copy(), np.arange(len(points))
    root = np.array([0])
    levels = [_level(root, root, np.array([len(points)]), points[:1].copy(), points)]
    bound = levels[0].radius[0]
    while True:
        above = levels[-1]
        split = np.flatnonzero((above.end - above.start > LEAF) & (above.radius > 0))
        if not len(split):
            return Tree(points, order, levels)
        bound /= 2
        places = _ranges(above.start[split], above.end[split])
        node = np.repeat(split, (above.end - above.start)[split])
        here, child = points[places], np.full(len(places), -1)
        left, centres, parents, number = np.arange(len(places)), [], [], 0
        while len(left):  # the first point of each node that no centre covers yet becomes the next centre
            first = np.flatnonzero(np.concatenate([[True], node[left[1:]] != node[left[:-1]]]))
            sizes = np.diff(np.append(first, len(left)))
            picked = here[left[first]]
            near = squared(here[left], np.repeat(picked, sizes, axis=0)) <= bound * bound
            child[left[near]] = np.repeat(np.arange(number, number + len(first)), sizes)[near]
            centres.append(picked)
            parents.append(node[left[first]])
            number += len(first)
            left = left[~near]
        centre, parent = np.concatenate(centres), np.concatenate(parents)
        by_child = np.lexsort((child, node))
        points[places], order[places] = here[by_child], order[places][by_child]
        starts = np.flatnonzero(np.concatenate([[True], np.diff(child[by_child]) != 0]))
        ends = np.append(starts[1:], len(places))
        numbers = child[by_child][starts]
        # places of a node follow each other, so a child's range is found from its first place
        levels.append(_level(parent[numbers], places[starts], places[starts] + ends - starts, centre[numbers], points))


def nearest_entries(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, entry): ranges of the tree's order, all points once, and the entry nearest to a range's points.

    A node's points all go to the entry nearest to its centre if any other is farther by more than twice the
    radius. The children of other nodes are looked at in turn; points of leaves are compared with all entries,
    and ties go to the lower one.
    """
    if len(entries) == 1:
        return np.array([0]), np.array([len(tree.points)]), np.array([0])
    found = []
    unsure = np.array([True])
    for depth, level in enumerate(tree.levels):
        active = np.flatnonzero(unsure[level.parent])
        start, end = level.start[active], level.end[active]
        away = np.sqrt(squared(level.centre[active][:, None], entries[None]))
        nearest, second = np.partition(away, 1, axis=1)[:, :2].T
        sure = nearest + 2 * level.radius[active] < second * (1 - 1e-9)
        found.append((start[sure], end[sure], away[sure].argmin(axis=1)))
        has_children = np.zeros(len(level.start), dtype=bool)
        if depth + 1 < len(tree.levels):
            has_children[tree.levels[depth + 1].parent] = True
        leaves = ~sure & ~has_children[active]
        points = _ranges(start[leaves], end[leaves])
        for at in range(0, len(points), 10_000):
            some = points[at : at + 10_000]
            found.append((some, some + 1, squared(tree.points[some][:, None], entries[None]).argmin(axis=1)))
        unsure = np.zeros(len(level.start), dtype=bool)
        unsure[active[~sure]] = True
    start, end, entry = map(np.concatenate, zip(*found, strict=True))
    return start, end, entry


def sums_by_entry(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the sum of the points nearest to it and their number."""
    start, end, entry = nearest_entries(tree, entries)
    totals, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    before = tree.sums
    np.add.at(totals, entry, before[end] - before[start])
    np.add.at(counts, entry, end - start)
    return totals, counts


def codes_and_errors(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance, in the order of the input."""
    start, end, entry = nearest_entries(tree, entries)
    nearest, codes, errors = (np.empty(len(tree.points), np.int64) for _ in range(3))
    nearest[_ranges(start, end)] = np.repeat(entry, end - start)
    codes[tree.order], errors[tree.order] = nearest, squared(tree.points, entries[nearest])
    return codes, errors
