"""Votes of grown trees under many limits at once: depth, rows that a split needs, and number of trees.

Splits are chosen from the top, so a tree with a lower depth or a higher split minimum is the upper part of the tree
grown without them. One large forest therefore holds every forest of a grid. A row walks down each tree
once; for each limit, a leaf has the vote of the node where that limit would have ended the tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trees whose leaves' votes a task holds at a time.
HELD_TREES = 250


@dataclass(frozen=True)
class Limits:
    """A member of a grid: how deep trees may be, the least rows of a node that is split, and how many trees vote."""

    depth: int
    least_split: int
    trees: int


@dataclass
class Forest:
    """The nodes of several trees, level by level. A leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    rows: np.ndarray
    vote: np.ndarray
    prediction: np.ndarray
    level: np.ndarray

    def ends(self, depth: int) -> np.ndarray:
        """Which nodes are leaves when trees are at most ``depth`` deep.

        Spark also makes a leaf of a node whose children are leaves that predict the same.
        """
        ends = (self.left == np.arange(len(self.left))) | (self.level >= depth)
        for level in range(min(depth, int(self.level.max(initial=0)) + 1) - 1, -1, -1):
            here = np.flatnonzero(self.level == level)
            left, right = self.left[here], self.right[here]
            ends[here] |= ends[left] & ends[right] & (self.prediction[left] == self.prediction[right])
        return ends

    def votes(self, ends: np.ndarray) -> np.ndarray:
        """For each node the vote of the first node on its way from the root that is in ``ends``."""
        vote, ended = self.vote.copy(), ends.copy()
        for level in range(int(self.level.max(initial=0))):
            above = np.flatnonzero((self.level == level) & ended)
            for below in (self.left[above], self.right[above]):
                vote[below], ended[below] = vote[above], True
        return vote

    def parts(self, trees: int) -> Iterator[Forest]:
        """The forest in parts of so many trees."""
        for first in range(0, len(self.roots), trees):
            roots = self.roots[first : first + trees]
            start, stop = roots[0], self.roots[first + trees] if first + trees < len(self.roots) else len(self.left)
            own = {f.name: getattr(self, f.name)[start:stop] for f in fields(self) if f.name != "roots"}
            yield Forest(**own | {"roots": roots - start, "left": own["left"] - start, "right": own["right"] - start})


def forest_of(nodes: pd.DataFrame) -> Forest:
    """The forest of a node table: tree, id, left, right (-1 for none), feature, threshold, rows, vote, prediction."""
    nodes = nodes.sort_values(["tree", "id"], ignore_index=True)
    first = np.flatnonzero(np.diff(nodes["tree"].to_numpy(), prepend=-1))
    start = np.repeat(first, np.diff(np.append(first, len(nodes))))  # ids count from 0 in each tree
    own = np.arange(len(nodes))
    left, right = (np.where(nodes[c] < 0, own, start + nodes[c].to_numpy()) for c in ("left", "right"))
    level, below, depth = np.zeros(len(nodes), np.int64), first, 0
    while len(below := below[left[below] != below]):
        depth += 1
        below = np.concatenate([left[below], right[below]])
        level[below] = depth
    columns = (nodes[c].to_numpy() for c in ("rows", "vote", "prediction"))
    return Forest(first, nodes["feature"].to_numpy(), nodes["threshold"].to_numpy(), left, right, *columns, level)


def probabilities(forest: Forest, features: np.ndarray, limits: Sequence[Limits]) -> np.ndarray:
    """The mean vote for each row (down) under each of the limits (across)."""
    shapes = sorted({(one.depth, one.least_split) for one in limits})
    found, sums = np.empty((len(features), len(limits))), np.zeros((len(shapes), len(features)))
    values, row, grown = np.ascontiguousarray(features.T).reshape(-1), np.arange(len(features)), 0
    for part in forest.parts(HELD_TREES):
        ends = {depth: part.ends(depth) for depth, _ in shapes}
        votes = [part.votes(ends[depth] | (part.rows < least) if least > 2 else ends[depth]) for depth, least in shapes]
        column = np.maximum(part.feature, 0).astype(np.int64) * len(features)
        deepest = int(part.level.max(initial=0))
        for root in part.roots:
            node = np.full(len(features), root, np.int64)
            for _ in range(deepest):
                low = values.take(column.take(node) + row) <= part.threshold.take(node)
                node = np.where(low, part.left.take(node), part.right.take(node))
            for total, vote in zip(sums, votes, strict=True):
                total += vote.take(node)
            grown += 1
            for k, one in enumerate(limits):
                if grown == min(one.trees, len(forest.roots)):
                    found[:, k] = sums[shapes.index((one.depth, one.least_split))] / grown
    return found


def confusion_by_limits(forest: Forest, rows: DataFrame, limits: Sequence[Limits], label: str, features: str) -> dict[int, tuple]:
    """For each of the limits, by its number: (true positives, false positives, false negatives, true negatives).

    ``forest`` goes to every task; its size is given by the grid and not by the data.
    """
    shared = rows.sparkSession.sparkContext.broadcast(forest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            said = probabilities(shared.value, values, limits) > 0.5
            true = (batch.column("y").to_numpy() == 1.0)[:, None]
            counts = [(a & b).sum(axis=0) for a, b in ((true, said), (~true, said), (true, ~said), (~true, ~said))]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(limits)), pa.int64()), *map(pa.array, counts)], names=["limit", "tp", "fp", "fn", "tn"])

    counted = rows.select(F.col(label).alias("y"), vector_to_array(features).alias("x")).mapInArrow(
        count, "limit long, tp long, fp long, fn long, tn long"
    )
    sums = counted.groupBy("limit").agg(*(F.sum(c).alias(c) for c in ("tp", "fp", "fn", "tn"))).collect()
    return dict.fromkeys(range(len(limits)), (0, 0, 0, 0)) | {r.limit: tuple(r)[1:] for r in sums}
