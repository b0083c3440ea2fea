"""Forests of thousands of trees, grown together.

A task takes a block of rows and some of the trees, and counts how labels are spread over the bins of a few features in
each node. If all rows are in one block, the task grows its trees to the end. Else trees grow level by level: the counts of
all blocks are added, and every node takes its best split. Rows stay in their blocks; only splits and node counts reach
Spark's driver, as many as the trees have nodes.

Trees follow the rules of Spark ML's forests: Poisson samples of the rows, the square root of the number of features drawn for
each node, 32 bins for a feature, and no split without gain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.tree_votes import Forest

BINS = 32
#: Rows from which the bounds of bins are taken, as many as Spark ML takes.
BIN_ROWS = 10_000
#: Rows of a block at most, on average.
BLOCK_ROWS = 250_000
#: Trees that a task counts, and trees whose counts are sent together.
TASK_TREES, SENT_TREES = 100, 10
#: How often a row is in a tree's sample, by a random number of 16 bits.
TIMES_DRAWN = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)]), (np.arange(65536) + 0.5) / 65536).astype(float)


@dataclass(frozen=True)
class Blocks:
    """Rows in blocks, feature by feature. A cell holds twice the number of its value's bin, plus the label."""

    table: DataFrame  # block, cells
    partitions: int
    bounds: list[np.ndarray]
    class_weights: np.ndarray


def bin_bounds(values: np.ndarray) -> np.ndarray:
    """Bounds between neighbouring values: all of them if they are few, else such that bins hold about equally many rows.

    A frequent value counts as one bin's share at most, which leaves bins for the rare ones.
    """
    values, counts = np.unique(values, return_counts=True)
    middles = (values[1:] + values[:-1]) / 2
    if len(values) <= BINS:
        return middles
    filled = np.minimum(counts, counts.sum() / BINS).cumsum()
    return middles[np.diff(np.minimum(filled * BINS // filled[-1], BINS - 1)) > 0]


def row_blocks(rows: DataFrame, key: str, label: str, features: str) -> Blocks:
    """Rows in cached blocks; classes weigh the same in total."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    total = sum(counts.values())
    weights = np.array([total / (2 * counts[c]) if counts.get(c) else 1.0 for c in (0.0, 1.0)])
    rows = rows.select(key, F.col(label).alias("y"), vector_to_array(features).alias("x"))
    seen = rows.orderBy(F.xxhash64(key), key).limit(BIN_ROWS).select("x").toPandas()["x"]
    bounds = [bin_bounds(column) for column in np.stack(seen).T]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = []
        for batch in batches:
            if batch.num_rows:
                values = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                bins = np.stack([np.searchsorted(b, v) for b, v in zip(bounds, values.T, strict=True)], axis=1)
                cells.append((2 * bins + (batch.column("y").to_numpy() == 1.0)[:, None]).astype(np.uint8))
        if cells:
            yield pa.RecordBatch.from_pydict({"block": [TaskContext.get().partitionId()], "cells": [np.concatenate(cells).T.tobytes()]})

    partitions = math.ceil(total / BLOCK_ROWS)
    laid = rows.repartition(partitions, key).sortWithinPartitions(key)
    return Blocks(laid.mapInArrow(pack, "block long, cells binary").cache(), partitions, bounds, weights)


def _drawn(seed: int, tree: int, level: int, nodes: int, features: int) -> np.ndarray:
    """The features (across) that each node (down) may be split by."""
    drawn = np.random.default_rng((seed, tree, level)).random((nodes, features), np.float32)
    return drawn.argsort(axis=1)[:, : math.ceil(math.sqrt(features))]


def _spread(a: np.ndarray, b: np.ndarray, criterion: str) -> np.ndarray:
    """The impurity of nodes times their weight, from the weights of both classes."""
    both = a + b
    if criterion == "gini":
        return 2 * a * b / np.maximum(both, 1e-300)
    return sum(sign * x * np.log2(np.maximum(x, 1e-300)) for sign, x in ((1, both), (-1, a), (-1, b)))


def best_splits(counts: np.ndarray, class_weights: np.ndarray, criterion: str) -> tuple[np.ndarray, ...]:
    """For each node the number of its best feature (-1: no split gains), the last bin to the left, and the rows left and in all.

    ``counts`` has the axes node, feature, bin and class.
    """
    left = [counts[..., c].cumsum(axis=2, dtype=np.float64) for c in (0, 1)]
    total = [x[:, :1, -1:] for x in left]
    right = [t - x for t, x in zip(total, left, strict=True)]
    whole, low, high = (_spread(*(x * w for x, w in zip(side, class_weights, strict=True)), criterion) for side in (total, left, right))
    gain = whole - low - high
    gain[(left[0] + left[1] == 0) | (right[0] + right[1] == 0)] = 0
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    each = np.arange(len(gain))
    feature, cut = np.divmod(best, counts.shape[2])
    # differences below the precision of the sums are no gain
    gains = flat[each, best] > 1e-12 * sum(t[:, 0, 0] * w for t, w in zip(total, class_weights, strict=True))
    return np.where(gains, feature, -1), cut, np.stack([x[each, feature, cut] for x in left], axis=1), np.stack([t[:, 0, 0] for t in total], axis=1)


def _splits(counts: np.ndarray, drawn: np.ndarray, class_weights: np.ndarray, criterion: str) -> np.ndarray:
    """A row for each node: its feature (-1: no split), the last bin to the left, and by class the rows left and in all."""
    feature, last, left, total = best_splits(counts.reshape(len(drawn), -1, BINS, 2), class_weights, criterion)
    feature = np.where(feature < 0, -1, drawn[np.arange(len(drawn)), feature])
    return np.column_stack([feature, last, left, total]).astype(np.int32)


def _open_children(splits: np.ndarray) -> np.ndarray:
    """Which children of each node, left and right, may be split. Nodes of one class stay leaves."""
    left, total = splits[:, 2:4], splits[:, 4:]
    return np.column_stack([(rows > 0).all(axis=1) for rows in (left, total - left)]) & (splits[:, :1] >= 0)


@dataclass
class _Sample:
    """One tree's sample of a block: the rows, how often each was drawn, and the number of the node that it is in."""

    cells: np.ndarray
    taken: np.ndarray
    times: np.ndarray
    node: np.ndarray

    @classmethod
    def draw(cls, cells: np.ndarray, times_drawn: np.ndarray, seed: int, tree: int, block: int) -> _Sample:
        times = times_drawn[np.random.default_rng((seed, tree, block)).integers(0, 65536, cells.shape[1], np.uint16)]
        taken = np.flatnonzero(times)
        return cls(cells, taken, times[taken], np.zeros(len(taken), np.int64))

    def _cells_of(self, features: np.ndarray) -> np.ndarray:
        """Each row's cell of its node's feature. All places are in range, and ``clip`` spares the check."""
        place = (features.astype(np.int64) * self.cells.shape[1]).take(self.node, mode="clip")
        place += self.taken
        return self.cells.reshape(-1).take(place, mode="clip")

    def go_down(self, feature: np.ndarray, last: np.ndarray, below: np.ndarray) -> None:
        """Move rows to the left or right child, whose numbers ``below`` has. Rows with a number under 0 are left out."""
        right = self._cells_of(feature) > (2 * last.astype(np.int64) + 1).take(self.node, mode="clip")
        self.node = below.reshape(-1).take(2 * self.node + right, mode="clip")
        if below.min() < 0:
            kept = np.flatnonzero(self.node >= 0)
            self.taken, self.times, self.node = self.taken[kept], self.times[kept], self.node[kept]

    def counts(self, drawn: np.ndarray) -> np.ndarray:
        """Counts by node, drawn feature, bin and class."""
        found = np.empty((len(drawn), drawn.shape[1], 2 * BINS), np.int32)
        place = self.node * (2 * BINS)
        for k, features in enumerate(drawn.T):
            found[:, k] = np.bincount(place + self._cells_of(features), self.times, len(drawn) * 2 * BINS).reshape(-1, 2 * BINS)
        return found


def _numbered(open_: np.ndarray) -> np.ndarray:
    """Numbers of the open nodes from 0, and -1 for the others."""
    return np.where(open_, open_.reshape(-1).cumsum().reshape(open_.shape) - 1, -1)


def _all_splits(blocks: Blocks, criterion: str, seed: int, trees: int, depth: int) -> list:
    """The splits of all trees over a single block, in rows of level, first tree and splits for each few trees."""
    width, weights = len(blocks.bounds), blocks.class_weights

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, block, cells in (tuple(r.values()) for batch in batches for r in batch.to_pylist()):
            cells = np.frombuffer(cells, np.uint8).reshape(width, -1)
            levels = [[] for _ in range(depth)]
            for tree in range(first, min(first + TASK_TREES, trees)):
                sample, nodes = _Sample.draw(cells, TIMES_DRAWN, seed, tree, block), 1
                for level, found in enumerate(levels):
                    drawn = _drawn(seed, tree, level, nodes, width)
                    splits = _splits(sample.counts(drawn), drawn, weights, criterion)
                    found.append(splits.tobytes())
                    open_ = _open_children(splits)
                    nodes = int(open_.sum())
                    if not nodes:
                        break
                    if level + 1 < depth:
                        sample.go_down(splits[:, 0], splits[:, 1], _numbered(open_))
            yield pa.RecordBatch.from_pydict(
                {"level": pa.array(range(depth), pa.int64()), "first": pa.array([first] * depth, pa.int64()), "splits": [b"".join(x) for x in levels]}
            )

    return _by_trees(blocks, trees).mapInArrow(grow, "level long, first long, splits binary").collect()


def _by_trees(blocks: Blocks, trees: int) -> DataFrame:
    """Each block with the first of every ``TASK_TREES`` trees, in a task for each pair of them."""
    tasks = blocks.table.sparkSession.range(0, trees, TASK_TREES, math.ceil(trees / TASK_TREES)).withColumnRenamed("id", "first")
    return tasks.crossJoin(blocks.table.hint("shuffle_replicate_nl"))


def _level_splits(blocks: Blocks, criterion: str, seed: int, level: int, grown: tuple[np.ndarray, ...]) -> list:
    """The splits of all open nodes of a level, in rows of first tree and splits for each few trees.

    ``grown`` has the feature and cut of every node above the level, and which nodes of the level are open.
    """
    width, weights, trees = len(blocks.bounds), blocks.class_weights, len(grown[0])
    shared = blocks.table.sparkSession.sparkContext.broadcast(grown)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature, cut, open_ = shared.value
        for first, block, cells in (tuple(r.values()) for batch in batches for r in batch.to_pylist()):
            cells = np.frombuffer(cells, np.uint8).reshape(width, -1)
            for sent in range(first, min(first + TASK_TREES, trees), SENT_TREES):
                found = []
                for tree in range(sent, min(sent + SENT_TREES, trees)):
                    if nodes := int(open_[tree].sum()):
                        sample = _Sample.draw(cells, TIMES_DRAWN, seed, tree, block)
                        for above in range(level):
                            here = slice(2**above - 1, 2 ** (above + 1) - 1)
                            below = np.arange(2 ** (above + 1)) if above + 1 < level else _numbered(open_[tree])
                            sample.go_down(feature[tree, here], cut[tree, here], below)
                        found.append(sample.counts(_drawn(seed, tree, level, nodes, width)).tobytes())
                if found:
                    yield pa.RecordBatch.from_pydict({"sent": pa.array([sent], pa.int64()), "counts": [b"".join(found)]})

    def choose(table: pa.Table) -> pa.Table:
        sent = table.column("sent")[0].as_py()
        summed = sum(np.frombuffer(c.as_buffer(), np.int32) for c in table.column("counts"))
        nodes = shared.value[2][sent : sent + SENT_TREES].sum(axis=1)
        drawn = np.concatenate([_drawn(seed, sent + n, level, k, width) for n, k in enumerate(nodes)])
        return pa.table({"sent": pa.array([sent], pa.int64()), "splits": [_splits(summed, drawn, weights, criterion).tobytes()]})

    counted = _by_trees(blocks, trees).mapInArrow(count, "sent long, counts binary")
    splits = counted.groupBy("sent").applyInArrow(choose, "sent long, splits binary").collect()
    shared.unpersist()
    return splits


def grow_forest(blocks: Blocks, criterion: str, trees: int, depth: int, seed: int) -> Forest:
    """A forest without a split minimum. Its first trees are the same whatever the number of trees."""
    # the children of node i are 2i + 1 and 2i + 2; where there is no split, rows go left and are no longer counted
    size = 2 ** (depth + 1) - 1
    feature, cut = np.zeros((trees, size), np.uint8), np.full((trees, size), BINS, np.uint8)
    counts, split = np.zeros((trees, size, 2), np.int32), np.zeros((trees, size), bool)
    open_ = np.ones((trees, 1), bool)
    whole = _all_splits(blocks, criterion, seed, trees, depth) if blocks.partitions == 1 else None
    for level in range(depth):
        above = 2**level - 1
        if whole is None:
            parts = _level_splits(blocks, criterion, seed, level, (feature[:, :above], cut[:, :above], open_))
        else:
            parts = [part[1:] for part in whole if part[0] == level]
        found = np.frombuffer(b"".join(splits for _, splits in sorted(parts)), np.int32).reshape(-1, 6)
        tree, place = np.nonzero(open_)
        counts[tree, place + above] = found[:, 4:]
        open_ = np.zeros((trees, 2 ** (level + 1)), bool)
        inner = found[:, 0] >= 0
        tree, place, found = tree[inner], place[inner], found[inner]
        node = place + above
        feature[tree, node], cut[tree, node], split[tree, node] = found[:, 0], found[:, 1], True
        for side, rows in enumerate((found[:, 2:4], found[:, 4:] - found[:, 2:4])):
            counts[tree, 2 * node + 1 + side] = rows
            open_[tree, 2 * place + side] = _open_children(found)[:, side]
        if not open_.any():
            break
    return _forest(feature, cut, split, counts, blocks)


def _forest(feature: np.ndarray, cut: np.ndarray, split: np.ndarray, counts: np.ndarray, blocks: Blocks) -> Forest:
    trees, size = feature.shape
    tree, node = np.nonzero(counts.any(axis=2))
    number = np.full((trees, size), -1, np.int32)
    number[tree, node] = own = np.arange(len(tree), dtype=np.int32)
    inner = split[tree, node]
    left, right = own.copy(), own.copy()
    left[inner], right[inner] = (number[tree[inner], 2 * node[inner] + side] for side in (1, 2))
    bounds = np.full((len(blocks.bounds), BINS + 1), np.inf)
    for row, known in zip(bounds, blocks.bounds, strict=True):
        row[: len(known)] = known
    feature, rows = feature[tree, node], counts[tree, node]
    weighted = rows * blocks.class_weights
    vote = weighted[:, 1] / weighted.sum(axis=1)
    level = np.log2(node + 1).astype(np.int8)
    return Forest(number[:, 0], feature.astype(np.int16), bounds[feature, cut[tree, node]], left, right, rows.sum(axis=1), vote, vote > 0.5, level)


def node_table(forest: Forest, depth: int, least_split: int, class_weights: np.ndarray, criterion: str) -> pa.Table:
    """The nodes of a forest under these limits, with what Spark ML keeps of each. Nodes below a new leaf stay there unused."""
    own = np.arange(len(forest.left))
    leaf = forest.ends(depth) | (forest.rows < least_split)
    tree = np.repeat(np.arange(len(forest.roots)), np.diff(forest.roots, append=len(own)))
    start = forest.roots[tree]
    # the vote is the positive class's share of the weight
    weight = forest.rows / ((1 - forest.vote) / class_weights[0] + forest.vote / class_weights[1])
    negative, positive = weight * (1 - forest.vote), weight * forest.vote
    spread = _spread(negative, positive, criterion)
    gain = (spread - spread[forest.left] - spread[forest.right]) / weight
    return pa.table({
        "tree": tree,
        "id": own - start,
        "left": np.where(leaf, -1, forest.left - start),
        "right": np.where(leaf, -1, forest.right - start),
        "feature": np.where(leaf, -1, forest.feature),
        "threshold": forest.threshold,
        "rows": forest.rows.astype(np.int64),
        "negative": negative,
        "positive": positive,
        "impurity": spread / weight,
        "gain": np.where(leaf, -1.0, gain),
        "prediction": forest.prediction.astype(float),
    })
