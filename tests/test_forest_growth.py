"""Large forests: splits against a search of all of them, blocks against one block, and the grid search that grows them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskframe.operators import forest_growth as fg
from riskframe.operators.tree_votes import Limits, probabilities
from riskframe.plans import modeling as mdl


@pytest.fixture(scope="module")
def matrix(spark):
    rows = spark.range(600).select(F.col("id").alias("UID"), F.rand(1).alias("a"), F.rand(2).alias("b"), (F.col("id") % 2).cast("int").alias("fold"))
    rows = rows.withColumn("label", ((F.col("a") > 0.6) != (F.rand(3) > 0.9)).cast("double"))
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows).cache()


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_best_split_of_all(criterion):
    counts = np.random.default_rng(1).integers(0, 9, (5, 3, 4, 2))
    counts[:, 1:, -1] += counts[:, :1].sum(axis=2) - counts[:, 1:].sum(axis=2) + 40  # every feature holds the same rows
    counts[:, 0, -1] += 40
    weights = np.array([0.7, 1.9])

    def impurity(a, b):
        shares = np.array([a, b]) / (a + b)
        return 1 - (shares**2).sum() if criterion == "gini" else -sum(p * np.log2(p) for p in shares if p)

    feature, cut, left, total = fg.best_splits(counts, weights, criterion)
    for node in range(5):
        whole = counts[node, 0].sum(axis=0)
        after = {}
        for f, c in np.ndindex(3, 3):
            low = counts[node, f, : c + 1].sum(axis=0)
            if low.sum():
                after[f, c] = sum((side * weights).sum() * impurity(*(side * weights)) for side in (low, whole - low))
        best = min(after, key=after.get)
        assert (feature[node], cut[node]) == best and (total[node] == whole).all()
        assert (left[node] == counts[node, best[0], : best[1] + 1].sum(axis=0)).all()


def test_rows_reach_the_leaves_that_counted_them(matrix, monkeypatch):
    """With every row drawn once, the rows counted in each leaf are those that walk to it, whether in one block or in many."""
    monkeypatch.setattr(fg, "TIMES_DRAWN", np.ones(65536))
    values = np.array([list(r.features) for r in matrix.orderBy("UID").collect()])
    said = []
    for rows in (1000, 150):
        monkeypatch.setattr(fg, "BLOCK_ROWS", rows)
        blocks = fg.row_blocks(matrix, "UID", "label", "features")
        forest = fg.grow_forest(blocks, "gini", 12, 4, 5)
        for root in forest.roots:
            node = np.full(len(values), root)
            for _ in range(4):
                low = values[np.arange(len(values)), forest.feature[node]] <= forest.threshold[node]
                node = np.where(low, forest.left[node], forest.right[node])
            leaves, counts = np.unique(node, return_counts=True)
            assert (forest.rows[leaves] == counts).all() and counts.sum() == forest.rows[root] == 600
        said.append(probabilities(forest, values, [Limits(4, 2, 12), Limits(2, 2, 5)]))
    assert said[0] == pytest.approx(said[1])


def test_a_grid_of_large_forests_takes_few_jobs(spark, matrix):
    """Each level of all trees is one pass; fits of some hundred trees each would need many more."""

    def newest_job() -> int:
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(), default=0)

    matrix.count()
    before = newest_job()
    results = mdl.cross_validate(matrix, mdl.forest_grid(("gini",), (2, 4), (2, 7), (100, 1000)), k=2)
    assert newest_job() - before < 60
    assert len(results) == 8 and sum(r.chosen for r in results) == 1
    assert all(r.mean_balanced_accuracy > 0.8 for r in results)


def test_trees_over_one_block_grow_in_one_pass(spark, matrix):
    """However deep the trees are, a job grows them to the end, with the splits that they have over many blocks."""
    blocks = fg.row_blocks(matrix, "UID", "label", "features")
    blocks.table.count()
    before = max(spark.sparkContext.statusTracker().getJobIdsForGroup())
    forest = fg.grow_forest(blocks, "entropy", 20, 6, 5)
    assert max(spark.sparkContext.statusTracker().getJobIdsForGroup()) - before <= 3
    assert forest.level.max() == 6


def test_a_large_chosen_forest_is_the_one_that_the_grid_search_grows(matrix):
    trees, depth, least = mdl.GROWN + 20, 4, 30
    candidate = mdl.forest_grid(("entropy",), (depth,), (least,), (trees,))[0]
    model = mdl.fit(candidate, matrix)
    forest = fg.grow_forest(fg.row_blocks(matrix, "UID", "label", "features"), "entropy", trees, depth, mdl.FOREST_SEED)
    rows = mdl.score(model, matrix, ("UID", "features")).orderBy("UID").collect()
    expected = probabilities(forest, np.array([r.features.toArray() for r in rows]), [Limits(depth, least, trees)])[:, 0]
    assert [r.probability for r in rows] == pytest.approx(expected)
    assert model.getNumTrees == trees and model.featureImportances.toArray()[0] > 0.5
