"""Summaries of columns, error rates of groups and the split minimum of trees, against plain computations."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskframe.operators import evaluation, summary
from riskframe.plans import modeling as mdl


@pytest.fixture(scope="module")
def numbers():
    draw = np.random.default_rng(1)
    table = pd.DataFrame(draw.integers(0, 9, size=(41, 3)).astype(float), columns=["b", "a c", "A"])
    table.loc[3:9, "b"] = None
    return table.assign(same=1.0, none=np.nan, one=[5.0] + [np.nan] * 40)


def test_describe_equals_plain_statistics(spark, numbers):
    got = summary.describe(spark.createDataFrame(numbers), list(numbers)).toPandas().set_index("feature")
    want = numbers.describe().T
    assert list(got.columns) == ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    assert np.allclose(got.loc[want.index].to_numpy(float), want.to_numpy(float), equal_nan=True)
    assert summary.describe(spark.createDataFrame(numbers).limit(0), ["b"]).first()["count"] == 0


def test_quantiles_of_many_values_are_exact(spark):
    draw = np.random.default_rng(3)
    table = pd.DataFrame({"wide": draw.lognormal(0, 4, 5000), "ties": draw.integers(0, 4, 5000).astype(float), "same": 1.0})
    at = {"least": 0.0, "low": 0.25, "median": 0.5, "high": 0.999, "most": 1.0}
    found = summary.quantiles(summary.long_values(spark.createDataFrame(table), list(table)), at, accuracy=100).collect()
    for row in found:
        assert [row[name] for name in at] == pytest.approx(table[row.feature].quantile(list(at.values())).tolist())
    assert len(found) == 3


def test_correlations_equal_plain_ones(spark, numbers):
    got = {(r.feature_a, r.feature_b): r for r in summary.correlations(spark.createDataFrame(numbers), list(numbers)).collect()}
    assert set(got) == {("A", "a c"), ("A", "b"), ("a c", "b")}
    for (a, b), row in got.items():
        assert row.correlation == pytest.approx(numbers[a].corr(numbers[b]))
        assert row.officers == len(numbers[[a, b]].dropna())


def test_error_rates_of_groups(spark):
    rows = [("x", True, True), ("x", True, False), ("x", False, False), (None, False, True)]
    got = evaluation.group_error_rates(spark.createDataFrame(rows, "race string, label boolean, prediction boolean"), ["race"])
    assert sorted(map(tuple, got.collect())) == [("race", "None", 1, 0, 1, None, 1.0), ("race", "x", 3, 2, 1, 0.5, 0.0)]


def _nodes(node) -> list:
    return [node] if node.numDescendants() == 0 else [node, *_nodes(node.leftChild()), *_nodes(node.rightChild())]


@pytest.mark.parametrize("family", ["decision_tree", "forest"])
def test_nodes_below_the_split_minimum_are_leaves(spark, family):
    rows = spark.range(400).select(
        F.rand(1).alias("a"), F.rand(2).alias("b"), (F.rand(3) > 0.5).cast("double").alias("label")
    )
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows).cache()
    params = (("criterion", "gini"), ("max_depth", 6), ("min_samples_split", 60), ("trees", 3))
    candidate = mdl.Candidate(family, params)
    grown, cut = mdl.grow(candidate, rows), mdl.fit(candidate, rows)

    def trees(model):
        return [t._java_obj.rootNode() if hasattr(t, "_java_obj") else t._call_java("rootNode") for t in getattr(model, "trees", [model])]

    for whole, limited in zip(trees(grown), trees(cut), strict=True):
        split = [n for n in _nodes(limited) if n.numDescendants()]
        assert split and all(n.impurityStats().rawCount() >= 60 for n in split)
        # no other split is lost
        assert len(split) == sum(n.numDescendants() > 0 and n.impurityStats().rawCount() >= 60 for n in _nodes(whole))
    assert cut.transform(rows).count() == 400
