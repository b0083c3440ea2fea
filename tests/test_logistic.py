"""Logistic regressions that are fitted together."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from riskframe.plans import modeling as mdl


@pytest.fixture(scope="module")
def matrix(spark):
    """Invented officers with dependent features: the last two always add up to 1."""
    a, b, kind = F.randn(1), F.randn(2), (F.col("id") % 3 == 0).cast("double")
    rows = spark.range(600).select((F.col("id") % 3).cast("int").alias(mdl.FOLD), a.alias("a"), b.alias("b"), kind.alias("kind"), F.rand(3).alias("luck"))
    chance = 1 / (1 + F.exp(-(2 * F.col("a") - F.col("b") + F.col("kind"))))
    vector = array_to_vector(F.array("a", "b", "kind", 1 - F.col("kind")))
    return rows.select(mdl.FOLD, (F.col("luck") < chance).cast("double").alias(mdl.LABEL), vector.alias(mdl.FEATURES)).cache()


def test_regressions_fitted_together_equal_single_fits(matrix):
    candidates = mdl.logistic_grid(cs=(0.01, 1))
    found = mdl.cross_validate(matrix, candidates, 3)
    want = {(c, fold): mdl.fold_metrics(mdl.score(mdl.fit(c, matrix.where(F.col(mdl.FOLD) != fold)), matrix.where(F.col(mdl.FOLD) == fold), keep=(mdl.LABEL,)))
            for c, fold in product(candidates, range(3))}
    for one in found:
        means = [sum(m) / 3 for m in zip(*(want[one.candidate, fold] for fold in range(3)), strict=True)]
        assert [one.mean_recall, one.mean_precision, one.mean_balanced_accuracy] == pytest.approx(means)


def test_a_grid_takes_few_jobs(spark, matrix):
    def newest_job() -> int:
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(), default=0)

    matrix.count()
    before = newest_job()
    mdl.cross_validate(matrix, mdl.logistic_grid(), 3)
    assert newest_job() - before < 100
