"""Whole training jobs and their comparison with the early-warning rule."""

from __future__ import annotations

import math
import os

import pytest

from riskframe.plans import model_jobs as mj
from riskframe.plans import modeling as mdl
from riskframe.plans import sql_parts as q
from riskframe.plans.officer_jobs import RULE_FLAG_SQL, RULE_WINDOW

from .conftest import duck_for


@pytest.fixture(scope="module")
def src(data_root):
    return os.path.join(data_root, "sf0.01")


def test_rule_and_model_are_counted_alike(spark, src):
    found = {r.method: (r.population, r.flagged, r.flagged_positive) for r in mj.rule_vs_model(spark, src).collect()}
    rule = f"""
        WITH severe AS (SELECT DISTINCT UID FROM ({q.party_rows(2015, 2015)}) WHERE sustained OR bin <> 'Other/Unknown')
        SELECT count(*), count(*) FILTER (flagged), count(*) FILTER (flagged AND UID IN (FROM severe WHERE UID IS NOT NULL))
        FROM ({RULE_FLAG_SQL})"""
    scores = mj._fixed_forest_scores(spark, src, RULE_WINDOW).collect()
    model = (len(scores), sum(r.prediction for r in scores), sum(r.prediction and r.label for r in scores))
    assert found == {"rule": duck_for(src).execute(rule).fetchone(), "model": model}


def test_coefficients_give_the_model_scores(spark, src, monkeypatch):
    """The named coefficients and the intercept are all that a score needs."""
    monkeypatch.setitem(mdl.FULL_GRIDS, "logistic", lambda: mdl.logistic_grid(("l2",), (0.1,)))
    rows = mj.logistic_coefficients(spark, src).collect()
    weights = {r.feature: r.coefficient for r in rows}
    ranked = sorted((r for r in rows if r.feature != "intercept"), key=lambda r: r["rank"])
    assert [abs(r.coefficient) for r in ranked] == sorted((abs(r.coefficient) for r in ranked), reverse=True)
    m, _, model = mj.run_grid_search(spark, src, "logistic")
    assert set(weights) == {*m.feature_names, "intercept"}
    scores = {r.UID: r.probability for r in mdl.score(model, m.test).collect()}
    for row in m.test.limit(20).collect():
        total = weights["intercept"] + sum(weights[name] * row[name] for name in m.feature_names)
        assert scores[row.UID] == pytest.approx(1 / (1 + math.exp(-total)))


def test_training_job_reports_its_choice(spark, src, monkeypatch):
    grid = mdl.tree_grid(("gini",), (2, 3), (2,))
    monkeypatch.setitem(mdl.FULL_GRIDS, "decision_tree", lambda: grid)
    (report,) = mj.model_training_job(spark, src).collect()
    m, results, model = mj.run_grid_search(spark, src, "decision_tree")
    test = mdl.score(model, m.test).collect()
    caught = sum(r.prediction and r.label == 1.0 for r in test)
    assert (report.family, report.params) == ("decision_tree", mdl.chosen(results).params_text())
    assert report.recall == pytest.approx(caught / max(1, sum(r.label == 1.0 for r in test)))
    assert 0 <= report.average_precision <= 1
