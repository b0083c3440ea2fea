"""The forest on rolling windows: populations, stored importances, and no look at the tested year's labels."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskframe.plans import model_jobs, window_models
from riskframe.plans.sliding import window_label_rates

from .small_tables import write_sources


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.01")


def test_each_window_is_tested_on_the_next(spark, source):
    rates = {r.target_year: r for r in window_label_rates(spark, source).collect()}
    found = window_models.window_backtest(spark, source).collect()
    assert {r.test_year for r in found} == set(rates) - {min(rates)}
    for r in found:
        assert (r.officers, r.positives) == (rates[r.test_year].officers, rates[r.test_year].positives)
        assert r.train_year == r.test_year - 1 and r.true_positives <= min(r.flagged, r.positives)
        assert r.precision == pytest.approx(r.true_positives / r.flagged if r.flagged else 0)


def test_features_without_values_and_labels_of_one_kind(spark, source):
    rows, windows = window_models.window_officers(spark, source)
    officers = window_models.of_window(rows, windows[3])
    params, model = window_models.fit_window(officers.withColumn("average_salary", F.lit(None).cast("double")))
    assert params.medians["average_salary"] == 0 and model.getNumTrees == 100
    assert window_models.fit_window(officers.where("severe_complaint")) is None


def test_a_fitted_window_leaves_no_rows_in_memory(spark, source):
    rows, windows = window_models.window_officers(spark, source)
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    window_models.fit_window(window_models.of_window(rows, windows[3]))
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= before


def test_a_window_run_again_replaces_its_rows_only(spark, source):
    first = window_models.feature_importance_export(spark, source, [2008, 2009]).collect()
    again = window_models.feature_importance_export(spark, source, [2009]).collect()
    assert sorted(first) == sorted(again) and {r.target_year for r in again} == {2008, 2009}
    for year in (2008, 2009):
        ranked = sorted((r for r in again if r.target_year == year), key=lambda r: r["rank"])
        assert sum(r.importance for r in ranked) == pytest.approx(1)
        assert [(-r.importance, r.feature) for r in ranked] == sorted((-r.importance, r.feature) for r in ranked)


def test_tree_rules_split_all_officers(spark, source):
    rules = model_jobs.base_tree_rules(spark, source).collect()
    leaves = [r for r in rules if r.is_leaf]
    whole = next(r for r in rules if r.depth == 0)
    assert sum(r.officers for r in leaves) == whole.officers
    assert sum(r.officers * r.severe_share for r in leaves) == pytest.approx(whole.officers * whole.severe_share)
    assert all(r.rule.count(" AND ") == r.depth - 1 for r in rules if r.depth)


def test_drift_equals_comparing_all_shares(spark, source):
    rows, _ = window_models.window_officers(spark, source)
    table = rows.where("target_first in (2011, 2012)").select("target_first", "birth_year", "trr_total").toPandas()
    found = {(r.target_year, r.feature): r for r in window_models.feature_drift(spark, source).collect()}
    for name in ("birth_year", "trr_total"):
        before, later = (table.loc[table.target_first == year, name].dropna() for year in (2011, 2012))
        gaps = [abs((before <= x).mean() - (later <= x).mean()) for x in {*before, *later}]
        row = found[2012, name]
        assert (row.officers_before, row.officers) == (len(before), len(later)) and row.distance == pytest.approx(max(gaps))
    assert {year for year, _ in found} == set(range(2004, 2018))


def test_renewal_decides_each_year_once(spark, source):
    first = {r.target_year: r for r in window_models.yearly_model_renewal(spark, source, up_to=2006).collect()}
    assert set(first) == {2004, 2005, 2006} and first[2004].service_year == 2003
    later = sorted(window_models.yearly_model_renewal(spark, source, up_to=2007).collect())
    assert {r.target_year: r for r in later[:3]} == first and len(later) == 4
    for row, following in zip(later, later[1:]):
        assert row.replaced == (row.candidate_balanced_accuracy > row.service_balanced_accuracy)
        assert following.service_year == (row.target_year if row.replaced else row.service_year)


def test_complaints_without_a_valid_date_give_no_windows(spark):
    # invented complaint
    source = write_sources(spark, {"complaints": [{"cr_id": "1", "cv": 1, "incident_date": "0000-00-00"}]})
    assert window_label_rates(spark, source).isEmpty()
    with pytest.raises(ValueError, match="shorter than one window"):
        window_models.window_officers(spark, source)
