"""Preparation, fixed-forest evaluation and grid-search machinery on the scale-0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskframe.operators import evaluation as ev
from riskframe.operators.prep import apply_prep, assemble
from riskframe.plans import model_jobs as mj
from riskframe.plans import modeling as mdl
from riskframe.plans.features import build_features
from riskframe.sources import Sources

from .conftest import assert_same_rows, duck_for, duck_rows, rows_of

PREP_CASES = [
    (mj.train_test_split, mj.TRAIN_TEST_SPLIT_SQL),
    (mj.impute_median, mj.IMPUTE_MEDIAN_SQL),
    (mj.normalize_features, mj.NORMALIZE_FEATURES_SQL),
    (mj.one_hot_encode, mj.ONE_HOT_ENCODE_SQL),
]


@pytest.fixture(scope="module")
def src(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job,sql", PREP_CASES, ids=[c[0].__name__ for c in PREP_CASES])
def test_preparation_matches_sql(spark, src, job, sql):
    assert_same_rows(rows_of(job(spark, src), 4), duck_rows(duck_for(src), sql, 4), job.__name__)


def test_split_depends_on_uid_only(spark, src):
    split = mj.train_test_split(spark, src).collect()
    share = sum(r["in_test"] for r in split) / len(split)
    assert 0.1 < share < 0.3
    again = spark.createDataFrame([(r["UID"],) for r in split], "UID long").select(
        "UID", mj.in_test("UID").alias("t")
    )
    assert {r["UID"]: r["t"] for r in again.collect()} == {r["UID"]: r["in_test"] for r in split}


def test_stratified_folds_balanced(spark, src):
    folds = mj.stratified_folds(spark, src).groupBy("label", "fold").count().collect()
    sizes = {}
    for r in folds:
        sizes.setdefault(r["label"], []).append(r["count"])
    for s in sizes.values():
        assert len(s) == 5 and max(s) - min(s) <= 1


def test_fixed_forest_laws_and_metrics(spark, src):
    scored = mj.forest_fixed_fit(spark, src).cache()
    rows = scored.collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == (r["probability"] > 0.5) for r in rows)
    again = {r["UID"]: r["probability"] for r in mj.forest_fixed_fit(spark, src).collect()}
    assert again == {r["UID"]: r["probability"] for r in rows}
    c = ev.confusion_counts(scored).first()
    assert c["tp"] + c["fp"] + c["fn"] + c["tn"] == c["population"] == len(rows)
    assert c["tp"] + c["fn"] == c["positives"] and c["tp"] + c["fp"] == c["predicted"]
    sweep = sorted(ev.threshold_sweep(scored).collect(), key=lambda r: r["cutoff"])
    recalls = [r["recall"] for r in sweep]
    assert recalls == sorted(recalls, reverse=True)
    curve = sorted(ev.pr_curve(scored).collect(), key=lambda r: r["threshold"])
    assert curve[0]["recall"] == pytest.approx(1.0)
    ap = ev.average_precision(ev.pr_curve(scored)).first()[0]
    assert 0.0 <= ap <= 1.0


def test_targets_are_any_of_their_tests(spark, src):
    chosen = {"nothing": (), "racial": ("target_racial",), "severe": mj.TARGETS["severe_complaint"]}
    found = {r.target: r for r in mj.compare_targets(spark, src, targets=chosen).collect()}
    nothing, severe = found["nothing"], found["severe"]
    assert (nothing.positives, nothing.precision, nothing.recall, nothing.balanced_accuracy) == (0, None, None, None)
    assert nothing.officers == severe.officers and found["racial"].positives <= severe.positives
    # all tests together are the label of the fixed forest, so its report must come out again
    report = mj.class_report(spark, src).first()
    assert (severe.precision, severe.recall) == pytest.approx((report.precision, report.recall))


def test_feature_sets_are_compared_on_the_same_officers(spark, src):
    rows = {r.feature_set: r for r in mj.compare_feature_sets(spark, src).collect()}
    assert set(rows) == {"published", "with_rank", "no_race_or_gender"}
    assert len({(r.test_officers, r.positives) for r in rows.values()}) == 1
    report = mj.class_report(spark, src).first()
    assert (rows["published"].precision, rows["published"].recall) == pytest.approx((report.precision, report.recall))


def test_importances_sum_to_one(spark, src):
    imp = mj.rf_importance(spark, src).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    assert all(r["importance"] >= 0 for r in imp)
    ranked = sorted(imp, key=lambda r: r["rank"])
    assert [r["importance"] for r in ranked] == sorted((r["importance"] for r in imp), reverse=True)


def test_cross_validation_picks_first_best(spark, src):
    m = mj.build_matrix(spark, src, scale=False)
    grid = mdl.tree_grid(criteria=("gini",), depths=(2, 4), splits=(2,))
    results = mdl.cross_validate(m.train, grid, k=5, parallelism=4)
    assert sum(r.chosen for r in results) == 1
    best = max(r.mean_recall for r in results)
    first = next(i for i, r in enumerate(results) if r.mean_recall == best)
    assert results[first].chosen
    for r in results:
        assert 0 <= r.mean_recall <= 1 and 0 <= r.mean_precision <= 1 and 0 <= r.mean_balanced_accuracy <= 1


def test_naive_bayes_means_match_grouped_sql(spark, src):
    params = mj.naive_bayes_params(spark, src)
    m = mj.build_matrix(spark, src, scale=True)
    name = m.feature_names[0]
    want = {
        r["label"] == 1.0: r["m"]
        for r in m.train.groupBy("label").agg(F.avg(F.col(f"`{name}`")).alias("m")).collect()
    }
    got = {r["label"]: r["mean"] for r in params.where(F.col("feature") == name).collect()}
    assert got == pytest.approx(want)


def test_score_officers_is_repeatable(spark, src):
    first = {r["UID"]: r["probability"] for r in mj.score_officers(spark, src).collect()}
    second = {r["UID"]: r["probability"] for r in mj.score_officers(spark, src).collect()}
    assert first and first == second
    assert all(0.0 <= p <= 1.0 for p in first.values())


def test_score_reasons_change_one_feature_at_a_time(spark, src):
    """Every effect equals that of scoring the officers again with one raw feature changed by hand."""
    scores = {r.UID: r.probability for r in mj.score_officers(spark, src).where("prediction").collect()}
    rows = mj.score_reasons(spark, src).collect()
    model, params = mj._scoring_model(spark, src, mj.W)
    names = [*params.continuous, *params.categorical]
    assert scores and sorted((r.UID, r.feature) for r in rows) == sorted((u, f) for u in scores for f in names)
    assert all(r.probability == scores[r.UID] and -1e-12 <= r.probability - r.effect <= 1 + 1e-12 for r in rows)
    assert all(r.effect == 0 for r in rows if r.feature in params.medians and r.value in (None, params.medians[r.feature]))
    for uid in scores:
        own = sorted((r for r in rows if r.UID == uid), key=lambda r: r.rank)
        assert own == sorted(own, key=lambda r: (-r.effect, r.feature)) and [r.rank for r in own] == list(range(1, len(own) + 1))
    features = build_features(Sources(spark, src), mj.SCORE_WINDOW).df
    races = mj._population(spark, src, mj.W).where("not in_test").groupBy(F.coalesce("race", F.lit("None")).alias("race")).count()
    race = races.orderBy(F.desc("count"), "race").first().race
    strongest = max((r for r in rows if r.feature != "race"), key=lambda r: abs(r.effect)).feature
    for name, typical in ((strongest, params.medians[strongest]), ("race", race)):
        by_hand = apply_prep(features.withColumn(name, F.lit(typical)), params, keep=("UID",))
        changed = {r.UID: r.probability for r in mdl.score(model, assemble(by_hand, params), keep=("UID",)).collect()}
        assert {r.UID: r.effect for r in rows if r.feature == name} == pytest.approx({u: scores[u] - changed[u] for u in scores})


def test_memory_settings_are_read_in_megabytes():
    assert mdl._memory_mb("4g") == 4096
    assert mdl._memory_mb("512m") == 512
    assert mdl._memory_mb("2gb") == 2048
    assert mdl._memory_mb(str(3 * 1024 * 1024)) == 3


def test_tree_buffer_stays_within_bounds(spark):
    assert 256 <= mdl.tree_memory_mb(spark) <= 1024


def test_candidates_of_one_large_forest_equal_forests_fitted_alone(spark, src):
    train = mj.build_matrix(spark, src, scale=False).train
    for grid in (
        mdl.forest_grid(depths=(3, 6), splits=(2, 7), trees=(20,)),
        mdl.tree_grid(depths=(2, 9), splits=(2, 10)),
    ):
        found = mdl.cross_validate(train, grid, k=2)
        for result in found:
            alone = [
                mdl.fold_metrics(mdl.score(mdl.fit(result.candidate, mdl.fixed_layout(train.where(F.col("fold") != fold))), train.where(F.col("fold") == fold)))
                for fold in range(2)
            ]
            mean = tuple(sum(m) / 2 for m in zip(*alone, strict=True))
            assert (result.mean_recall, result.mean_precision, result.mean_balanced_accuracy) == pytest.approx(mean), result.candidate


def test_forests_of_a_grid_share_their_first_fits():
    assert mdl._fits((100, 1000, 5000)) == [100, 500, 400, *[500] * 8]
    assert mdl._fits((1,)) == [1]
