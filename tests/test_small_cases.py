"""Special cases on small hand-made tables (all rows below are invented for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.operators.evaluation import average_precision, class_report, confusion_counts, pr_curve, threshold_sweep
from riskframe.operators.prep import apply_prep, fit_prep
from riskframe.operators.ranking import balanced_folds, descending_running_totals
from riskframe.periods import StudyWindow
from riskframe.plans import complaint_jobs, features, officer_jobs
from riskframe.sources import Sources

from .small_tables import write_sources

W = StudyWindow(2012, 2014, 2015, 2015)


def profile(uid, **kw):
    base = {"UID": uid, "first_name": "A", "last_name": "B", "current_rank": "PO", "current_status": 1, "gender": "MALE"}
    base.update(kw)
    return base


def test_discipline_check_fails_feature_job(spark):
    src = write_sources(spark, {
        "officer_profiles": [profile(1), profile(2)],
        "complaints": [
            {"cr_id": "10", "cv": 1, "incident_date": "2013-05-01", "complaint_date": "2013-05-02"},
            {"cr_id": "11", "cv": 1, "incident_date": "2015-05-01", "complaint_date": "2015-05-02"},
        ],
        "complaints_accused": [
            # Suspension days with an outcome that also reads as not sustained: the data check must fire.
            {"cr_id": "10", "cv": 1, "UID": 1, "complaint_category": "ILLEGAL SEARCH",
             "final_outcome": "5 Day Suspension - Unknown"},
            {"cr_id": "11", "cv": 1, "UID": 2, "complaint_category": "ILLEGAL SEARCH", "final_outcome": None},
        ],
    })
    bad = complaint_jobs.check_discipline(spark, src, W).collect()
    assert [(r["UID"], r["suspension_days_total"], r["count_sustained"]) for r in bad] == [(1, 5, 0)]
    with pytest.raises(Exception, match="discipline check failed"):
        features.build_features(Sources(spark, src), W, race_values=[], gender_values=[]).df.collect()


def test_salary_conflicts_nulls_and_missing_years(spark):
    src = write_sources(spark, {
        "salary_ranks": [
            # officer 1: two different rows for 2013 -> quarantined
            {"UID": 1, "year": 2012, "rank": "PO", "pay_grade": "D1", "salary": 100.0},
            {"UID": 1, "year": 2013, "rank": "PO", "pay_grade": "D1", "salary": 110.0},
            {"UID": 1, "year": 2013, "rank": "SGT", "pay_grade": "D2", "salary": 120.0},
            # officer 2: only null salaries -> average null, change 0
            {"UID": 2, "year": 2012, "rank": "PO", "pay_grade": "D1", "salary": None},
            {"UID": 2, "year": 2014, "rank": "PO", "pay_grade": "D1", "salary": None},
            # officer 3: no 2014 row -> change = 0 - 2012 salary; an exact repeat counts once
            {"UID": 3, "year": 2012, "rank": "PO", "pay_grade": "D1", "salary": 50.0},
            {"UID": 3, "year": 2012, "rank": "PO", "pay_grade": "D1", "salary": 50.0},
            {"UID": 3, "year": 2013, "rank": "PO", "pay_grade": "D1", "salary": 70.0},
            # outside the period
            {"UID": 4, "year": 2011, "rank": "PO", "pay_grade": "D1", "salary": 10.0},
        ],
    })
    got = {r["UID"]: (r["average_salary"], r["salary_change"])
           for r in officer_jobs.salary_features(spark, src, W).collect()}
    assert got == {2: (None, 0.0), 3: (60.0, -50.0)}
    conflicts = officer_jobs.salary_year_conflicts(spark, src).collect()
    assert [(r["UID"], r["year"], r["versions"], r["min_salary"], r["max_salary"]) for r in conflicts] == [
        (1, 2013, 2, 110.0, 120.0)
    ]


def test_null_uid_severe_row_stays_out_of_label_and_spine(spark):
    src = write_sources(spark, {
        "officer_profiles": [profile(1)],
        "complaints": [
            {"cr_id": "20", "cv": 1, "incident_date": "2015-03-01", "complaint_date": "2015-03-02"},
            {"cr_id": "20", "cv": 1, "incident_date": "2015-03-01", "complaint_date": "2015-03-02"},
            {"cr_id": "21", "cv": 1, "incident_date": "2013-03-01", "complaint_date": "2013-03-02"},
        ],
        "complaints_accused": [
            {"cr_id": "20", "cv": 1, "UID": None, "complaint_category": "TASER DISCHARGE", "final_outcome": "Reprimand"},
            {"cr_id": "21", "cv": 1, "UID": 1, "complaint_category": "ILLEGAL SEARCH", "final_outcome": "No Action Taken"},
        ],
    })
    assert complaint_jobs.target_severe(spark, src, W).collect() == []
    flags = complaint_jobs.target_flags_rows(spark, src, W).collect()
    assert len(flags) == 1 and flags[0]["UID"] is None and not any(
        flags[0][c] for c in ("target_sustained", "target_use_of_force", "target_racial", "target_drug",
                              "target_nonviolent"))
    ff = features.build_features(Sources(spark, src), W, race_values=["BLACK"], gender_values=["MALE"])
    rows = ff.df.collect()
    assert [(r["UID"], r["severe_complaint"]) for r in rows] == [(1, False)]
    assert rows[0]["Pcnt Complaints Against BLACK"] is None


def test_prep_unseen_category_and_constant_column(spark):
    train = spark.createDataFrame(
        [(1, 5.0, "A"), (2, 5.0, "B"), (3, None, None)], "UID long, c double, race string"
    )
    test = spark.createDataFrame([(4, None, "Z"), (5, 7.0, "A")], "UID long, c double, race string")
    params = fit_prep(train, ["c"], ["race"], scale=True)
    assert params.medians == {"c": 5.0}
    assert params.stds == {"c": 1.0}
    assert params.categories == {"race": ["A", "B", "None"]}
    out = {r["UID"]: r.asDict() for r in apply_prep(train.unionByName(test), params, keep=("UID",)).collect()}
    assert out[4]["c_norm"] == 0.0 and out[5]["c_norm"] == 2.0
    assert [out[4][f"x0_{v}"] for v in ("A", "B", "None")] == [0.0, 0.0, 0.0]
    assert [out[3][f"x0_{v}"] for v in ("A", "B", "None")] == [0.0, 0.0, 1.0]


def _scored(spark, rows):
    return spark.createDataFrame(rows, "UID long, label boolean, probability double").withColumn(
        "prediction", F.col("probability") > 0.5
    )


def test_metrics_against_brute_force(spark):
    rows = [(1, True, 0.9), (2, False, 0.9), (3, True, 0.7), (4, False, 0.4), (5, True, 0.4),
            (6, False, 0.1), (7, False, 0.0), (8, True, 0.55)]
    scored = _scored(spark, rows)
    sweep = {r["cutoff"]: r for r in threshold_sweep(scored, [0.0, 0.5, 0.95]).collect()}
    assert sweep[0.95]["precision"] == 0.0 and sweep[0.95]["recall"] == 0.0
    tp = sum(1 for _, y, p in rows if y and p > 0.5)
    fp = sum(1 for _, y, p in rows if not y and p > 0.5)
    assert sweep[0.5]["precision"] == pytest.approx(tp / (tp + fp))
    c = confusion_counts(scored).first()
    assert (c["tp"], c["fp"], c["fn"], c["tn"]) == (3, 1, 1, 3)
    rep = class_report(scored).first()
    assert rep["support"] == 4 and rep["precision"] == pytest.approx(0.75) and rep["recall"] == pytest.approx(0.75)

    curve = {r["threshold"]: (r["precision"], r["recall"]) for r in pr_curve(scored, buckets=3).collect()}
    npos = sum(1 for _, y, _ in rows if y)
    expected = {}
    for s in sorted({p for _, _, p in rows}):
        hit = [(y, p) for _, y, p in rows if p >= s]
        t = sum(1 for y, _ in hit if y)
        expected[s] = (t / len(hit), t / npos)
    assert curve.keys() == expected.keys()
    for s in expected:
        assert curve[s] == pytest.approx(expected[s])
    ap = average_precision(pr_curve(scored, buckets=2)).first()[0]
    prev, brute = 0.0, 0.0
    for s in sorted(expected, reverse=True):
        p, r = expected[s]
        brute += (r - prev) * p
        prev = r
    assert ap == pytest.approx(brute)


def test_running_totals_match_brute_force(spark):
    values = [(float(v), v % 3, 1) for v in range(200)]
    df = spark.createDataFrame(values, "v double, a long, b long")
    got = {r["v"]: (r["cum_a"], r["cum_b"]) for r in descending_running_totals(df, "v", ["a", "b"], buckets=7).collect()}
    for v, _, _ in values:
        assert got[v] == (sum(a for w, a, _ in values if w >= v), sum(1 for w, _, _ in values if w >= v))


def test_balanced_folds_law_with_skewed_labels(spark):
    rows = [(i, i % 10 == 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "UID long, label boolean")
    folds = balanced_folds(df, "label", 5, buckets=6).groupBy("label", "fold").count().collect()
    by_label = {}
    for r in folds:
        by_label.setdefault(r["label"], []).append(r["count"])
    for sizes in by_label.values():
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    assert sum(by_label[True]) == 100 and sum(by_label[False]) == 900


def test_victim_share_block_against_brute_force(spark):
    from collections import Counter

    from riskframe.operators.blocks import SHARE_PREFIX, victim_share_block

    party = [
        ("c1", 1), ("c1", 1), ("c1", 2),   # officer 1 accused twice on the same complaint
        ("c2", 1),
        ("c3", 3),                          # only victims of unknown race and gender
        ("c4", 4),                          # complaint without victims
        ("c5", None),                       # unaccused complaint
    ]
    victims = [
        ("c1", "BLACK", "MALE"), ("c1", "WHITE", None), ("c1", "BLACK", "FEMALE"),
        ("c2", "HISPANIC", "MALE"), ("c2", None, "MALE"),
        ("c3", None, None),
        ("c5", "BLACK", "MALE"),
    ]
    p = spark.createDataFrame(party, "cr_id string, UID long")
    v = spark.createDataFrame(victims, "cr_id string, race string, gender string")
    demos = {"race": ["BLACK", "HISPANIC", "WHITE"], "gender": ["MALE"]}
    got = {r["UID"]: r.asDict() for r in victim_share_block(p, v, demos).collect()}

    want = {}
    for uid in {u for _, u in party if u is not None}:
        row = {}
        for d, (demo, values) in enumerate(demos.items()):
            pairs = Counter(vr[1 + d] for c, u in party if u == uid for vr in victims if vr[0] == c)
            known = sum(n for val, n in pairs.items() if val is not None)
            for val in values:
                row[SHARE_PREFIX + val] = pairs[val] / known if known else None
        if any(pair_c == c for c, u in party if u == uid for pair_c, *_ in victims):
            want[uid] = row
    assert set(got) == set(want)
    for uid, row in want.items():
        for col, val in row.items():
            assert got[uid][col] == pytest.approx(val) if val is not None else got[uid][col] is None, (uid, col)
