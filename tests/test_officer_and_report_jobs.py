"""Officer, report, money, salary, rule and landing jobs against their SQL statements."""

from __future__ import annotations

import os

import pytest

from riskframe.plans import landing, officer_jobs as oj, report_jobs as rj, sliding

from .conftest import assert_same_rows, duck_for, duck_rows, rows_of

CASES = [
    (rj.report_counts, rj.REPORT_COUNTS_SQL),
    (rj.describe_trr_total, rj.DESCRIBE_TRR_TOTAL_SQL),
    (rj.action_bins, rj.ACTION_BINS_SQL),
    (rj.action_combo_columns, rj.ACTION_COMBO_COLUMNS_SQL),
    (rj.action_columns_sum, rj.ACTION_COLUMNS_SUM_SQL),
    (rj.actions_per_report, rj.ACTIONS_PER_REPORT_SQL),
    (rj.report_coverage, rj.REPORT_COVERAGE_SQL),
    (rj.orphan_action_reports, rj.ORPHAN_ACTION_REPORTS_SQL),
    (rj.report_severity_counts, rj.REPORT_SEVERITY_COUNTS_SQL),
    (sliding.window_label_rates, sliding.WINDOW_LABEL_RATES_SQL),
    (oj.officer_spine, oj.OFFICER_SPINE_SQL),
    (oj.active_in_target, oj.ACTIVE_IN_TARGET_SQL),
    (oj.null_profile_officers, oj.NULL_PROFILE_OFFICERS_SQL),
    (oj.settlement_amount_parse, oj.SETTLEMENT_AMOUNT_PARSE_SQL),
    (oj.settlement_sum, oj.SETTLEMENT_SUM_SQL),
    (oj.salary_features, oj.SALARY_FEATURES_SQL),
    (oj.salary_year_conflicts, oj.SALARY_YEAR_CONFLICTS_SQL),
    (oj.rule_flag, oj.RULE_FLAG_SQL),
    (oj.yearly_rule_flags, oj.YEARLY_RULE_FLAGS_SQL),
    (landing.date_quarantine, landing.DATE_QUARANTINE_SQL),
    (landing.load_raw_sources, landing.LOAD_RAW_SOURCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    src = os.path.join(data_root, folder)
    got = rows_of(job(spark, src))
    want = duck_rows(duck_for(src), sql)
    assert_same_rows(got, want, job.__name__)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_settlement_quantiles_within_rank_error(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    con = duck_for(src)
    amounts = con.execute(f"""
        SELECT year, list(amount ORDER BY amount) FROM (
          SELECT DISTINCT case_id, {oj._AMOUNT} AS amount,
                 year(CASE WHEN regexp_full_match(incident_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                           THEN TRY_CAST(incident_date AS DATE) END) AS year
          FROM settlements) WHERE amount IS NOT NULL AND year IS NOT NULL GROUP BY year""").fetchall()
    exact = {y: v for y, v in amounts}
    got = oj.approx_settlement_quantiles(spark, src).collect()
    assert {r["year"] for r in got} == set(exact)
    for r in got:
        values = exact[r["year"]]
        n = len(values)
        assert r["cases"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
