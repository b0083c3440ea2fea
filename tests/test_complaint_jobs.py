"""Complaint jobs against their SQL statements, on the scale-0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from riskframe.plans import complaint_jobs as cj

from .conftest import assert_same_rows, duck_for, duck_rows, rows_of

CASES = [
    (cj.incidents_in_period, cj.INCIDENTS_IN_PERIOD_SQL),
    (cj.complaint_bins, cj.COMPLAINT_BINS_SQL),
    (cj.suspension_days, cj.SUSPENSION_DAYS_SQL),
    (cj.discipline_counts, cj.DISCIPLINE_COUNTS_SQL),
    (cj.check_discipline, cj.CHECK_DISCIPLINE_SQL),
    (cj.complaint_bin_counts, cj.COMPLAINT_BIN_COUNTS_SQL),
    (cj.target_severe, cj.TARGET_SEVERE_SQL),
    (cj.target_flags_rows, cj.TARGET_FLAGS_ROWS_SQL),
    (cj.complaint_category_counts, cj.COMPLAINT_CATEGORY_COUNTS_SQL),
    (cj.top_final_outcomes, cj.TOP_FINAL_OUTCOMES_SQL),
    (cj.sustained_outcome_counts, cj.SUSTAINED_OUTCOME_COUNTS_SQL),
    (cj.bins_by_victim_race, cj.BINS_BY_VICTIM_RACE_SQL),
    (cj.victim_share_race, cj.VICTIM_SHARE_RACE_SQL),
    (cj.victim_share_gender, cj.VICTIM_SHARE_GENDER_SQL),
    (cj.victim_share_rows, cj.VICTIM_SHARE_ROWS_SQL),
    (cj.officer_filed_count, cj.OFFICER_FILED_COUNT_SQL),
    (cj.incident_counts_by_officer_year, cj.INCIDENT_COUNTS_BY_OFFICER_YEAR_SQL),
    (cj.approx_top_accused, cj.APPROX_TOP_ACCUSED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    src = os.path.join(data_root, folder)
    got = rows_of(job(spark, src))
    want = duck_rows(duck_for(src), sql)
    assert_same_rows(got, want, job.__name__)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_officers_per_year_within_error(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    got = {r["year"]: (r["officers"], r["complaints"]) for r in cj.approx_officers_per_year(spark, src).collect()}
    want = {r[0]: (r[1], r[2]) for r in duck_for(src).execute(cj.APPROX_OFFICERS_PER_YEAR_SQL).fetchall()}
    assert got.keys() == want.keys()
    for year, (officers, complaints) in want.items():
        assert got[year][1] == complaints
        assert abs(got[year][0] - officers) <= 0.05 * officers
