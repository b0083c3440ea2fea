"""Alerts and unreported force against SQL that looks at every day and every report."""

from __future__ import annotations

import os

import pytest

from riskframe.plans import audit_jobs

from .conftest import assert_same_rows, duck_for, duck_rows, rows_of

JOBS = [
    (audit_jobs.early_warning_alerts, audit_jobs.EARLY_WARNING_ALERTS_SQL),
    (audit_jobs.force_without_report, audit_jobs.FORCE_WITHOUT_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_audit_matches_sql(spark, data_root, folder, job, sql):
    source = os.path.join(data_root, folder)
    found = rows_of(job(spark, source))
    assert found
    assert_same_rows(found, duck_rows(duck_for(source), sql), job.__name__)
