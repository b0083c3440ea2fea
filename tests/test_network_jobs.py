"""Officers accused together, against SQL that looks at every pair and against sets in Python."""

from __future__ import annotations

import os
import random

import pytest

from riskframe.plans import network_jobs

from .conftest import assert_same_rows, duck_for, duck_rows, rows_of

SCHEMA = "cr_id string, UID long, sustained boolean"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exposure_matches_sql(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    found = rows_of(network_jobs.co_accused_exposure(spark, source))
    assert found
    assert_same_rows(found, duck_rows(duck_for(source), network_jobs.CO_ACCUSED_EXPOSURE_SQL))


def plain(rows: list[tuple]) -> set[tuple]:
    on, sustained = {}, {}
    for complaint, officer, upheld in rows:
        on.setdefault(officer, set()).add(complaint)
        if upheld:
            sustained.setdefault(officer, set()).add(complaint)
    near = {a: [b for b in on if b != a and on[a] & on[b]] for a in on}
    return {(a, len(on[a]), len(near[a]), sum(bool(sustained.get(b, set()) - on[a]) for b in near[a])) for a in on}


def test_crowded_network_matches_sets(spark):
    """Few complaints, many officers on each, and officers whose numbers lie far apart."""
    draw = random.Random(5)
    officers = [k * 9_001 for k in range(40)]
    rows = [(f"c{c}", u, draw.random() < 0.3) for c in range(12) for u in draw.sample(officers, draw.choice([1, 2, 3, 30]))]
    found = network_jobs.co_accused(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in found.collect()} == plain(rows)


def test_nobody_accused(spark):
    assert network_jobs.co_accused(spark.createDataFrame([], SCHEMA)).isEmpty()
