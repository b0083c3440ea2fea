"""Streaming aggregates, incremental upserts and the rolling-window feature table."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskframe.periods import StudyWindow
from riskframe.plans.features import build_features, source_tag
from riskframe.plans.sliding import sliding_window_features
from riskframe.sources import SCHEMAS, Sources
from riskframe.streaming import streams, upserts

from .conftest import assert_same_rows, duck_for, duck_rows, rows_of

STREAMS = [
    (streams.complaints_stream_monthly, streams.COMPLAINTS_STREAM_MONTHLY_SQL),
    (streams.accused_stream_officer_totals, streams.ACCUSED_STREAM_OFFICER_TOTALS_SQL),
    (streams.trr_stream_daily, streams.TRR_STREAM_DAILY_SQL),
    (upserts.complaints_upsert, upserts.COMPLAINTS_UPSERT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", STREAMS, ids=[c[0].__name__ for c in STREAMS])
def test_stream_final_result_and_restart(spark, data_root, folder, job, sql):
    src = os.path.join(data_root, folder)
    first = rows_of(job(spark, src))
    assert_same_rows(first, duck_rows(duck_for(src), sql), job.__name__)
    assert_same_rows(rows_of(job(spark, src)), first, "after restart")


@pytest.mark.parametrize("job,source,row,streams_of_job", [
    (streams.trr_stream_daily, "trr_main", {"trr_id": 1, "trr_date": "2014-01-01"}, ["trr_daily"]),
    (streams.accused_stream_officer_totals, "complaints_accused", {"cr_id": "1", "UID": 7}, ["accused_rows", "accused_pairs"]),
    (streams.complaints_stream_monthly, "complaints", {"cr_id": "1", "incident_date": "2014-01-01"}, ["complaints_monthly"]),
])
def test_small_files_share_a_batch(spark, job, source, row, streams_of_job):
    # The same invented row arrives in three files.
    root = tempfile.mkdtemp(prefix="riskframe-stream-")
    rows = spark.createDataFrame([tuple(row.get(f.name) for f in SCHEMAS[source].fields)], SCHEMAS[source])
    for _ in range(3):
        rows.write.mode("append").parquet(os.path.join(root, f"{source}.parquet"))
    assert job(spark, root).collect()[0][1] == 1
    for name in streams_of_job:
        done = os.listdir(os.path.join(streams.stream_checkpoint(spark, name, source_tag(root)), "commits"))
        assert [f for f in done if f.isdigit()] == ["0"]


def _complaint_batch(spark, folder, rows):
    data = [tuple(r.get(f.name) for f in SCHEMAS["complaints"].fields) for r in rows]
    spark.createDataFrame(data, SCHEMAS["complaints"]).coalesce(1).write.mode("append").parquet(folder)


def test_upsert_batches_replay_and_late_rows(spark):
    # Invented complaint rows arriving in three files; the third repeats a complaint of the first.
    root = tempfile.mkdtemp(prefix="riskframe-upsert-")
    landing = os.path.join(root, "complaints.parquet")
    base = {"cv": 1, "complaint_date": "2014-01-01", "beat": "1", "location": "x", "full_address": "a"}
    _complaint_batch(spark, landing, [dict(base, cr_id="1", incident_date="2013-01-01"),
                                      dict(base, cr_id="2", incident_date="0000-00-00")])
    out = {r["cr_id"]: r for r in upserts.complaints_upsert(spark, root).collect()}
    assert set(out) == {"1", "2"} and out["2"]["incident_date"] is None
    _complaint_batch(spark, landing, [dict(base, cr_id="3", incident_date="2009-01-01", complaint_date="2014-06-01")])
    _complaint_batch(spark, landing, [dict(base, cr_id="1", incident_date="2013-01-01")])
    out = upserts.complaints_upsert(spark, root)
    assert sorted(r["cr_id"] for r in out.collect()) == ["1", "2", "3"]
    again = upserts.complaints_upsert(spark, root)
    assert sorted(rows_of(again)) == sorted(rows_of(out))


def test_upsert_with_a_new_checkpoint_loses_nothing(spark):
    # Invented complaint rows
    root = tempfile.mkdtemp(prefix="riskframe-upsert-")
    landing = os.path.join(root, "complaints.parquet")
    for cr_id in "ab":
        _complaint_batch(spark, landing, [{"cr_id": cr_id, "cv": 1, "incident_date": "2013-01-01", "beat": "old"}])
    upserts.complaints_upsert(spark, root)
    _complaint_batch(spark, landing, [{"cr_id": "c", "cv": 1}, {"cr_id": "a", "cv": 2, "incident_date": "2013-01-01", "beat": "new"}])
    out = upserts.complaints_upsert(spark, root, files_per_batch=1, checkpoint=os.path.join(root, "anew"))
    assert {r.cr_id: r.beat for r in out.collect()} == {"a": "new", "b": "old", "c": None}


def test_a_batch_rewrites_only_its_buckets(spark):
    table = upserts.KeyedTable(spark, tempfile.mkdtemp(prefix="riskframe-table-") + "/t", "k")
    assert table.current() is None
    table.merge(spark.range(200).selectExpr("string(id) AS k", "1 AS v"), "s", 0)
    table.merge(spark.createDataFrame([("7", 2), ("new", 2)], "k string, v int"), "s", 1)
    table.merge(spark.createDataFrame([("8", 3)], "k string, v int"), "s", 1)  # a replay
    table.merge(spark.createDataFrame([], "k string, v int"), "s", 2)
    rows = {r.k: r.v for r in table.current().collect()}
    assert len(rows) == 201 and {k for k, v in rows.items() if v != 1} == {"7", "new"}
    sizes = {r.batch_id: len(r.buckets) for r in table.commits().collect()}
    assert sizes[0] > 50 and sizes[1] <= 2 and sizes[2] == 0


def test_many_batches_rewrite_few_rows(spark):
    root = tempfile.mkdtemp(prefix="riskframe-table-") + "/t"
    table = upserts.KeyedTable(spark, root, "k")
    for n in range(12):
        rows = spark.range(300 * n, 300 * n + 300).selectExpr("string(id) AS k", f"{n} AS v")
        table.merge(rows.union(spark.createDataFrame([("same", n)], "k string, v int")), "s", n)
    found = {r.k: r.v for r in table.current().collect()}
    assert len(found) == 3601 and found.pop("same") == 11 and all(v == int(k) // 300 for k, v in found.items())
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{root}/rows").count() < 14_000  # 23,000 if each batch rewrote all rows before it


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_windows_equal_single_window_tables(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    all_windows = sliding_window_features(spark, src).cache()
    for start in (2003, 2012, 2014):
        w = StudyWindow(start, start + 2, start + 3, start + 3)
        one = build_features(Sources(spark, src), w).df
        part = all_windows.where(F.col("obs_first") == start).drop("obs_first", "obs_last", "target_first", "target_last")
        assert part.columns == one.columns
        assert_same_rows(rows_of(part), rows_of(one), f"window {start}")


def test_feature_table_upsert_replaces_one_window(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    upserts.feature_table_upsert(spark, src, StudyWindow(2012, 2014, 2015, 2015))
    both = upserts.feature_table_upsert(spark, src, StudyWindow(2011, 2013, 2014, 2014))
    first_counts = {r["window"]: r["count"] for r in both.groupBy("window").count().collect()}
    again = upserts.feature_table_upsert(spark, src, StudyWindow(2011, 2013, 2014, 2014))
    counts = {r["window"]: r["count"] for r in again.groupBy("window").count().collect()}
    assert set(counts) == {"2012-2014_2015-2015", "2011-2013_2014-2014"}
    assert counts == first_counts
    keys = again.select("UID", "window")
    assert keys.count() == keys.distinct().count()
