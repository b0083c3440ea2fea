"""Stored tables stay readable, unreadable ones are errors, and results do not depend on the cluster's settings."""

from __future__ import annotations

import os

import pytest

from riskframe.operators.ranking import balanced_folds
from riskframe.plans.storage import read_if_written, write_and_read
from riskframe.streaming.upserts import KeyedTable


def test_a_held_table_survives_the_next_run(spark):
    held = write_and_read(spark, spark.range(5), "held")
    write_and_read(spark, spark.range(9), "held")
    assert held.count() == 5


def test_only_a_missing_commit_log_counts_as_empty(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    assert table.commits().isEmpty() and table.current() is None
    table.merge(spark.range(3), "s", 0)
    table.merge(spark.range(2, 4), "s", 1)
    table.merge(spark.range(100), "s", 1)
    assert sorted(r.batch_id for r in table.commits().collect()) == [0, 1]
    assert sorted(r.id for r in table.current().collect()) == [0, 1, 2, 3]
    written = sorted(os.listdir(tmp_path / "rows"))
    # corrupted on purpose
    for name in os.listdir(tmp_path / "_commits"):
        if name.endswith(".parquet"):
            (tmp_path / "_commits" / name).write_bytes(b"no parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        table.merge(spark.range(1), "s", 2)
    assert sorted(os.listdir(tmp_path / "rows")) == written


def test_read_if_written(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "empty").mkdir()
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        read_if_written(spark, str(tmp_path / "empty"))


def test_folds_do_not_depend_on_shuffle_partitions(spark):
    rows = spark.range(300).selectExpr("id AS UID", "id % 3 = 0 AS label")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for partitions in ("8", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append({r.UID: r.fold for r in balanced_folds(rows, "label").collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
