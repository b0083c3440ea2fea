"""Physical plan checks of the flagship feature table."""

from __future__ import annotations

import io
import os
from collections import Counter
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from riskframe.operators.spread import join_spread
from riskframe.plans.features import build_features
from riskframe.sources import Sources


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_feature_plan_is_jvm_only_and_pushes_period_filters(spark, data_root):
    ff = build_features(Sources(spark, os.path.join(data_root, "sf0.001")), race_values=["BLACK"], gender_values=["MALE"])
    plan = _plan(ff.df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "GreaterThanOrEqual(incident_date,2012-01-01)" in plan
    assert "LessThanOrEqual(incident_date,2014-12-31)" in plan
    assert "EqualTo(person,Member Action)" in plan
    assert "ReusedExchange" in plan or "AdaptiveSparkPlan" in plan
    scans = [line for line in plan.splitlines() if line.startswith("Location")]
    assert [sum(f"/{name}.parquet" in line for line in scans) for name in ("complaints", "complaints_accused", "complaints_victims")] == [1, 1, 1]


def test_a_hot_key_is_dealt_over_tasks(spark):
    # a third of the rows has one key and a third has none
    rows = spark.range(9000).selectExpr("id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k")
    facts = spark.range(9000).selectExpr("id AS k", "id * 2 AS twice")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined = join_spread(rows, facts, "k", "id").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert len(joined) == 9000 and all(r.twice == (None if r.k is None else 2 * r.k) for r in joined)
    assert max(Counter(r.task for r in joined).values()) < 3000
