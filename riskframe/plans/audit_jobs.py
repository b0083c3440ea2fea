"""Audits of single incidents: alerts of the early-warning rule day by day, and force that was never reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.dates import parse_date_text
from riskframe.functions.rules import COMPLAINT_BIN_DEFAULT, USE_OF_FORCE_BINS
from riskframe.operators.parties import party_rows, with_party_flags
from riskframe.plans import sql_parts as q
from riskframe.plans.officer_jobs import rule_flag_expr
from riskframe.sources import Sources

#: Days that the rule looks back, and that an alert looks ahead.
DAYS = 365


def early_warning_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each unbroken run of days on which the early-warning rule, over the last 365 days, flags an officer.

    One row per run: its first and last day, the sustained and force complaints that raised it, and whether a
    severe complaint followed within 365 days; null where the complaints end before that is known. A complaint
    counts once for an officer, however many rows name them.
    """
    src = Sources(spark, source_dir)
    rows = with_party_flags(party_rows(src.complaints, src.complaints_accused)).where(F.col("UID").isNotNull())
    force, severe = F.col("bin").isin(*USE_OF_FORCE_BINS), F.col("sustained") | (F.col("bin") != COMPLAINT_BIN_DEFAULT)
    complaints = rows.groupBy("UID", "cr_id", F.col("incident_date").alias("day")).agg(
        F.bool_or("sustained").cast("int").alias("s"), F.bool_or(force).cast("int").alias("f"), F.bool_or(severe).alias("severe")
    )
    # a complaint begins to count on its day and ceases DAYS later; an officer has few such days, whatever their complaints
    ends = F.array(
        F.struct("day", "s", "f", "severe"),
        F.struct(F.date_add("day", DAYS).alias("day"), (-F.col("s")).alias("s"), (-F.col("f")).alias("f"), F.lit(False).alias("severe")),
    )
    changes = complaints.select("UID", F.explode(ends).alias("change")).select("UID", "change.*").groupBy("UID", "day").agg(
        F.sum("s").alias("s"), F.sum("f").alias("f"), F.bool_or("severe").alias("severe")
    )
    by_day = Window.partitionBy("UID").orderBy("day")
    after = by_day.rowsBetween(1, Window.unboundedFollowing)
    states = changes.select(
        "UID",
        "day",
        F.sum("s").over(by_day).alias("count_sustained"),
        F.sum("f").over(by_day).alias("force_complaints"),
        F.lead("day").over(by_day).alias("until"),
        F.min(F.when(F.col("severe"), F.col("day"))).over(after).alias("next_severe"),
    ).withColumn("alert", rule_flag_expr())
    begins = F.col("alert") & ~F.coalesce(F.lag("alert").over(by_day), F.lit(False))
    alerts = states.withColumn("run", F.sum(begins.cast("int")).over(by_day)).where("alert")
    first = F.min_by(F.struct("count_sustained", "force_complaints", "next_severe"), "day")
    runs = alerts.groupBy("UID", "run").agg(F.min("day").alias("first_day"), F.date_sub(F.max("until"), 1).alias("last_day"), first.alias("first"))
    latest = src.complaints.agg(F.max(parse_date_text("incident_date")).alias("latest"))  # one row
    horizon = F.date_add("first_day", DAYS)
    return runs.crossJoin(F.broadcast(latest)).select(
        "UID",
        "first_day",
        "last_day",
        "first.count_sustained",
        "first.force_complaints",
        F.when(F.col("first.next_severe") <= horizon, True).when(F.col("latest") >= horizon, False).alias("severe_followed"),
    )


#: Looks at every officer on every day.
EARLY_WARNING_ALERTS_SQL = f"""
WITH c AS (
  SELECT a.UID, c.cr_id, c.incident_date AS day, bool_or({q.SUSTAINED}) AS s,
         bool_or({q.BIN} IN ('Use of Force - Weapon', 'Use of Force - No Weapon')) AS f,
         bool_or({q.SUSTAINED} OR {q.BIN} <> 'Other/Unknown') AS severe
  FROM ({q.COMPLAINTS_DATED}) c JOIN complaints_accused a USING (cr_id) WHERE a.UID IS NOT NULL GROUP BY ALL),
d AS (
  SELECT UID, CAST(unnest(generate_series(day, day + 364, INTERVAL 1 DAY)) AS DATE) AS day, s, f FROM c),
alert AS (
  SELECT UID, day, count(*) FILTER (s) AS count_sustained, count(*) FILTER (f) AS force_complaints
  FROM d GROUP BY UID, day HAVING count(*) FILTER (s) >= 2 OR count(*) FILTER (f) >= 3),
run AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY UID ORDER BY day) AS INTEGER) AS island FROM alert),
r AS (
  SELECT UID, min(day) AS first_day, max(day) AS last_day, arg_min(count_sustained, day) AS count_sustained,
         arg_min(force_complaints, day) AS force_complaints FROM run GROUP BY UID, island)
SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM c WHERE c.UID = r.UID AND c.severe AND c.day > r.first_day AND c.day <= r.first_day + 365) THEN true
                 WHEN (SELECT max({q.valid_date('incident_date')}) FROM complaints) >= r.first_day + 365 THEN false END AS severe_followed
FROM r
"""


def force_without_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each use-of-force complaint against an officer, with the number of force reports that name them on that day.

    Only incidents between the first and the last report count, as others cannot have one. A complaint with 0
    reports is force that was never reported.
    """
    src = Sources(spark, source_dir)
    reports = src.trr_main.select("trr_id", parse_date_text("trr_date").alias("incident_date")).where(F.col("incident_date").isNotNull())
    span = reports.agg(F.min("incident_date").alias("first"), F.max("incident_date").alias("last"))  # one row
    rows = with_party_flags(party_rows(src.complaints, src.complaints_accused))
    accused = rows.where(F.col("UID").isNotNull() & F.col("bin").isin(*USE_OF_FORCE_BINS)).select("cr_id", "UID", "incident_date").distinct()
    within = accused.crossJoin(F.broadcast(span)).where(F.col("incident_date").between(F.col("first"), F.col("last")))
    named = src.trr_officers.where(F.col("UID").isNotNull()).select("trr_id", "UID").join(reports, "trr_id").distinct()
    by_day = named.groupBy("UID", "incident_date").agg(F.count("*").alias("reports"))
    return within.join(by_day, ["UID", "incident_date"], "left").select("cr_id", "UID", "incident_date", F.coalesce("reports", F.lit(0)).alias("reports"))


FORCE_WITHOUT_REPORT_SQL = f"""
WITH t AS (SELECT trr_id, {q.valid_date('trr_date')} AS day FROM trr_main)
SELECT DISTINCT c.cr_id, a.UID, c.incident_date,
       (SELECT count(DISTINCT t.trr_id) FROM t JOIN trr_officers o ON o.trr_id = t.trr_id
        WHERE t.day = c.incident_date AND o.UID = a.UID) AS reports
FROM ({q.COMPLAINTS_DATED}) c JOIN complaints_accused a USING (cr_id)
WHERE a.UID IS NOT NULL AND {q.BIN} IN ('Use of Force - Weapon', 'Use of Force - No Weapon')
  AND c.incident_date BETWEEN (SELECT min(day) FROM t) AND (SELECT max(day) FROM t)
"""
