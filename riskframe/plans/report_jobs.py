"""Jobs over use-of-force reports (TRR): report counts, action bins and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.dates import date_text_in_years
from riskframe.functions.rules import ACTION_COMBOS
from riskframe.operators import blocks
from riskframe.operators.spine import population
from riskframe.periods import DEFAULT_WINDOW, StudyWindow
from riskframe.plans import sql_parts as q
from riskframe.sources import Sources

W = DEFAULT_WINDOW


def report_counts(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Per officer: observation-period (report, officer row) matches."""
    src = Sources(spark, source_dir)
    return blocks.report_count_block(src.trr_main, src.trr_officers, *window.t1)


REPORT_COUNTS_SQL = f"""
SELECT o.UID, count(*) AS trr_total FROM ({q.t1_reports(2012, 2014)}) r
JOIN trr_officers o USING (trr_id) WHERE o.UID IS NOT NULL GROUP BY o.UID
"""


def describe_trr_total(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max of trr_total."""
    t = report_counts(spark, source_dir, window).select("trr_total")
    pct = F.percentile("trr_total", [0.25, 0.5, 0.75])
    stats = t.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("trr_total").alias("mean"),
        F.stddev_samp("trr_total").alias("std"),
        F.min("trr_total").alias("min"),
        pct.alias("q"),
        F.max("trr_total").alias("max"),
    )
    return stats.select(
        "count", "mean", "std", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        "max",
    )


DESCRIBE_TRR_TOTAL_SQL = f"""
SELECT count(*) AS count, avg(trr_total) AS mean, stddev_samp(trr_total) AS std, min(trr_total) AS min,
       quantile_cont(trr_total, 0.25) AS p25, quantile_cont(trr_total, 0.5) AS p50,
       quantile_cont(trr_total, 0.75) AS p75, max(trr_total) AS max
FROM ({REPORT_COUNTS_SQL})
"""


def action_bins(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Every (officer row, member action) pair of an observation-period report, with its bins."""
    src = Sources(spark, source_dir)
    pairs = blocks.action_pairs(src.trr_main, src.trr_officers, src.trr_actions, *window.t1)
    return pairs.select("trr_id", "UID", "resistance_type", "force_type", "resistance_bin", "force_bin", "combo")


_PAIRS_SQL = f"""
SELECT o.trr_id, o.UID, a.resistance_type, a.force_type,
       {q.RESISTANCE_BIN} AS resistance_bin, {q.FORCE_BIN} AS force_bin,
       {q.RESISTANCE_BIN} || ' - ' || {q.FORCE_BIN} AS combo
FROM ({q.t1_reports(2012, 2014)}) r JOIN trr_officers o USING (trr_id)
JOIN trr_actions a ON a.trr_id = o.trr_id
WHERE a.person = 'Member Action'
"""
ACTION_BINS_SQL = _PAIRS_SQL


def action_columns_sum(
    spark: SparkSession, source_dir: str, window: StudyWindow = W, word: str = "Firearm"
) -> DataFrame:
    """Per officer with an action pair: pairs whose combination name contains ``word``."""
    src = Sources(spark, source_dir)
    counts = blocks.action_combo_counts(src.trr_main, src.trr_officers, src.trr_actions, *window.t1)
    hit = F.when(F.col("combo").contains(word), F.col("pairs")).otherwise(F.lit(0))
    return counts.groupBy("UID").agg(F.sum(hit).cast("long").alias("total"))


ACTION_COLUMNS_SUM_SQL = f"""
SELECT UID, count(*) FILTER (WHERE contains(combo, 'Firearm')) AS total
FROM ({_PAIRS_SQL}) WHERE UID IS NOT NULL GROUP BY UID
"""


def action_combo_columns(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Per officer with an action pair: one count column per resistance x force combination.

    Pairs are never materialised: actions are counted per (report, combination) and officer
    rows per (report, officer) before the join, so a report with many officers and many
    actions costs one row per combination, not the product.
    """
    src = Sources(spark, source_dir)
    return blocks.action_block(src.trr_main, src.trr_officers, src.trr_actions, *window.t1)


ACTION_COMBO_COLUMNS_SQL = (
    "SELECT UID, "
    + ", ".join(f"count(*) FILTER (WHERE combo = '{c}') AS \"{c}\"" for c in ACTION_COMBOS)
    + f" FROM ({_PAIRS_SQL}) WHERE UID IS NOT NULL GROUP BY UID"
)


def _pairs_per_report_officer(src: Sources, window: StudyWindow) -> DataFrame:
    """Per (report, officer): number of member-action pairs (officer rows x member actions)."""
    acts = blocks.member_actions(src.trr_actions).groupBy("trr_id").agg(F.count(F.lit(1)).alias("n"))
    offs = (
        blocks.report_officers(src.trr_main, src.trr_officers, *window.t1)
        .where(F.col("UID").isNotNull())
        .groupBy("trr_id", "UID")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    return offs.join(acts, "trr_id").select("trr_id", "UID", (F.col("k") * F.col("n")).alias("pairs"))


def actions_per_report(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Pairs, distinct reports and officers among them, and pairs per report."""
    src = Sources(spark, source_dir)
    per = _pairs_per_report_officer(src, window)
    agg = per.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("pairs"),
        F.count_distinct("trr_id").alias("reports"),
        F.count_distinct("UID").alias("officers"),
    )
    return agg.select(
        "pairs", "reports", "officers",
        F.when(F.col("reports") > 0, F.col("pairs") / F.col("reports")).alias("actions_per_report"),
    )


ACTIONS_PER_REPORT_SQL = f"""
SELECT count(*) AS pairs, count(DISTINCT trr_id) AS reports, count(DISTINCT UID) AS officers,
       CASE WHEN count(DISTINCT trr_id) > 0 THEN count(*) / count(DISTINCT trr_id) END AS actions_per_report
FROM ({_PAIRS_SQL}) WHERE UID IS NOT NULL
"""


def report_coverage(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Share of the active population with at least one observation-period member-action pair."""
    src = Sources(spark, source_dir)
    pop = population(src.officer_profiles, src.complaints, src.complaints_accused, window).select("UID")
    with_pairs = _pairs_per_report_officer(src, window).select("UID")
    flagged = pop.join(with_pairs.distinct().withColumn("hit", F.lit(True)), "UID", "left")
    agg = flagged.agg(
        F.count(F.lit(1)).alias("population"),
        F.count_if(F.coalesce(F.col("hit"), F.lit(False))).alias("with_actions"),
    )
    return agg.select(
        "population", "with_actions",
        F.when(F.col("population") > 0, F.col("with_actions") / F.col("population")).alias("share"),
    )


REPORT_COVERAGE_SQL = f"""
WITH pop AS ({q.population(2012, 2015, 2015)}),
hit AS (SELECT DISTINCT UID FROM ({_PAIRS_SQL}) WHERE UID IS NOT NULL)
SELECT count(*) AS population, count(hit.UID) AS with_actions,
       CASE WHEN count(*) > 0 THEN count(hit.UID) / count(*) END AS share
FROM pop LEFT JOIN hit ON pop.UID = hit.UID
"""


def orphan_action_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report ids named by action rows but absent from the report table, with their action rows."""
    src = Sources(spark, source_dir)
    per_report = src.trr_actions.groupBy("trr_id").agg(F.count(F.lit(1)).alias("action_rows"))
    return per_report.join(src.trr_main.select("trr_id"), "trr_id", "left_anti")


ORPHAN_ACTION_REPORTS_SQL = """
SELECT trr_id, count(*) AS action_rows FROM trr_actions
WHERE trr_id NOT IN (SELECT trr_id FROM trr_main WHERE trr_id IS NOT NULL) GROUP BY trr_id
"""


def report_severity_counts(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Per officer, observation-period reports by the gravest member action in them, each report once.

    Counting reports and not actions keeps officers comparable who write up the same event in more or fewer
    lines. Reports without a graded member action are left out.
    """
    src = Sources(spark, source_dir)
    levels = (
        src.trr_actions.where((F.col("person") == "Member Action") & F.col("action_category").isNotNull())
        .groupBy("trr_id")
        .agg(F.max("action_category").cast("int").alias("level"))
    )
    reports = src.trr_main.where(date_text_in_years("trr_date", *window.t1)).select("trr_id").distinct()
    officers = src.trr_officers.where(F.col("UID").isNotNull()).select("trr_id", "UID").distinct()
    return (
        officers.join(reports, "trr_id").join(levels, "trr_id")
        .groupBy("UID", "level")
        .agg(F.count(F.lit(1)).alias("reports"))
    )


REPORT_SEVERITY_COUNTS_SQL = f"""
SELECT o.UID, CAST(l.level AS INTEGER) AS level, count(DISTINCT o.trr_id) AS reports
FROM ({q.t1_reports(2012, 2014)}) r JOIN trr_officers o USING (trr_id)
JOIN (SELECT trr_id, max(action_category) AS level FROM trr_actions WHERE person = 'Member Action' GROUP BY trr_id) l
  ON l.trr_id = o.trr_id
WHERE o.UID IS NOT NULL AND l.level IS NOT NULL GROUP BY o.UID, l.level
"""
