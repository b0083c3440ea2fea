"""Jobs over complaints and their accused officers.

Each job takes the session and the folder of the raw sources and returns a lazy
DataFrame. ``*_SQL`` constants restate the result in DuckDB SQL over the raw tables;
the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.rules import COMPLAINT_BINS, complaint_bin
from riskframe.operators import blocks
from riskframe.operators.spread import join_spread
from riskframe.operators.parties import party_rows, with_party_flags
from riskframe.periods import DEFAULT_WINDOW, StudyWindow
from riskframe.plans import sql_parts as q
from riskframe.plans.storage import write_table
from riskframe.sources import Sources

W = DEFAULT_WINDOW


def _t1_rows(src: Sources, window: StudyWindow, keep_unaccused: bool = False) -> DataFrame:
    return party_rows(src.complaints, src.complaints_accused, window.t1, keep_unaccused=keep_unaccused)


def incidents_in_period(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Accused rows of observation-period complaints; a complaint without accused gives one null-UID row."""
    src = Sources(spark, source_dir)
    return _t1_rows(src, window, keep_unaccused=True).select(
        "cr_id", "UID", "incident_date", "complaint_category", "final_outcome"
    )


INCIDENTS_IN_PERIOD_SQL = f"""
SELECT c.cr_id, a.UID, c.incident_date, a.complaint_category, a.final_outcome
FROM ({q.complaints_once(2012, 2014)}) c LEFT JOIN complaints_accused a USING (cr_id)
"""


def complaint_bins(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Each observation-period party row (null-UID rows of unaccused complaints included) with its bin."""
    src = Sources(spark, source_dir)
    rows = _t1_rows(src, window, keep_unaccused=True)
    return rows.select(
        "cr_id", "UID", "complaint_category", complaint_bin("complaint_category").alias("bin")
    )


COMPLAINT_BINS_SQL = f"""
SELECT c.cr_id, a.UID, a.complaint_category, {q.BIN} AS bin
FROM ({q.complaints_once(2012, 2014)}) c LEFT JOIN complaints_accused a USING (cr_id)
"""


def suspension_days(
    spark: SparkSession, source_dir: str, window: StudyWindow = W, write_quarantine: bool = True
) -> DataFrame:
    """Suspension length of each observation-period party row; unreadable lengths are quarantined."""
    src = Sources(spark, source_dir)
    rows = with_party_flags(_t1_rows(src, window)).where(F.col("UID").isNotNull())
    out = rows.select("cr_id", "UID", "final_outcome", "days")
    if write_quarantine:
        bad = out.where(F.col("days").isNull()).select("cr_id", "UID", "final_outcome")
        write_table(spark, bad, "quarantine", "suspension_days", window.label)
    return out


SUSPENSION_DAYS_SQL = f"""
SELECT cr_id, UID, final_outcome, days FROM ({q.party_rows(2012, 2014)}) WHERE UID IS NOT NULL
"""


def discipline_counts(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Per officer: sustained observation-period rows and total readable suspension days."""
    src = Sources(spark, source_dir)
    block = blocks.complaint_block(with_party_flags(_t1_rows(src, window)), bins=())
    return block.select("UID", "count_sustained", "suspension_days_total")


DISCIPLINE_COUNTS_SQL = f"""
SELECT UID, count(*) FILTER (WHERE sustained) AS count_sustained,
       CAST(coalesce(sum(days), 0) AS BIGINT) AS suspension_days_total
FROM ({q.party_rows(2012, 2014)}) WHERE UID IS NOT NULL GROUP BY UID
"""


def complaint_bin_counts(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Per officer: observation-period party rows in each complaint bin, one column per bin.

    The bins are a fixed list, so this is one hash aggregation with a conditional count per
    bin (partial counts are combined map-side before the shuffle on UID).
    """
    src = Sources(spark, source_dir)
    block = blocks.complaint_block(with_party_flags(_t1_rows(src, window)))
    return block.select("UID", *[F.col(f"`{b}`") for b in COMPLAINT_BINS])


COMPLAINT_BIN_COUNTS_SQL = (
    "SELECT UID, "
    + ", ".join(f"count(*) FILTER (WHERE bin = '{b}') AS \"{b}\"" for b in COMPLAINT_BINS)
    + f" FROM ({q.party_rows(2012, 2014)}) WHERE UID IS NOT NULL GROUP BY UID"
)


def check_discipline(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Officers with observation-period suspension days but no sustained row (empty = check passes)."""
    src = Sources(spark, source_dir)
    block = blocks.complaint_block(with_party_flags(_t1_rows(src, window)), bins=())
    return blocks.discipline_violations(block)


CHECK_DISCIPLINE_SQL = f"""
SELECT UID, suspension_days_total, count_sustained FROM ({DISCIPLINE_COUNTS_SQL})
WHERE suspension_days_total > 0 AND count_sustained = 0
"""


def _t2_flagged(src: Sources, window: StudyWindow) -> DataFrame:
    rows = party_rows(src.complaints, src.complaints_accused, window.t2)
    return with_party_flags(rows)


def target_severe(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Per officer accused in the target period: had a severe complaint there."""
    src = Sources(spark, source_dir)
    return blocks.severe_label(_t2_flagged(src, window))


TARGET_SEVERE_SQL = f"""
SELECT UID, bool_or(sustained OR bin <> 'Other/Unknown') AS severe_complaint
FROM ({q.party_rows(2015, 2015)}) WHERE UID IS NOT NULL GROUP BY UID
"""


def target_flags_rows(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Each target-period party row with its officer's five target tests.

    The tests are computed per officer first (a partial aggregation that tolerates a hot
    officer) and joined back on UID, a hot officer's rows in several tasks; null-UID rows get all-false tests.
    """
    src = Sources(spark, source_dir)
    rows = _t2_flagged(src, window)
    flags = blocks.target_flags(rows)
    joined = join_spread(rows.select("cr_id", "UID", "bin"), flags, "UID", "cr_id")
    return joined.select(
        "cr_id",
        "UID",
        "bin",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in blocks.TARGET_TESTS],
    )


TARGET_FLAGS_ROWS_SQL = f"""
WITH r AS ({q.party_rows(2015, 2015)}),
f AS (
  SELECT UID, bool_or(sustained) AS target_sustained,
         bool_or(bin LIKE 'Use of Force%') AS target_use_of_force,
         bool_or(bin = 'Racial/Ethnic') AS target_racial,
         bool_or(bin = 'Officer Drug Use/Possession') AS target_drug,
         bool_or(bin = 'Non-Violent Civilian Contact') AS target_nonviolent
  FROM r WHERE UID IS NOT NULL GROUP BY UID)
SELECT r.cr_id, r.UID, r.bin,
       coalesce(f.target_sustained, false) AS target_sustained,
       coalesce(f.target_use_of_force, false) AS target_use_of_force,
       coalesce(f.target_racial, false) AS target_racial,
       coalesce(f.target_drug, false) AS target_drug,
       coalesce(f.target_nonviolent, false) AS target_nonviolent
FROM r LEFT JOIN f ON r.UID = f.UID
"""


def complaint_category_counts(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Observation-period party rows per exact complaint category, most frequent first."""
    src = Sources(spark, source_dir)
    return (
        _t1_rows(src, window)
        .where(F.col("complaint_category").isNotNull())
        .groupBy("complaint_category")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), "complaint_category")
    )


COMPLAINT_CATEGORY_COUNTS_SQL = f"""
SELECT complaint_category, count(*) AS rows FROM ({q.party_rows(2012, 2014)})
WHERE complaint_category IS NOT NULL GROUP BY complaint_category
"""


def top_final_outcomes(spark: SparkSession, source_dir: str, window: StudyWindow = W, k: int = 5) -> DataFrame:
    """The k most frequent final outcomes of observation-period party rows (ties by text)."""
    src = Sources(spark, source_dir)
    counts = (
        _t1_rows(src, window)
        .where(F.col("final_outcome").isNotNull())
        .groupBy("final_outcome")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    top = counts.orderBy(F.desc("rows"), "final_outcome").limit(k)
    order = Window.orderBy(F.desc("rows"), "final_outcome")
    return top.select(F.row_number().over(order).alias("rank"), "final_outcome", "rows")


TOP_FINAL_OUTCOMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, final_outcome) AS INTEGER) AS rank, final_outcome, rows
FROM (SELECT final_outcome, count(*) AS rows FROM ({q.party_rows(2012, 2014)})
      WHERE final_outcome IS NOT NULL GROUP BY final_outcome)
ORDER BY rows DESC, final_outcome LIMIT 5
"""


def sustained_outcome_counts(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Rows per exact final outcome among sustained observation-period party rows."""
    src = Sources(spark, source_dir)
    return (
        with_party_flags(_t1_rows(src, window))
        .where(F.col("sustained"))
        .groupBy("final_outcome")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


SUSTAINED_OUTCOME_COUNTS_SQL = f"""
SELECT final_outcome, count(*) AS rows FROM ({q.party_rows(2012, 2014)}) WHERE sustained GROUP BY final_outcome
"""


def bins_by_victim_race(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Cross-tab of (party row x victim row) pairs by complaint bin and victim race.

    Party rows are counted per (complaint, bin) and victims per (complaint, race) before
    the join, so the pairs themselves are never materialised.
    """
    src = Sources(spark, source_dir)
    rows = with_party_flags(_t1_rows(src, window))
    acc = rows.groupBy("cr_id", "bin").agg(F.count(F.lit(1)).alias("a"))
    vic = (
        src.complaints_victims.where(F.col("race").isNotNull())
        .groupBy("cr_id", "race")
        .agg(F.count(F.lit(1)).alias("v"))
    )
    return (
        acc.join(vic, "cr_id")
        .groupBy("bin", "race")
        .agg(F.sum(F.col("a") * F.col("v")).alias("pairs"))
    )


BINS_BY_VICTIM_RACE_SQL = f"""
SELECT r.bin, v.race, count(*) AS pairs
FROM ({q.party_rows(2012, 2014)}) r JOIN complaints_victims v USING (cr_id)
WHERE v.race IS NOT NULL GROUP BY r.bin, v.race
"""


def _victim_shares(spark: SparkSession, source_dir: str, window: StudyWindow, demographic: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return blocks.victim_shares(_t1_rows(src, window), src.complaints_victims, demographic)


def victim_share_race(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Per (officer, victim race): observation-period complaint-victim pairs and their share."""
    return _victim_shares(spark, source_dir, window, "race")


def victim_share_gender(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Per (officer, victim gender): observation-period complaint-victim pairs and their share."""
    return _victim_shares(spark, source_dir, window, "gender")


def _victim_share_sql(demo: str) -> str:
    return f"""
WITH p AS (
  SELECT r.UID, v.{demo} AS {demo}, count(*) AS pairs
  FROM ({q.party_rows(2012, 2014)}) r JOIN complaints_victims v USING (cr_id)
  WHERE r.UID IS NOT NULL AND v.{demo} IS NOT NULL GROUP BY r.UID, v.{demo})
SELECT UID, {demo}, pairs, pairs / sum(pairs) OVER (PARTITION BY UID) AS share FROM p
"""


VICTIM_SHARE_RACE_SQL = _victim_share_sql("race")
VICTIM_SHARE_GENDER_SQL = _victim_share_sql("gender")


def victim_share_rows(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Each observation-period party row (non-null UID) repeated once per victim race share of its officer."""
    src = Sources(spark, source_dir)
    rows = _t1_rows(src, window)
    shares = blocks.victim_shares(rows, src.complaints_victims, "race")
    named = rows.where(F.col("UID").isNotNull()).select("cr_id", "UID")
    return join_spread(named, shares.select("UID", "race", "share"), "UID", "cr_id", "inner").select("cr_id", "UID", "race", "share")


VICTIM_SHARE_ROWS_SQL = f"""
WITH s AS ({VICTIM_SHARE_RACE_SQL})
SELECT r.cr_id, r.UID, s.race, s.share
FROM ({q.party_rows(2012, 2014)}) r JOIN s ON r.UID = s.UID
"""


def officer_filed_count(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Per officer: matches of its observation-period party rows with officer-filed complaint rows."""
    src = Sources(spark, source_dir)
    return blocks.officer_filed_block(_t1_rows(src, window), src.officer_filed_complaints)


OFFICER_FILED_COUNT_SQL = f"""
SELECT r.UID, count(*) AS officer_filed_complaints
FROM ({q.party_rows(2012, 2014)}) r JOIN officer_filed_complaints o USING (cr_id)
WHERE r.UID IS NOT NULL GROUP BY r.UID
"""


def incident_counts_by_officer_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per officer and incident year over the whole history: party rows and distinct complaints."""
    src = Sources(spark, source_dir)
    rows = party_rows(src.complaints, src.complaints_accused, accused_columns=("UID",))
    return (
        rows.where(F.col("UID").isNotNull())
        .groupBy("UID", F.year("incident_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("complaints"),
            F.count_distinct("cr_id").alias("distinct_complaints"),
        )
    )


INCIDENT_COUNTS_BY_OFFICER_YEAR_SQL = f"""
SELECT a.UID, CAST(year(c.incident_date) AS INTEGER) AS year, count(*) AS complaints,
       count(DISTINCT a.cr_id) AS distinct_complaints
FROM ({q.COMPLAINTS_DATED}) c JOIN complaints_accused a USING (cr_id)
WHERE a.UID IS NOT NULL GROUP BY a.UID, year(c.incident_date)
"""


def approx_officers_per_year(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per incident year: HyperLogLog estimate of distinct accused officers, exact distinct complaints."""
    src = Sources(spark, source_dir)
    rows = party_rows(src.complaints, src.complaints_accused, accused_columns=("UID",))
    rows = rows.where(F.col("UID").isNotNull()).withColumn("year", F.year("incident_date"))
    # apart from each other: in one aggregation Spark would keep a sketch for every complaint
    officers = rows.groupBy("year").agg(F.approx_count_distinct("UID", rsd).alias("officers"))
    complaints = rows.groupBy(F.col("year").alias("complaint_year")).agg(F.count_distinct("cr_id").alias("complaints"))
    return officers.join(complaints, F.col("year").eqNullSafe(F.col("complaint_year"))).drop("complaint_year")


APPROX_OFFICERS_PER_YEAR_SQL = f"""
SELECT CAST(year(c.incident_date) AS INTEGER) AS year, count(DISTINCT a.UID) AS officers,
       count(DISTINCT a.cr_id) AS complaints
FROM ({q.COMPLAINTS_DATED}) c JOIN complaints_accused a USING (cr_id)
WHERE a.UID IS NOT NULL GROUP BY year(c.incident_date)
"""


def approx_top_accused(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k officers with the most accused rows over the whole history.

    Counts are exact (a map-side combined count per UID, well inside the allowed error)
    and the top k is taken per partition before the final merge.
    """
    src = Sources(spark, source_dir)
    counts = (
        src.complaints_accused.where(F.col("UID").isNotNull())
        .groupBy("UID")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.orderBy(F.desc("rows"), "UID").limit(k)


APPROX_TOP_ACCUSED_SQL = """
SELECT UID, count(*) AS rows FROM complaints_accused WHERE UID IS NOT NULL
GROUP BY UID ORDER BY rows DESC, UID LIMIT 20
"""
