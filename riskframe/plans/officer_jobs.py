"""Jobs over officers: spine, population, profile nulls, money, salary and the early-warning rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.rules import USE_OF_FORCE_BINS
from riskframe.operators import blocks
from riskframe.operators.parties import party_rows, with_party_flags
from riskframe.operators.spine import population, spine_profiles, with_spine_attributes
from riskframe.periods import DEFAULT_WINDOW, StudyWindow
from riskframe.plans import sql_parts as q
from riskframe.plans.storage import write_table
from riskframe.sources import Sources

W = DEFAULT_WINDOW


def officer_spine(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Profiles of officers accused in t1 or t2 with male flag, start epoch seconds and rank."""
    src = Sources(spark, source_dir)
    spine = spine_profiles(src.officer_profiles, src.complaints, src.complaints_accused, window.t1, window.t2)
    return with_spine_attributes(spine).drop("resignation_date")


OFFICER_SPINE_SQL = f"""
SELECT p.UID, coalesce(p.gender = 'MALE', false) AS male,
       CAST(epoch({q.valid_date('p.start_date')}) AS BIGINT) AS start_date_timestamp,
       p.birth_year, p.race, coalesce(p.cleaned_rank, 'Unknown') AS cleaned_rank, p.current_unit
FROM officer_profiles p
WHERE p.UID IN (SELECT a.UID FROM ({q.complaints_once(2012, 2015)}) c JOIN complaints_accused a USING (cr_id)
                WHERE a.UID IS NOT NULL)
"""


def active_in_target(spark: SparkSession, source_dir: str, window: StudyWindow = W) -> DataFrame:
    """Spine officers still serving at the start of the target period."""
    src = Sources(spark, source_dir)
    return population(src.officer_profiles, src.complaints, src.complaints_accused, window).select(
        "UID", "resignation_date"
    )


ACTIVE_IN_TARGET_SQL = q.population(2012, 2015, 2015)


def null_profile_officers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of every officer-profile column (NaN numbers count as null), in one pass."""
    src = Sources(spark, source_dir)
    prof = src.officer_profiles
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for field in prof.schema.fields:
        c = F.col(field.name)
        is_null = c.isNull() | F.isnan(c) if field.dataType.typeName() in ("double", "float") else c.isNull()
        aggs.append(F.count_if(is_null).alias(field.name))
    wide = prof.agg(*aggs)
    long = wide.unpivot("__rows", [f.name for f in prof.schema.fields], "column", "nulls")
    return long.select("column", "nulls", F.col("__rows").alias("rows"))


def null_profile_sql(columns: list[str]) -> str:
    arms = " UNION ALL ".join(
        f"SELECT '{c}' AS column, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, count(*) AS rows "
        "FROM officer_profiles"
        for c in columns
    )
    return arms


NULL_PROFILE_OFFICERS_SQL = null_profile_sql(
    ["UID", "first_name", "last_name", "middle_initial", "gender", "race", "birth_year", "appointed_date",
     "start_date", "resignation_date", "current_rank", "cleaned_rank", "current_unit", "current_status",
     "profile_count"]
)


# ----------------------------------------------------------------------------- settlements


def settlement_amount_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every settlement row with its whole-dollar amount and whether it could be read."""
    src = Sources(spark, source_dir)
    return blocks.settlements_with_amount(src.settlements).select(
        "case_id", "UID", "settlement", "amount", "readable"
    )


_AMOUNT = (
    "(CASE WHEN regexp_full_match(replace(replace(settlement, '$', ''), ',', ''), '[+-]?[0-9]+') "
    "THEN TRY_CAST(replace(replace(settlement, '$', ''), ',', '') AS BIGINT) END)"
)
SETTLEMENT_AMOUNT_PARSE_SQL = f"""
SELECT case_id, UID, settlement, {_AMOUNT} AS amount, {_AMOUNT} IS NOT NULL AS readable FROM settlements
"""


def settlement_sum(
    spark: SparkSession, source_dir: str, window: StudyWindow = W, write_quarantine: bool = True
) -> DataFrame:
    """Per officer: total readable settlement money for observation-period incidents."""
    src = Sources(spark, source_dir)
    if write_quarantine:
        rows = blocks.settlement_rows_in_years(src.settlements, *window.t1)
        bad = rows.where(~F.col("readable")).drop("amount", "readable")
        write_table(spark, bad, "quarantine", "settlements", window.label)
    return blocks.settlement_block(src.settlements, *window.t1)


SETTLEMENT_SUM_SQL = f"""
SELECT UID, sum({_AMOUNT}) AS settlement FROM settlements
WHERE UID IS NOT NULL AND year({q.valid_date('incident_date')}) BETWEEN 2012 AND 2014 AND {_AMOUNT} IS NOT NULL
GROUP BY UID
"""


def approx_settlement_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per incident year: distinct cases and approximate median, p90 and p99 amount.

    ``percentile_approx`` keeps a bounded sketch per group, so a year with many cases
    never gathers all its amounts in one task; rank error is at most cases / accuracy.
    """
    from riskframe.functions.dates import parse_date_text

    src = Sources(spark, source_dir)
    s = blocks.settlements_with_amount(src.settlements)
    year = F.year(parse_date_text("incident_date"))
    cases = (
        s.where(F.col("readable") & year.isNotNull())
        .select("case_id", "amount", year.alias("year"))
        .distinct()
    )
    pct = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = cases.groupBy("year").agg(F.count(F.lit(1)).alias("cases"), pct.alias("p"))
    return agg.select(
        "year", "cases",
        F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"),
    )


# ----------------------------------------------------------------------------- salary


def salary_features(
    spark: SparkSession, source_dir: str, window: StudyWindow = W, write_quarantine: bool = True
) -> DataFrame:
    """Per officer: mean observation-period salary and change from first to last year."""
    src = Sources(spark, source_dir)
    features, quarantine = blocks.salary_block(src.salary_ranks, *window.t1)
    if write_quarantine:
        write_table(spark, quarantine, "quarantine", "salary_conflicts", window.label)
    return features


SALARY_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT UID, year, rank, pay_grade, salary, spp_date FROM salary_ranks
           WHERE year BETWEEN 2012 AND 2014 AND UID IS NOT NULL),
y AS (SELECT UID, year, count(*) AS versions, max(salary) AS salary FROM d GROUP BY UID, year)
SELECT UID, avg(salary) AS average_salary,
       coalesce(max(salary) FILTER (WHERE year = 2014), 0) - coalesce(max(salary) FILTER (WHERE year = 2012), 0)
         AS salary_change
FROM y GROUP BY UID HAVING max(versions) = 1
"""


def salary_year_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Officer-years with two or more different salary rows, over all years."""
    src = Sources(spark, source_dir)
    rows = blocks.salary_rows_in_years(src.salary_ranks, None, None)
    return (
        blocks.salary_versions(rows)
        .where(F.col("versions") > 1)
        .select("UID", "year", "versions", "min_salary", "max_salary")
    )


SALARY_YEAR_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT UID, year, rank, pay_grade, salary, spp_date FROM salary_ranks)
SELECT UID, year, count(*) AS versions, min(salary) AS min_salary, max(salary) AS max_salary
FROM d GROUP BY UID, year HAVING count(*) > 1
"""


# ----------------------------------------------------------------------------- early-warning rule


def rule_counts(flagged_rows: DataFrame, *keys: str) -> DataFrame:
    """Sustained and use-of-force rows and the rule flag per ``keys`` (UID, or UID and year)."""
    agg = flagged_rows.where(F.col("UID").isNotNull()).groupBy(*keys).agg(
        F.count_if("sustained").alias("count_sustained"),
        F.count_if(F.col("bin").isin(*USE_OF_FORCE_BINS)).alias("force_complaints"),
    )
    return agg.withColumn("flagged", rule_flag_expr())


def rule_flag_expr(sustained_min: int = 2, force_min: int = 3):
    """The existing early-warning rule: two sustained or three use-of-force complaints."""
    return (F.col("count_sustained") >= sustained_min) | (F.col("force_complaints") >= force_min)


RULE_WINDOW = StudyWindow(2014, 2014, 2015, 2015)


def rule_flag(spark: SparkSession, source_dir: str, window: StudyWindow = RULE_WINDOW) -> DataFrame:
    """The early-warning rule over the observation year(s), for every active officer of the window."""
    src = Sources(spark, source_dir)
    pop = population(src.officer_profiles, src.complaints, src.complaints_accused, window).select("UID")
    counts = rule_counts(with_party_flags(party_rows(src.complaints, src.complaints_accused, window.t1)), "UID")
    joined = pop.join(counts.drop("flagged"), "UID", "left").select(
        "UID",
        F.coalesce("count_sustained", F.lit(0)).cast("long").alias("count_sustained"),
        F.coalesce("force_complaints", F.lit(0)).cast("long").alias("force_complaints"),
    )
    return joined.withColumn("flagged", rule_flag_expr())


RULE_FLAG_SQL = f"""
WITH pop AS ({q.population(2014, 2015, 2015)}),
c AS (SELECT UID, count(*) FILTER (WHERE sustained) AS count_sustained,
             count(*) FILTER (WHERE bin IN ('Use of Force - Weapon', 'Use of Force - No Weapon')) AS force_complaints
      FROM ({q.party_rows(2014, 2014)}) WHERE UID IS NOT NULL GROUP BY UID)
SELECT pop.UID, coalesce(c.count_sustained, 0) AS count_sustained, coalesce(c.force_complaints, 0) AS force_complaints,
       coalesce(c.count_sustained, 0) >= 2 OR coalesce(c.force_complaints, 0) >= 3 AS flagged
FROM pop LEFT JOIN c ON pop.UID = c.UID
"""


def yearly_rule_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The early-warning rule for every officer and every calendar year it has complaints."""
    src = Sources(spark, source_dir)
    rows = with_party_flags(party_rows(src.complaints, src.complaints_accused))
    rows = rows.withColumn("year", F.year("incident_date"))
    return rule_counts(rows, "UID", "year").select(
        "UID", "year", "count_sustained", "force_complaints", "flagged"
    )


YEARLY_RULE_FLAGS_SQL = f"""
WITH r AS (
  SELECT a.UID, CAST(year(c.incident_date) AS INTEGER) AS year, {q.SUSTAINED} AS sustained, {q.BIN} AS bin
  FROM ({q.COMPLAINTS_DATED}) c JOIN complaints_accused a USING (cr_id) WHERE a.UID IS NOT NULL)
SELECT UID, year, count(*) FILTER (WHERE sustained) AS count_sustained,
       count(*) FILTER (WHERE bin IN ('Use of Force - Weapon', 'Use of Force - No Weapon')) AS force_complaints,
       count(*) FILTER (WHERE sustained) >= 2
         OR count(*) FILTER (WHERE bin IN ('Use of Force - Weapon', 'Use of Force - No Weapon')) >= 3 AS flagged
FROM r GROUP BY UID, year
"""
