"""The officer feature table for every rolling window, built in one pass over the sources.

A window starting in year ``w`` observes ``w .. w+obs_years-1`` and takes its label from
the next ``target_years`` years. Instead of building the feature table once per window,
every block is aggregated once per (officer, year) and each of those rows is fanned out to
the (at most ``obs_years``) windows whose observation period contains its year. Every
feature is a sum, a ratio of sums, or a per-year value (salary), so window totals are
exact. The fan-out multiplies already aggregated rows by a small constant, never raw rows.

The result has the columns of :func:`riskframe.plans.features.build_features` plus the
window's ``obs_first``, ``obs_last``, ``target_first`` and ``target_last``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.dates import parse_date_text
from riskframe.functions.rules import ACTION_COMBOS, COMPLAINT_BIN_DEFAULT, COMPLAINT_BINS
from riskframe.operators import blocks
from riskframe.operators.parties import party_rows, with_party_flags
from riskframe.operators.spine import with_spine_attributes
from riskframe.plans import sql_parts as q
from riskframe.plans.features import ATTRIBUTES, DROPPED_SHARES, TARGET, category_values, checked_discipline
from riskframe.sources import Sources

WINDOW_COLUMNS = ("obs_first", "obs_last", "target_first", "target_last")


def _windows_of(year: Column, back: int, ahead: int, first_w: int, last_w: int) -> Column:
    """Window starts w with w + back <= year <= w + ahead, within first_w..last_w (an array, null if none)."""
    lo = F.greatest(year - F.lit(ahead), F.lit(first_w))
    hi = F.least(year - F.lit(back), F.lit(last_w))
    return F.when(lo <= hi, F.sequence(lo, hi))


def _fan_out(df: DataFrame, back: int, ahead: int, first_w: int, last_w: int) -> DataFrame:
    """Each (.., year) row once per window whose years ``w+back .. w+ahead`` contain ``year``."""
    return df.select("*", F.explode(_windows_of(F.col("year"), back, ahead, first_w, last_w)).alias("w"))


def year_range(complaints: DataFrame) -> tuple[int, int]:
    """First and last valid incident year (two numbers from one aggregate); (1, 0) without a valid date."""
    y = F.year(parse_date_text("incident_date"))
    row = complaints.agg(F.min(y).alias("a"), F.max(y).alias("b")).first()
    return (1, 0) if row["a"] is None else (int(row["a"]), int(row["b"]))


def sliding_window_features(
    spark: SparkSession,
    source_dir: str,
    obs_years: int = 3,
    target_years: int = 1,
    years: tuple[int, int] | None = None,
    race_values: Sequence[str] | None = None,
    gender_values: Sequence[str] | None = None,
) -> DataFrame:
    """Feature table rows of every window that fits in the incident years of the data."""
    src = Sources(spark, source_dir)
    first_year, last_year = years if years is not None else year_range(src.complaints)
    first_w, last_w = first_year, last_year - obs_years - target_years + 1
    if last_w < first_w:
        raise ValueError("history shorter than one window")
    ob = obs_years - 1  # last observation year offset
    t0, t1 = obs_years, obs_years + target_years - 1  # target offsets
    victims = src.complaints_victims
    race_values = list(race_values) if race_values is not None else category_values(victims, "race")
    gender_values = list(gender_values) if gender_values is not None else category_values(victims, "gender")

    rows = with_party_flags(party_rows(src.complaints, src.complaints_accused)).withColumn(
        "year", F.year("incident_date")
    )
    named = rows.where(F.col("UID").isNotNull())

    # Complaint counts and the severe flag per (officer, year).
    per_year = named.groupBy("UID", "year").agg(
        *[F.count_if(F.col("bin") == F.lit(b)).alias(b) for b in COMPLAINT_BINS],
        F.count_if("sustained").alias("count_sustained"),
        F.coalesce(F.sum("days"), F.lit(0)).cast("long").alias("suspension_days_total"),
        F.bool_or(F.col("sustained") | (F.col("bin") != F.lit(COMPLAINT_BIN_DEFAULT))).alias(TARGET),
    )
    complaint = checked_discipline(
        _fan_out(per_year, 0, ob, first_w, last_w).groupBy("UID", "w").agg(
            *[F.sum(F.col(f"`{c}`")).alias(c) for c in (*COMPLAINT_BINS, "count_sustained", "suspension_days_total")]
        )
    )
    label = _fan_out(per_year.select("UID", "year", TARGET), t0, t1, first_w, last_w).groupBy("UID", "w").agg(
        F.bool_or(TARGET).alias(TARGET)
    )

    # Population: accused in the window's observation or target years, still serving after it starts.
    present = _fan_out(per_year.select("UID", "year"), 0, t1, first_w, last_w).select("UID", "w").distinct()
    profiles = with_spine_attributes(src.officer_profiles)
    pop = present.join(profiles, "UID").where(
        F.col("resignation_date").isNull() | (F.year("resignation_date") > F.col("w") + F.lit(t0))
    )

    # Victim shares from per (officer, year, value) pair counts.
    acc = named.groupBy("cr_id", "UID", "year").agg(F.count(F.lit(1)).alias("a"))

    def shares(demo: str, values: Sequence[str]) -> DataFrame:
        vic = victims.where(F.col(demo).isNotNull()).groupBy("cr_id", F.col(demo).alias("value")).agg(
            F.count(F.lit(1)).alias("v")
        )
        pairs = acc.join(vic, "cr_id").groupBy("UID", "year", "value").agg(
            F.sum(F.col("a") * F.col("v")).alias("pairs")
        )
        win = _fan_out(pairs, 0, ob, first_w, last_w).groupBy("UID", "w", "value").agg(F.sum("pairs").alias("pairs"))
        share = win.withColumn("share", F.col("pairs") / F.sum("pairs").over(Window.partitionBy("UID", "w")))
        wide = share.groupBy("UID", "w").pivot("value", list(values)).agg(F.first("share"))
        return wide.select(
            "UID", "w", *[F.coalesce(F.col(f"`{v}`"), F.lit(0.0)).alias(blocks.SHARE_PREFIX + v) for v in values]
        )

    race = shares("race", race_values)
    gender = shares("gender", gender_values)

    filed_counts = src.officer_filed_complaints.groupBy("cr_id").agg(F.count(F.lit(1)).alias("m"))
    filed = _fan_out(
        acc.join(filed_counts, "cr_id").groupBy("UID", "year").agg(F.sum(F.col("a") * F.col("m")).alias("f")),
        0, ob, first_w, last_w,
    ).groupBy("UID", "w").agg(F.sum("f").alias("officer_filed_complaints"))

    # Settlements per (officer, incident year).
    s = blocks.settlements_with_amount(src.settlements).where(F.col("UID").isNotNull() & F.col("readable"))
    s = s.select("UID", F.year(parse_date_text("incident_date")).alias("year"), "amount").where(F.col("year").isNotNull())
    settlement = _fan_out(s.groupBy("UID", "year").agg(F.sum("amount").alias("amount")), 0, ob, first_w, last_w).groupBy(
        "UID", "w"
    ).agg(F.sum("amount").alias("settlement"))

    # Use-of-force reports and member-action combinations per (officer, report year).
    report_year = src.trr_main.select("trr_id", F.year(parse_date_text("trr_date")).alias("year")).where(
        F.col("year").isNotNull()
    )
    offs = (
        src.trr_officers.where(F.col("UID").isNotNull()).select("trr_id", "UID").join(report_year, "trr_id")
        .groupBy("trr_id", "UID", "year").agg(F.count(F.lit(1)).alias("k"))
    )
    reports = _fan_out(offs.groupBy("UID", "year").agg(F.sum("k").alias("k")), 0, ob, first_w, last_w).groupBy(
        "UID", "w"
    ).agg(F.sum("k").alias("trr_total"))
    acts = blocks.member_actions(src.trr_actions).groupBy("trr_id", "combo").agg(F.count(F.lit(1)).alias("n"))
    combo_year = offs.join(acts, "trr_id").groupBy("UID", "year", "combo").agg(
        F.sum(F.col("k") * F.col("n")).alias("pairs")
    )
    combo_win = _fan_out(combo_year, 0, ob, first_w, last_w).groupBy("UID", "w").pivot("combo", list(ACTION_COMBOS)).agg(
        F.sum("pairs")
    )
    actions = combo_win.select("UID", "w", *[F.col(f"`{c}`").alias(c) for c in ACTION_COMBOS])

    # Salary: one value per (officer, year) unless the year has conflicting rows.
    sal_years = blocks.salary_versions(blocks.salary_rows_in_years(src.salary_ranks, None, None))
    sal_win = _fan_out(sal_years, 0, ob, first_w, last_w).groupBy("UID", "w").agg(
        F.max("versions").alias("max_versions"),
        F.avg("salary").alias("average_salary"),
        (
            F.coalesce(F.max(F.when(F.col("year") == F.col("w") + F.lit(ob), F.col("salary"))), F.lit(0.0))
            - F.coalesce(F.max(F.when(F.col("year") == F.col("w"), F.col("salary"))), F.lit(0.0))
        ).alias("salary_change"),
    )
    salary = sal_win.where(F.col("max_versions") == 1).drop("max_versions")

    share_cols = [blocks.SHARE_PREFIX + v for v in race_values] + [
        blocks.SHARE_PREFIX + v for v in gender_values if blocks.SHARE_PREFIX + v not in DROPPED_SHARES
    ]
    zero = ["settlement", "trr_total", *ACTION_COMBOS, *COMPLAINT_BINS,
            "count_sustained", "suspension_days_total", "officer_filed_complaints"]
    df = pop
    for block in (race, gender, salary, settlement, reports, actions, complaint, filed, label):
        df = df.join(block, ["UID", "w"], "left")
    return df.select(
        F.col("w").alias("obs_first"),
        (F.col("w") + F.lit(ob)).alias("obs_last"),
        (F.col("w") + F.lit(t0)).alias("target_first"),
        (F.col("w") + F.lit(t1)).alias("target_last"),
        F.coalesce(F.col(TARGET), F.lit(False)).alias(TARGET),
        *[F.col(f"`{c}`") for c in share_cols],
        "average_salary",
        "salary_change",
        *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(c) for c in zero],
        *ATTRIBUTES,
    )


def window_label_rates(spark: SparkSession, source_dir: str, obs_years: int = 3) -> DataFrame:
    """Per rolling window with one target year: officers, those with a severe complaint in it, and their share."""
    src = Sources(spark, source_dir)
    first_year, last_year = year_range(src.complaints)
    rows = with_party_flags(party_rows(src.complaints, src.complaints_accused)).where(F.col("UID").isNotNull())
    severe = F.col("sustained") | (F.col("bin") != F.lit(COMPLAINT_BIN_DEFAULT))
    per_year = rows.groupBy("UID", F.year("incident_date").alias("year")).agg(F.bool_or(severe).alias("severe"))
    in_target = F.col("year") == F.col("w") + obs_years
    present = _fan_out(per_year, 0, obs_years, first_year, last_year - obs_years).groupBy("UID", "w").agg(
        F.coalesce(F.bool_or(in_target & F.col("severe")), F.lit(False)).alias("severe")
    )
    left = with_spine_attributes(src.officer_profiles).select("UID", F.year("resignation_date").alias("left")).distinct()
    serving = F.col("left").isNull() | (F.col("left") > F.col("w") + obs_years)
    return (
        present.join(left, "UID").where(serving)
        .groupBy("w")
        .agg(F.count(F.lit(1)).alias("officers"), F.count_if("severe").alias("positives"))
        .select(
            F.col("w").cast("int").alias("observation_start"),
            (F.col("w") + obs_years - 1).cast("int").alias("observation_end"),
            (F.col("w") + obs_years).cast("int").alias("target_year"),
            "officers",
            "positives",
            (F.col("positives") / F.col("officers")).alias("positive_rate"),
        )
    )


#: Parts of a complaint category that make a complaint severe, whatever its outcome.
SEVERE_WORDS = (
    "TASER|FIREARM|KICKED|CHOKED|GRAB|STOMP|ASSAULT|PUNCH|TAKE DOWN|UNNECESSARY PHYSICAL CONTACT|EXCESSIVE FORCE|"
    "ILLEGAL ARREST|DETENTION|ALTERCATION|WARRANT|RACIAL|DRUG|INTOXIC|D[.]U[.]I|ALCOHOL"
)

WINDOW_LABEL_RATES_SQL = f"""
WITH p AS (
  SELECT a.UID, year(c.incident_date) AS year,
         bool_or(coalesce(NOT regexp_matches(lower(final_outcome), 'no action taken|unknown'), false)
                 OR coalesce(regexp_matches(complaint_category, '{SEVERE_WORDS}'), false)) AS severe
  FROM ({q.COMPLAINTS_DATED}) c JOIN complaints_accused a USING (cr_id)
  WHERE a.UID IS NOT NULL AND c.incident_date IS NOT NULL GROUP BY ALL),
y AS (SELECT unnest(range(min(year(incident_date)) + 3, max(year(incident_date)) + 1)) AS target
      FROM (SELECT {q.valid_date('incident_date')} AS incident_date FROM complaints)),
o AS (
  SELECT y.target, p.UID, bool_or(p.year = y.target AND p.severe) AS severe
  FROM y JOIN p ON p.year BETWEEN y.target - 3 AND y.target
  JOIN (SELECT UID, {q.valid_date('resignation_date')} AS gone FROM officer_profiles) f ON f.UID = p.UID
  WHERE f.gone IS NULL OR year(f.gone) > y.target GROUP BY ALL)
SELECT CAST(target - 3 AS INTEGER) AS observation_start, CAST(target - 1 AS INTEGER) AS observation_end,
       CAST(target AS INTEGER) AS target_year, count(*) AS officers, count(*) FILTER (severe) AS positives,
       count(*) FILTER (severe) / count(*) AS positive_rate
FROM o GROUP BY target
"""
