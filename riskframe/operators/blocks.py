"""Per-officer feature blocks: each returns at most one row per ``UID``.

Every block aggregates before it is joined to the officer spine, and every aggregate is
algebraic (count / sum / max), so Spark combines map-side and a hot officer that owns a
large share of the rows costs one partial row per input partition, not one giant group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.dates import date_text_in_years
from riskframe.functions.outcomes import money_amount
from riskframe.functions.rules import (
    ACTION_COMBOS,
    COMPLAINT_BIN_DEFAULT,
    COMPLAINT_BINS,
    USE_OF_FORCE_BINS,
    action_combo,
    force_bin,
    resistance_bin,
)

MEMBER_ACTION = "Member Action"


# ----------------------------------------------------------------------------- complaints


def complaint_block(flagged_rows: DataFrame, bins: Sequence[str] = COMPLAINT_BINS) -> DataFrame:
    """Per officer: rows per complaint bin, sustained rows, suspension days.

    ``flagged_rows`` are party rows carrying ``bin``, ``sustained`` and ``days``
    (see :func:`riskframe.operators.parties.with_party_flags`). One aggregation computes
    all bins and both discipline totals.
    """
    aggs = [F.count_if(F.col("bin") == F.lit(b)).alias(b) for b in bins]
    aggs += [
        F.count_if("sustained").alias("count_sustained"),
        F.coalesce(F.sum("days"), F.lit(0)).cast("long").alias("suspension_days_total"),
    ]
    return flagged_rows.where(F.col("UID").isNotNull()).groupBy("UID").agg(*aggs)


def discipline_violations(block: DataFrame) -> DataFrame:
    """Officers with suspension days but no sustained row: the discipline data check."""
    return block.where(
        (F.col("suspension_days_total") > 0) & (F.col("count_sustained") == 0)
    ).select("UID", "suspension_days_total", "count_sustained")


TARGET_TESTS: tuple[str, ...] = (
    "target_sustained", "target_use_of_force", "target_racial", "target_drug", "target_nonviolent",
)


def target_flags(flagged_rows: DataFrame) -> DataFrame:
    """Per officer the five target tests over its (target-period) rows."""
    b = F.col("bin")
    return (
        flagged_rows.where(F.col("UID").isNotNull())
        .groupBy("UID")
        .agg(
            F.bool_or("sustained").alias("target_sustained"),
            F.bool_or(b.isin(*USE_OF_FORCE_BINS)).alias("target_use_of_force"),
            F.bool_or(b == "Racial/Ethnic").alias("target_racial"),
            F.bool_or(b == "Officer Drug Use/Possession").alias("target_drug"),
            F.bool_or(b == "Non-Violent Civilian Contact").alias("target_nonviolent"),
        )
    )


def any_of(columns: Sequence[str]):
    """Row-wise OR of boolean columns, nulls counting as false."""
    out = F.lit(False)
    for c in columns:
        out = out | F.coalesce(F.col(c), F.lit(False))
    return out


def severe_label(flagged_rows: DataFrame) -> DataFrame:
    """Per officer: severe_complaint = any row sustained or binned other than the default."""
    return (
        flagged_rows.where(F.col("UID").isNotNull())
        .groupBy("UID")
        .agg(
            F.bool_or(F.col("sustained") | (F.col("bin") != F.lit(COMPLAINT_BIN_DEFAULT))).alias(
                "severe_complaint"
            )
        )
    )


# ----------------------------------------------------------------------------- victims


def victim_pairs(party: DataFrame, victims: DataFrame, demographic: str) -> DataFrame:
    """Per (UID, demographic value): number of (party row, victim row) pairs of a complaint.

    Both sides are counted per complaint first, so the m:n product is never built:
    pairs = sum over complaints of accused-rows x victim-rows.
    """
    acc = (
        party.where(F.col("UID").isNotNull())
        .groupBy("cr_id", "UID")
        .agg(F.count(F.lit(1)).alias("a"))
    )
    vic = (
        victims.where(F.col(demographic).isNotNull())
        .groupBy("cr_id", F.col(demographic).alias("value"))
        .agg(F.count(F.lit(1)).alias("v"))
    )
    return (
        acc.join(vic, "cr_id")
        .groupBy("UID", "value")
        .agg(F.sum(F.col("a") * F.col("v")).alias("pairs"))
    )


def victim_shares(party: DataFrame, victims: DataFrame, demographic: str) -> DataFrame:
    """Per (UID, value): pairs and share of the officer's pairs with a known value.

    The window runs over an officer's distinct values only (a handful of rows).
    """
    pairs = victim_pairs(party, victims, demographic)
    total = F.sum("pairs").over(Window.partitionBy("UID"))
    return pairs.select(
        "UID",
        F.col("value").alias(demographic),
        "pairs",
        (F.col("pairs") / total).alias("share"),
    )


SHARE_PREFIX = "Pcnt Complaints Against "


def victim_share_block(
    party: DataFrame, victims: DataFrame, demographics: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Per officer: ``Pcnt Complaints Against <value>`` for every listed value of every demographic.

    One pass for all demographics: victims are counted per complaint (rows with a known value
    and rows per listed value), accused rows per (complaint, officer), and the two meet in a
    single join on ``cr_id``, so the m:n pairs are never built and a complaint with many
    victims or many accused costs one row per side. A share is the officer's pairs with the
    value over its pairs with any known value of that demographic: 0 when the officer has
    known pairs but none with the value, null when it has no known pair.
    """
    acc = party.where(F.col("UID").isNotNull()).groupBy("cr_id", "UID").agg(F.count(F.lit(1)).alias("_a"))
    counts = []
    for d, (demo, values) in enumerate(demographics.items()):
        counts.append((f"_k{d}", F.col(demo).isNotNull()))
        counts += [(f"_v{d}_{i}", F.col(demo) == F.lit(v)) for i, v in enumerate(values)]
    vic = victims.groupBy("cr_id").agg(*[F.count_if(cond).alias(name) for name, cond in counts])
    pairs = acc.join(vic, "cr_id").groupBy("UID").agg(
        *[F.sum(F.col("_a") * F.col(name)).alias(name) for name, _ in counts]
    )
    shares = [
        F.try_divide(F.col(f"_v{d}_{i}"), F.col(f"_k{d}")).alias(SHARE_PREFIX + v)
        for d, values in enumerate(demographics.values())
        for i, v in enumerate(values)
    ]
    return pairs.select("UID", *shares)


# ----------------------------------------------------------------------------- officer filed


def officer_filed_block(party: DataFrame, officer_filed: DataFrame) -> DataFrame:
    """Per officer: matches of its party rows with officer-filed complaint rows (not distinct)."""
    filed = officer_filed.groupBy("cr_id").agg(F.count(F.lit(1)).alias("m"))
    return (
        party.where(F.col("UID").isNotNull())
        .select("cr_id", "UID")
        .join(filed, "cr_id")
        .groupBy("UID")
        .agg(F.sum("m").alias("officer_filed_complaints"))
    )


# ----------------------------------------------------------------------------- all of them in one pass


def complaint_features(
    flagged_rows: DataFrame,
    victims: DataFrame,
    officer_filed: DataFrame,
    demographics: Mapping[str, Sequence[str]],
    observed: tuple[int, int],
    target: tuple[int, int],
) -> DataFrame:
    """All that complaints say of each officer in them: the blocks above and the label, in one aggregation.

    ``flagged_rows`` are the party rows of both periods. Victims and officer-filed rows are counted per complaint
    before they meet them, so no row is multiplied, and rows stay where the join on ``cr_id`` put them until
    they are summed up per officer.
    """
    year = F.year("incident_date")
    before, later = year.between(*observed), year.between(*target)
    known, shares = [], []
    for d, (demographic, values) in enumerate(demographics.items()):
        known.append(F.count_if(F.col(demographic).isNotNull()).alias(f"_k{d}"))
        for i, value in enumerate(values):
            known.append(F.count_if(F.col(demographic) == F.lit(value)).alias(f"_v{d}_{i}"))
            pairs = (F.sum(F.when(before, F.col(c))) for c in (f"_v{d}_{i}", f"_k{d}"))
            shares.append(F.try_divide(*pairs).alias(SHARE_PREFIX + value))
    filed = officer_filed.groupBy("cr_id").agg(F.count(F.lit(1)).alias("_filed"))
    rows = flagged_rows.where(F.col("UID").isNotNull()).join(victims.groupBy("cr_id").agg(*known), "cr_id", "left").join(filed, "cr_id", "left")
    return rows.groupBy("UID").agg(
        *(F.count_if(before & (F.col("bin") == F.lit(b))).alias(b) for b in COMPLAINT_BINS),
        F.count_if(before & F.col("sustained")).alias("count_sustained"),
        F.coalesce(F.sum(F.when(before, F.col("days"))), F.lit(0)).cast("long").alias("suspension_days_total"),
        *shares,
        F.sum(F.when(before, F.col("_filed"))).alias("officer_filed_complaints"),
        F.bool_or(later & (F.col("sustained") | (F.col("bin") != F.lit(COMPLAINT_BIN_DEFAULT)))).alias("severe_complaint"),
    )


# ----------------------------------------------------------------------------- settlements


def settlements_with_amount(settlements: DataFrame) -> DataFrame:
    amount = money_amount("settlement")
    return settlements.select("*", amount.alias("amount"), amount.isNotNull().alias("readable"))


def settlement_rows_in_years(settlements: DataFrame, first: int, last: int) -> DataFrame:
    return settlements_with_amount(
        settlements.where(F.col("UID").isNotNull() & date_text_in_years("incident_date", first, last))
    )


def settlement_block(settlements: DataFrame, first: int, last: int) -> DataFrame:
    """Per officer: sum of readable settlement amounts of incidents in ``first..last``."""
    rows = settlement_rows_in_years(settlements, first, last).where(F.col("readable"))
    return rows.groupBy("UID").agg(F.sum("amount").alias("settlement"))


# ----------------------------------------------------------------------------- use of force


def reports_in_years(trr_main: DataFrame, first: int, last: int) -> DataFrame:
    return trr_main.where(date_text_in_years("trr_date", first, last)).select("trr_id")


def report_officers(trr_main: DataFrame, trr_officers: DataFrame, first: int, last: int) -> DataFrame:
    """trr_officers rows (repeats kept) of reports dated in ``first..last``."""
    return trr_officers.select("trr_id", "UID").join(
        reports_in_years(trr_main, first, last), "trr_id", "left_semi"
    )


def report_count_block(trr_main: DataFrame, trr_officers: DataFrame, first: int, last: int) -> DataFrame:
    """Per officer: number of (report, officer row) matches, not distinct reports."""
    return (
        report_officers(trr_main, trr_officers, first, last)
        .where(F.col("UID").isNotNull())
        .groupBy("UID")
        .agg(F.count(F.lit(1)).alias("trr_total"))
    )


def member_actions(trr_actions: DataFrame) -> DataFrame:
    """Member-action rows with resistance bin, force bin and their combination."""
    r = resistance_bin("resistance_type")
    f = force_bin("force_type")
    return trr_actions.where(F.col("person") == F.lit(MEMBER_ACTION)).select(
        "trr_id",
        "resistance_type",
        "force_type",
        r.alias("resistance_bin"),
        f.alias("force_bin"),
        action_combo(r, f).alias("combo"),
    )


def action_pairs(
    trr_main: DataFrame, trr_officers: DataFrame, trr_actions: DataFrame, first: int, last: int
) -> DataFrame:
    """Every (officer row, member action) pair of a report in ``first..last``."""
    officers = report_officers(trr_main, trr_officers, first, last)
    return officers.join(member_actions(trr_actions), "trr_id")


def action_combo_counts(
    trr_main: DataFrame, trr_officers: DataFrame, trr_actions: DataFrame, first: int, last: int
) -> DataFrame:
    """Per (UID, combination): number of pairs, computed without building the pairs.

    Actions are counted per (report, combination) and officers per (report, UID) first;
    pairs are then the products of those counts.
    """
    acts = member_actions(trr_actions).groupBy("trr_id", "combo").agg(F.count(F.lit(1)).alias("n"))
    offs = (
        report_officers(trr_main, trr_officers, first, last)
        .where(F.col("UID").isNotNull())
        .groupBy("trr_id", "UID")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    return (
        offs.join(acts, "trr_id")
        .groupBy("UID", "combo")
        .agg(F.sum(F.col("n") * F.col("k")).alias("pairs"))
    )


def action_block(
    trr_main: DataFrame,
    trr_officers: DataFrame,
    trr_actions: DataFrame,
    first: int,
    last: int,
    combos: Sequence[str] = ACTION_COMBOS,
) -> DataFrame:
    """Per officer: one count column per resistance x force combination (0 when none)."""
    counts = action_combo_counts(trr_main, trr_officers, trr_actions, first, last)
    wide = counts.groupBy("UID").pivot("combo", list(combos)).agg(F.sum("pairs"))
    return wide.select(
        "UID", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(c) for c in combos]
    )


# ----------------------------------------------------------------------------- salary


def salary_rows_in_years(salary_ranks: DataFrame, first: int | None, last: int | None) -> DataFrame:
    """Distinct salary rows of years ``first..last`` (all years for None), hash-partitioned by officer once.

    Partitioning by UID up front lets the de-duplication and the per-(UID, year) and
    per-UID aggregations that follow run without another shuffle; an officer has at
    most a few rows per year, so UID is not a skewed key here.
    """
    cols = ["UID", "year", "rank", "pay_grade", "salary", "spp_date"]
    keep = F.col("UID").isNotNull()
    if first is not None and last is not None:
        keep = keep & F.col("year").between(first, last)
    return (
        salary_ranks.where(keep)
        .select(*cols)
        .repartition("UID")
        .dropDuplicates(cols)
    )


def salary_versions(rows: DataFrame) -> DataFrame:
    """Per (UID, year): number of different rows and salary range."""
    return rows.groupBy("UID", "year").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.first("salary", ignorenulls=True).alias("salary"),
    )


def salary_block(salary_ranks: DataFrame, first: int, last: int) -> tuple[DataFrame, DataFrame]:
    """(features, quarantine) for years ``first..last``.

    features: per officer without a conflicting year, the mean of its non-null salaries and
    (last-year salary or 0) - (first-year salary or 0). quarantine: officers with a year that
    carries two different rows; they get no feature row.
    """
    years = salary_versions(salary_rows_in_years(salary_ranks, first, last))
    per_uid = years.groupBy("UID").agg(
        F.max("versions").alias("max_versions"),
        F.avg("salary").alias("average_salary"),
        (
            F.coalesce(F.max(F.when(F.col("year") == last, F.col("salary"))), F.lit(0.0))
            - F.coalesce(F.max(F.when(F.col("year") == first, F.col("salary"))), F.lit(0.0))
        ).alias("salary_change"),
    )
    features = per_uid.where(F.col("max_versions") == 1).select("UID", "average_salary", "salary_change")
    quarantine = per_uid.where(F.col("max_versions") > 1).select("UID", "max_versions")
    return features, quarantine
