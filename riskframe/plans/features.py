"""The officer risk feature table: one row per active officer of a study window.

Rows are the active population of the window (accused in t1 or t2, still serving at the
start of t2). Columns are observation-period features and the target-period label:

* victim shares: ``Pcnt Complaints Against <race>`` and ``<gender>`` (the FEMALE share is
  left out, it is one minus the MALE share for officers with known genders);
* ``average_salary``, ``salary_change``;
* zero-filled counts: ``settlement``, ``trr_total``, the eight resistance x force action
  combinations, the six complaint bins, ``count_sustained``, ``suspension_days_total``,
  ``officer_filed_complaints``;
* descriptive attributes: ``UID``, ``start_date_timestamp``, ``cleaned_rank``, ``birth_year``,
  ``current_unit``, ``race``, ``male``;
* the label ``severe_complaint``.

Every block is aggregated to one row per UID before it meets the spine, so each join is
1:1 on UID and all blocks share the same hash partitioning on UID.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.rules import ACTION_COMBOS, COMPLAINT_BINS
from riskframe.operators import blocks
from riskframe.operators.parties import party_rows, with_party_flags
from riskframe.operators.spine import still_serving, with_spine_attributes
from riskframe.periods import DEFAULT_WINDOW, StudyWindow
from riskframe.plans.storage import write_and_read
from riskframe.sources import Sources

TARGET = "severe_complaint"
ATTRIBUTES: tuple[str, ...] = (
    "UID", "start_date_timestamp", "cleaned_rank", "birth_year", "current_unit", "race", "male",
)
# Share columns left out of the feature list (collinear with their complement).
DROPPED_SHARES: tuple[str, ...] = (blocks.SHARE_PREFIX + "FEMALE",)


@dataclass
class FeatureFrame:
    """A feature table with the names of its continuous features and zero-filled counts."""

    df: DataFrame
    continuous: list[str]
    zero_filled: list[str] = field(default_factory=list)
    target: str = TARGET


class DisciplineCheckError(RuntimeError):
    pass


def source_tag(source_dir: str) -> str:
    """Short stable tag of a source folder, to keep outputs of different inputs apart."""
    return hashlib.md5(source_dir.rstrip("/").encode()).hexdigest()[:10]


def category_values(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null values of a low-cardinality category column.

    A distributed distinct (map-side combined); only the category domain reaches the driver,
    as with Spark's own pivot without explicit values.
    """
    return sorted(r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct().collect())


def checked_discipline(block: DataFrame) -> DataFrame:
    """The complaint block, failing the job if an officer has suspension days but nothing sustained."""
    ok = ~((F.col("suspension_days_total") > 0) & (F.col("count_sustained") == 0))
    guard = F.assert_true(ok, F.lit("discipline check failed: suspension days without a sustained complaint"))
    return block.withColumn("count_sustained", F.coalesce(guard.cast("long"), F.col("count_sustained")))


def build_features(
    src: Sources,
    window: StudyWindow = DEFAULT_WINDOW,
    race_values: Sequence[str] | None = None,
    gender_values: Sequence[str] | None = None,
) -> FeatureFrame:
    """The lazy feature table of ``window`` over the raw sources ``src``."""
    t1a, t1b = window.t1
    victims = src.complaints_victims
    if race_values is None:
        race_values = category_values(victims, "race")
    if gender_values is None:
        gender_values = category_values(victims, "gender")

    # officers of the window are those in its party rows, so one pass gives the population and all complaint blocks
    rows = with_party_flags(party_rows(src.complaints, src.complaints_accused, window.t1, window.t2))
    demographics = {"race": list(race_values), "gender": list(gender_values)}
    complaint = checked_discipline(
        blocks.complaint_features(rows, victims, src.officer_filed_complaints, demographics, window.t1, window.t2)
    )
    spine = still_serving(with_spine_attributes(src.officer_profiles), window.target_first)
    salary, _ = blocks.salary_block(src.salary_ranks, t1a, t1b)
    settlement = blocks.settlement_block(src.settlements, t1a, t1b)
    reports = blocks.report_count_block(src.trr_main, src.trr_officers, t1a, t1b)
    actions = blocks.action_block(src.trr_main, src.trr_officers, src.trr_actions, t1a, t1b)

    share_cols = [blocks.SHARE_PREFIX + v for v in race_values] + [
        blocks.SHARE_PREFIX + v for v in gender_values if blocks.SHARE_PREFIX + v not in DROPPED_SHARES
    ]
    zero = ["settlement", "trr_total", *ACTION_COMBOS, *COMPLAINT_BINS,
            "count_sustained", "suspension_days_total", "officer_filed_complaints"]
    continuous = share_cols + ["average_salary", "salary_change"] + zero

    df = spine.join(complaint, "UID")
    for block in (salary, settlement, reports, actions):
        df = df.join(block, "UID", "left")
    out = df.select(
        F.coalesce(F.col(TARGET), F.lit(False)).alias(TARGET),
        *[F.col(f"`{c}`") for c in share_cols],
        "average_salary",
        "salary_change",
        *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(c) for c in zero],
        *ATTRIBUTES,
    )
    return FeatureFrame(out, continuous, zero)


def feature_table_path_parts(source_dir: str, window: StudyWindow) -> tuple[str, ...]:
    return ("features", source_tag(source_dir), window.label)


def officer_risk_features(
    spark: SparkSession, source_dir: str, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Build the feature table of ``window``, write it to the store and return the stored table."""
    ff = build_features(Sources(spark, source_dir), window)
    return write_and_read(spark, ff.df, *feature_table_path_parts(source_dir, window))
