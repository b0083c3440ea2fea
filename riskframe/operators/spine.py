"""The officer spine: the population a run builds rows for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.dates import epoch_seconds, parse_date_text
from riskframe.operators.parties import party_rows
from riskframe.periods import StudyWindow


def accused_uids(complaints: DataFrame, accused: DataFrame, *ranges: tuple[int, int]) -> DataFrame:
    """Distinct non-null accused UIDs of complaints with incident year in ``ranges``."""
    return (
        party_rows(complaints, accused, *ranges, accused_columns=("UID",))
        .where(F.col("UID").isNotNull())
        .select("UID")
        .distinct()
    )


def spine_profiles(profiles: DataFrame, complaints: DataFrame, accused: DataFrame, *ranges) -> DataFrame:
    """Profiles of officers accused in one of the year ranges (a semi join, no fan-out)."""
    return profiles.join(accused_uids(complaints, accused, *ranges), "UID", "left_semi")


def with_spine_attributes(profiles: DataFrame) -> DataFrame:
    """male flag, start date in epoch seconds, rank with 'Unknown' for null."""
    return profiles.select(
        "UID",
        F.coalesce(F.col("gender") == F.lit("MALE"), F.lit(False)).alias("male"),
        epoch_seconds(parse_date_text("start_date")).alias("start_date_timestamp"),
        "birth_year",
        "race",
        F.coalesce(F.col("cleaned_rank"), F.lit("Unknown")).alias("cleaned_rank"),
        "current_unit",
        parse_date_text("resignation_date").alias("resignation_date"),
    )


def still_serving(spine: DataFrame, target_first_year: int) -> DataFrame:
    """Keep officers whose resignation date is absent/unreadable or in a year after ``target_first_year``."""
    r = F.col("resignation_date")
    return spine.where(r.isNull() | (F.year(r) > F.lit(target_first_year)))


def population(
    profiles: DataFrame, complaints: DataFrame, accused: DataFrame, window: StudyWindow
) -> DataFrame:
    """Active spine of a window: accused in t1 or t2, still serving at the start of t2."""
    spine = with_spine_attributes(spine_profiles(profiles, complaints, accused, window.t1, window.t2))
    return still_serving(spine, window.target_first)
