"""Party rows: accused-officer rows joined to the complaint they belong to.

A complaint counts once per ``cr_id`` (repeated complaint rows are identical copies);
accused rows count as given, repeats included. The period test runs on the raw date
text before the de-duplication, so Parquet skips row groups outside the period and the
shuffle only carries complaints of the period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.dates import date_text_in_years, parse_date_text
from riskframe.functions.outcomes import is_sustained, suspension_days
from riskframe.functions.rules import complaint_bin

ACCUSED_COLUMNS: tuple[str, ...] = ("UID", "complaint_category", "final_outcome")


def years_filter(date_text: str, ranges: Sequence[tuple[int, int]]) -> Column:
    conds = [date_text_in_years(date_text, a, b) for a, b in ranges]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def complaints_in_years(complaints: DataFrame, *ranges: tuple[int, int]) -> DataFrame:
    """One row per ``cr_id`` whose incident date is valid and falls in one of the year ranges."""
    return (
        complaints.where(years_filter("incident_date", ranges))
        .select("cr_id", parse_date_text("incident_date").alias("incident_date"))
        .dropDuplicates(["cr_id"])
    )


def complaints_dated(complaints: DataFrame) -> DataFrame:
    """One row per ``cr_id`` with a valid incident date, any year."""
    d = parse_date_text("incident_date")
    return (
        complaints.where(d.isNotNull())
        .select("cr_id", d.alias("incident_date"))
        .dropDuplicates(["cr_id"])
    )


def party_rows(
    complaints: DataFrame,
    accused: DataFrame,
    *ranges: tuple[int, int],
    keep_unaccused: bool = False,
    accused_columns: Sequence[str] = ACCUSED_COLUMNS,
) -> DataFrame:
    """Accused rows of the complaints whose incident year lies in ``ranges``.

    With ``keep_unaccused`` a complaint without any accused row yields one row with null
    accused columns (a left join); accused rows whose complaint is unknown are dropped.
    Without ranges every complaint with a valid incident date counts.
    """
    base = complaints_in_years(complaints, *ranges) if ranges else complaints_dated(complaints)
    acc = accused.select("cr_id", *accused_columns)
    return base.join(acc, "cr_id", "left" if keep_unaccused else "inner")


def with_party_flags(rows: DataFrame) -> DataFrame:
    """Add bin, sustained and suspension days of each party row."""
    return rows.select(
        "*",
        complaint_bin("complaint_category").alias("bin"),
        is_sustained("final_outcome").alias("sustained"),
        suspension_days("final_outcome").alias("days"),
    )
