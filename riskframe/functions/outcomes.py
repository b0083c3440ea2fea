"""Discipline read from the final outcome text of an accused row, and money texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome phrases (compared in lower case) that mean the allegation was not sustained.
NOT_SUSTAINED_PHRASES: tuple[str, ...] = ("no action taken", "unknown")
SUSPENSION_MARKER = "Day Suspension"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sustained(outcome: Column | str = "final_outcome") -> Column:
    """Outcome present and, ignoring case, naming none of the not-sustained phrases; never null."""
    outcome = _col(outcome)
    low = F.lower(outcome)
    cond = outcome.isNotNull()
    for phrase in NOT_SUSTAINED_PHRASES:
        cond = cond & ~F.coalesce(low.contains(phrase), F.lit(False))
    return F.coalesce(cond, F.lit(False))


def names_suspension(outcome: Column | str = "final_outcome") -> Column:
    return F.coalesce(_col(outcome).contains(SUSPENSION_MARKER), F.lit(False))


def suspension_days(outcome: Column | str = "final_outcome") -> Column:
    """Days of a 'N Day Suspension' outcome: the first token of the trimmed text as an int.

    0 when the outcome names no suspension (null included); null when it does but the
    first token is not an integer ('Over 30 Day Suspension').
    """
    outcome = _col(outcome)
    token = F.split(F.trim(outcome), r"\s+").getItem(0)
    return F.when(names_suspension(outcome), token.try_cast("int")).otherwise(F.lit(0))


def money_amount(text: Column | str = "settlement") -> Column:
    """Whole dollars of a money text: every '$' and ',' removed, then a strict integer read."""
    text = _col(text)
    digits = F.translate(text, "$,", "")
    return F.when(digits.rlike(r"^[+-]?[0-9]+$"), digits.try_cast("long"))
