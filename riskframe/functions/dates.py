"""Date texts: strict ``yyyy-MM-dd`` parsing and period tests that push down to Parquet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: Column | str) -> Column:
    """Date of a valid ``yyyy-MM-dd`` calendar date text; null for null, empty or invalid text."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_REGEX), F.try_to_date(c, "yyyy-MM-dd"))


def is_bad_date_text(c: Column | str) -> Column:
    """True for a present text that is not a valid calendar date ('' and '0000-00-00' included)."""
    c = _col(c)
    return c.isNotNull() & parse_date_text(c).isNull()


def date_text_in_years(c: Column | str, first_year: int, last_year: int) -> Column:
    """Valid date text whose year lies in ``first_year..last_year``.

    Valid texts sort like their dates, so the plain string range is an exact
    pre-filter that Parquet can use on row-group statistics; the parse then drops
    invalid texts inside the range.
    """
    c = _col(c)
    return (
        (c >= F.lit(f"{first_year:04d}-01-01"))
        & (c <= F.lit(f"{last_year:04d}-12-31"))
        & parse_date_text(c).isNotNull()
    )


def epoch_seconds(date_col: Column) -> Column:
    """Seconds since 1970-01-01 UTC of a date at midnight (independent of session time zone)."""
    return F.unix_date(date_col).cast("long") * F.lit(86400)
