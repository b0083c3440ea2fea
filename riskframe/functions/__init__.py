"""Column expressions: date texts, keyword rules, outcome and money parsing."""

from riskframe.functions.dates import date_text_in_years, epoch_seconds, is_bad_date_text, parse_date_text
from riskframe.functions.outcomes import is_sustained, money_amount, suspension_days
from riskframe.functions.rules import (
    ACTION_COMBOS,
    COMPLAINT_BINS,
    action_combo,
    complaint_bin,
    first_match,
    force_bin,
    resistance_bin,
)

__all__ = [
    "ACTION_COMBOS",
    "COMPLAINT_BINS",
    "action_combo",
    "complaint_bin",
    "date_text_in_years",
    "epoch_seconds",
    "first_match",
    "force_bin",
    "is_bad_date_text",
    "is_sustained",
    "money_amount",
    "parse_date_text",
    "resistance_bin",
    "suspension_days",
]
