"""riskframe: officer-level risk tables and models from police oversight records, on Spark.

The library turns raw complaint, accused-officer, victim, settlement, use-of-force and
salary tables into one row per officer of observation-period features plus a
target-period label, and trains, cross-validates, evaluates and applies classifiers
with Spark ML. Everything is lazy DataFrame code; see README.md for the job list.
"""

from riskframe.periods import StudyWindow, DEFAULT_WINDOW

__all__ = ["StudyWindow", "DEFAULT_WINDOW"]
