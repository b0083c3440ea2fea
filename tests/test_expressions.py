"""Column expressions on hand-written rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskframe.functions.dates import date_text_in_years, epoch_seconds, is_bad_date_text, parse_date_text
from riskframe.functions.outcomes import is_sustained, money_amount, suspension_days
from riskframe.functions.rules import complaint_bin, force_bin, resistance_bin


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_date_texts(spark):
    texts = ["2012-01-01", "2014-12-31", "2015-02-30", "0000-00-00", "", None, "2013-1-05", " 2013-01-05", "2011-12-31"]
    rows = one_col(spark, texts).select(
        "x", parse_date_text("x").alias("d"), is_bad_date_text("x").alias("bad"),
        date_text_in_years("x", 2012, 2014).alias("t1"),
    ).collect()
    got = {r["x"]: (r["d"], r["bad"], r["t1"]) for r in rows}
    assert got["2012-01-01"] == (dt.date(2012, 1, 1), False, True)
    assert got["2014-12-31"] == (dt.date(2014, 12, 31), False, True)
    assert got["2011-12-31"][2] is False
    for bad in ("2015-02-30", "0000-00-00", "", "2013-1-05", " 2013-01-05"):
        assert got[bad][0] is None and got[bad][1] is True and got[bad][2] is False
    assert got[None][1] is False and got[None][2] is None or got[None][2] is False


def test_epoch_seconds_is_utc_midnight(spark):
    r = spark.createDataFrame([(dt.date(1970, 1, 2),)], "d date").select(epoch_seconds(F.col("d")).alias("s")).first()
    assert r["s"] == 86400


def test_complaint_bins_first_match_and_case(spark):
    cases = {
        "TASER DISCHARGE": "Use of Force - Weapon",
        "EXCESSIVE FORCE / FIREARM": "Use of Force - Weapon",
        "EXCESSIVE FORCE / ARREST": "Use of Force - No Weapon",
        "TAKE DOWN - NO INJURY": "Use of Force - No Weapon",
        "ILLEGAL ARREST": "Non-Violent Civilian Contact",
        "WARRANT - IMPROPER SERVICE": "Non-Violent Civilian Contact",
        "RACIAL PROFILING": "Racial/Ethnic",
        "INTOXICATED ON DUTY": "Officer Drug Use/Possession",
        "D.U.I. OFF DUTY": "Officer Drug Use/Possession",
        "Excessive Force / Arrest": "Other/Unknown",
        "RACIAL SLUR   ": "Racial/Ethnic",
        "ILLEGAL SEARCH": "Other/Unknown",
        None: "Other/Unknown",
    }
    rows = one_col(spark, list(cases)).select("x", complaint_bin("x").alias("b")).collect()
    assert {r["x"]: r["b"] for r in rows} == cases


def test_force_and_resistance_bins(spark):
    force = {
        "Physical Force - Holding": "Physical Force",
        "Impact Weapon": "Physical Force",
        "Taser": "Non-Lethal Weapon",
        "Taser Display": "Other",
        "Chemical (Authorized)": "Non-Lethal Weapon",
        "Firearm": "Firearm",
        "Verbal Commands": "Other",
        None: "Other",
    }
    rows = one_col(spark, list(force)).select("x", force_bin("x").alias("b")).collect()
    assert {r["x"]: r["b"] for r in rows} == force
    res = {"Passive Resister": "Passive", "Active Resister": "Active", "Assailant Battery": "Active", None: "Active"}
    rows = one_col(spark, list(res)).select("x", resistance_bin("x").alias("b")).collect()
    assert {r["x"]: r["b"] for r in rows} == res


def test_sustained_and_suspension_days(spark):
    cases = {
        "No Action Taken": (False, 0),
        "NO ACTION TAKEN": (False, 0),
        "unknown": (False, 0),
        "Reprimand": (True, 0),
        "5 Day Suspension": (True, 5),
        "  10 Day Suspension": (True, 10),
        "Over 30 Day Suspension": (True, None),
        "5 day suspension": (True, 0),
        None: (False, 0),
    }
    rows = one_col(spark, list(cases)).select(
        "x", is_sustained("x").alias("s"), suspension_days("x").alias("d")
    ).collect()
    assert {r["x"]: (r["s"], r["d"]) for r in rows} == cases


def test_money_amount(spark):
    cases = {"$1,200": 1200, "$0": 0, "$37,305": 37305, None: None, "$": None, "$12.50": None, "n/a": None}
    rows = one_col(spark, list(cases)).select("x", money_amount("x").alias("a")).collect()
    assert {r["x"]: r["a"] for r in rows} == cases
