"""Reading gzip CSV exports; all records below are made up for the tests."""

from __future__ import annotations

import csv
import gzip

import pytest

from riskframe.plans.landing import land_csv_export
from riskframe.sources import SCHEMAS, Sources

NAMES = SCHEMAS["settlements"].fieldNames()


def export(folder, *records: dict, names=NAMES) -> str:
    with gzip.open(folder / "settlements.csv.gz", "wt", encoding="utf-8", newline="") as file:
        out = csv.writer(file, lineterminator="\n")
        out.writerow(names)
        out.writerows([record.get(name, "") for name in names] for record in records)
    return str(folder)


def test_values_come_back_unchanged(spark, tmp_path):
    text = ' He said "stop, now"\r\nand left \\ '
    source = export(tmp_path, {"case_id": "a,b", "UID": "9007199254740993.0", "complaint": text}, {"case_id": "c", "UID": "7"})
    first, second = Sources(spark, source, "csv").settlements.orderBy("case_id").collect()
    assert (first.case_id, first.UID, first.complaint, first.settlement) == ("a,b", 9007199254740993, text, None)
    assert (second.UID, second.complaint) == (7, None)


def test_unreadable_numbers_and_headers_are_errors(spark, tmp_path):
    with pytest.raises(Exception, match="UID holds no number: 12x"):
        Sources(spark, export(tmp_path, {"case_id": "a", "UID": "12x"}), "csv").settlements.collect()
    (tmp_path / "other").mkdir()
    with pytest.raises(Exception, match="(?i)header"):
        Sources(spark, export(tmp_path / "other", {"case_id": "a"}, names=NAMES[::-1]), "csv").settlements.collect()


def test_broken_records_and_unreadable_values_are_kept_apart(spark, tmp_path):
    source = export(
        tmp_path,
        {"case_id": "a", "UID": "12.0", "incident_date": "2014-02-03", "complaint": "x\ny"},
        {"case_id": "b", "UID": "12x", "incident_date": "2014-02-30"},
        {"case_id": "c", "UID": "-9223372036854775808"},
    )
    with gzip.open(tmp_path / "settlements.csv.gz", "at", encoding="utf-8", newline="") as file:
        file.write("too,few\n" + "d" + "," * len(NAMES) + "too many\n")
    table, unreadable, broken = land_csv_export(spark, source, "settlements")
    assert {r.case_id: (r.UID, str(r.incident_date), r.complaint) for r in table.collect()} == {
        "a": (12, "2014-02-03", "x\ny"), "b": (None, "None", None), "c": (-(2**63), "None", None),
    }
    assert {tuple(r) for r in unreadable.collect()} == {("settlements", "UID", "12x"), ("settlements", "incident_date", "2014-02-30")}
    assert sorted(r.record.strip()[:7] for r in broken.collect()) == ["d,,,,,,", "too,few"]
