"""Shared pieces of the DuckDB SQL that states what the jobs return.

The statements run over the raw tables registered as views under their source names.
They are independent re-statements used by the tests, not the way the jobs run.
"""

from __future__ import annotations

from riskframe.functions.rules import (
    COMPLAINT_BIN_DEFAULT,
    COMPLAINT_BIN_RULES,
    FORCE_BIN_DEFAULT,
    FORCE_BIN_RULES,
    sql_first_match,
)


def valid_date(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({col} AS DATE) END)"
    )


def complaints_once(first: int, last: int) -> str:
    """Complaints (one row per cr_id) with a valid incident date in first..last."""
    return (
        "SELECT cr_id, min(d) AS incident_date FROM "
        f"(SELECT cr_id, {valid_date('incident_date')} AS d FROM complaints) "
        f"WHERE year(d) BETWEEN {first} AND {last} GROUP BY cr_id"
    )


COMPLAINTS_DATED = (
    "SELECT cr_id, min(d) AS incident_date FROM "
    f"(SELECT cr_id, {valid_date('incident_date')} AS d FROM complaints) "
    "WHERE d IS NOT NULL GROUP BY cr_id"
)

BIN = sql_first_match("complaint_category", COMPLAINT_BIN_RULES, COMPLAINT_BIN_DEFAULT)
FORCE_BIN = sql_first_match("force_type", FORCE_BIN_RULES, FORCE_BIN_DEFAULT)
RESISTANCE_BIN = "(CASE WHEN contains(resistance_type, 'Passive') THEN 'Passive' ELSE 'Active' END)"
SUSTAINED = (
    "(final_outcome IS NOT NULL AND NOT contains(lower(final_outcome), 'no action taken') "
    "AND NOT contains(lower(final_outcome), 'unknown'))"
)
DAYS = (
    "(CASE WHEN contains(final_outcome, 'Day Suspension') "
    "THEN TRY_CAST(regexp_split_to_array(trim(final_outcome), '\\s+')[1] AS INTEGER) ELSE 0 END)"
)


def party_rows(first: int, last: int) -> str:
    """Accused rows of complaints in first..last with bin, sustained and days."""
    return (
        "SELECT c.cr_id, c.incident_date, a.UID, a.complaint_category, a.final_outcome, "
        f"{BIN} AS bin, {SUSTAINED} AS sustained, {DAYS} AS days "
        f"FROM ({complaints_once(first, last)}) c JOIN complaints_accused a USING (cr_id)"
    )


def t1_reports(first: int, last: int) -> str:
    return f"SELECT trr_id FROM trr_main WHERE year({valid_date('trr_date')}) BETWEEN {first} AND {last}"


def population(first: int, last: int, target_first: int) -> str:
    """Profiles accused in first..last and still serving after target_first (UID and resignation date)."""
    return (
        f"SELECT p.UID, {valid_date('p.resignation_date')} AS resignation_date FROM officer_profiles p "
        f"WHERE p.UID IN (SELECT a.UID FROM ({complaints_once(first, last)}) c "
        "JOIN complaints_accused a USING (cr_id) WHERE a.UID IS NOT NULL) "
        f"AND ({valid_date('p.resignation_date')} IS NULL "
        f"OR year({valid_date('p.resignation_date')}) > {target_first})"
    )
