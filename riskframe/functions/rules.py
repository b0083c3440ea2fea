"""Ordered keyword rules compiled to one CASE expression.

A rule is ``(label, any_of, none_of)``: a text gets ``label`` when it contains at least
one ``any_of`` keyword and none of ``none_of``. The first matching rule wins; a null
text matches nothing and gets the default. Matching is case-sensitive substring search,
so the whole rule list runs as a single codegen'd expression, with no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Sequence[str], Sequence[str]]

# Complaint bins, in rule order, with the category keywords of each.
COMPLAINT_BIN_RULES: tuple[Rule, ...] = (
    ("Use of Force - Weapon", ("TASER", "FIREARM"), ()),
    (
        "Use of Force - No Weapon",
        ("KICKED", "CHOKED", "GRAB", "STOMP", "ASSAULT", "PUNCH", "TAKE DOWN",
         "UNNECESSARY PHYSICAL CONTACT", "EXCESSIVE FORCE"),
        (),
    ),
    ("Non-Violent Civilian Contact", ("ILLEGAL ARREST", "DETENTION", "ALTERCATION", "WARRANT"), ()),
    ("Racial/Ethnic", ("RACIAL",), ()),
    ("Officer Drug Use/Possession", ("DRUG", "INTOXIC", "D.U.I", "ALCOHOL"), ()),
)
COMPLAINT_BIN_DEFAULT = "Other/Unknown"
COMPLAINT_BINS: tuple[str, ...] = tuple(
    dict.fromkeys([r[0] for r in COMPLAINT_BIN_RULES] + [COMPLAINT_BIN_DEFAULT])
)
USE_OF_FORCE_BINS: tuple[str, ...] = ("Use of Force - Weapon", "Use of Force - No Weapon")

# Force used in a member action of a use-of-force report.
FORCE_BIN_RULES: tuple[Rule, ...] = (
    ("Physical Force", ("Force", "Impact"), ()),
    ("Non-Lethal Weapon", ("Chemical",), ()),
    ("Non-Lethal Weapon", ("Taser",), ("Display",)),
    ("Firearm", ("Firearm",), ()),
)
FORCE_BIN_DEFAULT = "Other"

# Resistance of the subject.
RESISTANCE_BIN_RULES: tuple[Rule, ...] = (("Passive", ("Passive",), ()),)
RESISTANCE_BIN_DEFAULT = "Active"

RESISTANCE_BINS: tuple[str, ...] = ("Active", "Passive")
FORCE_BINS: tuple[str, ...] = ("Firearm", "Non-Lethal Weapon", "Other", "Physical Force")
# The eight resistance x force combinations, the pivot columns of the action block.
ACTION_COMBOS: tuple[str, ...] = tuple(f"{r} - {f}" for r in RESISTANCE_BINS for f in FORCE_BINS)


def _any(text: Column, words: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def rule_matches(text: Column, any_of: Sequence[str], none_of: Sequence[str] = ()) -> Column:
    cond = _any(text, any_of)
    for word in none_of:
        cond = cond & ~text.contains(word)
    return cond


def first_match(text: Column | str, rules: Sequence[Rule], default: str) -> Column:
    """Label of the first rule whose keywords occur in ``text``; ``default`` otherwise."""
    text = F.col(text) if isinstance(text, str) else text
    expr = None
    for label, any_of, none_of in rules:
        cond = rule_matches(text, any_of, none_of)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def complaint_bin(category: Column | str = "complaint_category") -> Column:
    return first_match(category, COMPLAINT_BIN_RULES, COMPLAINT_BIN_DEFAULT)


def force_bin(force_type: Column | str = "force_type") -> Column:
    return first_match(force_type, FORCE_BIN_RULES, FORCE_BIN_DEFAULT)


def resistance_bin(resistance_type: Column | str = "resistance_type") -> Column:
    return first_match(resistance_type, RESISTANCE_BIN_RULES, RESISTANCE_BIN_DEFAULT)


def action_combo(resistance: Column, force: Column) -> Column:
    return F.concat_ws(" - ", resistance, force)


def sql_first_match(text_sql: str, rules: Sequence[Rule], default: str) -> str:
    """The same rule list as SQL text (used by the SQL statements that check the jobs)."""

    def lit(s: str) -> str:
        return "'" + s.replace("'", "''") + "'"

    arms = []
    for label, any_of, none_of in rules:
        cond = "(" + " OR ".join(f"contains({text_sql}, {lit(w)})" for w in any_of) + ")"
        for w in none_of:
            cond += f" AND NOT contains({text_sql}, {lit(w)})"
        arms.append(f"WHEN {cond} THEN {lit(label)}")
    return "CASE " + " ".join(arms) + f" ELSE {lit(default)} END"
