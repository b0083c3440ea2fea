"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

E-mail and IP addresses, payment cards and international phone numbers that match their pattern and pass
its check are always reported. Weaker proposals need support: an IBAN must pass its mod-97 check, and a
short card number, a national identity number or a phone number without a country code also needs a word
nearby that says what it is.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.tables import read_table

#: Order of kinds in lists of spans; the first four are always reported.
KINDS = ("email", "ip", "card", "phone", "iban", "id_number")
ALWAYS = KINDS[:4]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGIT_GROUPS = re.compile(r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A card number in groups of four, at the start of a longer run of digits such as one with the expiry month.
GROUPED_CARD = re.compile(r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?=[ -])")
#: Phone numbers without a country code that hold brackets or dots.
LOCAL_PHONE = re.compile(r"(?<![0-9+.])(?:\([0-9]{2,4}\) ?[0-9]{3,4}[ .-][0-9]{4}|[0-9]{3}\.[0-9]{3,4}\.[0-9]{4})(?![0-9]|\.[0-9])")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")

#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    "AE": 23, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
    "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SA": 24, "SE": 24, "SI": 19, "SK": 24,
    "TR": 26,
}

#: Score of a proposal by kind, what a word nearby adds, and the score from which a proposal is reported.
PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.8, "id_number": 0.2, "short card": 0.4, "grouped card": 0.6, "local phone": 0.2}
SUPPORT, REPORTED = 0.4, 0.6
#: Words that support a kind when they stand within NEAR characters before the span.
NEAR = 40
CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|contact|write)"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|server)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|amex|credit|debit|karte|tarjeta|carte)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|tel[eé]fono|t[eé]l[eé]phone)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|konto|cuenta|compte)\b"),
    "id_number": re.compile(r"(?i)\b(?:ssn|social security|national id|identity number)\b"),
}


SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("base", pa.bool_())])
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    base: bool


def luhn(digits: str) -> bool:
    """Whether every second digit from the right, doubled, makes the digit sum a multiple of ten."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: from each @ back over all characters a local part may have."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _proposals(text: str) -> Iterator[tuple[str, str, int, int]]:
    """(kind, name of the prior, start, end) of every match that passes its checks."""
    for start, end in _emails(text):
        yield "email", "email", start, end
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", "ip", *m.span()
    for m in DIGIT_GROUPS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", "card" if len(digits) >= 16 else "short card", *m.span()
        elif (card := GROUPED_CARD.match(text, *m.span())) and luhn(re.sub("[ -]", "", card[0])):
            yield "card", "grouped card", *card.span()
        elif re.fullmatch(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", m[0]):
            yield "id_number", "id_number", *m.span()
        elif 9 <= len(digits) <= 11 and text[m.start() - 1 : m.start()] not in ("+", "."):
            yield "phone", "local phone", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", "phone", *m.span()
    for m in LOCAL_PHONE.finditer(text):
        yield "phone", "local phone", *m.span()
    for m in IBAN.finditer(text):
        places = [k for k in range(*m.span()) if text[k] != " "][: IBAN_LENGTHS.get(m[0][:2])]  # the next word may look like a part
        if 15 <= len(places) <= 34 and mod97("".join(text[k] for k in places)):
            yield "iban", "iban", m.start(), places[-1] + 1


def _apart(found: list[Span]) -> list[Span]:
    """The spans but for weaker ones that overlap one that is always reported."""
    taken: list[list[int]] = []
    for s in sorted((s for s in found if s.base), key=lambda s: s.start):
        if taken and s.start <= taken[-1][1]:
            taken[-1][1] = max(taken[-1][1], s.end)
        else:
            taken.append([s.start, s.end])

    def free(s: Span) -> bool:
        before = bisect_left(taken, [s.end]) - 1  # the last taken stretch that begins before the span ends
        return before < 0 or taken[before][1] <= s.start

    return [s for s in found if s.base or free(s)]


def find_personal_data(text: str | None) -> list[Span]:
    """The reported spans of a whole text by kind, then start; code points, end exclusive. Null: none."""
    found = []
    for kind, prior, start, end in _proposals(text or ""):
        score = PRIOR[prior] + SUPPORT * bool(CONTEXT[kind].search(text[max(0, start - NEAR) : start]))
        base = prior in ALWAYS
        if base or score >= REPORTED:
            found.append(Span(kind, start, end, round(min(score, 1.0), 2), base))
    return sorted(_apart(found), key=lambda s: (KINDS.index(s.kind), s.start))


def mask(text: str | None) -> str | None:
    """The text with each reported span replaced by its kind in angle brackets; null stays null."""
    spans = sorted(find_personal_data(text), key=lambda s: s.start)
    if not spans:
        return text
    parts, at = [], 0
    for s in spans:
        if s.start >= at:
            parts += [text[at : s.start], f"<{s.kind}>"]
        at = max(at, s.end)
    return "".join([*parts, text[at:]])


@F.pandas_udf(T.StringType())
def masked(texts: pd.Series) -> pd.Series:
    return texts.map(mask)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by its kind; all rows and columns stay."""
    return docs.withColumn("text", masked("text"))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[s._asdict() for s in find_personal_data(text.as_py())] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, SPANS)], names=["doc_id", "found"])


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, found) for each row of ``docs``: its spans with kind, start, end, score and base.

    ``docs`` has doc_id and text; other columns are ignored. ``base`` marks the spans that are reported
    whatever stands around them. A null or empty text has an empty list; repeated rows give repeated rows.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _spans, "doc_id long, found array<struct<kind:string,start:long,end:long,score:double,base:boolean>>"
    )


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and scores of personal data in each document."""
    base = F.filter("found", lambda s: s["base"])
    return personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_of(base, kind).alias(f"n_{kind}") for kind in ALWAYS),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
        F.array_join(F.transform("found", lambda s: s["score"].cast("string")), ",").alias("scores"),
    )
