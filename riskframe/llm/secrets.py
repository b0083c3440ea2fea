"""Secrets in every version of every file, where no content is ever scanned twice by the same rule.

Texts are named by the SHA-256 of their content. A ledger, a stored table that outlives the run, says for each
content which rules have read it, each in which version, and what they found. A scan reads only the contents that
some current rule has not read yet, with only those rules, and then gives all paths of a content its findings.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.personal_data import count_of, span_list
from riskframe.llm.tables import new_path, read_table
from riskframe.operators.spread import join_spread
from riskframe.plans.storage import read_if_written


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0
    ignore_case: bool = False

    @property
    def version(self) -> str:
        """Changes with everything that decides what the rule finds."""
        return self.kind + "-" + hashlib.sha256(repr(self).encode()).hexdigest()[:12]

    def finder(self):
        pattern = re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))

        def find(text: str) -> list[tuple[int, int]]:
            return [m.span() for m in pattern.finditer(text) if m.end(self.group) - m.start(self.group) >= self.shortest]

        return find


ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

#: In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", ASSIGNED, shortest=6, group=2, ignore_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=20),
    Rule("hex", r"[0-9a-f]+", shortest=24),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+"),
    Rule("service_token", r"(?:gh[oprsu]_|github_pat_|xox[abeprs]-)[A-Za-z0-9_-]+", shortest=20),
    Rule("url_password", r"://[^\s/:@]++:[^\s/:@]++@"),
)
#: Kinds that the report counts.
COUNTED = ("assign", "access", "hex")

FOUND = "array<struct<version:string,start:long,end:long>>"
LEDGER = f"content string, versions array<string>, found {FOUND}"
_FOUND = pa.list_(pa.struct([("version", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _scanner(rules: Sequence[Rule]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = {rule.version: rule.finder() for rule in rules}
        for batch in batches:
            found = [
                [(version, *span) for version in versions.as_py() for span in finders[version](text.as_py())]
                for text, versions in zip(batch.column("text"), batch.column("versions"), strict=True)
            ]
            found = [[dict(zip(("version", "start", "end"), f, strict=True)) for f in row] for row in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), batch.column("versions"), pa.array(found, _FOUND)], names=["content", "versions", "found"]
            )

    return scan


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per content that was ever scanned. Rows of several scans of a content are put together."""
    entries = read_if_written(spark, path, LEDGER)
    if entries is None:
        return spark.createDataFrame([], LEDGER)
    return entries.groupBy("content").agg(
        F.array_distinct(F.flatten(F.collect_list("versions"))).alias("versions"),
        F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"),
    )


def scan_new_contents(texts: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Scan what the ledger lacks of ``texts`` (content, text) and add it to the ledger.

    Every ledger row is true by itself, so a scan that stopped half-way, or one that runs beside another, does
    no harm: the next scan reads what is missing.
    """
    current = F.array(*(F.lit(rule.version) for rule in rules))
    # one text of each content; copies are dropped before the shuffle
    distinct = texts.groupBy("content").agg(F.any_value("text").alias("text"))
    known = _ledger(texts.sparkSession, ledger).select("content", F.col("versions").alias("read"))
    missing = F.array_except(current, F.coalesce("read", F.array().cast("array<string>")))
    unread = distinct.join(known, "content", "left").select("content", "text", missing.alias("versions"))
    unread.filter(F.size("versions") > 0).mapInArrow(_scanner(rules), LEDGER).write.mode("append").parquet(ledger)


def find_secrets(files: DataFrame, path: str, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(path, content, found) for each row of ``files``: the spans of its text with kind, start and end.

    ``files`` has the column named by ``path`` and text, one row for each version of each file; other columns
    are ignored. Spans count code points, end exclusive, and are sorted by start, then by the order of
    ``rules``. A null text is empty; an empty one has no spans. Repeated rows give repeated rows, and an empty
    table an empty result. ``ledger`` is the folder of the ledger, which is made if there is none.
    """
    text = F.coalesce("text", F.lit(""))
    scan_new_contents(files.select(F.sha2(text, 256).alias("content"), text.alias("text")), ledger, rules)
    order = F.create_map(*(F.lit(x) for i, rule in enumerate(rules) for x in (rule.version, i)))
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    spans = F.array_sort(
        F.transform(
            F.filter("found", lambda f: F.map_contains_key(order, f["version"])),
            lambda f: F.struct(f["start"].alias("start"), order[f["version"]].alias("rule"), f["end"].alias("end")),
        )
    )
    named = F.transform(spans, lambda s: F.struct(kinds[s["rule"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    with_findings = _ledger(files.sparkSession, ledger).select("content", named.alias("found")).filter(F.size("found") > 0)
    paths = files.select(path, F.sha2(text, 256).alias("content"))
    none = F.array().cast("array<struct<kind:string,start:long,end:long>>")
    return join_spread(paths, with_findings, "content", path).withColumn("found", F.coalesce("found", none))


def secret_report(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets of each document, read from its whole text. Without a ``ledger`` of earlier runs a new one is begun."""
    found = find_secrets(read_table(spark, folder, "documents"), "doc_id", ledger or new_path(spark, "secret-ledger"))
    counted: Column = F.filter("found", lambda s: s["kind"].isin(*COUNTED))
    return found.select(
        "doc_id",
        *(count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in COUNTED),
        F.sha2(span_list(counted), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )
