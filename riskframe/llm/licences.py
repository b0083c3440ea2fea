"""Licence scan by canonical digests: a text that says the same as a known licence has the same digest.

Case, punctuation, spacing, copyright lines and spellings that licences treat as equal are normalised away.
Whole licence texts are found anywhere in a document, however it breaks lines and paragraphs, since a licence is
often quoted inside a longer text: wherever the first words of a known text stand, as many words as that text has
are digested. Short notices must be a document, paragraph or line of their
own: within a sentence the same words may say something else. All steps are built-in column functions and
one join with the short table of known digests.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import read_table

#: Spellings that licence texts treat as equal, and the one that is kept; parts of words count too.
EQUIVALENT = {
    "licence": "license",
    "organisation": "organization",
    "authoris": "authoriz",
    "favour": "favor",
    "non commercial": "noncommercial",
    "merchantibility": "merchantability",
    "copyright holder": "copyright owner",
    "https": "http",
}

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
    "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE."
)

#: Known licences by SPDX identifier: whole texts and the notices that grant them. NAMES and TEXTS add to them.
KNOWN = {
    "MIT": [
        "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\n"
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software.\n\n" + _AS_IS,
    ],
    "ISC": [
        f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{_ISC_AS_IS}",
    ],
    "0BSD": [f"{_ISC_GRANT}.\n\n{_ISC_AS_IS}"],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at\n\nhttp://www.apache.org/licenses/LICENSE-2.0\n\nUnless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ],
}

#: Names that notices give to licences; the word "license" at the end is left out.
NAMES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause", "0BSD"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "BSD 2-Clause Simplified"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "BSD 3-Clause New or Revised"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache v2.0", "Apache License, Version 2", "Apache 2"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPL v2.0", "MPLv2", "MPL 2"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal"],
}
for short, terms in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    full = f"Creative Commons {terms} 4.0"
    NAMES[f"CC-{short}-4.0"] = [f"CC {short} 4.0", f"CC {short} 4.0 International", full, f"{full} International", f"{full} International Public"]

#: The GNU licences with their versions. Each is granted in that version only, or in later ones too.
for short, terms, versions in (("GPL", "", "2.0 3.0"), ("LGPL", "Lesser ", "2.1 3.0"), ("AGPL", "Affero ", "3.0")):
    for version in versions.split():
        name = f"GNU {terms}General Public License"
        grant = f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation"
        only, later = f"{short}-{version}-only", f"{short}-{version}-or-later"
        NAMES[only] = [
            f"{called}{v}"
            for v in {version, version.removesuffix(".0")}
            for called in (f"{name} version ", f"{name} v", f"{name} ", f"{short} version ", f"{short} v", f"{short}v", f"{short} ", f"GNU {short} version ", f"GNU {short} v", f"GNU {short}v", f"GNU {short} ")
        ]
        NAMES[later] = [f"{n} {more}" for n in NAMES[only] for more in ("or later", "or any later version", "or (at your option) any later version")]
        v = version.removesuffix(".0")
        KNOWN[only] = [f"{grant}, version {v}", f"SPDX-License-Identifier: {short}-{version}"]
        KNOWN[later] = [f"{grant}, {either}version {v} of the License, or (at your option) any later version" for either in ("either ", "")]

for name, called in NAMES.items():
    KNOWN.setdefault(name, []).extend([f"SPDX-License-Identifier: {name}", *(f"Licensed under {c}" for c in called)])

#: Full texts, one file for each licence.
TEXTS = Path(__file__).with_name("licence_texts")
#: What a full text says between its preamble and the advice on how to use it, which copies shorten or leave out.
CORES = (
    r"(?s)TERMS AND CONDITIONS.*any later version\.",
    r"(?s)TERMS AND CONDITIONS.*END OF TERMS AND CONDITIONS",
    r"(?s)Section 1 -- Definitions.*jurisdiction or authority\.",
)
THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.\n\n"
)
#: A BSD text names its owner here.
OWNER = r"neither the name of (?:\S+ ){1,15}?nor the names of (?:\S+ ){1,3}?contributors"
#: How notices begin and end around the name of the licence.
GRANTED = (
    r"^(?:(?:this|the) (?:\S+ ){1,2}(?:is|are) )?(?:licensed|released|distributed|published|provided|(?:made )?available) under "
    r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
)
DETAILS = r"(?: license)?(?: (?:see|read) (?:the )?(?:\S+ ){0,3}?license(?: \S+){0,6})?$"
#: Characters that a notice may have besides the shortest wording.
AROUND = 120

#: Known texts of so many words or more count wherever they stand.
PASSAGE = 20
#: The first words of a known text, by which its copies are found.
HEAD = 8
#: Parts of a document that can equal a known text, largest first.
SCOPES = ("document", "passage", "paragraph", "line")

#: A line that names who holds the copyright. Such lines differ between copies of one licence.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\s*(?:\(c\)|©|[0-9])|\(c\)\s*[0-9]|©|all rights reserved)[^\n]*$"


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces between them. Line ends stay; null becomes empty."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"([0-9])\+", "$1 or later ")  # GPLv3+
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def one_line(text: Column) -> Column:
    """Canonical text in one line and in the spellings that are kept, also of words that a line end parted."""
    text = F.trim(F.regexp_replace(text, r"\s+", " "))
    for other, kept in EQUIVALENT.items():
        text = F.replace(text, F.lit(other), F.lit(kept))
    return text


def running(text: Column) -> Column:
    """Canonical text in one line, without the owner's name in BSD texts."""
    return F.regexp_replace(one_line(text), OWNER, "neither the name of the copyright owner nor the names of its contributors")


def notice(text: Column) -> Column:
    """A short notice in one wording, whatever it calls the work and wherever it sends for details."""
    return F.regexp_replace(F.regexp_replace(text, GRANTED, "licensed under "), DETAILS, "")


def wordings(text: str) -> list[str]:
    """``text``, and what it is without its title and other parts that copies often leave out."""
    title, _, rest = text.partition("\n\n")
    untitled = [rest] if len(title.split()) < PASSAGE <= len(rest.split()) else []
    return [text, *untitled, *(found[0] for core in CORES if (found := re.search(core, text)))]


def bsd_texts(text: str) -> dict[str, list[str]]:
    """The BSD texts of two and three clauses from the one of two, by who disclaims and with and without numbers."""
    three = text.replace("THIS SOFTWARE IS", THIRD_CLAUSE + "THIS SOFTWARE IS")
    found = {"BSD-2-Clause": [], "BSD-3-Clause": []}
    for name, whole in zip(found, (text, three), strict=True):
        for some, one in (("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"), ("AUTHOR", "AUTHOR"), ("AUTHORS", "AUTHORS"), ("REGENTS", "REGENTS")):
            said = whole.replace("BY THE COPYRIGHT HOLDERS", f"BY THE {some}").replace("SHALL THE COPYRIGHT HOLDER", f"SHALL THE {one}")
            found[name] += [said, re.sub(r"(?m)^[0-9]\. ", "", said)]
    return found


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) of every known wording."""
    full = {path.stem: [path.read_text("utf-8")] for path in sorted(TEXTS.glob("*.txt"))}
    full |= bsd_texts(full["BSD-2-Clause"][0])
    return [(name, wording) for texts in (KNOWN, full) for name in texts for text in texts[name] for wording in wordings(text)]


def known_digests(spark: SparkSession) -> DataFrame:
    """(digest, text, licence, long) of the known texts in canonical form; long ones count wherever they stand."""
    texts = [F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in known_texts()]
    known = spark.range(1).select(F.explode(F.array(*texts)).alias("known"))
    known = known.select("known.licence", running(canonical(F.col("known.text"))).alias("text"))
    known = known.withColumn("long", F.size(F.split("text", " ")) >= PASSAGE)
    known = known.withColumn("text", F.when(F.col("long"), F.col("text")).otherwise(notice(F.col("text"))))
    return known.select(F.sha2("text", 256).alias("digest"), "text", "licence", "long").distinct()


def passages(words: Column, starts: Column, known: list[Row]) -> Column:
    """(scope, start, n, digest) of each passage of ``words`` that begins like one of the ``known`` texts.

    A passage has as many words as a known text with the same first words, so it is that text if their digests are
    equal. ``starts`` are the places of words that a known text begins with.
    """
    lengths: dict[str, set[int]] = {}
    for text in (k.text.split(" ") for k in known):
        lengths.setdefault(" ".join(text[:HEAD]), set()).add(len(text))
    by_head = F.create_map(*[c for head, ns in lengths.items() for c in (F.lit(head), F.array(*map(F.lit, sorted(ns))))])

    def said(start: Column, n: Column | int) -> Column:
        return F.array_join(F.slice(words, start + 1, n), " ")

    def passage(start: Column, n: Column) -> Column:
        whole = (start == 0) & (n == F.size(words))
        return F.struct(F.when(whole, 0).otherwise(1).alias("scope"), start.alias("start"), n.alias("n"), F.sha2(said(start, n), 256).alias("digest"))

    def begun(start: Column) -> Column:
        fitting = F.filter(F.element_at(by_head, said(start, HEAD)), lambda n: start + n <= F.size(words))
        return F.transform(fitting, lambda n: passage(start, n))

    return F.flatten(F.transform(F.filter(starts, lambda start: said(start, HEAD).isin(*lengths)), begun))


def find_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licence, scope, n_texts) for each known licence in a document.

    ``docs`` has doc_id and text; other columns are ignored. ``scope`` is the largest part that equals a
    known text: ``document``, ``passage``, ``paragraph`` or ``line``; a passage is a licence text anywhere in
    a longer document. ``n_texts`` counts the equal parts of that scope. Null and empty texts, and texts
    without a known licence, give no row; repeated rows of one doc_id count together.
    """
    known = known_digests(docs.sparkSession)
    texts = known.collect()  # as many rows as there are known texts
    longest = max(len(k.text) for k in texts if not k.long) + AROUND
    long = [k for k in texts if k.long]
    text = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), canonical(F.col("text")).alias("text"))

    def of_scope(scope: str, parts: Column) -> Column:
        # every notice has one of these words
        parts = F.filter(parts, lambda part: F.contains(part, F.lit("under")) | F.contains(part, F.lit("spdx")))
        return F.transform(parts, lambda part: F.struct(F.lit(SCOPES.index(scope)).alias("scope"), one_line(part).alias("part")))

    parts = F.concat(
        of_scope("document", F.array("text")),
        of_scope("paragraph", F.split("text", r"\n[ \n]*\n")),
        of_scope("line", F.split("text", r"\n")),
    )
    nowhere = F.lit(None).cast("int")
    notices = F.transform(
        F.filter(parts, lambda p: F.length(p["part"]) <= longest),
        lambda p: F.struct(p["scope"].alias("scope"), nowhere.alias("start"), nowhere.alias("n"), F.sha2(notice(p["part"]), 256).alias("digest")),
    )
    first = {k.text.split(" ")[0] for k in long}
    starts = F.array_compact(F.transform("words", lambda word, place: F.when(word.isin(*first), place)))
    digests = (
        text.withColumn("words", F.split(running(F.col("text")), " "))
        .withColumn("starts", starts)
        .select("doc_id", "row", F.explode(F.concat(passages(F.col("words"), F.col("starts"), long), notices)).alias("p"))
        .select("doc_id", "row", "p.*")
    )
    # a known text within a longer one does not count again
    end = F.col("start") + F.col("n")
    before = Window.partitionBy("doc_id", "row").orderBy("start", F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    found = (
        digests.join(F.broadcast(known.drop("text", "long")), "digest")
        .withColumn("within", F.coalesce(F.max(end).over(before) >= end, F.lit(False)))
        .where(~F.col("within"))
    )
    by_scope = found.groupBy("doc_id", "licence", "scope").agg(F.count("*").alias("n_texts"))
    return (
        by_scope.groupBy("doc_id", "licence")
        .agg(F.min(F.struct("scope", "n_texts")).alias("first"))
        .select(
            "doc_id",
            "licence",
            F.element_at(F.array(*map(F.lit, SCOPES)), F.col("first.scope") + 1).alias("scope"),
            "first.n_texts",
        )
    )


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences in each document."""
    return find_licences(read_table(spark, folder, "documents"))
