"""Leak search, personal data, languages, licences and quality on small invented texts."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from riskframe.llm.benchmark_leaks import drop_leaks, find_leaks
from riskframe.llm.language import predict_language
from riskframe.llm.licences import KNOWN, TEXTS, bsd_texts, find_licences, known_digests
from riskframe.llm.personal_data import find_personal_data, luhn, mask, mask_personal_data, mod97, personal_data
from riskframe.llm.quality import judge

QUESTION = "if Maria buys 12 apples for 3 dollars each how much money does Maria pay in total at the market today"
DOCS = "doc_id long, text string, hash string, item_id string"


def test_leaks_with_other_numbers_and_names_are_found(spark):
    docs = spark.createDataFrame(
        [
            (1, f"some words before it and then {QUESTION} and some more", "x", "y"),
            (2, QUESTION.replace("Maria", "Oleg").replace("12", "95").replace("3 dollars", "7 euros"), "x", "y"),
            # one of two equal names changed: not the same question
            (3, QUESTION.replace("does Maria", "does Oleg"), "x", "y"),
            (4, "a text about something else that has many words but none of the question in it", "x", "y"),
            (5, None, None, None),
            (6, "", "", ""),
            (1, f"some words before it and then {QUESTION} and some more", "x", "y"),
        ],
        DOCS,
    )
    benchmark = spark.createDataFrame([(7, QUESTION), (8, None), (9, "too short"), (7, QUESTION)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert found[1, 7].n_changed == 0 and found[1, 7].covered == 1
    assert found[2, 7].n_changed >= 3
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark).collect()) == [3, 4, 5, 6]
    assert find_leaks(docs, benchmark.limit(0)).isEmpty() and find_leaks(docs.limit(0), benchmark).isEmpty()


def test_leaks_with_a_word_more_or_less_are_found(spark):
    words = QUESTION.split()
    docs = [(1, " ".join([*words[:10], "really", *words[10:]])), (2, " ".join(words[:10] + words[11:])), (3, " ".join(words[:9]))]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, QUESTION)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {1, 2}


def test_leaks_in_other_letters_are_found(spark):
    item = "Maria Lopez met Oleg in Paris. They bought 12 apples there. Then Oleg and Maria Lopez went home to Rome by train."
    docs = [(1, f"so {item.lower()} and on"), (2, item.upper()), (3, item.title()), (4, item.lower().replace("12", "40")), (5, item[:40].lower())]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {(r.doc_id, r.covered, r.n_changed) for r in found.collect()} == {(1, 1, 0), (2, 1, 0), (3, 1, 0), (4, 1, 1)}


def test_short_items_are_found(spark):
    items = [(1, "What is the capital of France?"), (2, "What is 12 + 30 ?"), (3, "1 2 3 4 5 6 7 8 9 10 11 12"), (4, "?")]
    docs = [(1, "He asked: what is the capital of France? Paris."), (2, "Q: What is 12 + 30 ? A: 42"), (3, "What is 12 + 31 ?"), (4, "0 1 2 3 4 5 6 7 8 9 10 11 12 ?")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.covered, r.n_changed) for r in found.collect()} == {(1, 1, 1, 0), (2, 2, 1, 0), (4, 3, 1, 0)}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The spans that are always reported, by the patterns as they are defined."""
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, passes) in checks.items()
        for m in re.finditer(pattern, text)
        if passes(m[0], re.sub(r"\D", "", m[0]))
    ]


def test_personal_data_equals_the_plain_patterns():
    # invented addresses and the public test number of a card
    parts = ["@", ".", "-", " ", "+", "1", "25", "256", "a", "b.c", "(", ")", "4111111111111111", "x@y.z", "1.2.3.4", "+1 202-555-0100", "é", "\n"]
    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        assert [s[:3] for s in find_personal_data(text) if s.base] == plain_spans(text), text


def test_weaker_proposals_need_a_checksum_or_a_word_nearby():
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765431")
    assert [s.kind for s in find_personal_data("account GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert not find_personal_data("part 202 555 0100")
    assert [s.kind for s in find_personal_data("phone 202 555 0100")] == ["phone"]
    assert mask("write to a@b.co, now") == "write to <email>, now"


def test_numbers_next_to_other_text():
    # the public test number of a card, an example IBAN and invented phone numbers
    for text, want in (
        ("card 4111 1111 1111 1111 12/27", ("card", "4111 1111 1111 1111")),
        ("IBAN BE68 5390 0754 7034 BIC KRED", ("iban", "BE68 5390 0754 7034")),
        ("phone (202) 555-0100", ("phone", "(202) 555-0100")),
        ("phone 202.555.0100.", ("phone", "202.555.0100")),
    ):
        assert [(s.kind, text[s.start : s.end]) for s in find_personal_data(text)] == [want]
    assert not find_personal_data("version 202.555.0100 and (202) 555-0100")


def test_long_texts_take_time_in_proportion():
    text = "phone 202 555 0100 or +1 202-555-0100, " * 25_000
    begun = time.process_time()
    assert len(find_personal_data(text)) == 50_000
    assert time.process_time() - begun < 20


def test_personal_data_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "é a@b.co"), (2, None), (3, ""), (1, "é a@b.co")], "doc_id long, text string")
    found = sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.found]) for r in personal_data(docs).collect())
    assert found == [(1, [("email", 2, 8)]), (1, [("email", 2, 8)]), (2, []), (3, [])]
    assert sorted(mask_personal_data(docs).collect(), key=str) == sorted(
        [(1, "é <email>"), (2, None), (3, ""), (1, "é <email>")], key=str
    )


def test_languages_of_held_out_texts(spark):
    words = {"en": "the of and with that this from have were which", "de": "der die und nicht mit sich auch eine werden über"}
    draw = random.Random(1)
    rows = [(k, " ".join(draw.choices(words[lang].split(), k=20)), lang) for k, lang in enumerate(["en", "de"] * 40)]
    training = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = spark.createDataFrame(
        [(1, "this and that with the"), (2, "und nicht über die"), (3, None), (4, "12 + 3"), (5, "ξψω")], "doc_id long, text string"
    )
    found = {r.doc_id: r for r in predict_language(docs, training).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert found[1].accepted and not found[5].accepted and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in predict_language(docs, training.limit(0)).collect()} == {"und"}


def test_licences_in_other_spelling(spark):
    whole = "Copyright (c) 2020 Some Body\n\n" + KNOWN["MIT"][0].upper().replace(",", " ,")
    rows = [(1, whole), (2, "text\nlicenced under the apache Licence, version 2.0\nmore"), (3, None), (4, ""), (5, "no licence at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("licence", F.lit("clash"))
    found = {(r.doc_id, r.licence, r.scope) for r in find_licences(docs).collect()}
    assert found == {(1, "MIT", "document"), (2, "Apache-2.0", "line")}
    assert find_licences(docs.limit(0)).isEmpty()


def test_licence_texts_quoted_in_longer_documents(spark):
    title, _, untitled = KNOWN["MIT"][0].partition("\n\n")
    comment = "\n".join(f" * {line}" for line in untitled.replace(", ", ",\n").split("\n"))
    rows = [
        (1, f"# A tool\n\nIt does things.\n\n{title}\n\n{untitled}\n\nMore about it."),
        (2, untitled),
        (3, f"/*\n{comment}\n */\nint main;"),
        (4, f"First\n\n{KNOWN['ISC'][0]}\n\nSecond\n\n{KNOWN['ISC'][0]}"),
        (5, untitled[: len(untitled) // 2]),
    ]
    found = {tuple(r) for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "MIT", "passage", 1), (2, "MIT", "document", 1), (3, "MIT", "passage", 1), (4, "ISC", "passage", 2)}


def test_licence_passages_equal_a_search_for_each_text(spark):
    """Documents put together from known texts, their pieces and other words, against a plain search."""
    known = [k for k in known_digests(spark).collect() if k.long]
    draw = random.Random(3)
    docs = []
    for k in range(60):
        parts = []
        for _ in range(draw.randint(1, 4)):
            words = draw.choice(known).text.split()
            cut = draw.choice([0, 0, 1, 9, -1])
            parts += [" ".join(words[cut:] if cut >= 0 else words[:cut]), draw.choice(["", "permission is hereby", "other words"])]
        docs.append((k, " ".join(" ".join(parts).split())))
    wanted = set()
    for k, rest in docs:
        for one in sorted(known, key=lambda one: -len(one.text)):
            rest, n = re.subn(rf"(?<!\S){re.escape(one.text)}(?!\S)", "|", rest)
            wanted |= {(k, one.licence)} if n else set()
    found = find_licences(spark.createDataFrame(docs, "doc_id long, text string")).where("scope IN ('document', 'passage')")
    assert {(r.doc_id, r.licence) for r in found.collect()} == wanted


def test_repeated_rows_with_licences_count_together(spark):
    rows = [(1, KNOWN["MIT"][0])] * 2 + [(2, f"{KNOWN['ISC'][0]} {KNOWN['ISC'][0]}")]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(1, "MIT", "document", 2), (2, "ISC", "passage", 2)}


def test_common_licences_by_full_text_and_notice(spark):
    full = {path.stem: path.read_text("utf-8") for path in TEXTS.glob("*.txt")}
    texts = [(name, f"Read this first.\n\n{text}\n\nThat was all.") for name, text in full.items()]
    texts.append(("BSD-3-Clause", bsd_texts(full["BSD-2-Clause"])["BSD-3-Clause"][1].replace("name of the copyright holder", "name of Some Firm Ltd.")))
    notices = [
        ("Apache-2.0", "Released under the Apache License, Version 2.0."),
        ("MIT", "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details."),
        ("GPL-3.0-or-later", "Licensed under GPLv3+"),
        ("GPL-2.0-only", "// SPDX-License-Identifier: GPL-2.0"),
        ("LGPL-2.1-or-later", "Distributed under the terms of the GNU Lesser General Public License, version 2.1 or later."),
        ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
        ("BSD-3-Clause", "Available under the 3-clause BSD licence"),
    ]
    texts += [(name, f"About\n{line}\nEnd") for name, line in notices]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = sorted((r.doc_id, r.licence) for r in find_licences(docs).collect())
    assert found == [(k, name) for k, (name, _) in enumerate(texts)]
    unsaid = spark.createDataFrame([(1, "This work is not licensed under the MIT License."), (2, "It fell under the table")], docs.schema)
    assert find_licences(unsaid).isEmpty()
    known = known_digests(spark)
    assert known.select("digest").distinct().count() == known.count()


def test_quality_is_learned_and_clean_texts_stay(spark):
    draw = random.Random(5)
    clean = "some plain words of a text that reads well and says things about the world in order".split()
    rows, labels = [], []
    for k in range(200):
        bad = k % 4 == 0
        text = " ".join(draw.choices(clean, k=30))
        rows.append((k, text.upper().replace(" ", "!! ") if bad else text, f"site{k % 3}", None))
        if k < 150:
            labels.append((k, int(not bad), 0))
    docs = spark.createDataFrame([*rows, (900, None, None, "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([*labels, (0, None, None)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.kept for r in judge(docs, labels).collect()}
    assert len(found) == 201 and all(found[k] == (k % 4 != 0) for k in range(200))
    assert all(r.kept for r in judge(docs, labels.limit(0)).collect())
