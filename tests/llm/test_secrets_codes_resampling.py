"""Secret ledger, vector codes and resampling, each against a plain version over all rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np

from riskframe.llm.cover_tree import codes_and_errors, cover_tree, squared, sums_by_entry
from riskframe.llm.resampling import BUCKETS, resample
from riskframe.llm.secrets import RULES, Rule, find_secrets, scan_new_contents
from riskframe.llm.vector_codes import ENTRIES, PARTS, ROUNDS, codebook_digest, learn_codebooks, vector_codes

# made-up credentials
HEX = "0123456789abcdef" * 2
KEY = "AKIA" + "ABCD1234" * 2
FILES = [
    ("a.py", 1, f"password = '{HEX}' # é"),
    ("a.py", 2, f"é PASSWD:hunter2! {KEY}"),
    ("b.py", 1, f"password = '{HEX}' # é"),
    ("b.py", 1, f"password = '{HEX}' # é"),
    ("c.py", 1, "token=short, api_key: 12345 AKIA123 abcdef"),
    ("d.py", 1, None),
    ("e.py", 1, ""),
    (None, 1, "-----BEGIN RSA PRIVATE KEY-----\nhttps://me:pass@example.org/"),
]
FILE = "path string, version int, text string"


def plain_spans(text: str | None) -> list[tuple]:
    found = [
        (m.start(), i, rule.kind, m.end())
        for i, rule in enumerate(RULES)
        for m in re.finditer(rule.pattern, text or "", re.A | re.I * rule.ignore_case)
        if len(m[rule.group]) >= rule.shortest
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_all_paths_of_a_content_get_its_secrets(spark):
    ledger = tempfile.mkdtemp() + "/ledger"
    files = spark.createDataFrame(FILES, FILE)
    found = [(r.path, [tuple(s) for s in r.found]) for r in find_secrets(files, "path", ledger).collect()]
    assert sorted(found, key=repr) == sorted(((path, plain_spans(text)) for path, _, text in FILES), key=repr)
    assert {kind for _, spans in found for kind, *_ in spans} == {"assign", "access", "hex", "private_key", "url_password"}
    assert find_secrets(files.limit(0), "path", ledger).isEmpty()


def test_only_unseen_contents_and_rules_are_scanned(spark):
    ledger = tempfile.mkdtemp() + "/ledger"
    first, second = RULES[:2]

    def scans() -> Counter:
        return Counter((r.content, v) for r in spark.read.parquet(ledger).collect() for v in r.versions)

    files = spark.createDataFrame(FILES, FILE)
    assert find_secrets(files.filter("version = 1"), "path", ledger, [first]).count() == 7
    before = scans()
    assert len(before) == 4 and set(before.values()) == {1}
    find_secrets(files, "path", ledger, [first])
    assert len(scans()) == 5 and set(scans().values()) == {1}  # a new version of a.py
    found = {r.path: r.found for r in find_secrets(files.filter("version = 2"), "path", ledger, [first, second]).collect()}
    assert [s.kind for s in found["a.py"]] == ["assign", "access"]
    assert len(scans()) == 6 and set(scans().values()) == {1}  # that content with the second rule only
    changed = Rule("assign", first.pattern, shortest=8, group=2, ignore_case=True)
    found = {r.path: r.found for r in find_secrets(files.filter("version = 2"), "path", ledger, [changed]).collect()}
    assert found == {"a.py": []}  # what the older version of the rule found no longer counts
    scan_new_contents(spark.createDataFrame([], "content string, text string"), ledger)
    assert len(scans()) == 7


def test_cover_tree_equals_comparing_all_points():
    rng = np.random.default_rng(1)
    for n in (1, 2, 40, 3000):
        points = np.floor(rng.standard_normal((n, 4)) * 30).astype(np.int32)
        points[: n // 3] = points[0]
        for entries in (points[:1].astype(np.int64), points[: n // 2 + 1][:50].astype(np.int64)):
            away = squared(points[:, None], entries[None])
            tree = cover_tree(points)
            codes, errors = codes_and_errors(tree, entries)
            assert (codes == away.argmin(axis=1)).all() and (errors == away.min(axis=1)).all()
            totals, counts = sums_by_entry(tree, entries)
            assert (counts == np.bincount(codes, minlength=len(entries))).all()
            assert all((totals[e] == points[codes == e].sum(axis=0)).all() for e in range(len(entries)))


def plain_codes(vectors: dict[int, list[float]]) -> tuple[dict, list]:
    """Lloyd's rounds by comparing every part with every entry."""
    steps = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(steps.values()))) // PARTS
    parts = {i: [v[k * width : (k + 1) * width] for k in range(PARTS)] for i, v in steps.items()}
    books = [[parts[i][k] for i in list(parts)[:ENTRIES]] for k in range(PARTS)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), e) for e, entry in enumerate(book))

    for _ in range(ROUNDS):
        for k, book in enumerate(books):
            mine: dict = {}
            for v in parts.values():
                mine.setdefault(nearest(v[k], book)[1], []).append(v[k])
            books[k] = [[sum(c) // len(mine[e]) for c in zip(*mine[e], strict=True)] if e in mine else entry for e, entry in enumerate(book)]
    found = {i: [nearest(part, book) for part, book in zip(v, books, strict=True)] for i, v in parts.items()}
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_vector_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    vectors = {i: (rng.standard_normal(32) / 3).tolist() for i in range(3, 203)}
    odd = [(0, None), (1, [None] + [1.0] * 31), (2, [float("nan")] * 32), (500, [float("inf")] * 32), (501, [1.0]), (502, [])]
    rows = [(i, v, i % 3 or None, "x") for i, v in [*vectors.items(), *odd]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, error string").repartition(5)
    want, books = plain_codes(vectors)
    got = vector_codes(frame).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    assert {r.codebooks_sha256 for r in got} == {codebook_digest([np.array(b) for b in books])}
    for r in got:
        assert r.label_error == sum(error for i, (_, error) in want.items() if i % 3 == r.vec_id % 3)
    assert vector_codes(frame.limit(0)).isEmpty()
    assert [len(book) for book in learn_codebooks(frame.filter("vec_id between 3 and 7"))[1]] == [5] * PARTS


def plain_draw(docs: dict, target: list, run: int, percent: int) -> dict:
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(f.encode()) % BUCKETS for f in runs]

    read = {i: features(text) for i, text in docs.items()}
    s, t = (Counter(b for _, buckets in texts for b in buckets) for texts in (read.values(), map(features, target)))
    in_all, in_target = sum(s.values()) + BUCKETS, sum(t.values()) + BUCKETS
    rows = {}
    for i, (_, buckets) in read.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * in_all / ((s[b] + 1) * in_target))) for b in buckets)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i, (words, _) in read.items() if words >= 20), key=lambda i: (-rows[i][2], i))
    ranks = {i: rank for rank, i in enumerate(able[: len(able) * percent // 100], 1)}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


def test_resampling_equals_counting_every_text(spark):
    draw = random.Random(3)
    words = ["The", "ÉCOLE", "it's", "x-1", "42", "ß", "and", "or", "Größe", "\t"]
    lines = [" ".join(draw.choices(words, k=draw.randint(0, 9))) for _ in range(30)] + ["", " ", "same line"] * 5
    docs = {i: "\n".join(draw.choices(lines, k=draw.randint(0, 12))) for i in range(150)} | {900: None, 901: "", 902: "\n\n"}
    target = ["The and or\nor 42", None, "École"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, key string").repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for run, percent in ((1, 10), (3, 50)):
        got = {r.doc_id: tuple(r)[1:] for r in resample(frame, wanted, run, percent).collect()}
        assert got == plain_draw(docs, target, run, percent)
    assert resample(frame.limit(0), wanted).isEmpty()
    assert resample(frame, wanted.limit(0)).count() == len(docs)
