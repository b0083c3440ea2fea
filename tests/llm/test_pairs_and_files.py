"""Similar texts and vectors, archives, packing and chat formatting, each against a plain version."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from riskframe.llm.archive import build_index, find_captures, read_captures, write_archive
from riskframe.llm.chat import format_turns, parse, read_back, render
from riskframe.llm.cutting_stock import cutting_plan
from riskframe.llm.near_text import drop_similar, similar_documents
from riskframe.llm.near_vectors import similar_vectors
from riskframe.llm.packing import LENGTH, TOKENIZER, pack
from riskframe.llm.tokens import TokenIds, tokenizer_text


def components(ids: list, linked) -> dict:
    """(smallest id reachable, links) of each id, by looking at every pair."""
    smallest = {i: i for i in ids}
    links = {i: [j for j in ids if j != i and linked(i, j)] for i in ids}
    for _ in ids:
        for i in ids:
            smallest[i] = min([smallest[i], *(smallest[j] for j in links[i])])
    return {i: (smallest[i], len(links[i])) for i in ids}


def test_similar_documents_equal_all_pairs(spark):
    draw = random.Random(2)
    texts: dict = {900: None, 901: "", 902: "two words", 903: "Two  WORDS", 904: None}
    for k in range(0, 120, 4):
        words = [f"w{draw.randint(0, 10_000)}" for _ in range(120)]
        for copy in range(4):
            changed = list(words)
            for _ in range(copy * 2):
                changed[draw.randrange(len(changed))] = "other"
            texts[k + copy] = " ".join(changed)

    def grams(i):
        words = (texts[i] or "").lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()

    sets = {i: grams(i) for i in texts}
    want = components(list(texts), lambda i, j: len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) > 0)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, bucket string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(docs).collect()}
    assert got == want
    assert similar_documents(docs.limit(0)).isEmpty()


def test_similar_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = {}
    for k in range(0, 200, 5):
        centre = rng.standard_normal(32)
        for copy in range(5):
            rows[k + copy] = (centre + copy * 0.12 * rng.standard_normal(32)).tolist()
    odd = {900: None, 901: [0.0] * 32, 902: [float("nan")] * 32, 903: [], 904: [None] + [1.0] * 31}
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows.items()}
    want = components(list(rows), lambda i, j: units[i] @ units[j] >= 0.95) | {i: (i, 0) for i in odd}
    frame = spark.createDataFrame(list((rows | odd).items()), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.component_id, r.n_links) for r in similar_vectors(frame).collect()}
    assert got == want


def test_archive_gives_back_every_page(spark):
    shared = "<p>" + "the same page " * 20 + "</p>"
    pages = [(k, f"http://www.site{k % 3}.example.org:80/a/{k % 7}#top", shared if k % 4 == 0 else f"<p>é {k}</p>") for k in range(40)]
    pages += [(40, None, None), (41, "no address", ""), (-3, "http://site0.example.org/x", "short")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = build_index(write_archive(frame))
    read = {r.page_id: r for r in read_captures(find_captures(index, frame)).collect()}
    assert set(read) == {p[0] for p in pages}
    for page_id, _, html in pages:
        record = read[page_id]
        if html == shared and page_id > 0:
            assert (record.record_type, record.refers_to, bytes(record.payload)) == ("revisit", 0, b"")
        else:
            assert (record.record_type, record.refers_to, bytes(record.payload).decode()) == ("response", None, html or "")
    one = spark.createDataFrame([("https://WWW.site1.example.org/a/1",)], "url string")
    assert {r.page_id for r in find_captures(index, one).collect()} == {1, 22}
    unknown = spark.createDataFrame([("https://zzz.example.org/",), (None,)], "url string")
    assert {r.page_id for r in find_captures(index, unknown).collect()} == {40}


def test_cutting_plan_uses_every_piece_once():
    draw = random.Random(1)
    demand = {size: draw.randint(1, 30) for size in draw.sample(range(1, 33), 25)}
    plan = cutting_plan(demand, 64)
    total: dict = {}
    for pattern, times in plan:
        assert sum(size * n for size, n in pattern.items()) <= 64
        for size, n in pattern.items():
            total[size] = total.get(size, 0) + n * times
    assert total == demand
    least = sum(size * n for size, n in demand.items()) / 64  # can be reached, as no piece is longer than half a roll
    assert sum(times for _, times in plan) <= 1.05 * least + 2
    assert cutting_plan({}, 64) == []


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return tokenizer_text(TOKENIZER)


def test_looked_up_words_give_the_tokenizers_ids(tokenizer):
    ids = TokenIds(tokenizer)
    for text in ("It's HERE, isn't it? 'Tis 12.5%", "Ça va; ÉCOLE œuvre", "ΑΣ İx é a\tb c", "x<|endoftext|> y_z", "", "  \n "):
        assert ids.of(text).tolist() == ids.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packing_keeps_every_id_once(spark, tokenizer):
    draw = random.Random(6)
    texts = {k: " ".join(draw.choices(["one", "two", "thirteen", "unlikelyword"], k=draw.choice([3, 80, 900, 6000]))) for k in range(60)}
    texts |= {60: None, 61: ""}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, length int")
    ids = TokenIds(tokenizer)
    pieces, sequences = {}, {}
    for r in pack(docs, tokenizer).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, ids.dtype).tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for k, text in texts.items():
        parts = sorted(pieces[k])
        assert sum((p for _, p in parts), []) == [*ids.of(text or "").tolist(), 2]
        assert [s for s, _ in parts] == [sum(len(p) for _, p in parts[:n]) for n in range(len(parts))]
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= LENGTH
    assert pack(docs.limit(0), tokenizer).isEmpty()


def test_short_documents_fill_sequences(spark, tokenizer):
    docs = spark.range(10_000).selectExpr("id AS doc_id", "'one two three' AS text")
    packed = pack(docs, tokenizer)
    assert packed.agg({"length": "max"}).first()[0] == 4
    assert packed.select("sequence_id").distinct().count() == 10


def test_similar_rows_and_repeated_rows_leave_one(spark):
    text = " ".join(f"w{k}" for k in range(50))
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (2, text + " more", "b"), (3, None, "c")], "doc_id long, text string, dropped_id string")
    assert sorted(r.doc_id for r in drop_similar(docs).collect()) == [1, 3]


def test_chat_grammar_round_trip():
    # turns made up from the template's own signs
    signs = ["\\", "### ", "#", " ", ": ", ":", "</turn>", " </turn>\n", "\n", "<", "/", "a", "é", "assistant"]
    draw = random.Random(1)
    for _ in range(20_000):
        turns = [("".join(draw.choices(signs, k=draw.randint(0, 3))), "".join(draw.choices(signs, k=draw.randint(0, 7)))) for _ in "ab"]
        assert [turn[:2] for turn in parse("".join(render(*turn) for turn in turns))] == turns


def test_chat_digests(spark):
    # made-up turns
    rows = [(1, 1, "assistant", "b </turn>"), (1, 0, "user", "a"), (2, 0, None, None), (1, 2, "assistant", "c")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in read_back(format_turns(frame)).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert found[1].turns_sha256 == digest("user\na\nassistant\nb </turn>\nassistant\nc\n")
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (3, 10, digest("b </turn>c"))
    assert (found[2].n_turns, found[2].turns_sha256, found[2].loss_chars) == (1, digest("\n\n"), 0)
    assert read_back(format_turns(frame.limit(0))).isEmpty()
