"""Benchmark questions in documents, also with other numbers, names or units than in the benchmark.

Each text becomes a template: numbers (with their units) and names turn into typed slots, all other words
stay. Windows over the templates of documents and benchmark items are joined by hash. Matches that keep
nearly the same distance between document and item are one candidate; it counts as a leak when they cover enough
of the item and each value of the item's slots became the same value everywhere.

A name is told by its capital letter, which a copy in other letters lacks. So windows that hold names are also
looked up with the names as plain words in small letters. Items with too few words for any window are looked up
word for word, with their own numbers.

The windows of the benchmark also fill a bitmap of fixed size that every task holds, so only document
windows that probably occur in the benchmark are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import read_table, stored
from riskframe.llm.words import Codes, windows_of_widths

#: Template tokens in a window, and how many of them must be words. Items without such a window are found word for word only.
WIDTH, WORDS = 8, 5
#: Share of an item's words that a document must hold.
COVERED = 0.6
#: Words that may be added or left out between two matches of one occurrence.
SLACK = 5
#: Bits of the bitmap, whatever the size of the benchmark.
BITS = 1 << 23

NAME, NUMBER, UNIT, QUANTITY, NOTHING = (np.uint64(k) for k in range(5))
UNITS = set(
    "mm cm m km in ft yd mi inch inches feet yard yards mile miles meter meters metre metres mg g kg t lb lbs oz gram "
    "grams pound pounds ton tons ml l liter liters litre litres gallon gallons s sec min h hr hour hours minute minutes "
    "second seconds day days week weeks month months year years kmh mph dollar dollars euro euros cent cents usd eur "
    "percent degrees".split()
)
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_NUMBER = re.compile(r"[0-9]+(?:[.,:/][0-9]+)*([^\W\d]*)")


def token_code(word: str) -> int:
    """The slot that a word between spaces fills, or a hash of the word itself."""
    bare = _EDGES.sub("", word)
    if not bare:
        return int(QUANTITY if "%" in word else NOTHING)
    if number := _NUMBER.fullmatch(bare):
        return int(QUANTITY if number[1] or word[-1] in "%€$" or word[0] in "€$£" else NUMBER)
    if bare.lower() in UNITS:
        return int(UNIT)
    if bare[0].isupper() and not bare.isupper():
        return int(NAME)
    return xxhash.xxh64_intdigest(bare.lower()) | 8


_TOKENS = Codes(__name__, token_code)
_VALUES = Codes(__name__, lambda word: xxhash.xxh64_intdigest(_EDGES.sub("", word).lower()))
#: Words as they are, in codes that no template has.
_EXACT = Codes(__name__, lambda word: xxhash.xxh64_intdigest(_EDGES.sub("", word).lower() or word, seed=1))


class Template(NamedTuple):
    words: list[str]
    #: The text's tokens with names as plain words, and where in ``words`` each begins.
    plain: np.ndarray
    places: np.ndarray
    #: Which tokens are names, and which begin a slot or word of the template: all but further names in a row.
    named: np.ndarray
    first: np.ndarray
    #: The template's tokens.
    codes: np.ndarray


def template(text: str | None) -> Template:
    """A number and its unit are one slot, as are names in a row. Signs that stand alone are left out."""
    words = (text or "").split()
    codes = _TOKENS.of(words)
    places = np.flatnonzero(codes != NOTHING)
    codes = codes[places]
    measured = np.zeros(len(codes), dtype=bool)
    measured[1:] = (codes[:-1] == NUMBER) & (codes[1:] == UNIT)
    codes, places = codes[~measured], places[~measured]
    codes[codes == NUMBER] = QUANTITY
    named = codes == NAME
    first = np.ones(len(codes), dtype=bool)
    first[1:] = ~(named[1:] & named[:-1])
    plain = codes.copy()
    plain[named] = _VALUES.of([words[k] for k in places[named].tolist()]) | np.uint64(8)
    return Template(words, plain, places, named, first, codes[first])


def _probable(hashes: np.ndarray, known: np.ndarray | None) -> np.ndarray:
    """Which of the ``hashes`` the bitmap ``known`` holds; all without one."""
    return np.ones(len(hashes), dtype=bool) if known is None else known[(hashes & np.uint64(BITS - 1)).astype(np.int64)]


def _found_windows(t: Template, widths: list[int], nameless: list[int], known: np.ndarray | None) -> Iterator[tuple[int, int, int, int, int, list[int]]]:
    """(width, hash, position in the template, first token, last token, tokens that are slots) of each window with
    enough words, if ``known`` may hold it. Names count as plain words too in windows of the ``nameless`` widths."""
    begins = np.flatnonzero(t.first)
    for codes, sought in ((t.codes, widths), (t.plain, nameless if t.named.any() else [])):
        words = np.concatenate([[0], np.cumsum(codes > np.uint64(7))])
        names = np.concatenate([[0], np.cumsum(t.named)])
        for width, hashes in windows_of_widths(codes, sought):
            keep = _probable(hashes, known)
            if not keep.any():
                continue
            keep &= words[width:] - words[:-width] >= WORDS
            if codes is t.plain:  # without names the template has the same window
                keep &= names[width:] - names[:-width] > 0
            for k in np.flatnonzero(keep).tolist():
                slots = np.flatnonzero(codes[k : k + width] <= 7) + k
                if codes is t.plain:
                    yield width, int(hashes[k].view(np.int64)), int(t.first[: k + 1].sum()) - 1, k, k + width - 1, slots.tolist()
                else:
                    end = begins[k + width] if k + width < len(begins) else len(t.plain)
                    yield width, int(hashes[k].view(np.int64)), k, int(begins[k]), int(end) - 1, begins[slots].tolist()


def _exact_windows(t: Template, widths: list[int], known: np.ndarray | None) -> Iterator[tuple[int, int, int]]:
    """(width, hash, position in the text's words) of each window over the words as they are."""
    for width, hashes in windows_of_widths(_EXACT.of(t.words), widths):
        for k in np.flatnonzero(_probable(hashes, known)).tolist():
            yield width, int(hashes[k].view(np.int64)), k


def _values(t: Template, slots: list[int]) -> list[int]:
    return [int(_VALUES[t.words[t.places[k]]]) >> 1 for k in slots]


def _item_windows(text: str | None) -> Iterator[tuple]:
    """A benchmark item's windows, as in ITEM_TYPES."""
    t = template(text)
    heads = [k for k in range(len(t.plain)) if t.first[k] and (t.named[k] or t.plain[k] <= 7)]
    found = False
    for width, code, at, start, end, slots in _found_windows(t, [min(WIDTH, len(t.codes))], [min(WIDTH, len(t.plain))], None):
        found = True
        same = [k for k in heads if start <= k <= end and k not in slots]
        nameless = not any(t.named[k] for k in slots)
        yield len(t.plain), width, WORD_KIND if nameless else NAME_KIND, code, at, start, end, slots, _values(t, slots), same, _values(t, same)
    if len(t.plain) and not found:
        for width, code, at in _exact_windows(t, [min(WIDTH, len(t.words))], None):
            same = [k for k in heads if at <= t.places[k] < at + width]
            yield len(t.words), width, EXACT_KIND, code, at, at, at + width - 1, [], [], same, _values(t, same)


def _cut_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("item_id").to_pylist()
        rows = [(i, *w) for i, text in zip(ids, batch.column("text"), strict=True) for w in _item_windows(text.as_py())]
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), ITEM_ARROW)), names=ITEM)


def _cut_docs(widths: dict[int, list[int]], known):
    """A task that lists the windows of documents that the benchmark may hold."""

    nameless, exact = widths[WORD_KIND], widths[EXACT_KIND]
    every = sorted({*nameless, *widths[NAME_KIND]})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(known.value, np.uint8), bitorder="little").view(bool)
        for batch in batches:
            rows = []
            for row_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                t = template(text.as_py())
                rows += [(row_id, code, at, _values(t, slots)) for _, code, at, _, _, slots in _found_windows(t, every, nameless, bits)]
                if exact:
                    rows += [(row_id, code, at, []) for _, code, at in _exact_windows(t, exact, bits)]
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), DOC_ARROW)), names=DOC)

    return cut


_LIST = pa.list_(pa.int64())
#: An item's window has names as slots, has none, or is looked up word for word.
NAME_KIND, WORD_KIND, EXACT_KIND = range(3)
#: ``start`` to ``end`` are the item's tokens in a window; ``same`` are names there that a match has word for word.
ITEM = ["item_id", "length", "width", "kind", "hash", "item_at", "start", "end", "slots", "old", "same", "same_old"]
ITEM_ARROW = [pa.int64()] * 8 + [_LIST] * 4
ITEM_TYPES = ", ".join(f"{name} {'long' if kind == pa.int64() else 'array<long>'}" for name, kind in zip(ITEM, ITEM_ARROW, strict=True))
DOC, DOC_ARROW = ["doc_id", "hash", "at", "new"], [pa.int64()] * 3 + [_LIST]


def _bitmap(items: DataFrame) -> bytes:
    """BITS bits, where those of the items' window hashes are set. Spark makes it; its size is fixed."""
    # the hash as an unsigned number has the same rest, BITS being a power of two; Spark numbers bits from 1
    bit = F.expr(f"pmod(hash, {BITS}) + 1")
    parts = (
        items.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("position"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("position").alias("bits"))
    )
    whole = bytearray(BITS // 8)
    for part, bits in parts.collect():
        whole[(part - 1) * 4096 : part * 4096] = bits
    return bytes(whole)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, covered, n_slots, n_changed) for each benchmark item in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored. ``covered`` is
    the share of the item's words found, ``n_slots`` its numbers and names there and ``n_changed`` how
    many of those differ from the benchmark. Null and empty texts match nothing. Items with too few words besides
    numbers match word for word, and so do items of a single word, wherever it stands. Repeated rows of one id count as one; if an item occurs
    several times in a document, the best occurrence is reported.
    """
    spark = docs.sparkSession
    items = stored(
        benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(_cut_items, ITEM_TYPES), "benchmark-windows"
    )
    cut = items.select("kind", "width").distinct().collect()  # WIDTH of each kind at most
    widths = {kind: sorted(r.width for r in cut if r.kind == kind) for kind in (NAME_KIND, WORD_KIND, EXACT_KIND)}
    known = spark.sparkContext.broadcast(_bitmap(items))
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cut_docs(widths, known), "doc_id long, hash long, at long, new array<long>"
    )
    met = found.join(items, "hash").select(
        "doc_id",
        "item_id",
        "length",
        (F.col("at") - F.col("item_at")).alias("shift"),
        F.sequence("start", "end").alias("tokens"),
        F.concat(
            F.arrays_zip(F.col("slots").alias("slot"), F.col("old").alias("old"), F.col("new").alias("new")),
            F.arrays_zip(F.col("same").alias("slot"), F.col("same_old").alias("old"), F.col("same_old").alias("new")),
        ).alias("changes"),
    )
    # words added or left out change the distance a little: what lies so near is judged by itself and together
    item = ["doc_id", "item_id", "length"]
    by_shift = Window.partitionBy(*item).orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(by_shift) > SLACK, F.lit(False))
    placed = met.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(by_shift))

    def joined(name: str) -> Column:
        return F.array_distinct(F.flatten(name)).alias(name.split(".")[-1])

    single = placed.groupBy(*item, "place", "shift").agg(F.collect_list("tokens").alias("tokens"), F.collect_list("changes").alias("changes"))
    near = single.groupBy(*item, "place").agg(F.collect_list(F.struct(joined("tokens"), joined("changes"))).alias("parts"))
    whole = F.struct(joined("parts.tokens"), joined("parts.changes"))
    together = near.select(*item, F.explode(F.concat("parts", F.array(whole))).alias("part")).select(
        *item, F.size("part.tokens").alias("covered"), "part.changes"
    )
    pairs = F.array_distinct(F.transform("changes", lambda c: F.struct(c["old"], c["new"])))
    judged = together.select(
        "doc_id",
        "item_id",
        (F.col("covered") / F.col("length")).alias("covered"),
        F.size("changes").alias("n_slots"),
        F.size(F.filter("changes", lambda c: c["old"] != c["new"])).alias("n_changed"),
        (F.size(pairs) == F.size(F.array_distinct(F.transform("changes", lambda c: c["old"])))).alias("consistent"),
    )
    return (
        judged.filter(F.col("consistent") & (F.col("covered") >= COVERED))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("covered", -F.col("n_changed"), "n_slots")).alias("best"))
        .select("doc_id", "item_id", "best.covered", "best.n_slots", (-F.col("best.col2")).alias("n_changed"))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaks, docs.doc_id == leaks.leaking_id, "left_anti")


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
