"""Token sequences of equal length with little padding, packed from documents by a cutting-stock plan.

Documents are cut into pieces of at most one sequence. The histogram of piece lengths, a few hundred numbers
whatever the corpus, goes into a linear program over patterns, each a set of lengths that fills a sequence.
Every piece then finds its sequence from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.cutting_stock import cutting_plan
from riskframe.llm.tables import read_table, stored
from riskframe.llm.tokens import token_ids, tokenizer_text

#: Tokens of a sequence, and the id that ends each document.
LENGTH, END = 4096, 2
#: Lengths are planned in steps of so many tokens, rounded up. Pieces so short that STEP of them fit into a
#: sequence are planned in bundles of STEP pieces of one length, which take whole steps.
STEP = 16
#: Pieces of one length that one task ranks, about.
RANKED = 200_000

TOKENIZER = "word_bpe_49k.json"
PIECE = ["doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32"]


def pieces_of(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(piece, doc_id, start, length, doc_tokens, ids, ids_crc32) for the pieces of each document; ``tokenizer`` is a definition."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = token_ids(definition.value)
        end = np.array([END], dtype=ids_of.dtype)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                for doc_id, text in zip(batch.column("doc_id")[at : at + 1000].to_pylist(), batch.column("text")[at : at + 1000], strict=True):
                    ids = np.concatenate([ids_of.of(text.as_py() or ""), end])
                    for start in range(0, len(ids), LENGTH):
                        part = ids[start : start + LENGTH]
                        rows.append((doc_id, start, len(part), len(ids), part.tobytes(), zlib.crc32(part.astype("<u4").tobytes())))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), kinds)), names=PIECE)

    cut_docs = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary, ids_crc32 long"
    )
    return cut_docs.select(F.monotonically_increasing_id().alias("piece"), "*")


def _items(pieces: dict[int, int]) -> tuple[list[tuple], dict[int, int]]:
    """What is planned for so many pieces of each length, and how many items of each size in steps there are.

    The first are rows (length, low, high, bundle, size, item): the pieces of a length ranked low to high are
    the items of that size from number ``item`` on, ``bundle`` pieces to one.
    """
    rows: list[tuple] = []
    demand: dict[int, int] = {}
    for length, n in sorted(pieces.items()):
        bundled = n // STEP * STEP if length * STEP <= LENGTH else 0
        for low, high, bundle, size in ((0, bundled, STEP, length), (bundled, n, 1, -(-length // STEP))):
            if high > low:
                rows.append((length, low, high - 1, bundle, size, demand.get(size, 0)))
                demand[size] = demand.get(size, 0) + (high - low) // bundle
    return rows, demand


def _places(demand: dict[int, int]) -> list[tuple]:
    """(size, first, last, each, sequence): items of a size numbered first to last fill sequences, ``each`` to one."""
    taken, sequence, rows = dict.fromkeys(demand, 0), 0, []
    for pattern, times in cutting_plan(demand, LENGTH // STEP):
        for size, each in pattern.items():
            rows.append((size, taken[size], taken[size] + each * times - 1, each, sequence))
            taken[size] += each * times
        sequence += times
    return rows


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids, ids_crc32, sequence_id, offset) for each piece of a document.

    ``docs`` has doc_id and text; other columns are ignored, a null text is empty and repeated rows are
    packed each. ``start`` counts the document's ids before the piece, ``doc_tokens`` all of them with the
    closing one. ``ids`` holds little-endian numbers of two bytes, or four if the vocabulary needs them;
    ``ids_crc32`` is the checksum of the ids as numbers of four bytes.
    ``offset`` is the piece's place in its sequence, without gaps from 0.
    """
    spark = docs.sparkSession
    pieces = stored(pieces_of(docs, tokenizer), "pieces")
    sizes = pieces.select("piece", "length")
    lengths = dict(map(tuple, sizes.groupBy("length").agg(F.count("*").alias("pieces")).collect()))  # LENGTH at most
    # a common length is ranked in parts: a number within the part, and the pieces in the parts before
    parts = max(1, sum(lengths.values()) // RANKED) * 16
    dealt = sizes.withColumn("part", F.pmod(F.xxhash64("piece"), F.lit(parts)))
    before = dealt.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before")
    )
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("piece")) - 1).join(
        before, ["length", "part"]
    ).select("piece", "length", (F.col("before") + F.col("rank")).alias("rank"))
    planned, demand = _items(lengths)
    items = spark.createDataFrame(planned, "of_length long, low long, high long, bundle long, size long, item long")
    numbered = ranked.join(
        F.broadcast(items), (F.col("length") == F.col("of_length")) & F.col("rank").between(F.col("low"), F.col("high"))
    ).select("piece", "length", "size", (F.col("item") + F.floor((F.col("rank") - F.col("low")) / F.col("bundle"))).alias("item"))
    places = spark.createDataFrame(_places(demand), "of_size long, first long, last long, each long, sequence long")
    placed = numbered.join(
        F.broadcast(places), (F.col("size") == F.col("of_size")) & F.col("item").between(F.col("first"), F.col("last"))
    )
    sequence = F.col("sequence") + F.floor((F.col("item") - F.col("first")) / F.col("each"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece")
    placed = placed.select("piece", "length", sequence.alias("sequence_id")).select(
        "piece", "sequence_id", (F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset")
    )
    return pieces.join(placed, "piece").drop("piece")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of all documents lies, with a checksum of its token ids."""
    packed = pack(read_table(spark, folder, "documents"), tokenizer_text(TOKENIZER))
    return packed.drop("ids")
