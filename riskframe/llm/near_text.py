"""Join of documents whose sets of word n-grams are similar: exact Jaccard, candidates pruned by Bayes.

1. Each text becomes its lower-case words, a key of the word sequence and a MinHash signature.
   Copies (equal keys) are one class from here on, with their number.
2. Classes that agree in all values of a band of the signature meet. Their signatures are compared a
   few values at a time; a pair is dropped as soon as the posterior probability that its similarity
   reaches the threshold falls below the tolerance.
3. Classes that the remaining pairs connect are compared exactly, in blocks, on their whole n-gram sets.

A text of fewer than five words has one n-gram, all its words. A null text, or one without words,
is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.groups import (
    CELL,
    as_matrix,
    connected_components,
    connecting_edges,
    exact_links,
    into_cells,
    linked_rows,
    runs,
)
from riskframe.llm.tables import read_table, stored
from riskframe.llm.words import Codes, windows

WORDS = 5
SIMILARITY = 0.8
#: Signature values, and how many of them make a band. Two texts at the threshold meet in at least one of
#: the 20 bands with probability 1 - (1 - 0.8**4)**20 = 0.99997.
VALUES, BAND = 80, 4
#: Signature values compared before the posterior is looked at again.
STEP = 8
#: A pair is dropped below this posterior probability of reaching the threshold.
TOLERANCE = 1e-4
#: Rows of a block when a bucket is split, and n-grams of a block when a group of similar texts is.
BUCKET_BLOCK, GRAM_BLOCK = 1000, 2_000_000
#: Texts whose n-grams a task holds at a time.
SLICE = 500

_CODES = Codes(__name__)
_MIXERS = np.random.default_rng(5).integers(1, 2**63, size=(VALUES, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def grams(text: str | None) -> np.ndarray:
    return windows(_CODES.of((text or "").lower().split()), WORDS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, bands and signature of each text with words."""
    for batch in batches:
        texts = batch.column("text")
        for start in range(0, len(texts), SLICE):
            keys, sets, ids = [], [], []
            for name, text in zip(batch.column("row_id")[start : start + SLICE], texts[start : start + SLICE], strict=True):
                codes = _CODES.of((text.as_py() or "").lower().split())
                if len(codes):
                    ids.append(name.as_py())
                    keys.append(xxhash.xxh3_128_digest(codes.tobytes()))
                    sets.append(windows(codes, WORDS))
            if not ids:
                continue
            every = np.concatenate(sets)
            starts = np.cumsum([0, *map(len, sets[:-1])])
            least = np.empty((len(ids), VALUES), dtype=np.uint64)
            mixed = np.empty_like(every)
            for k, (flip, factor) in enumerate(_MIXERS):
                np.bitwise_xor(every, flip, out=mixed)
                np.multiply(mixed, factor, out=mixed)
                least[:, k] = np.minimum.reduceat(mixed, starts)
            bands = np.zeros((len(ids), VALUES // BAND), dtype=np.uint64)
            for k in range(BAND):
                bands = (bands ^ least[:, k::BAND]) * np.uint64(0x9E3779B97F4A7C15)
                bands ^= bands >> np.uint64(31)
            bands += np.arange(bands.shape[1], dtype=np.uint64)
            short = (least >> np.uint64(40)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in short], pa.binary()),
                ],
                names=["row_id", "text_key", "bands", "signature"],
            )


def least_matches(similarity: float, tolerance: float) -> list[int]:
    """For 0, STEP, 2 * STEP ... compared values: how many must agree for a pair to stay.

    With a uniform prior, the posterior of the share of agreeing values is a beta distribution, whose
    tail for whole numbers is a binomial sum. Stored values are one byte, so unequal ones agree by
    chance once in 256.
    """
    share = similarity + (1 - similarity) / 256
    needed = []
    for n in range(0, VALUES + 1, STEP):
        tail = 0.0
        for matches in range(n + 1):
            tail += comb(n + 1, matches) * share**matches * (1 - share) ** (n + 1 - matches)
            if tail >= tolerance:
                break
        needed.append(matches if n else 0)
    return needed


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect the classes of each bucket whose pairs survive the incremental comparison."""
    needed = least_matches(SIMILARITY, TOLERANCE)
    for table, bounds in runs(batches, ["bucket", *CELL]):
        ids, signatures = table["row_id"].to_numpy(), as_matrix(table["signature"], np.uint8)
        left, right = [], []
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - start < 2:
                continue
            own = signatures[start:end]
            a, b = np.triu_indices(len(own), 1)
            matches = np.zeros(len(a), dtype=np.int16)
            for at, least in zip(range(0, VALUES, STEP), needed[1:], strict=True):
                for k in range(at, at + STEP):
                    matches += own[a, k] == own[b, k]
                stay = matches >= least
                if not stay.all():
                    a, b, matches = a[stay], b[stay], matches[stay]
                if not len(a):
                    break
            if len(a):
                linked = np.zeros((len(own), len(own)), dtype=bool)
                linked[a, b] = linked[b, a] = True
                first, later = connecting_edges(linked)
                left.append(ids[start + first])
                right.append(ids[start + later])
        if left:
            yield pa.RecordBatch.from_arrays([np.concatenate(left), np.concatenate(right)], names=["a", "b"])


def _gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            part = batch.slice(start, SLICE)
            sets = [np.unique(grams(text.as_py())) for text in part.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("row_id"),
                    part.column("component"),
                    part.column("copies"),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([x.tobytes() for x in sets], pa.binary()),
                ],
                names=["row_id", "component", "copies", "n_grams", "grams"],
            )


def shared_grams(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """How many n-grams each two of the sets have in common."""
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shared = seen[column] > 1
    column, row = column[shared], row[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    dense = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    found = np.zeros((len(sets), len(sets)))
    for start in range(0, int(dense[-1]) + 1 if len(dense) else 0, columns):
        low, high = np.searchsorted(dense, [start, start + columns])
        holds = np.zeros((len(sets), min(columns, int(dense[high - 1]) - start + 1)), dtype=np.float32)
        holds[row[low:high], dense[low:high] - start] = 1
        found += holds @ holds.T
    return found


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links of each cell: for a class the linked documents in it, and one edge that connects it."""
    for table, bounds in runs(batches, ["component", *CELL]):
        sizes, packed = table["n_grams"].to_numpy(), table["grams"]
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - start < 2:
                continue
            common = shared_grams([np.frombuffer(x.as_py(), dtype=np.uint64) for x in packed[start:end]])
            size = sizes[start:end]
            linked = common >= SIMILARITY * (size[:, None] + size[None, :] - common) - 1e-9
            yield exact_links(table, start, end, linked)


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, kept.

    ``docs`` has doc_id and text; other columns are ignored, and a repeated doc_id is one document. ``class_id`` is the smallest
    doc_id that links of similarity >= 0.8 reach, copies included; ``n_links`` counts the documents
    linked directly; ``kept`` marks the one document of each class that represents it. An empty table
    gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("row_id"), "text")
    signed = stored(
        docs.mapInArrow(_sign, "row_id long, text_key binary, bands array<long>, signature binary")
        .dropDuplicates(["row_id"]),
        "signatures",
    )
    classes = signed.groupBy("text_key").agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies"))
    classes = stored(classes, "text-classes")
    bands = (
        signed.join(classes.select("row_id"), "row_id", "left_semi")
        .select("row_id", F.explode("bands").alias("bucket"))
    )
    shared = bands.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    met = bands.join(shared, "bucket").join(signed.select("row_id", "signature"), "row_id")
    edges = into_cells(met, ["bucket"], F.col("size"), "row_id", BUCKET_BLOCK).select(
        "bucket", *CELL, "row_id", "signature"
    ).mapInArrow(_candidates, "a long, b long")
    near = connected_components(edges, "candidates").withColumnRenamed("node", "row_id")
    members = stored(near.join(classes.select("row_id", "copies"), "row_id"), "candidate-members")
    sets = stored(
        docs.join(members.hint("shuffle_hash"), "row_id")
        .select("row_id", "component", "copies", "text")
        .mapInArrow(_gram_sets, "row_id long, component long, copies long, n_grams long, grams binary"),
        "gram-sets",
    )
    totals = sets.groupBy("component").agg(F.sum("n_grams").alias("total"), F.count("*").alias("members"))
    size = F.greatest("total", F.col("members") * F.lit(GRAM_BLOCK // BUCKET_BLOCK))
    found = stored(
        into_cells(sets.join(totals, "component"), ["component"], size, "row_id", GRAM_BLOCK)
        .select("component", *CELL, "row_id", "own", "copies", "n_grams", "grams")
        .mapInArrow(_verify, "a long, b long, links long"),
        "links",
    )
    found = linked_rows(docs, signed, classes, found, "text_key", "linked")
    return found.select(
        F.col("row_id").alias("doc_id"),
        F.col("component").alias("class_id"),
        "n_links",
        (F.col("component") == F.col("row_id")).alias("kept"),
    )


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, and one row of those with the same doc_id."""
    dropped = similar_documents(docs).filter("NOT kept").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped.hint("shuffle_hash"), docs.doc_id == dropped.dropped_id, "left_anti").dropDuplicates(["doc_id"])


def similar_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classes and direct links of similar texts over all documents."""
    return similar_documents(read_table(spark, folder, "documents"))
