"""Short codes for vectors: each part of a vector is named by the nearest entry of that part's codebook.

The codebooks are learned by Lloyd's rounds over cover trees. A tree covers the parts of some thousand vectors and is
built once; a round then assigns whole subtrees by the triangle inequality, adds their stored sums, and
compares single points only where a subtree lies between entries. All arithmetic is on whole numbers, so the result
does not depend on how the vectors are dealt over tasks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.cover_tree import codes_and_errors, cover_tree, sums_by_entry
from riskframe.llm.tables import read_table, stored
from riskframe.operators.spread import join_spread

#: Parts of a vector, entries of a codebook (two hexadecimal digits at most), rounds, and steps in a unit of length.
PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Components beyond this size have no exact code; such vectors are left out as infinite ones are.
LARGEST = 2**16
#: Vectors that one set of trees covers at most.
CHUNK = 20_000


def _scaled(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, steps): the usable vectors, components as whole numbers of steps."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > LARGEST))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.filter((F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), steps.alias("steps")
    )


def _parts(steps: np.ndarray) -> list[np.ndarray]:
    """Equal consecutive parts of the rows, filled up with zeros where the length is no multiple of PARTS."""
    missing = -steps.shape[1] % PARTS
    return np.split(np.pad(steps, ((0, 0), (0, missing))), PARTS, axis=1)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees over the parts of up to CHUNK vectors, one row for each such chunk."""

    def planted(rows: pa.Table) -> pa.RecordBatch:
        steps = rows["steps"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        trees = pickle.dumps([cover_tree(part) for part in _parts(steps)])
        columns = [pa.array([rows[name].to_pylist()], pa.list_(kind)) for name, kind in (("vec_id", pa.int64()), ("label", pa.string()))]
        return pa.RecordBatch.from_arrays([*columns, pa.array([trees], pa.binary())], names=["vec_id", "label", "trees"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK):
            piece = batch.slice(at, CHUNK)
            if sum(b.num_rows for b in waiting) + piece.num_rows > CHUNK:
                yield planted(pa.Table.from_batches(waiting))
                waiting = []
            waiting.append(piece)
    if sum(b.num_rows for b in waiting):
        yield planted(pa.Table.from_batches(waiting))


def _round(trees: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry moved to the mean of the parts nearest to it, rounded down."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [(np.zeros(book.shape, np.int64), np.zeros(len(book), np.int64)) for book in codebooks]
        for batch in batches:
            for planted in batch.column("trees"):
                for tree, book, (totals, counts) in zip(pickle.loads(planted.as_py()), codebooks, sums, strict=True):
                    more, number = sums_by_entry(tree, book)
                    totals += more
                    counts += number
        for part, (totals, counts) in enumerate(sums):
            entry, place = np.indices(totals.shape).reshape(2, -1)
            columns = [np.full(len(entry), part), entry, place, totals.ravel(), counts[entry]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", "place", "total", "n"])

    added = trees.select("trees").mapInArrow(add_up, "part long, entry long, place long, total long, n long")
    moved = [book.copy() for book in codebooks]
    # one row for each number of the codebooks, however many vectors there are
    for r in added.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        if r.n:
            moved[r.part][r.entry, r.place] = r.total // r.n
    return moved


def learn_codebooks(vectors: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """The stored trees over all usable vectors, and a codebook for each part; no codebooks for no vectors."""
    scaled = _scaled(vectors)
    first = [r.steps for r in scaled.orderBy("vec_id", "steps").limit(ENTRIES).collect()]
    length = len(first[0]) if first else 0
    alike = scaled.filter(F.size("steps") == length)
    trees = stored(alike.mapInArrow(_plant, "vec_id array<long>, label array<string>, trees binary"), "vector-trees")
    if not first:
        return trees, []
    codebooks = [part.astype(np.int64) for part in _parts(np.array([v for v in first if len(v) == length]))]
    for _ in range(ROUNDS):
        codebooks = _round(trees, codebooks)
    return trees, codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all numbers by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def encode(trees: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """(vec_id, label, code, error) for each vector of the trees."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, planted in zip(*(batch.column(c) for c in ("vec_id", "label", "trees")), strict=True):
                found = [codes_and_errors(tree, book) for tree, book in zip(pickle.loads(planted.as_py()), codebooks, strict=True)]
                codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, pa.array([row.tobytes().hex() for row in codes]), pa.array(sum(errors for _, errors in found))],
                    names=["vec_id", "label", "code", "error"],
                )

    return trees.mapInArrow(coded, "vec_id long, label string, code string, error long")


def vector_codes(vectors: DataFrame) -> DataFrame:
    """One row per usable vector: vec_id, code, error, label_error and the digest of the codebooks.

    ``vectors`` has vec_id, embedding (an array of numbers) and label; other columns are ignored. Left out are
    null and empty vectors, those with null, non-finite or huge components, and those whose length differs
    from that of the smallest vec_id. ``error`` is the squared distance between vector and code in steps,
    ``label_error`` its sum over all vectors of the label, where nulls count as one label. Repeated rows are
    encoded each, and an empty table gives an empty result.
    """
    trees, codebooks = learn_codebooks(vectors)
    codes = stored(encode(trees, codebooks), "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_spread(codes, by_label, "label", "vec_id").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and coding errors of all embeddings."""
    return vector_codes(read_table(spark, folder, "embeddings"))
