"""Near-duplicate embeddings: binary codes of randomly rotated vectors decide which pairs are computed exactly.

A unit vector, rotated at random, is stored as the signs of its coordinates and one factor: the inner
product of the vector with its own code. Dividing a code's inner product with another vector by that factor
estimates the vectors' cosine without bias, and the factor also bounds the error. Pairs whose upper bound
stays below the threshold are dropped; the cosine of all others is computed in double precision.

Vectors meet when they agree in some group of signs. More rows get longer groups, so buckets stay small,
and as many groups as keep the chance to miss a pair at the threshold below MISSED.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.groups import CELL, connected_components, connecting_edges, exact_links, into_cells, linked_rows, runs
from riskframe.llm.tables import read_table, stored

COSINE = 0.95
MISSED = 1e-5
#: Rows that a bucket of unrelated vectors holds on average, and rows of a block of a larger bucket.
BUCKET, BLOCK = 150, 1000
#: Width of the confidence interval in units of the estimate's standard error.
ERRORS = 4.0


@lru_cache(maxsize=64)
def rotation(size: int, number: int) -> np.ndarray:
    """The ``number``-th random rotation of vectors with ``size`` components."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def bucket_shape(rows: int, cosine: float = COSINE, missed: float = MISSED) -> tuple[int, int]:
    """(signs in a group, groups) for a table of ``rows`` vectors."""
    signs = max(3, ceil(log2(max(rows, 1) / BUCKET + 1)))
    agree = (1 - acos(cosine) / pi) ** signs
    return signs, ceil(log(missed) / log(1 - agree))


def _unit(values: list | None) -> np.ndarray | None:
    """The vector at length one, or None where it has no direction or no finite length."""
    if not values or any(v is None for v in values):
        return None
    vector = np.asarray(values, dtype=np.float64)
    top = np.abs(vector).max()
    if not np.isfinite(top) or not top:
        return None
    vector = vector / top
    return vector / np.sqrt(vector @ vector)


def _encoder(signs: int, groups: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Key, vector, code, factor and buckets of each vector that can be compared."""
        for batch in batches:
            found = [(i, v) for i, v in zip(batch[0].to_pylist(), map(_unit, batch[1].to_pylist()), strict=True) if v is not None]
            for size in {len(v) for _, v in found}:
                ids = [i for i, v in found if len(v) == size]
                units = np.array([v for _, v in found if len(v) == size])
                turned = units @ rotation(size, 0).T
                factor = np.abs(turned).sum(axis=1) / np.sqrt(size)
                needed = ceil(signs * groups / size)
                bits = np.concatenate([units @ rotation(size, 1 + k).T > 0 for k in range(needed)], axis=1)
                packed = np.packbits(bits[:, : signs * groups].reshape(len(ids), groups, signs), axis=2)
                buckets = [[xxhash.xxh64_intdigest(b"%d %d " % (size, g) + row[g].tobytes()) - 2**63 for g in range(groups)] for row in packed]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(v.tobytes()) for v in units], pa.binary()),
                        pa.array([v.tobytes() for v in units], pa.binary()),
                        pa.array([v.tobytes() for v in np.packbits(turned > 0, axis=1)], pa.binary()),
                        pa.array(factor),
                        pa.array(buckets, pa.list_(pa.int64())),
                    ],
                    names=["row_id", "vector_key", "vector", "code", "factor", "buckets"],
                )

    return encode


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return np.array([np.frombuffer(v.as_py()) for v in column])


def upper_bounds(units: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each pair of rows, what its cosine hardly exceeds, judged by the codes of both."""
    size = units.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = (units @ rotation(size, 0).T).astype(np.float32)
    estimate = signs @ turned.T / np.sqrt(size) / factors[:, None]
    error = ERRORS * np.sqrt(np.maximum(1 - factors**2, 0) / factors**2 / max(size - 1, 1))
    bound = estimate + error[:, None]
    return np.minimum(bound, bound.T)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect the linked vectors of each bucket."""
    for table, bounds in runs(batches, ["bucket", *CELL]):
        ids, factors = table["row_id"].to_numpy(), table["factor"].to_numpy()
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - start < 2:
                continue
            units = _vectors(table["vector"][start:end])
            codes = np.array([np.frombuffer(c.as_py(), dtype=np.uint8) for c in table["code"][start:end]])
            a, b = np.nonzero(np.triu(upper_bounds(units, codes, factors[start:end]) >= COSINE, 1))
            if len(a):
                near = np.concatenate([
                    np.einsum("ij,ij->i", units[a[k : k + 50_000]], units[b[k : k + 50_000]]) >= COSINE
                    for k in range(0, len(a), 50_000)
                ])
                linked = np.zeros((end - start, end - start), dtype=bool)
                linked[a[near], b[near]] = linked[b[near], a[near]] = True
                first, later = connecting_edges(linked)
                yield pa.RecordBatch.from_arrays([ids[start + first], ids[start + later]], names=["a", "b"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in runs(batches, ["component", *CELL]):
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            units = _vectors(table["vector"][start:end])
            yield exact_links(table, start, end, units @ units.T >= COSINE)


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id and embedding, an array of numbers; other columns are ignored, and a repeated
    vec_id is one vector.
    Vectors link at a cosine of 0.95 or more. Null, empty and zero vectors and those with null or
    non-finite components link with nothing, as do vectors of different lengths with each other.
    ``component_id`` is the smallest vec_id that links reach. An empty table gives an empty result.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("row_id"), "embedding")
    shape = bucket_shape(vectors.count())
    coded = stored(
        vectors.mapInArrow(
            _encoder(*shape),
            "row_id long, vector_key binary, vector binary, code binary, factor double, buckets array<long>",
        ).dropDuplicates(["row_id"]),
        "vector-codes",
    )
    classes = stored(
        coded.groupBy("vector_key").agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies")), "vector-classes"
    )
    distinct = coded.join(classes.select("row_id"), "row_id", "left_semi")
    buckets = distinct.select("row_id", "vector", "code", "factor", F.explode("buckets").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    edges = (
        into_cells(buckets.join(sizes, "bucket"), ["bucket"], F.col("size"), "row_id", BLOCK)
        .select("bucket", *CELL, "row_id", "vector", "code", "factor")
        .mapInArrow(_compare, "a long, b long")
    )
    near = connected_components(edges, "near-vectors").withColumnRenamed("node", "row_id")
    members = near.join(classes.select("row_id", "copies"), "row_id").join(coded.select("row_id", "vector"), "row_id")
    sizes = near.groupBy("component").agg(F.count("*").alias("size"))
    found = stored(
        into_cells(members.join(sizes, "component"), ["component"], F.col("size"), "row_id", BLOCK)
        .select("component", *CELL, "row_id", "own", "copies", "vector")
        .mapInArrow(_count, "a long, b long, links long"),
        "vector-links",
    )
    return linked_rows(vectors, coded, classes, found, "vector_key", "vector-components").select(
        F.col("row_id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        (F.col("component") == F.col("row_id")).alias("kept"),
    )


def similar_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-duplicate vectors over all embeddings."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
