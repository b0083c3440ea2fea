"""Pairwise work inside groups of any size, and the components that links form.

A group of rows that may hold equal or similar items is dealt over *cells* of at most two blocks of
rows, so that every two rows of the group meet in a cell while no task ever holds a whole large
group. Tasks report links as a few edges that connect the same rows, not as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import stored

CELL = ["low", "high"]


def into_cells(rows: DataFrame, keys: Sequence[str], size: Column, row_id: str, block: int) -> DataFrame:
    """Deal the groups named by ``keys`` over cells and bring each cell together in one task.

    ``size`` is the group's size in the unit of ``block``. Adds ``own`` (the row's block) and the
    cell's blocks ``low`` <= ``high``. A group of one block is one cell; a group of n blocks sends
    each row to n cells.
    """
    blocks = F.greatest(F.ceil(size / F.lit(block)), F.lit(1)).cast("int")
    dealt = rows.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64(row_id), "blocks").cast("int"))
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high")),
    )
    return (
        dealt.withColumn("cell", F.explode(cells))
        .select("*", "cell.low", "cell.high")
        .drop("cell", "blocks")
        .repartition(*keys, *CELL)
        .sortWithinPartitions(*keys, *CELL, row_id)
    )


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield (rows, bounds) of sorted batches, where no run of equal keys is cut.

    ``bounds`` holds the start of each run and, last, the number of rows. Only the last, unfinished
    run is carried over to the next batch.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        if not table.num_rows:
            continue
        changes = np.zeros(table.num_rows - 1, dtype=bool)
        for key in keys:
            values = table[key].to_numpy()
            changes |= values[1:] != values[:-1]
        starts = np.flatnonzero(changes) + 1
        if len(starts):
            yield table.slice(0, starts[-1]), np.concatenate([[0], starts])
            rest = table.slice(starts[-1])
        else:
            rest = table
    if rest is not None and rest.num_rows:
        yield rest, np.array([0, rest.num_rows])


def as_matrix(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """One row of numbers for each value of a binary column of equal lengths."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), -1)


def connecting_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) that connect what the symmetric matrix ``linked`` connects.

    Each position that is linked, directly or through others, to an earlier one gets one edge to
    the first position of its component.
    """
    labels = np.arange(len(linked))
    near = linked | np.eye(len(linked), dtype=bool)
    while True:
        found = np.where(near, labels, len(labels)).min(axis=1)
        found = found[found]
        if (found == labels).all():
            break
        labels = found
    later = np.flatnonzero(labels != np.arange(len(labels)))
    return labels[later], later


def connected_components(edges: DataFrame, label: str) -> DataFrame:
    """(node, component) for each node of the undirected edges (a, b): the smallest node reachable.

    Every round takes the smallest label among a node's neighbours and then that label's own label,
    so the distance covered doubles. Rounds are stored tables; nothing but the question whether a
    label still changed reaches the driver.
    """
    ends = stored(
        edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), label
    )
    labels = stored(ends.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), "node").alias("component")), label)
    while True:
        neighbours = (
            ends.join(labels, ends.b == labels.node).groupBy("a").agg(F.min("component").alias("nearby"))
        )
        lower = labels.join(neighbours, labels.node == neighbours.a).select(
            "node", F.col("component").alias("before"), F.least("component", "nearby").alias("component")
        )
        parents = labels.select(F.col("node").alias("parent"), F.col("component").alias("above"))
        found = stored(
            lower.join(parents, lower.component == parents.parent).select(
                "node", F.least("component", "above").alias("component"), (F.col("before") != F.least("component", "above")).alias("changed")
            ),
            label,
        )
        labels = found.select("node", "component")
        if found.filter("changed").isEmpty():
            return labels


def linked_rows(ids: DataFrame, keyed: DataFrame, classes: DataFrame, found: DataFrame, key: str, label: str) -> DataFrame:
    """(row_id, component, n_links) for every row of ``ids``, from exact links between classes of equal rows.

    ``keyed`` has row_id and ``key``; ``classes`` has ``key``, row_id (the smallest) and copies;
    ``found`` has an edge (a, b) and links, the linked rows of other classes, for each class ``a``
    compared. A row without a key is linked with nothing.
    """
    component = connected_components(found.filter("a != b"), label).withColumnRenamed("node", "row_id")
    links = found.groupBy(F.col("a").alias("row_id")).agg(F.sum("links").alias("links"))
    judged = (
        classes.join(component, "row_id", "left")
        .join(links, "row_id", "left")
        .select(
            key,
            F.coalesce("component", "row_id").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    by_row = keyed.select("row_id", key).join(judged, key).drop(key)
    return ids.select("row_id").join(by_row, "row_id", "left").select(
        "row_id",
        F.coalesce("component", "row_id").alias("component"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def exact_links(
    table: pa.Table, start: int, end: int, linked: np.ndarray
) -> pa.RecordBatch:
    """What a cell reports of the exact links among its rows ``start`` to ``end``: a row (a, b, links) each.

    The edge (a, b) connects the row with its component in the cell; ``links`` counts the linked rows,
    copies included. Pairs of one block are counted only in the cell of that block with itself.
    """
    ids, own, copies = (table[c].to_numpy()[start:end] for c in ("row_id", "own", "copies"))
    np.fill_diagonal(linked, False)
    first, later = connecting_edges(linked)
    joined = ids.copy()
    joined[later] = ids[first]
    if table["low"][start].as_py() != table["high"][start].as_py():
        linked = linked & (own[:, None] != own[None, :])
    return pa.RecordBatch.from_arrays(
        [ids, joined, (linked @ copies.astype(float)).astype(np.int64)], names=["a", "b", "links"]
    )
