"""Documents drawn so that their words are spread as in a target set, where each distinct line is read once.

Runs of words are hashed into buckets. A bucket that is more frequent in the target than among all documents
raises the weight of documents that hold it. Texts are cut at line breaks: words never reach over them, so the
features of a line are computed once however often it occurs, and its counts are multiplied. Runs of words that do
reach over line breaks are read from the documents themselves.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import read_table, stored
from riskframe.llm.words import Codes

#: Words of the longest run, buckets, least words of a document that may be drawn, and the share drawn in per cent.
RUN, BUCKETS, LEAST_WORDS, PERCENT = 1, 10_000, 20, 10
SEED = 2024
#: Lines that make up more than this share of all lines, a thousand at most, are looked up in every task.
COMMON = 0.001

#: Small letters for capitals, a space for every other ASCII sign but digits. All other characters belong to words.
_AS_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_AS_WORDS).split()


def _bucket(feature: bytes) -> int:
    return zlib.crc32(feature) % BUCKETS


class Features:
    """Buckets of all runs of up to ``run`` words."""

    def __init__(self, run: int):
        self.run, self.known = run, Codes(__name__, _bucket, most=200_000)

    def of_line(self, words: list[bytes]) -> list[int]:
        longer = (b" ".join(words[i : i + n]) for n in range(2, self.run + 1) for i in range(len(words) - n + 1))
        return [*map(self.known.__getitem__, words), *map(_bucket, longer)]

    def over_breaks(self, text: str) -> list[int]:
        """Only the runs that begin in one line of ``text`` and end in a later one."""
        found: list[int] = []
        before: list[bytes] = []
        for line in text.split("\n"):
            words = words_of(line)
            near = before + words[: self.run - 1]
            for end in range(len(before) + 1, len(near) + 1):
                found += (_bucket(b" ".join(near[start:end])) for start in range(max(0, end - self.run), len(before)))
            before = (before + words)[1 - self.run :]
        return found


def _lines(texts: DataFrame, *kept: str) -> DataFrame:
    """The lines of ``text`` that are not empty, each with a key that equal lines share."""
    lines = texts.select(*kept, F.explode(F.split("text", "\n")).alias("line")).filter("line != ''")
    return lines.withColumn("key", F.unhex(F.md5("line")))


def _read_lines(texts: DataFrame, run: int) -> DataFrame:
    """(key, times, n_words, buckets) for each distinct line."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(run)
        for batch in batches:
            words = [words_of(line.as_py()) for line in batch.column("line")]
            buckets = [np.array(features.of_line(w), dtype="<u2").tobytes() for w in words]
            columns = [batch.column("key"), batch.column("times"), pa.array(map(len, words), pa.int64()), pa.array(buckets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "times", "n_words", "buckets"])

    distinct = _lines(texts).groupBy("key").agg(F.any_value("line").alias("line"), F.count("*").alias("times"))
    return stored(distinct.mapInArrow(read, "key binary, times long, n_words long, buckets binary"), "line-features")


def _read_breaks(texts: DataFrame, run: int) -> DataFrame:
    """(doc_id, times, buckets) for each text: its features over line breaks. None for single words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(run)
        for batch in batches:
            buckets = [np.array(features.over_breaks(text.as_py()), dtype="<u2").tobytes() for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array([1] * len(buckets), pa.int64()), pa.array(buckets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "times", "buckets"])

    if run == 1:
        texts = texts.limit(0)
    return texts.filter("text is not null").select("doc_id", "text").mapInArrow(read, "doc_id long, times long, buckets binary")


def _totals(*features: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all ``features``, each row counted ``times``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for times, buckets in zip(batch.column("times").to_pylist(), batch.column("buckets"), strict=True):
                np.add.at(total, np.frombuffer(buckets.as_py(), "<u2"), times)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int64()), pa.array(total)], names=["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for one in features:
        counted = one.select("times", "buckets").mapInArrow(count, "bucket long, n long")
        for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # BUCKETS rows at most
            total[row.bucket] += row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, rounded down."""
    of_corpus, of_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = (((t + 1) * of_corpus) / ((s + 1) * of_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def _weighed(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``features`` with n_features and weight in place of the buckets."""
    kept = [c for c in features.columns if c != "buckets"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [np.frombuffer(b.as_py(), "<u2") for b in batch.column("buckets")]
            columns = [*(batch.column(c) for c in kept), pa.array(map(len, buckets), pa.int64()), pa.array([int(gains[b].sum()) for b in buckets], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_features", "weight"])

    fields = ", ".join(f"{c} {features.schema[c].dataType.simpleString()}" for c in kept)
    return features.mapInArrow(weigh, f"{fields}, n_features long, weight long")


def _document_weights(docs: DataFrame, lines: DataFrame, breaks: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the sums over each document's lines and line breaks."""
    numbers = ["n_words", "n_features", "weight"]
    weights = stored(_weighed(lines, gains), "line-weights")
    # a line that very many documents share would bring them all to one task
    total = weights.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    common = F.broadcast(weights.filter(F.col("times") > total * COMMON))
    rare = weights.filter(F.col("times") <= total * COMMON)
    found = _lines(docs, "doc_id").select("doc_id", "key")
    by_line = found.join(common, "key").select("doc_id", *numbers).union(
        found.join(common, "key", "left_anti").join(rare, "key").select("doc_id", *numbers)
    )
    over_breaks = _weighed(breaks, gains).select("doc_id", F.lit(0).alias("n_words"), "n_features", "weight")
    none = docs.select("doc_id", *(F.lit(0).alias(n) for n in numbers))
    return by_line.union(over_breaks).union(none).groupBy("doc_id").agg(*(F.sum(n).alias(n) for n in numbers))


def _ranked(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` with their rank by falling score, then doc_id, up to ``most``; null from there on."""
    order = [F.desc("score"), F.asc("doc_id")]
    # the number of a row says its partition, in the bits above 33, and its place there
    placed = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ranked"
    ).withColumn("partition", F.shiftright("place", 33))
    sizes = placed.groupBy("partition").agg(F.count("*").alias("n"))
    before = sizes.select("partition", (F.sum("n").over(Window.orderBy("partition")) - F.col("n")).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    # one row for each partition
    return placed.join(F.broadcast(before), "partition").select(*rows.columns, F.when(rank <= most, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, run: int = RUN, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, and its rank if it is drawn.

    ``docs`` has doc_id and text, ``target`` has text; other columns are ignored. ``percent`` of the documents
    with at least LEAST_WORDS words are drawn: those with the highest scores, which are their weights plus a
    random part that depends on doc_id alone. A null or empty text has no features and weight 0. Rows with the
    same doc_id are parts of one document. Equal scores rank by doc_id. Both tables may be empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    lines, breaks = _read_lines(docs, run), _read_breaks(docs, run)
    target = target.select(F.lit(0).cast("long").alias("doc_id"), "text")
    gains = bucket_gains(_totals(lines, breaks), _totals(_read_lines(target, run), _read_breaks(target, run)))
    weights = _document_weights(docs, lines, breaks, gains)
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scored")
    enough = F.col("n_words") >= LEAST_WORDS
    drawn = _ranked(scored.filter(enough), scored.filter(enough).count() * percent // 100)
    others = scored.filter(~enough).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def resampling_report(spark: SparkSession, folder: str) -> DataFrame:
    """The draw of documents that read like the benchmark items."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
