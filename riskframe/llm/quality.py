"""Which documents are good training text: how a text reads, weighed with what is known about its site.

A logistic model judges each text by a few measures: its form, and how much more often its words occur in
bad documents than in good ones. These verdicts, and the labels where there are some, are summed for each
host and for each section of a host. A site's share of good documents is drawn towards that of the level
above, the more the fewer documents it has; how much is estimated from how far sites differ. The share of a
document's section then moves the document's own odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import read_table, stored
from riskframe.llm.words import Codes

#: Labelled documents that the text model learns from, at most. Their ids are sent to every task.
SAMPLE = 40_000
#: Slots that words are hashed to, and the documents of either kind that a word is assumed to have had before any.
SLOTS, BEFORE = 1 << 18, 5.0
#: Documents are kept from this probability of being good.
KEPT = 0.5
#: Probabilities stay this far from 0 and 1, so that one judgement never outweighs all others.
LEAST = 1e-4
#: A site counts at most so many documents' worth of the level above.
STRONGEST = 1e6

#: Signs around a word do not belong to it.
_WORDS = Codes(__name__, lambda word: xxhash.xxh64_intdigest(word.strip(".,;:!?()[]\"'") or word))
#: Kind of each byte of UTF-8: 2 for capitals, 1 for other letters, 0 for the rest.
_KIND = np.array([2 if 65 <= b <= 90 else int(97 <= b <= 122 or b >= 128) for b in range(256)], dtype=np.uint8)


class TextModel(NamedTuple):
    #: By slot, how much the word speaks against a document, from documents of each kind that have it.
    n_good: np.ndarray
    n_bad: np.ndarray
    good_docs: float
    bad_docs: float
    weights: np.ndarray | None = None


def _codes(text: str) -> np.ndarray:
    return _WORDS.of(text.lower().split())


def _slots(codes: np.ndarray) -> np.ndarray:
    return np.unique(codes & np.uint64(SLOTS - 1)).astype(np.int64)


def measures(text: str | None, model: TextModel, good: float | None = None) -> np.ndarray:
    """What the logistic model sees of a text. ``good`` takes a training text's own label out of the word counts."""
    text = text or ""
    codes = _codes(text)
    slots = _slots(codes)
    own_good, own_bad = (0, 0) if good is None else (good, 1 - good)
    against = np.log((model.n_bad[slots] - own_bad + BEFORE) / (model.bad_docs - own_bad + 2 * BEFORE)) - np.log(
        (model.n_good[slots] - own_good + BEFORE) / (model.good_docs - own_good + 2 * BEFORE)
    )
    # a word that few documents have says nothing: at no document the two terms leave only the kinds' sizes
    against -= np.log((model.good_docs + 2 * BEFORE) / (model.bad_docs + 2 * BEFORE)) * BEFORE / (
        BEFORE + model.n_bad[slots] + model.n_good[slots]
    )
    worst = np.sort(against)[-5:]
    kinds = np.bincount(_KIND[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=3)
    written = max(int(kinds.sum()), 1)
    return np.array(
        [
            1.0,
            np.log1p(len(codes)),
            len(slots) / max(len(codes), 1),
            (codes[1:] == codes[:-1]).mean() if len(codes) > 1 else 0.0,
            (kinds[1] + kinds[2]) / written,
            kinds[2] / written,
            worst.max(initial=0.0),
            worst.sum(),
            against.mean() if len(against) else 0.0,
        ]
    )


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic model by Newton's method; the first column of ``x`` is 1 and is not penalised."""
    scale = np.maximum(np.abs(x).max(axis=0), 1e-9)
    x = x / scale
    penalty = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty @ weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights / scale


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(slot, n_good, n_bad) over the task's texts; slot -1 counts the texts."""
    found = np.zeros((2, SLOTS + 1))
    for batch in batches:
        for text, good in zip(batch.column("text"), batch.column("good").to_pylist(), strict=True):
            found[int(good), _slots(_codes(text.as_py() or ""))] += 1
            found[int(good), -1] += 1
    used = np.flatnonzero(found.any(axis=0))
    yield pa.RecordBatch.from_arrays([np.where(used == SLOTS, -1, used), found[1, used], found[0, used]], names=["slot", "n_good", "n_bad"])


def learn_text_model(docs: DataFrame, labels: DataFrame) -> TextModel:
    """The text model from ``labels`` (doc_id, good: 1 or 0)."""
    spark = docs.sparkSession
    sample = stored(labels.orderBy(F.xxhash64("doc_id")).limit(SAMPLE), "labelled-sample")
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "good")
    counted = (
        labelled.mapInArrow(_word_counts, "slot long, n_good double, n_bad double")
        .groupBy("slot").agg(F.sum("n_good").alias("n_good"), F.sum("n_bad").alias("n_bad"))
    ).toPandas()  # SLOTS rows and one at most
    words = counted[counted.slot >= 0]
    n_good, n_bad = np.zeros(SLOTS), np.zeros(SLOTS)
    n_good[words.slot], n_bad[words.slot] = words.n_good, words.n_bad
    totals = counted[counted.slot < 0]
    model = TextModel(n_good, n_bad, float(totals.n_good.sum()), float(totals.n_bad.sum()))
    shared = spark.sparkContext.broadcast(model)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            goods = batch.column("good").to_pylist()
            rows = [measures(text.as_py(), shared.value, good) for text, good in zip(batch.column("text"), goods, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(rows, pa.list_(pa.float64()))], names=["good", "x"])

    rows = labelled.mapInArrow(measured, "good double, x array<double>").limit(SAMPLE).collect()
    if not model.good_docs or not model.bad_docs:
        return model
    return model._replace(weights=fit_logistic(np.array([r.x for r in rows]), np.array([r.good for r in rows])))


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """(doc_id, host, section, text_score): the probability that each text is good; 1 if no bad one is known."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.weights
        for batch in batches:
            if weights is None:
                scores = np.full(batch.num_rows, float(not shared.value.bad_docs))
            else:
                x = np.array([measures(text.as_py(), shared.value) for text in batch.column("text")]).reshape(-1, len(weights))
                scores = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "host", "section"]).columns, scores], names=["doc_id", "host", "section", "text_score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("host").cast("string"), F.col("section").cast("string"), "text").mapInArrow(
        score, "doc_id long, host string, section string, text_score double"
    )


def _odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - LEAST)), F.lit(LEAST))
    return p / (1 - p)


def shrunk(sites: DataFrame) -> DataFrame:
    """``sites`` with ``share``: each site's n_good / n_docs, drawn towards its ``above``.

    A site counts its own documents and some more that have the share above. How many more follows from the
    variance between sites (method of moments): if they differ no more than chance explains, almost only
    the share above counts.
    """
    own, above = F.col("n_good") / F.col("n_docs"), F.col("above")
    by_chance = F.greatest(above * (1 - above), F.lit(LEAST))
    spread = sites.select(
        F.sum(F.col("n_docs") * (own - above) ** 2).alias("seen"),
        F.sum(by_chance).alias("by_chance"),
        F.avg(by_chance).alias("variance"),
        F.sum("n_docs").alias("docs"),
    )
    between = F.greatest((F.col("seen") - F.col("by_chance")) / F.col("docs"), F.lit(1e-12))
    weight = spread.select(F.greatest(F.lit(1.0), F.least(F.col("variance") / between, F.lit(STRONGEST))).alias("weight"))
    return sites.join(F.broadcast(weight)).withColumn(
        "share", (F.col("n_good") + F.col("weight") * above) / (F.col("n_docs") + F.col("weight"))
    ).drop("weight")


def _labelled_good() -> Column:
    return (F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)


def judge(docs: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang") -> DataFrame:
    """(doc_id, text_score, site_share, good_score, kept) for each row of ``docs``.

    ``docs`` has doc_id, text and the columns named by ``host`` and ``section``, a part of the host such as
    its first path segment or its language edition; nulls there are a site of their own. ``labels`` has
    doc_id, quality and toxic; a good document has quality 1 and is not toxic, unlabelled values count as
    such, and of repeated labels the worst counts. Without labels all documents are kept. Null and empty
    texts are judged like any other.
    """
    labels = labels.groupBy(F.col("doc_id").alias("doc_id")).agg(F.min(_labelled_good().cast("double")).alias("good"))
    rows = docs.select("doc_id", "text", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(section, F.lit("")).alias("section"))
    scored = stored(score_texts(rows, learn_text_model(rows, labels)), "text-scores")
    known = scored.join(labels, "doc_id", "left").withColumn("good", F.coalesce("good", "text_score"))
    sections = stored(known.groupBy("host", "section").agg(F.sum("good").alias("n_good"), F.count("*").alias("n_docs")), "sections")
    hosts = sections.groupBy("host").agg(F.sum("n_good").alias("n_good"), F.sum("n_docs").alias("n_docs"))
    whole = sections.select((F.sum("n_good") / F.sum("n_docs")).alias("above"))
    hosts = shrunk(hosts.join(F.broadcast(whole))).select("host", F.col("share").alias("above"))
    shares = shrunk(sections.join(hosts, "host")).select("host", "section", F.col("share").alias("site_share"))
    odds = _odds(F.col("text_score")) * _odds(F.col("site_share")) / _odds(F.col("above"))
    return (
        scored.join(shares, ["host", "section"])
        .join(F.broadcast(whole))
        .withColumn("good_score", odds / (1 + odds))
        .select("doc_id", "text_score", "site_share", "good_score", (F.col("good_score") >= KEPT).alias("kept"))
    )


def drop_bad(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those labelled bad and those not kept; rows of one doc_id go together."""
    judged = judge(docs, labels).filter("NOT kept").select(F.col("doc_id").alias("bad_id"))
    bad = judged.union(labels.filter(~_labelled_good()).select("doc_id")).distinct()
    return docs.join(bad, docs.doc_id == bad.bad_id, "left_anti")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The judgement on each document."""
    return judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
