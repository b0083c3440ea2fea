"""Language of a text: the nearest of several centroids per language, by cosine of TF-IDF letter n-grams.

Texts in one language differ in style, so the vectors of each language are clustered and each cluster
keeps a centroid. A text that is far from all centroids gets the nearest language but is marked as not
accepted. N-grams are hashed to DIMENSIONS slots; their document counts come from all training texts, the
clusters from a sample of at most SAMPLE texts for each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import read_table, stored

#: Hashed pairs and triples of letters.
DIMENSIONS = 1 << 13
#: Texts of each language that are clustered, at most, and the clusters of a language.
SAMPLE, CLUSTERS, ROUNDS = 2000, 4, 12
#: Below this cosine to the nearest centroid a prediction is not accepted.
NEAR = 0.2
UNKNOWN = "und"


def _letter_codes() -> np.ndarray:
    """A small number for each code point: 0 for all that is no letter."""
    return np.array([(k * 2654435761 >> 7) % 8191 + 1 if chr(k).isalpha() else 0 for k in range(0x3000)], dtype=np.uint32)


_LETTERS = _letter_codes()


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed pair and triple occurs in a text; None without letters. Words are padded."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _LETTERS[np.minimum(points, len(_LETTERS) - 1)]
    beyond = points >= len(_LETTERS)
    if beyond.any():
        letters[beyond] = [chr(p).isalpha() and p % 8191 + 1 for p in points[beyond].tolist()]
    if not letters.any():
        return None
    pairs = letters[:-1] * np.uint32(0x9E3779B1) + letters[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + letters[2:] * np.uint32(0x27D4EB2F)
    pairs = pairs[(letters[:-1] > 0) | (letters[1:] > 0)]
    triples = triples[letters[1:-1] > 0]
    return np.bincount(np.concatenate([pairs, triples]) >> np.uint32(19), minlength=DIMENSIONS)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each slot that the task's texts use: in how many of them it occurs. Slot -1 counts the texts."""
    found, texts = np.zeros(DIMENSIONS, dtype=np.int64), 0
    for batch in batches:
        for text in batch.column("text"):
            counts = ngram_counts(text.as_py())
            if counts is not None:
                found += counts > 0
                texts += 1
    slots = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([np.append(slots, -1), np.append(found[slots], texts)], names=["slot", "n_docs"])


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The TF-IDF vector of length one."""
    vector = (np.log1p(counts) * idf).astype(np.float32)
    return vector / max(float(np.sqrt(vector @ vector)), 1e-12)


def cluster(vectors: np.ndarray, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> np.ndarray:
    """Centroids of length one by spherical k-means; the first centre is the mean, each next the farthest vector."""
    centres = vectors.mean(axis=0, keepdims=True)
    while len(centres) < min(clusters, len(vectors)):
        centres = np.concatenate([centres, vectors[[np.argmin((vectors @ centres.T).max(axis=1))]]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.array([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        centres = sums / np.maximum(np.sqrt((sums**2).sum(axis=1, keepdims=True)), 1e-12)
    return centres


def _sample(labelled: DataFrame) -> DataFrame:
    """The SAMPLE different texts of each language with the smallest hashes.

    Only texts whose hash lies below a bound are sent anywhere. The bound follows from the number of different
    texts and lets through about twice as many as are needed, however large a language is.
    """
    hashed = labelled.withColumn("hash", F.xxhash64("text")).withColumn("draw", F.pmod("hash", F.lit(1 << 40)))
    sizes = hashed.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
    # a row for each language, as the model itself has; without the broadcast all texts of a language would meet
    low = hashed.join(F.broadcast(sizes), "lang").filter(F.col("draw").cast("double") * F.col("texts") <= F.lit(2.0 * SAMPLE * (1 << 40)))
    different = low.groupBy("lang", "draw", "hash").agg(F.any_value("text").alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "hash"))
    return different.withColumn("place", place).filter(F.col("place") <= SAMPLE)


def learn_centroids(docs: DataFrame) -> tuple[np.ndarray, list[str], np.ndarray]:
    """(idf, languages, centroids) from the texts of ``docs`` with a lang. What returns has a fixed size per language."""
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    totals = dict(
        labelled.select("text").mapInArrow(_document_counts, "slot long, n_docs long").groupBy("slot").agg(F.sum("n_docs")).collect()
    )
    texts = totals.pop(-1, 0)
    counts = np.zeros(DIMENSIONS)
    counts[list(totals)] = list(totals.values())
    idf = np.log((1 + texts) / (1 + counts)) + 0.1
    sample = _sample(labelled)

    def centroids(group: pa.Table) -> pa.Table:
        counted = [c for c in map(ngram_counts, group["text"].to_pylist()) if c is not None]
        centres = cluster(np.array([weighted(c, idf) for c in counted])) if counted else []
        return pa.table({"lang": pa.array([group["lang"][0].as_py()] * len(centres), pa.string()), "centroid": pa.array(list(centres), pa.list_(pa.float32()))})

    learned = sample.select("lang", "text").groupBy("lang").applyInArrow(centroids, "lang string, centroid array<float>").collect()
    learned.sort(key=lambda row: row.lang)
    return idf, [row.lang for row in learned], np.array([row.centroid for row in learned], dtype=np.float32).reshape(-1, DIMENSIONS)


def predict_language(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for each row of ``docs``, from what ``training`` teaches.

    ``training`` has text and lang, ``docs`` doc_id and text; other columns are ignored. ``score`` is the
    cosine to the nearest centroid, 0 to 1. A text that is null or has no letters is ``und`` with score 0,
    as is every text if nothing could be learned. Of equally near languages the first by name is taken.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_centroids(training))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, languages, centroids = model.value
        for batch in batches:
            found = []
            for text in batch.column("text"):
                counts = ngram_counts(text.as_py()) if languages else None
                if counts is None:
                    found.append((UNKNOWN, 0.0, False))
                else:
                    near = centroids @ weighted(counts, idf)
                    best = int(near.argmax())
                    found.append((languages[best], min(1.0, max(0.0, float(near[best]))), bool(near[best] >= NEAR)))
            names, scores, accepted = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                names=["doc_id", "lang_pred", "score", "accepted"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean"
    )


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, for one in four by its id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    found = predict_language(docs, docs.filter(~is_held_out(F.col("doc_id"))))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
