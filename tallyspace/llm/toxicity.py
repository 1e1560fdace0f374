"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the distinct character n-grams it holds, hashed into buckets. Each feature is
scaled by its naive Bayes log-count ratio between toxic and clean texts, and a logistic regression
weighs the scaled features. The classifier learns from a bounded sample of labelled texts and then
scores whole texts of any number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.llm.storage import materialize
from tallyspace.session import ship_package
from tallyspace.sources.tables import read_table

# Chosen by three folds within the rows that teach: longer n-grams, fewer features and heavier toxic texts find
# more toxic texts in languages with few labelled ones.
GRAM_SIZES = (4, 6, 8)
KEPT_FEATURES = 2048
TOXIC_WEIGHT = 8.0
BUCKET_BITS = 18
FIT_ROWS = 10_000
REJECT_SCORE = 0.7
_PIECE = 1 << 20


def _hashed(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of a text in lower case, framed by spaces, piece by piece."""
    text = f" {text.lower()} "
    overlap = max(GRAM_SIZES) - 1
    for start in range(0, len(text), _PIECE):
        raw = text[start : start + _PIECE + overlap].encode("utf-32-le", "surrogatepass")
        points = np.frombuffer(raw, "<u4").astype(np.uint64)
        value = points
        for size in range(2, max(GRAM_SIZES) + 1):
            value = value[: len(points) - size + 1] * np.uint64(0x9E3779B97F4A7C15) + points[size - 1 :]
            if size in GRAM_SIZES and len(value):
                mixed = (value ^ value >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
                yield (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(text: str | None) -> np.ndarray:
    """The distinct buckets of a text's n-grams, ascending; null counts as empty."""
    seen = np.zeros(1 << BUCKET_BITS, bool)
    for buckets in _hashed(text or ""):
        seen[buckets] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class Classifier:
    """Weight of every bucket (log-count ratio times learned weight) and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        found = [b[self.weights[b] != 0] for b in _hashed(text or "")]
        total = self.bias + float(self.weights[np.unique(np.concatenate(found))].sum()) if found else self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def log_count_ratios(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Naive Bayes log ratio of each feature's smoothed share among toxic and clean texts' features."""
    toxic, clean = toxic + 1.0, clean + 1.0
    return np.log(toxic / toxic.sum()) - np.log(clean / clean.sum())


def fit(
    labelled: DataFrame, fit_rows: int = FIT_ROWS, kept_features: int = KEPT_FEATURES, toxic_weight: float = TOXIC_WEIGHT
) -> Classifier:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1).

    At most ``fit_rows`` documents are used, picked by a hash of ``doc_id``; of rows that repeat an id one
    counts. The ``kept_features`` n-grams that tell the classes apart best get a weight (at most 65,536), and
    a toxic text counts as much as ``toxic_weight`` clean ones. Without labels of both kinds every text gets the
    share of toxic ones as its score (0 without any label).
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rank = F.xxhash64("doc_id")
    last = labelled.select(rank.alias("r")).distinct().orderBy("r").limit(fit_rows).agg(F.max("r")).first()[0]
    labelled = labelled.where(rank <= F.lit(last)).dropDuplicates(["doc_id"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t.as_py()).tobytes() for t in batch.column("text")], pa.binary())
            yield pa.record_batch([batch.column("toxic"), found], ["toxic", "buckets"])

    table = materialize(labelled.select("toxic", "text").mapInArrow(extract, "toxic int, buckets binary"), "text-features")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            for toxic, found in zip(batch.column("toxic").to_pylist(), batch.column("buckets")):
                totals[toxic][np.frombuffer(found.as_py(), np.int32)] += 1
        yield pa.record_batch([pa.array([totals.tobytes()], pa.binary())], ["totals"])

    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for row in table.coalesce(16).mapInArrow(count, "totals binary").toLocalIterator():
        counts += np.frombuffer(row.totals, np.int32).reshape(2, -1)
    ratios = log_count_ratios(counts[1], counts[0])
    strength = np.abs(ratios) * np.sqrt(counts.sum(axis=0))
    kept = np.sort(np.argsort(-strength, kind="stable")[:kept_features])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << BUCKET_BITS, -1, np.int32)
        place[kept] = np.arange(len(kept))
        for batch in batches:
            rows = [place[np.frombuffer(b.as_py(), np.int32)] for b in batch.column("buckets")]
            rows = pa.array([r[r >= 0].astype(np.uint16).tobytes() for r in rows], pa.binary())
            yield pa.record_batch([batch.column("toxic"), rows], ["toxic", "kept"])

    rows = table.mapInArrow(project, "toxic int, kept binary").collect()
    labels = np.array([r.toxic for r in rows], float)
    if not len(rows) or labels.min() == labels.max():
        share = labels.mean() if len(rows) else 0.0
        return Classifier(np.zeros(1 << BUCKET_BITS), 500.0 * (2 * share - 1))
    found = [np.frombuffer(r.kept, np.uint16).astype(np.int64) for r in rows]
    learned, bias = _logistic(found, ratios[kept], labels, toxic_weight)
    weights = np.zeros(1 << BUCKET_BITS)
    weights[kept] = learned * ratios[kept]
    return Classifier(weights, bias)


def _logistic(
    rows: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, toxic_weight: float = 1.0, penalty: float = 1.0, steps: int = 120
) -> tuple[np.ndarray, float]:
    """Logistic regression on scaled binary features by accelerated gradient descent.

    More steps fit the teaching texts better, but reject more clean texts that were held out.
    """
    weight = np.where(labels > 0, toxic_weight, 1.0)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate(rows)
    value = scale[column]
    times = lambda w: np.bincount(owner, value * w[column], len(rows))
    back = lambda e: np.bincount(column, value * e[owner], len(scale))
    probe = np.ones(len(scale))
    for _ in range(20):  # largest curvature, by power iteration
        probe = back(weight * times(probe / np.linalg.norm(probe)))
    rate = 1 / (0.3 * np.linalg.norm(probe) + 0.25 * weight.sum() + penalty)
    point = ahead = np.zeros(len(scale) + 1)
    for step in range(steps):
        error = weight * (1 / (1 + np.exp(-(times(ahead[:-1]) + ahead[-1]))) - labels)
        slope = np.append(back(error) + penalty * ahead[:-1], error.sum())
        new = ahead - rate * slope
        ahead = new + step / (step + 3) * (new - point)
        point = new
    return point[:-1], float(point[-1])


def score_texts(docs: DataFrame, classifier: Classifier, name: str = "score") -> DataFrame:
    """``docs`` with the column ``name`` for the score; a column of that name is replaced.

    Null and empty texts get a score too. Only ``text`` decides it.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(classifier)
    docs = docs.drop(name)
    schema = docs.withColumn(name, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.value.score(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, name])

    return docs.mapInArrow(run, schema)


def held_out(column: str = "doc_id") -> Column:
    """One in three documents never teaches: crc32 of its id as text leaves remainder 1.

    Neither does a document without an id.
    """
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1, F.lit(True))


def learn_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Classifier:
    """Fit on the labelled documents that aren't held out; rows without a label of 0 or 1 are left out."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", F.col("toxic").cast("int"))
    sample = materialize(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows), "label-sample")
    return fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), fit_rows)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels table."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted")
    )
