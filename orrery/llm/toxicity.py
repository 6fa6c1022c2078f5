"""Toxicity scores from logistic regression on hashed word n-grams, trained by FTRL-proximal.

Features are words, beginnings of longer words (inflected forms share them),
pairs of neighbours and pairs around one word.
FTRL-proximal keeps a learning rate for every coordinate and sets weights without
enough evidence to zero, so the model that tasks receive is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.tables import saved
from orrery.llm.words import PLAIN, text_bytes, word_hashes
from orrery.sources.tables import read_table

#: Features are hashed to 2**FEATURE_BITS weights; the last weight is the intercept's.
FEATURE_BITS = 20
#: Bytes of a word's beginning.
STEM = 6


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values (1 + log count) of a text's features, with the intercept last."""
    tokens = text.translate(PLAIN).split()
    words = word_hashes(tokens)
    starts = word_hashes([b"^" + token[:STEM] for token in tokens if len(token) > STEM])
    odd = np.uint64(0xC2B2AE3D27D4EB4F)
    pairs = words[:-1] * odd + (words[1:] ^ (words[1:] >> np.uint64(29)))
    skips = (words[:-2] + np.uint64(1)) * odd - (words[2:] ^ (words[2:] >> np.uint64(31)))
    found, counts = np.unique(np.concatenate([words, starts, pairs, skips]) >> np.uint64(64 - FEATURE_BITS), return_counts=True)
    return np.append(found, 1 << FEATURE_BITS).astype(np.int32), np.append(1 + np.log(counts), 1).astype(np.float32)


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-min(max(x, -35.0), 35.0)))


class _Ftrl:
    """FTRL-proximal with per-coordinate learning rates and L1 sparsity."""

    def __init__(self, alpha: float, beta: float, l1: float, l2: float):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        rate = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / rate, 0.0)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        gradient = (_sigmoid(weights @ values) - label) * values
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient * gradient) - np.sqrt(n)) / self.alpha * weights
        self.n[at] = n + gradient * gradient


def fit(docs: DataFrame, labels: DataFrame, rounds: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 15.0, l2: float = 1.0,
        max_examples: int = 12_000) -> DataFrame:
    """Weights (``feature``, ``weight``) learned from the texts of ``docs`` and their ``label`` (0 or 1) in ``labels``.

    Learning goes through the examples in turn, so they train in one task; at most
    ``max_examples`` documents are taken, those with the smallest hash of ``doc_id``.  Of
    a ``doc_id`` that repeats, the greatest label and text count.  Null labels are no
    labels.
    """
    usable = labels.where("label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    present = usable.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = saved(present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples), "toxicity-examples")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_features(text) for text in text_bytes(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "label": batch["label"],
                                   "features": pa.array([at for at, _ in found], pa.list_(pa.int32())),
                                   "values": pa.array([values for _, values in found], pa.list_(pa.float32()))})

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(features.values.to_numpy(), values.values.to_numpy(), label) for batch in batches
                for features, values, label in zip(batch["features"], batch["values"], batch["label"].to_pylist())]
        model, order = _Ftrl(alpha, beta, l1, l2), np.random.default_rng(7)
        for _ in range(rounds):
            for i in order.permutation(len(rows)):
                model.learn(*rows[i])
        weights = model.weights()
        kept = np.flatnonzero(weights)
        yield pa.record_batch({"feature": kept.astype(np.int32), "weight": weights[kept]})

    # max_examples bounds the broadcast, and only the chosen texts are shuffled
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .groupBy("doc_id").agg(F.max("label").alias("label"), F.max("text").alias("text")))
    return (texts.mapInArrow(hashed, "doc_id long, label int, features array<int>, values array<float>")
            .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").mapInArrow(train, "feature int, weight double"))


def probability(weights: DataFrame) -> Column:
    """The toxicity of the column ``text``, from 0 to 1; null texts count as empty."""
    model = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    found = weights.toArrow()
    model[found["feature"].to_numpy()] = found["weight"].to_numpy()
    shared = weights.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of_texts(texts: pd.Series) -> pd.Series:
        model = shared.value

        def of_text(text: str | None) -> float:
            at, values = _features((text or "").encode())
            return _sigmoid(float(model[at] @ values))

        return texts.map(of_text)

    return of_texts("text")


def score(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``docs`` with its columns and ``toxicity``; a column of that name is replaced."""
    return docs.withColumn("toxicity", probability(weights))


def learning_labels(labels: DataFrame) -> DataFrame:
    """Labels of documents whose crc32 of the id leaves another remainder than 2 modulo 4; the rest is held out."""
    return labels.where(~held_out(F.col("doc_id"))).where("toxic in (0, 1)").select("doc_id", F.col("toxic").alias("label"))


def held_out(doc_id):
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside a held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score(docs, fit(docs, learning_labels(read_table(spark, folder, "labels"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
