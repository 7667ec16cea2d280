"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled texts hold toxic ones too, so treating them as clean would bias a model.
The non-negative positive-unlabelled risk estimator subtracts the share of the
unlabelled loss that toxic texts are expected to cause, and never lets the rest fall
below zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.llm import words as W
from rentledger.llm.storage import held_out, read

FEATURES = 1 << 18
STEMS = (5, 6, 7)
EVIDENCE = 6.0
SAMPLE_TOXIC = 3_000
SAMPLE_UNLABELLED = 9_000
STEPS = 250


def features(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and word beginnings of each text: text indexes (ascending) and feature numbers.

    Beginnings of ``STEMS`` bytes bring the inflected forms of a word together.
    """
    at, found = [], []
    for first, raw in W.chunks(texts):
        w = W.split_words(raw, W.PUNCTUATION)
        h = [w.hash] + [W.mix(W.prefix_hashes(w, n) + W.U64(n)) for n in STEMS]
        pair = np.tile(w.text, len(h)) * FEATURES + (np.concatenate(h) % W.U64(FEATURES)).astype(np.int64)
        pair.sort()
        pair = pair[W.group_starts(pair)]
        at.append(pair // FEATURES + first)
        found.append((pair % FEATURES).astype(np.int32))
    return np.concatenate(at or [np.zeros(0, int)]), np.concatenate(found or [np.zeros(0, np.int32)])


def telling(at: np.ndarray, f: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Marks the features more common in confirmed toxic texts by at least ``EVIDENCE`` standard errors."""
    n, m = toxic.sum(), (~toxic).sum()
    a, b = (np.bincount(f[side[at]], minlength=FEATURES) for side in (toxic, ~toxic))
    pooled = (a + b + 1) / (n + m + 2)
    return (a / n - b / max(1, m)) >= EVIDENCE * np.sqrt(pooled * (1 - pooled) * (1 / n + 1 / max(1, m)))


def _sums(weight: np.ndarray, at: np.ndarray, f: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(at, weights=weight[f], minlength=n)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(at: np.ndarray, f: np.ndarray, toxic: np.ndarray, prior: float, steps: int = STEPS) -> np.ndarray:
    """Weights (the last is the intercept) that minimise the non-negative risk with the logistic loss."""
    n, toxic = len(toxic), toxic.astype(bool)
    weight, mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    weight[-1] = np.log(prior / (1 - prior))
    per_toxic, per_other = prior / max(1, toxic.sum()), 1 / max(1, (~toxic).sum())
    for step in range(1, steps + 1):
        x = _sums(weight, at, f, n) + weight[-1]
        p = _sigmoid(x)
        as_clean = np.logaddexp(0, x)
        clean_risk = as_clean[~toxic].sum() * per_other - as_clean[toxic].sum() * per_toxic
        if clean_risk >= 0:
            slope = np.where(toxic, -(1 - p) * per_toxic - p * per_toxic, p * per_other)
        else:  # the clean part is overfitted: step back along it alone
            slope = np.where(toxic, p * per_toxic, -p * per_other)
        grad = np.append(np.bincount(f, weights=slope[at], minlength=FEATURES), slope.sum()) + 1e-4 * weight
        mean += 0.1 * (grad - mean)
        square += 0.001 * (grad**2 - square)
        weight -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    return weight


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Documents with toxic = 1 are the confirmed ones. The unlabelled ones are drawn from all
    documents, toxic ones included, since the risk estimate subtracts their expected share.
    The share of toxic ones among labelled documents is that class prior. About
    ``SAMPLE_TOXIC`` and ``SAMPLE_UNLABELLED`` documents are drawn by a hash of doc_id before
    any text is read, so training does not grow with the corpus and no text is shuffled.
    Without any confirmed toxic document every text scores the prior, 0.01.
    """
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = marks.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    prior = min(0.5, max(0.01, (known.toxic or 0) / max(1, known.n)))

    def drawn(seed: int, most: int, of: int):
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000_000)) < int(1e9 * min(1, most / max(1, of)))

    def run(batches):
        for batch in batches:
            at, f = features(batch.column("text").to_pylist())
            cut = np.searchsorted(at, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([f[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())],
                names=["doc_id", "toxic", "features"])

    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    confirmed = F.broadcast(marks.where("toxic = 1").where(drawn(5, SAMPLE_TOXIC, known.toxic or 0)).select("doc_id"))
    rows = (text.join(confirmed, "doc_id").withColumn("toxic", F.lit(True))
            .unionByName(text.where(drawn(6, SAMPLE_UNLABELLED, docs.count())).withColumn("toxic", F.lit(False)))
            .mapInArrow(run, "doc_id long, toxic boolean, features binary").toArrow()
            .sort_by([("toxic", "ascending"), ("doc_id", "ascending")]))
    found = [np.frombuffer(b, np.int32) for b in rows.column("features").to_pylist()]
    mark = np.array(rows.column("toxic").to_pylist(), bool)
    if not mark.any():
        return np.append(np.zeros(FEATURES), np.log(0.01 / 0.99))
    at, f = np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate(found)
    used = telling(at, f, mark)[f]
    return fit(at[used], f[used], mark, prior)


def score(docs: DataFrame, weight: np.ndarray) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; null and empty texts score the model's intercept."""
    weight = weight.astype(np.float32)

    def run(batches):
        for batch in batches:
            at, f = features(batch.column("text").to_pylist())
            p = _sigmoid(_sums(weight, at, f, batch.num_rows) + float(weight[-1]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p)], names=["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of them are held out of training."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    weight = train(docs.where(~held_out()), labels.where(~held_out()))
    return score(docs, weight).select("doc_id", held_out().alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))
