"""Near-duplicate documents by MinHash bands and odd sketches.

MinHash samples of each document's word shingles are banded into buckets. The same
samples are folded into an odd sketch, a bitmap in which every sample flips one bit:
the number of bits in which two sketches differ estimates how many samples differ,
most precisely for very similar documents. Documents that meet in a bucket and whose
sketches are close are compared on their full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.llm import words as W
from rentledger.llm.near_sets import TEAMS, comparison_teams, families, link_teams
from rentledger.llm.storage import read, stage

BANDS, ROWS = 24, 5
SKETCH_BITS = 512
_SIGNATURE = "id long, n long, s1 long, s2 long, keys array<long>, sketch binary"


def odd_sketches(samples: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """One bitmap (row of bytes) per row of MinHash samples."""
    n, k = samples.shape
    at = (W.mix(samples.astype(W.U64) + (np.arange(k, dtype=W.U64) << W.U64(32))) % W.U64(bits)).astype(np.int64)
    flips = np.bincount((at + np.arange(n)[:, None] * bits).ravel(), minlength=n * bits)
    return np.packbits((flips & 1).astype(np.uint8).reshape(n, bits), axis=1)


def most_bits(least: int, samples: int = BANDS * ROWS, bits: int = SKETCH_BITS) -> float:
    """Differing bits that two sketches at ``least`` percent similarity exceed about once in a million pairs."""
    apart = 1 - least / 100
    flips = 2 * (samples * apart + 5 * np.sqrt(samples * apart * (1 - apart)))
    return bits / 2 * (1 - (1 - 2 / bits) ** flips) + 2.5 * np.sqrt(flips)


def _signatures(width: int):
    def run(batches):
        for batch in batches:
            for first, raw in W.chunks(batch.column(1).to_pylist()):
                own = batch.column(0).slice(first, len(raw))
                w = W.split_words(raw)
                h, text = W.distinct(*W.shingles(w.hash, w.text, width))
                begin = W.group_starts(text)
                n = np.zeros(len(raw), np.int64)
                s1, s2 = np.zeros(len(raw), np.int64), np.zeros(len(raw), np.int64)
                keys, sketches = [None] * len(raw), [None] * len(raw)
                if len(begin):
                    filled = text[begin]
                    n[filled] = np.diff(np.append(begin, len(h)))
                    s1[filled] = np.add.reduceat(W.mix(h), begin).view(np.int64)
                    s2[filled] = np.add.reduceat(W.mix(h + W.U64(1)), begin).view(np.int64)
                    samples = W.min_hashes(h, begin, BANDS * ROWS)
                    bands = (samples.reshape(-1, BANDS, ROWS) * W.seeds(ROWS, 17)).sum(axis=2, dtype=W.U64)
                    bands = W.mix(bands + W.seeds(BANDS, 19)).view(np.int64)
                    for k, b, s in zip(filled, bands, odd_sketches(samples)):
                        keys[k], sketches[k] = b, s.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array(n), pa.array(s1), pa.array(s2),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                    names=["id", "n", "s1", "s2", "keys", "sketch"])
    return run


def _shingle_sets(width: int):
    def run(batches):
        for batch in batches:
            for first, raw in W.chunks(batch.column("text").to_pylist()):
                part = batch.slice(first, len(raw))
                w = W.split_words(raw)
                h, text = W.distinct(*W.shingles(w.hash, w.text, width))
                ends = np.searchsorted(text, np.arange(len(raw) + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(h.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("teams"), sets, part.column("sketch")],
                                                 names=["id", "teams", "shingles", "sketch"])
    return run


def _close(least: int):
    most = most_bits(least)

    def alike(sketches):
        bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
        return lambda k: np.bitwise_count(bits ^ bits[k]).sum(axis=1) <= most
    return alike


def near_duplicate_classes(docs: DataFrame, width: int = 5, least: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document of ``docs``.

    Two documents are linked when 100 * intersection >= ``least`` * union of their
    sets of distinct ``width``-word shingles; ``component_id`` is the smallest doc_id a
    document reaches over links, and the document with that id is kept. A document
    with fewer words has one shingle, all its words. Null, empty and blank texts have
    none and are linked with nothing. So are rows without a doc_id, which are kept and have
    no ``component_id``; rows that share one count as linked. Other columns are ignored. An
    empty table gives an empty result.

    Documents with equal sets are reduced to one before banding, so thousands of
    exact copies cost one row.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    signed = stage(text.mapInArrow(_signatures(width), _SIGNATURE), "signatures")
    classes = stage(signed.where("n > 0 and id is not null").groupBy("s1", "s2").agg(F.min("id").alias("first")), "equal-sets")
    alone = signed.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    family, shared = families(alone.select("id", F.explode("keys").alias("key")))
    members = alone.select("id", "n").join(family, "id")
    teams = stage(comparison_teams(members, shared, BANDS).join(alone.select("id", "sketch"), "id"), "teams")
    sets = text.join(teams, "id").select("id", "text", "teams", "sketch").mapInArrow(
        _shingle_sets(width), f"id long, teams {TEAMS}, shingles array<long>, sketch binary")
    linked = link_teams(sets, least, _close(least))
    reached = (classes.join(linked.withColumnRenamed("id", "first"), "first", "left")
               .select("s1", "s2", F.coalesce("component", "first").alias("reached")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("reached", "id"))
    return (signed.select("id", "n", F.when(F.col("n") > 0, F.col("s1")).alias("s1"), "s2")
            .join(reached, ["s1", "s2"], "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    component.eqNullSafe(F.col("id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, least: int = 80) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each group of near duplicates."""
    gone = near_duplicate_classes(docs, width, least).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document: three-word shingles, at least 85 percent alike."""
    return near_duplicate_classes(read(spark, root, "documents"), width=3, least=85)
