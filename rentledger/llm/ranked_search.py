"""Ranked lexical search: the documents that answer each query best, found without scoring them all.

Documents are indexed in segments. A term's posting list in a segment carries the score
that the term adds to each document, and a sparse table over it answers in two lookups
which document of any interval gains most. The sum of these answers over a query's terms
bounds every document of the interval. The search takes the intervals with the highest
bounds first, scores the document at which the largest single answer stands, and splits
the interval there. It ends when no bound reaches the worst of the best documents so far.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentledger.llm import words as W
from rentledger.llm.storage import read, stage

SEGMENT_DOCUMENTS = 8_192
SEGMENT_POSTINGS = 1_000_000
QUERY_CHARACTERS = 20_000_000
#: Intervals split at once; the first of a query are split in smaller groups.
WAVE = 256
_SEGMENT = pa.schema([("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("terms", pa.list_(pa.int32())),
                      ("sizes", pa.list_(pa.int32())), ("docs", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])


def _segment(ids: list, lengths: list, terms: list, docs: list, counts: list) -> pa.RecordBatch:
    """One index segment. Documents are numbered by length, since those of one length score alike."""
    ids, lengths, terms, docs, counts = (np.concatenate(x) for x in (ids, lengths, terms, docs, counts))
    order = np.argsort(lengths, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    docs = number[docs]
    by_term = np.lexsort((docs, terms))
    listed, sizes = np.unique(terms, return_counts=True)
    columns = [ids[order], lengths[order], listed, sizes, docs[by_term], counts[by_term]]
    return pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(columns, _SEGMENT)], schema=_SEGMENT)


def _segments(vocabulary: np.ndarray):
    """Index segments of (doc_id, text) for the words whose hashes ``vocabulary`` holds, in ascending order."""
    def run(batches):
        held, docs, postings = [[] for _ in _SEGMENT][:5], 0, 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, raw in W.chunks(batch.column(1).to_pylist()):
                w = W.split_words(raw, W.PUNCTUATION)
                lengths = np.bincount(w.text, minlength=len(raw))
                filled = np.flatnonzero(lengths)
                at = np.minimum(np.searchsorted(vocabulary, w.hash), len(vocabulary) - 1)
                known = vocabulary[at] == w.hash
                key, counts = np.unique(at[known] * len(raw) + w.text[known], return_counts=True)
                for part, value in zip(held, (ids[first + filled], lengths[filled], key // len(raw),
                                              docs + np.searchsorted(filled, key % len(raw)), counts)):
                    part.append(value)
                docs, postings = docs + len(filled), postings + len(key)
                if docs >= SEGMENT_DOCUMENTS or postings >= SEGMENT_POSTINGS:
                    yield _segment(*held)
                    held, docs, postings = [[] for _ in held], 0, 0
        if docs:
            yield _segment(*held)
    return run


class Postings:
    """The posting lists of one segment, end to end, with one sparse table of range maxima over all."""

    def __init__(self, terms: np.ndarray, sizes: np.ndarray, docs: np.ndarray, gains: np.ndarray, documents: int):
        self.terms, self.docs, self.gains, self.documents = terms, docs, gains, documents
        self.start = np.concatenate([[0], np.cumsum(sizes)])
        self.key = np.repeat(np.arange(len(terms)), sizes) * documents + docs
        # best[k][i] is the place of the largest gain among the 2^k postings from i on.
        self.best = [np.arange(len(gains), dtype=np.int32)]
        while 2 << (len(self.best) - 1) <= sizes.max(initial=0):
            last, step = self.best[-1], 1 << (len(self.best) - 1)
            left, right = last[:-step], last[step:]
            self.best.append(np.where(gains[left] >= gains[right], left, right))
        width = max((len(b) for b in self.best), default=0)
        self.best = np.stack([np.pad(b, (0, width - len(b))) for b in self.best])

    def largest(self, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and gain of the largest gain among postings lo..hi-1 of one list; gain 0 where there are none."""
        some = hi > lo
        level = np.frexp(np.maximum(hi - lo, 1))[1] - 1
        a = self.best[level, np.where(some, lo, 0)]
        b = self.best[level, np.where(some, hi - (1 << level), 0)]
        place = np.where(self.gains[a] >= self.gains[b], a, b)
        return place, np.where(some, self.gains[place], 0)

    def search(self, terms: np.ndarray, floor: int, take) -> None:
        """Pass scored documents to ``take(documents, scores)`` until none left can score ``floor`` or more.

        ``take`` returns the new floor.
        """
        slot = np.searchsorted(self.terms, terms)
        slot = slot[np.append(self.terms, -1)[slot] == terms]
        if not len(slot):
            return
        base = slot * self.documents
        lo, hi = self.start[slot][None], self.start[slot + 1][None]
        place, gain = self.largest(lo, hi)
        bound, wave = gain.sum(axis=1), 8
        while True:
            open_ = bound >= floor
            if not open_.all():
                lo, hi, place, gain, bound = lo[open_], hi[open_], place[open_], gain[open_], bound[open_]
            if not len(bound):
                return
            chosen = np.argpartition(-bound, wave - 1)[:wave] if len(bound) > wave else np.arange(len(bound))
            rest = np.ones(len(bound), bool)
            rest[chosen] = False
            left, right = lo[chosen], hi[chosen]
            doc = self.docs[place[chosen, gain[chosen].argmax(axis=1)]]
            at = np.clip(np.searchsorted(self.key, base + doc[:, None]), left, right)
            held = (at < right) & (self.docs[np.minimum(at, len(self.docs) - 1)] == doc[:, None])
            floor = take(doc, np.where(held, self.gains[np.minimum(at, len(self.gains) - 1)], 0).sum(axis=1))
            new_lo, new_hi = np.concatenate([left, at + held]), np.concatenate([at, right])
            new_place, new_gain = self.largest(new_lo, new_hi)
            lo, hi = np.concatenate([lo[rest], new_lo]), np.concatenate([hi[rest], new_hi])
            place, gain = np.concatenate([place[rest], new_place]), np.concatenate([gain[rest], new_gain])
            bound = np.concatenate([bound[rest], new_gain.sum(axis=1)])
            wave = min(2 * wave, WAVE)


def _best(queries: dict[int, np.ndarray], weights: np.ndarray, documents: int, words: int, most: int):
    """(item_id, doc_id, score) of the best documents of each task for every query."""
    def run(batches):
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in queries}

        def take(item, ids, scores):
            """Keep the best documents and return the score that others need at least."""
            ids, scores = np.append(best[item][0], ids), np.append(best[item][1], scores)
            order = np.lexsort((ids, -scores))[:most]
            best[item] = ids[order], scores[order]
            return int(scores[order[-1]]) if len(order) == most else 1

        for batch in batches:
            for k in range(batch.num_rows):
                ids, lengths, terms, sizes, docs, counts = (c[k].values.to_numpy().astype(np.int64) for c in batch.columns)
                length = np.array([10 + 90 * n * documents // words for n in lengths.tolist()], np.int64)
                gains = np.repeat(weights[terms], sizes) * (1_000_000_000 * counts // (1000 * counts + 8 * length[docs]))
                postings = Postings(terms, sizes, docs, gains, len(ids))
                for item, wanted in queries.items():
                    postings.search(wanted, take(item, ids[:0], ids[:0]),
                                    lambda found, scores: take(item, ids[found], scores))
        for item, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)],
                                             names=["item_id", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, items: list, most: int) -> DataFrame:
    words: dict[int, list] = {}
    for row in items:
        words.setdefault(row.item_id, []).append(W.split_words([row.text.encode()], W.PUNCTUATION).hash)
    hashes = {item: np.unique(np.concatenate(h)) for item, h in words.items()}
    vocabulary = np.unique(np.concatenate([np.zeros(0, W.U64), *hashes.values()]))
    if not len(vocabulary):
        vocabulary = np.zeros(1, W.U64)
    queries = {item: np.searchsorted(vocabulary, h) for item, h in hashes.items() if len(h)}
    index = stage(docs.mapInArrow(_segments(vocabulary), ", ".join(
        f"{f.name} array<{'long' if f.name == 'ids' else 'int'}>" for f in _SEGMENT)), "search-index")
    total = index.agg(F.sum(F.size("ids")).alias("documents"),
                      F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("words")).first()
    held = (index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms")
            .agg(F.sum("t.sizes").alias("documents")).collect())
    weights = np.zeros(len(vocabulary), np.int64)
    for row in held:
        weights[row.terms] = math.floor(1000 * math.log((2 * total.documents + 2) / (2 * row.documents + 1)))
    return index.mapInArrow(_best(queries, weights, total.documents or 0, total.words or 1, most),
                            "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` best documents of ``docs`` for each of ``items``.

    Both tables have an id (doc_id, item_id) and a text. Terms are runs of letters, digits and
    non-ASCII characters, A-Z lower-cased. A rare term scores more than a common one, and more
    in a short document than in a long one; repeats in a document add ever less. Only documents
    that share a term with the item are returned, equal scores by ascending doc_id.

    Rows without an id, and null or empty texts, find nothing and are not found; an item_id that
    occurs with several texts is searched with the terms of all of them; rows that repeat a
    doc_id are documents of their own. Other columns are ignored. Items are searched in blocks of
    about ``QUERY_CHARACTERS`` characters, with one pass over the documents each.
    """
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_CHARACTERS
    found = None
    for k in range(blocks):
        part = _search_block(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect(), most)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return best_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))
