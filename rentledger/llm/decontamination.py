"""Documents that contain benchmark items.

Every benchmark item gets a SimHash fingerprint of its five-word shingles, and so does
every window of the same number of words in a document. Fingerprints are looked up in
eight byte-wide blocks: two that differ in at most ``RADIUS`` bits agree in some block
up to two bits, so no pair within the radius is missed. Windows found this way are
compared with their item on the shingles themselves, weighted by how often each occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.llm import words as W
from rentledger.llm.storage import read

WIDTH = 5
RADIUS = 23
LEAST = 0.8
ITEMS_AT_ONCE = 20_000
_FOUND = "doc_id long, item_id long, similarity double, start int, end int"
_NEAR_BYTE = np.array([[bin(a ^ b).count("1") <= RADIUS // 8 for b in range(256)] for a in range(256)])


def _bit_sums(h: np.ndarray) -> np.ndarray:
    """Running sums, from 0, of each hash's bits taken as -1 and 1."""
    bits = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles."""
    (x, m), (y, n) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = np.minimum(m[i], n[j]).sum()
    return float(both / (len(a) + len(b) - both))


class ItemIndex:
    """Fingerprints of benchmark items by length, with a table of near values per block."""

    def __init__(self, items: list[tuple[int, str]]):
        self.shingles, self.ids, lengths = [], [], []
        for item, text in items:
            w = W.split_words([text.encode()], W.PUNCTUATION)
            if len(w.hash) >= WIDTH:
                self.ids.append(item)
                self.shingles.append(W.shingles(w.hash, w.text, WIDTH)[0])
                lengths.append(len(self.shingles[-1]))
        lengths = np.array(lengths, int)
        self.by_length = {}
        for m in np.unique(lengths):
            own = np.flatnonzero(lengths == m)
            prints = np.stack([np.packbits(_bit_sums(self.shingles[k])[-1] > 0) for k in own])
            self.by_length[int(m)] = own, prints, _NEAR_BYTE[prints]
        every = np.concatenate(self.shingles or [np.zeros(0, W.U64)])
        owner = np.repeat(lengths, lengths)
        order = np.argsort(every, kind="stable")
        self.every, self.length = every[order], owner[order]

    def search(self, h: np.ndarray) -> list[tuple[int, float, int, int]]:
        """(item, similarity, first shingle, shingles) of the best window of a text for each item it contains.

        A window that shares no shingle with an item cannot be similar to it, so only
        lengths of items that share one, and windows holding a shared one, are fingerprinted.
        """
        lo = np.searchsorted(self.every, h)
        shared = self.every[np.minimum(lo, len(self.every) - 1)] == h
        if not shared.any():
            return []
        hi = np.searchsorted(self.every, h[shared], "right")
        lengths = np.unique(np.concatenate([self.length[a:b] for a, b in set(zip(lo[shared].tolist(), hi.tolist()))]))
        sums, held = _bit_sums(h), np.concatenate([[0], np.cumsum(shared)])
        best: dict[int, tuple[float, int, int]] = {}
        for m in lengths.tolist():
            own, prints, near = self.by_length[m]
            m = min(m, len(h))
            at = np.flatnonzero(held[m:] > held[:len(held) - m])
            windows = np.packbits(sums[at + m] > sums[at], axis=1)
            for k, p, table in zip(own, prints, near):
                block = table[np.arange(8), windows].any(axis=1)
                far = np.bitwise_count(windows[block] ^ p).sum(axis=1)
                for start in at[block][far <= RADIUS]:
                    s = similarity(self.shingles[k], h[start:start + m])
                    if s >= LEAST and s > best.get(self.ids[k], (0,))[0]:
                        best[self.ids[k]] = s, int(start), m
        return [(item, *b) for item, b in best.items()]


def _search(index: ItemIndex):
    def run(batches):
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for at, raw in W.chunks(batch.column(1).to_pylist()):
                w = W.split_words(raw, W.PUNCTUATION)
                h, text = W.shingles(w.hash, w.text, WIDTH)
                shared = np.isin(h, index.every)
                for k in np.unique(text[shared]):
                    lo, hi = np.searchsorted(text, [k, k + 1])
                    first = np.searchsorted(w.text, k)
                    rows += [(ids[at + k], item, s, int(w.start[first + start] - w.offset[k]),
                              int(w.end[min(first + start + m + WIDTH - 2, len(w.end) - 1)] - w.offset[k]))
                             for item, s, start, m in index.search(h[lo:hi])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()),
                                                                   ("similarity", pa.float64()), ("start", pa.int32()),
                                                                   ("end", pa.int32())]))
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, start, end) of every benchmark item found in a document.

    ``start`` and ``end`` are byte offsets of the most similar window in the UTF-8 text.
    Words are runs of letters and digits, A-Z lower-cased, so punctuation does not hide a
    copy. Items with fewer than five words, and null or empty texts on either side, match
    nothing; equal items each match. Other columns are ignored. The benchmark is searched in
    blocks of about ``ITEMS_AT_ONCE`` items, one pass over the documents each.
    """
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        index = ItemIndex([tuple(r) for r in own.orderBy("item_id", "text").collect()])
        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_search(index), _FOUND)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    found = benchmark_matches(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in the documents."""
    return benchmark_matches(read(spark, root, "documents"), read(spark, root, "benchmark"))
