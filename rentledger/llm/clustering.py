"""Centroid clustering of integer vectors through dictionaries of their parts.

Vectors are stored in pages. In each page every block of neighbouring dimensions has a
dictionary of the distinct subvectors that occur there, and each vector is a code per
block. A round computes the distance of every distinct subvector to the centroids once;
a vector's distance is then the sum of the entries its codes point to. New centroids come
from the same dictionaries, each subvector weighted by its number of vectors. All of it
is integer arithmetic, so results do not depend on how the vectors are partitioned.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.llm.storage import read, stage

SCALE = 1024
#: Blocks are joined while the wider one has at most this share of distinct subvectors.
DISTINCT = 0.25
_PAGE = "ids array<long>, blocks array<struct<first:int, width:int, entries:binary, codes:binary>>"
_COUNT, _DISTANCE = -1, -2


def dictionary_blocks(vectors: np.ndarray, share: float = DISTINCT) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(first dimension, distinct subvectors, code of each vector) of blocks that cover all dimensions.

    Starts from single dimensions and joins neighbours of equal width while their
    subvectors repeat, so equal vectors end up sharing wide blocks.
    """
    blocks = []
    for k in range(vectors.shape[1]):
        entries, codes = np.unique(vectors[:, k], return_inverse=True)
        blocks.append((k, entries[:, None], codes))
    merged = True
    while merged:
        merged, out = False, []
        while blocks:
            first, entries, codes = blocks.pop(0)
            if blocks and blocks[0][1].shape[1] == entries.shape[1]:
                _, right, right_codes = blocks[0]
                pairs, joint = np.unique(codes * len(right) + right_codes, return_inverse=True)
                if len(pairs) <= share * len(vectors):
                    blocks.pop(0)
                    entries = np.hstack([entries[pairs // len(right)], right[pairs % len(right)]])
                    codes, merged = joint, True
            out.append((first, entries, codes))
        blocks = out
    return blocks


def _pages(dimensions: int):
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            whole = np.floor(values * SCALE).astype(np.int64).reshape(-1, dimensions)
            blocks = [{"first": first, "width": entries.shape[1], "entries": entries.astype(np.int64).tobytes(),
                       "codes": codes.astype(np.int32).tobytes()} for first, entries, codes in dictionary_blocks(whole)]
            yield pa.RecordBatch.from_pylist([{"ids": batch.column(0).to_pylist(), "blocks": blocks}], schema=pa.schema([
                ("ids", pa.list_(pa.int64())), ("blocks", pa.list_(pa.struct([
                    ("first", pa.int32()), ("width", pa.int32()), ("entries", pa.binary()), ("codes", pa.binary())])))]))
    return run


def _read_pages(batch):
    for page in batch.to_pylist():
        yield page["ids"], [(b["first"], np.frombuffer(b["entries"], np.int64).reshape(-1, b["width"]),
                             np.frombuffer(b["codes"], np.int32)) for b in page["blocks"]]


def nearest(blocks, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    total = 0
    for first, entries, codes in blocks:
        part = centroids[:, first:first + entries.shape[1]]
        total = total + ((entries[:, None, :] - part) ** 2).sum(axis=2)[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(cluster)), cluster]


def _totals(centroids: np.ndarray):
    """Per page and cluster, the sum of each component, the number of vectors and their distances."""
    def run(batches):
        k = len(centroids)
        for batch in batches:
            for _, blocks in _read_pages(batch):
                cluster, distance = nearest(blocks, centroids)
                sums = np.zeros((k, centroids.shape[1] + 2), np.int64)
                np.add.at(sums[:, _DISTANCE], cluster, distance)
                sums[:, _COUNT] = np.bincount(cluster, minlength=k)
                for first, entries, codes in blocks:
                    held = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries)).reshape(k, -1)
                    sums[:, first:first + entries.shape[1]] = held @ entries
                at = np.indices(sums.shape).reshape(2, -1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(sums.ravel())],
                                                 names=["cluster", "place", "total"])
    return run


def _assign(centroids: np.ndarray):
    def run(batches):
        for batch in batches:
            for ids, blocks in _read_pages(batch):
                cluster, distance = nearest(blocks, centroids)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])
    return run


def _summed(pages: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Component sums, number of vectors and summed distance of each cluster; one row per cluster and place."""
    out = np.zeros((len(centroids), centroids.shape[1] + 2), object)
    for row in (pages.mapInArrow(_totals(centroids), "cluster int, place int, total long")
                .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()):
        out[row.cluster, row.place] = int(row.total)
    return out


def _usable(dimensions: int) -> Column:
    # Larger components would take a squared distance beyond 64 bits.
    largest = float(math.isqrt((1 << 61) // dimensions) // SCALE)
    return (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest))


def clustered_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of ``vectors`` (vec_id, embedding).

    A component x counts as the integer floor(1024 * x). Vectors of another length, or with a
    null, non-finite or huge component (beyond about 185,000 at 64 dimensions), are left out.
    The first centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; where
    fewer than ``clusters`` vectors are left, each is one. A round gives every vector the nearest
    centroid, the lower number if equally near, and moves each centroid to the floor of its
    vectors' mean; one without vectors stays. ``distance`` is squared, ``cluster_inertia`` and
    ``inertia`` are its sums, and the last column hashes the final centroid's components, joined
    by commas. Repeated and null ids are rows of their own; null ones never start a centroid.
    Other columns are ignored, and an empty table gives an empty result.
    """
    usable = vectors.where(_usable(dimensions)).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    start = usable.where("vec_id is not null").orderBy(drawn, "embedding").limit(clusters).collect()
    centroids = np.array([[math.floor(SCALE * x) for x in row.embedding] for row in start], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        centroids = np.zeros((1, dimensions), np.int64)
    pages = stage(usable.mapInArrow(_pages(dimensions), _PAGE), "vector-pages")
    for _ in range(rounds):
        sums = _summed(pages, centroids)
        moved = np.array([[int(s) // row[_COUNT] for s in row[:dimensions]] if row[_COUNT] else own
                          for row, own in zip(sums, centroids)], np.int64)
        if (moved == centroids).all():  # later rounds would change nothing
            break
        centroids = moved
    inertia = [int(d) for d in _summed(pages, centroids)[:, _DISTANCE]]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), F.col("cluster") + 1)
    return (pages.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long")
            .select("vec_id", "cluster", "distance", of(inertia).cast("long").alias("cluster_inertia"),
                    F.lit(sum(inertia)).cast("long").alias("inertia"), of(digests).alias("centroid_sha256")))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the embeddings."""
    return clustered_vectors(read(spark, root, "embeddings"))
