"""Centroid clustering against a plain version of the same rounds, on made-up vectors."""

import hashlib
import math

import numpy as np

from rentledger.llm import clustering as C

SCHEMA = "vec_id long, embedding array<float>, cluster string, ids string"


def by_hand(rows, clusters, rounds, dimensions):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for _ in range(rounds):
        found = [min(range(len(centroids)), key=lambda k: (away(v, centroids[k]), k)) for _, v in kept]
        for k in range(len(centroids)):
            own = [v for (_, v), c in zip(kept, found) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    out = {i: min((away(v, c), k) for k, c in enumerate(centroids)) for i, v in kept}
    return out, centroids


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 8))
    rows = [(k, (centres[k % 5] + 0.3 * rng.normal(size=8)).astype(np.float32).tolist()) for k in range(400)]
    rows += [(1000 + k, rows[7][1]) for k in range(300)]  # one vector held by very many rows
    nan = float("nan")
    odd = [None, [], [1.0] * 7, [None] + [1.0] * 7, [nan] * 8, [float("inf")] + [0.0] * 7]
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows + list(enumerate(odd, 5000))], SCHEMA).repartition(5)
    want, centroids = by_hand(rows, 6, 10, 8)
    found = C.clustered_vectors(table, clusters=6, dimensions=8).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == want and len(found) == len(rows)
    sums = [sum(d for d, c in want.values() if c == k) for k in range(6)]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert all((r.cluster_inertia, r.inertia, r.centroid_sha256) == (sums[r.cluster], sum(sums), digest[r.cluster]) for r in found)


def test_few_equal_null_and_no_vectors(spark):
    """Both rows of id 1 start a centroid; the second has no vectors in the first round and stays where it is."""
    rows = [(1, [0.5] * 4), (1, [0.5] * 4), (None, [0.5, 0.5, 0.5, 9.0]), (4, [1e30] * 4)]
    table = spark.createDataFrame([(i, v, "", "") for i, v in rows], SCHEMA)
    found = C.clustered_vectors(table, dimensions=4).collect()
    assert sorted((r.cluster, r.vec_id or 0, r.distance) for r in found) == [(0, 0, 0), (1, 1, 0), (1, 1, 0)]
    assert not C.clustered_vectors(table.where("false"), dimensions=4).collect()


def test_dictionaries_are_lossless_and_share_wide_blocks():
    rng = np.random.default_rng(2)
    for vectors in (rng.integers(-900, 900, (500, 12)), rng.integers(-9, 9, (20, 12))[rng.integers(0, 20, 2000)], np.zeros((1, 5), int)):
        blocks = C.dictionary_blocks(vectors)
        assert (np.hstack([entries[codes] for _, entries, codes in blocks]) == vectors).all()
        assert [first for first, *_ in blocks] == np.cumsum([0] + [e.shape[1] for _, e, _ in blocks])[:-1].tolist()
    assert len(C.dictionary_blocks(rng.integers(-9, 9, (20, 12))[rng.integers(0, 20, 2000)])) < 12
