"""Ranked search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rentledger.llm import ranked_search as R

ODD = [None, "", " .,;\n", "one", "ONE one", "Één 日本語 one", "alpha " * 30_000]


def terms(text):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))


def every_score(texts, query):
    held = {k: Counter(terms(t)) for k, t in enumerate(texts) if terms(t)}
    n, words = len(held), sum(sum(c.values()) for c in held.values())
    scores = Counter()
    for term in set(terms(query)):
        having = [k for k, c in held.items() if term in c]
        if having:
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(having) + 1)))
            for k in having:
                tf, length = held[k][term], 10 + 90 * sum(held[k].values()) * n // words
                scores[k] += weight * (10**9 * tf // (1000 * tf + 8 * length))
    return sorted(((s, k) for k, s in scores.items() if s > 0), key=lambda x: (-x[0], x[1]))


@pytest.fixture(scope="module")
def texts():
    """Texts of common and rare made-up words, with equal texts that tie."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(600)]
    found = [" ".join(words[int(600 * rng.random() ** 3)] for _ in range(rng.randint(3, 200))) for _ in range(700)]
    return found + [found[5]] * 30 + ODD


def search(spark, texts, items, **extra):
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], "doc_id long, text string, score string, terms string")
    wanted = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, rank string")
    found = {}
    for r in sorted(R.best_documents(docs.repartition(3), wanted, **extra).collect(), key=lambda r: (r.item_id, r.rank)):
        found.setdefault(r.item_id, []).append((r.score, r.doc_id))
        assert r.rank == len(found[r.item_id])
    return found


def test_best_documents_equal_scoring_all(spark, texts, monkeypatch):
    monkeypatch.setattr(R, "QUERY_CHARACTERS", 60_000)
    items = [(k, texts[k]) for k in range(0, 700, 35)] + [(900 + k, t) for k, t in enumerate(ODD)] + [(990, "nowhere else"), (None, "one")]
    found = search(spark, texts, items)
    assert found == {i: best for i, t in items if i is not None and (best := every_score(texts, t)[:10])}


def test_repeated_items_join_their_terms_and_empty_tables_find_nothing(spark, texts):
    assert search(spark, texts, [(1, texts[3]), (1, texts[4])], most=5)[1] == every_score(texts, f"{texts[3]} {texts[4]}")[:5]
    assert search(spark, texts[:1], [(1, "one")]) == {}
    assert search(spark, texts, [(1, None)]) == {}


def test_search_leaves_most_documents_unscored():
    """Documents with rare terms are found without scoring those that hold common ones alone."""
    rng = np.random.default_rng(1)
    documents, sizes = 20_000, np.array([15_000, 12_000, 60, 40])
    docs = np.concatenate([np.sort(rng.choice(documents, n, replace=False)) for n in sizes])
    gains = np.concatenate([rng.integers(1, top, n) for top, n in zip((50, 80, 5_000, 9_000), sizes)])
    total, seen = np.bincount(docs, weights=gains, minlength=documents).astype(int), {}

    def take(found, scores):
        seen.update(zip(found.tolist(), scores.tolist()))
        return sorted(seen.values())[-10] if len(seen) >= 10 else 1

    R.Postings(np.arange(4), sizes, docs, gains, documents).search(np.arange(4), 1, take)
    assert all(total[d] == s for d, s in seen.items())
    assert sorted(seen.values())[-10:] == sorted(total.tolist())[-10:]
    assert len(seen) < documents / 10
