"""Quality rules against counts in plain Python and exact quantiles, on made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentledger.llm import quality_rules as Q

SCHEMA = "doc_id long, text string, lang string, source string, limits string, m string"
ODD = [None, "", " \n\t", "one", "a a a a a", "a b a b a b c", "x\nx\n x\n\nx", "#\v# \f$|é日本 ok\r\n", "same line\n" * 300, "w" * 100_000]


def table(spark, rows):
    """Rows of (text, lang, source), with two extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(k, *r, "x", "y") for k, r in enumerate(rows)], SCHEMA)


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(3)
    return lambda n, letters=5: " ".join("".join(rng.choices("abcdefghijklmnop", k=letters)) for _ in range(n))


def test_counts_equal_plain_python(spark, prose):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choices("abcd#", k=rng.randint(0, 60))).replace("d", "\n") for _ in range(80)]
    rows = {r.doc_id: r for r in Q.quality_verdicts(table(spark, [(t, "en", "a") for t in texts])).collect()}
    for k, text in enumerate(texts):
        r, want = rows[k], by_hand(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(text)[:80]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_limits_follow_language_and_source(spark, prose):
    """Marks are normal in one source and not in the other; a small source is judged by its language."""
    marked = lambda every: " ".join(w + ("&" if k % every == 0 else "") for k, w in enumerate(prose(80).split()))
    rows = ([(marked(2), "en", "code")] * 250 + [(prose(80), "en", "news") for _ in range(250)]
            + [(prose(80, 12), "de", None) for _ in range(250)] + [(marked(2), "en", "news"), (prose(80, 12), "en", "news")]
            + [(prose(80), "de", "tiny"), (prose(80, 12), "de", "tiny")])
    found = [r.failed for r in Q.quality_verdicts(table(spark, rows)).orderBy("doc_id").collect()]
    assert found[:750] == [[]] * 750
    assert found[750:] == [["symbols_per_word"], ["word_length"], ["word_length"], []]


def test_sketch_quantiles_are_close_and_merge(spark):
    rng = random.Random(9)
    rows = [(k % 3, f"s{k % 3}", rng.randint(1, 4000)) for k in range(3000)]
    counts = spark.createDataFrame(rows, "part int, source string, n_symbols long").selectExpr(
        "'en' lang", "source", "100L n_words", "500L word_chars", "n_symbols", "10L n_lines", "0L n_dup_lines", "0L n_repeat_words")
    found = {(r.level, r.source): r.high_symbols_per_word for r in Q.limits(Q.sketches(counts)).collect()}
    for key, held in {**{(0, f"s{p}"): [n for q, _, n in rows if q == p] for p in range(3)}, (1, None): [n for *_, n in rows]}.items():
        held = sorted(n / 100 for n in held)
        q1, q3 = held[len(held) // 4], held[3 * len(held) // 4]
        assert found[key] == pytest.approx(q3 + Q.REACH * (q3 - q1), rel=0.05)


def test_many_groups_give_the_same_verdicts(spark, prose, monkeypatch):
    rows = [(prose(60 + k % 7), "en", f"s{k % 9}") for k in range(90)] + [(t, None, "s1") for t in ODD]
    docs = table(spark, rows)
    want = sorted(Q.quality_verdicts(docs).drop("failed").collect())
    monkeypatch.setattr(Q, "BROADCAST_GROUPS", 3)
    assert sorted(Q.quality_verdicts(docs).drop("failed").collect()) == want
    assert not Q.quality_verdicts(docs.where("false")).collect()
    assert Q.quality_verdicts(docs.withColumn("doc_id", F.lit(None).cast("long"))).count() == len(rows)
