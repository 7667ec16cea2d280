"""Language identification: known words first, character n-grams for the others.

A text's score for a language adds up its words. A known word counts the logarithm of
its frequency in the language. An unknown word counts the mean over its character
n-grams, the longest length of which any is known.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from rentledger.llm.storage import held_out, read

SAMPLE_DOCS = 1_500
KNOWN_WORDS = 20_000
KNOWN_GRAMS = 10_000
GRAMS = (4, 3, 2, 1)
UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
_REMEMBERED = 200_000


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return _LETTERS.findall(text.lower()) if text else []


def grams_of(word: str, n: int) -> list[str]:
    """Character n-grams of a word between boundary marks."""
    marked = f"<{word}>"
    return [marked[k:k + n] for k in range(len(marked) - n + 1)]


def _count(batches):
    """Counts of words (n = 0) and n-grams per language in each batch."""
    for batch in batches:
        words: Counter = Counter()
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            words.update((lang, w) for w in words_of(text))
        counts = Counter({(lang, 0, w): k for (lang, w), k in words.items()})
        for (lang, w), k in words.items():
            for n in GRAMS:
                for g in grams_of(w, n):
                    counts[lang, n, g] += k
        if counts:
            lang, n, token = zip(*counts)
            yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(n, pa.int32()), pa.array(token),
                                              pa.array(counts.values(), pa.int64())], names=["lang", "n", "token", "k"])


class LanguageModel:
    """Log frequencies of words and n-grams per language; small enough to send to every task."""

    def __init__(self, rows):
        self.langs = sorted({r.lang for r in rows})
        at = {lang: k for k, lang in enumerate(self.langs)}
        self.index: dict[int, dict[str, int]] = {n: {} for n in (0, *GRAMS)}
        place = [self.index[r.n].setdefault(r.token, len(self.index[r.n])) for r in rows]
        first = dict(zip(self.index, np.cumsum([0] + [len(x) for x in self.index.values()])))
        for n, tokens in self.index.items():
            self.index[n] = {t: int(first[n]) + k for t, k in tokens.items()}
        counts = np.zeros((sum(map(len, self.index.values())), len(at)))
        total = np.ones_like(counts)
        for r, k in zip(rows, place):
            counts[first[r.n] + k, at[r.lang]] = r.k
            total[first[r.n]:first[r.n] + len(self.index[r.n]), at[r.lang]] = r.total
        self.table = np.log((counts + 0.1) / total)

    def known_grams(self, word: str) -> list[int]:
        """Rows of the word's longest known n-grams."""
        marked = f"<{word}>"
        for n in GRAMS:
            known = self.index[n]
            found = [known[g] for k in range(len(marked) - n + 1) if (g := marked[k:k + n]) in known]
            if found:
                return found
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, probability); undetermined with 0 for a text without letters or a model without languages."""
        # Characters such as fractions and circled digits belong to words, but are no letters.
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        words = words_of(text)
        known = self.index[0]
        total = self.table[[known[w] for w in words if w in known]].sum(axis=0)
        grams, weight = [], []
        for w in words:
            if w not in known and (found := self.known_grams(w)):
                grams += found
                weight += [1 / len(found)] * len(found)
        if grams:
            total += np.asarray(weight) @ self.table[grams]
        best = int(total.argmax())
        return self.langs[best], float(1 / np.exp(total - total[best]).sum())


def train(docs: DataFrame) -> LanguageModel:
    """A model from the labelled rows of ``docs`` (doc_id, text, lang).

    About ``SAMPLE_DOCS`` documents per language are read, drawn by a hash of doc_id,
    and the ``KNOWN_WORDS`` most frequent words and ``KNOWN_GRAMS`` n-grams of each
    length are kept per language, so the model's size does not depend on the corpus.
    """
    labelled = docs.where("lang is not null and text is not null")
    per_lang = labelled.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(per_lang), "lang").where(draw * F.col("count") < SAMPLE_DOCS)
    counts = (sample.select("lang", "text").mapInArrow(_count, "lang string, n int, token string, k long")
              .groupBy("lang", "n", "token").agg(F.sum("k").alias("k")))
    group = Window.partitionBy("lang", "n")
    kept = F.when(F.col("n") == 0, KNOWN_WORDS).otherwise(KNOWN_GRAMS)
    return LanguageModel(counts.withColumn("total", F.sum("k").over(group))
                         .withColumn("place", F.row_number().over(group.orderBy(F.desc("k"), "token")))
                         .where(F.col("place") <= kept).drop("place").collect())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, from its whole text alone.

    Null, empty and letterless texts are undetermined (``und``) with score 0.
    """
    def run(batches):
        for batch in batches:
            found = [model.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of training."""
    docs = read(spark, root, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def known_language(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text has a recognised language, at least ``least`` probable."""
    def run(batches):
        for batch in batches:
            found = [model.predict(t) for t in batch.column("text").to_pylist()]
            yield batch.filter(pa.array([f[0] != UNDETERMINED and f[1] >= least for f in found], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
