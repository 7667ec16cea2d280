"""Passages that repeat across documents, found as near-equal paragraphs.

Lines are cut further at words that only their neighbourhood decides, so a passage
copied into the middle of another line still yields the same paragraphs inside.
Paragraphs are bucketed by MinHash values of their five-word shingles; colliding ones
are compared exactly, and each component keeps its first occurrence. Those under five
words, such as headings and lines of verse, repeat when all their words do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentledger.llm import words as W
from rentledger.llm.near_sets import TEAMS, comparison_teams, families, link_teams
from rentledger.llm.storage import read, stage

WIDTH = 5
REACH = 7
BANDS = 2
LEAST_WORDS = 20
_PIECES = "doc_id long, start int, end int, word int, words int, piece long, keys array<long>"
_SETS = f"id long, teams {TEAMS}, shingles array<long>, sketch binary"


def paragraph_starts(w: W.Words) -> np.ndarray:
    """Indexes of the words that begin a paragraph.

    Each line begins one, and so does a word whose hash tops those of ``REACH`` words on
    either side, unless fewer than ``REACH`` words of the line come before or after it.
    """
    line = np.searchsorted(np.flatnonzero(w.buffer == 10), w.start)
    n = len(line)
    first = W.group_starts(line)
    inside = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    left = np.repeat(np.append(first[1:], n), np.diff(np.append(first, n))) - np.arange(n)
    top = (inside >= REACH) & (left > REACH)
    for k in range(1, REACH + 1):
        top[:-k] &= w.hash[:-k] > w.hash[k:]
        top[k:] &= w.hash[k:] >= w.hash[:-k]
    top[first] = True
    return np.flatnonzero(top)


def _pieces(batches):
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for at, raw in W.chunks(batch.column(1).to_pylist()):
            w = W.split_words(raw)
            begin = paragraph_starts(w)
            if not len(begin):
                continue
            end = np.append(begin[1:], len(w.hash))
            group = np.repeat(np.arange(len(begin)), end - begin)
            place = np.arange(len(group)) - begin[group]
            whole = np.add.reduceat(W.mix(w.hash + place.astype(W.U64) * W.seeds(1, 23)[0]), begin)
            h, of = W.shingles(w.hash, group, WIDTH)
            starts = W.group_starts(of)
            keys = np.stack([W.mix(np.minimum.reduceat(W.mix(h ^ s), starts) + s) for s in W.seeds(BANDS, 29)], axis=1)
            banded = end - begin >= WIDTH
            at_key = np.append(0, np.cumsum(banded * BANDS)).astype(np.int32)
            text = w.text[begin]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[at + text], pa.int64()),
                pa.array((w.start[begin] - w.offset[text]).astype(np.int32)),
                pa.array((w.end[end - 1] - w.offset[text]).astype(np.int32)),
                pa.array((begin - np.searchsorted(w.text, text)).astype(np.int32)),
                pa.array((end - begin).astype(np.int32)), pa.array(whole.view(np.int64)),
                pa.ListArray.from_arrays(at_key, keys[banded].ravel().view(np.int64)),
            ], names=["doc_id", "start", "end", "word", "words", "piece", "keys"])


def _sets_of_pieces(batches):
    """Shingle sets of the listed byte ranges of each text."""
    for batch in batches:
        wanted = batch.column("wanted")
        listed, count = wanted.flatten(), wanted.value_lengths().to_pylist()
        start, end = (listed.field(k).to_pylist() for k in ("start", "end"))
        at, parts = 0, []
        for text, n in zip(batch.column("text").to_pylist(), count):
            raw = text.encode()
            parts += [raw[a:b] for a, b in zip(start[at:at + n], end[at:at + n])]
            at += n
        for first, raw in W.chunks(parts):
            w = W.split_words(raw)
            h, of = W.distinct(*W.shingles(w.hash, w.text, WIDTH))
            cut = np.searchsorted(of, np.arange(len(raw) + 1)).astype(np.int32)
            own = listed.slice(first, len(raw))
            yield pa.RecordBatch.from_arrays(
                [own.field("piece"), own.field("teams"), pa.ListArray.from_arrays(cut, h.view(np.int64)),
                 pa.nulls(len(raw), pa.binary())], names=["id", "teams", "shingles", "sketch"])


def repeated_passages(docs: DataFrame, least: int = 80, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, start, end, words, passage_id, kept) for every passage of ``docs`` that occurs more than once.

    ``start`` and ``end`` are byte offsets in the UTF-8 text. Paragraphs are alike when
    100 * intersection >= ``least`` * union of their shingle sets. Repeated paragraphs
    with no word between them form one passage, whatever white space parts them; passages
    under ``least_words`` words are left out. ``passage_id`` is the same for passages that begin alike.
    ``kept`` marks those holding the first occurrence, by doc_id and position, of any of
    their paragraphs; cutting the others removes only text that stays elsewhere. Null and
    empty texts, and rows without a doc_id, have no passages; rows that share one count as
    one document. Other columns are ignored.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null and doc_id is not null")
    pieces = stage(text.mapInArrow(_pieces, _PIECES), "paragraphs")
    place = F.struct("doc_id", "start", "end")
    found = stage(pieces.groupBy("piece").agg(F.count("*").alias("copies"), F.min(place).alias("at"),
                                              F.any_value("keys").alias("keys")), "distinct-paragraphs")
    family, shared = families(found.select(F.col("piece").alias("id"), F.explode("keys").alias("key")))
    teams = comparison_teams(family.withColumn("n", F.lit(2 * REACH)), shared, BANDS).withColumnRenamed("id", "piece")
    wanted = (found.select("piece", "at").join(teams, "piece")
              .groupBy("at.doc_id").agg(F.collect_list(F.struct("piece", "teams", "at.start", "at.end")).alias("wanted")))
    sets = text.join(wanted, "doc_id").select("text", "wanted").mapInArrow(_sets_of_pieces, _SETS)
    linked = link_teams(sets, least).withColumnRenamed("id", "piece")
    repeated = (found.select("piece", "copies", "at").join(linked, "piece", "left")
                .where("copies > 1 or component is not null")
                .select("piece", "at", F.coalesce("component", "piece").alias("component")))
    firsts = repeated.groupBy("component").agg(F.min("at").alias("first"))
    marked = (pieces.drop("keys").join(repeated.drop("at").join(firsts, "component"), "piece")
              .withColumn("own", place == F.col("first")))
    order = Window.partitionBy("doc_id").orderBy("start")
    return (marked.withColumn("gap", F.col("word") - F.lag(F.col("word") + F.col("words")).over(order))
            .withColumn("run", F.sum(F.when(F.col("gap") == 0, 0).otherwise(1)).over(order))
            .groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                          F.sum("words").alias("words"), F.min_by("component", "start").alias("passage_id"),
                                          F.max("own").alias("kept"))
            .where(F.col("words") >= least_words).drop("run"))


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated passage of the documents."""
    return repeated_passages(read(spark, root, "documents"))
