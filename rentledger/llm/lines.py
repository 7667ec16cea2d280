"""Near-equal lines across documents: each group keeps its first occurrence.

A line's shingles are the ``WINDOW`` characters from each of its characters on. MinHash
values over them form bands, lines whose bands agree form families, and the lines of a
family are compared on their full shingle sets. Texts are read as arrays of characters:
the same work in SQL functions costs several times as much for each character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.llm import words as W
from rentledger.llm.near_sets import TEAMS, comparison_teams, families, link_teams
from rentledger.llm.storage import read, stage

WINDOW = 12
BANDS, ROWS = 5, 2
LEAST = 80
#: At most this many lines can be so common that they are looked up without a shuffle.
FREQUENT = 10_000
_OCCURRENCES = "doc_id long, source long, place int, start int, end int, line long, check long, keys array<long>"
_TEXTS = f"id long, teams {TEAMS}, shingles string, sketch binary"


@dataclass
class Lines:
    """Lines that are not blank: the text each stands in, its number and characters there, hashes and shingles."""

    text: np.ndarray
    place: np.ndarray
    start: np.ndarray
    end: np.ndarray
    whole: np.ndarray
    shingles: np.ndarray
    begin: np.ndarray  # where each line's shingles begin


def split_lines(texts: list[str]) -> Lines:
    """The lines of every text; one shorter than ``WINDOW`` characters has itself as its only shingle."""
    c = np.frombuffer(("\n".join([*texts, ""]) + "\n" * WINDOW).encode("utf-32-le"), np.uint32)
    end = np.flatnonzero(c == 10)
    start = np.append(0, end[:-1] + 1)
    first = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
    text = np.searchsorted(first, start, "right") - 1
    place = np.arange(len(start)) - np.searchsorted(start, first)[text]
    filled = np.flatnonzero(np.logical_or.reduceat(c > 32, start))
    start, end, text, place = start[filled], end[filled], text[filled], place[filled]
    sums = W.running_hashes(c)
    whole, windows = W.range_hashes(sums, start, end), W.window_hashes(sums, WINDOW)
    short = end - start < WINDOW
    windows[start[short]] = whole[short]
    count = np.maximum(end - start - WINDOW + 1, 1)
    edges = np.zeros(len(windows), np.int8)
    edges[start], edges[start + count] = 1, -1
    inside = np.cumsum(edges, dtype=np.int8).view(bool)
    return Lines(text, place, start - first[text], end - first[text], whole, windows[inside], np.cumsum(count) - count)


def _runs(texts: list, most: int = 1 << 16) -> Iterator[list[tuple[int, int, int, str]]]:
    """Parts (text, first line, first character, part) that end with a line, about ``most`` characters at a time."""
    held, size = [], 0
    for k, text in enumerate(texts):
        at = place = 0
        while text and at < len(text):
            stop = text.find("\n", at + most)
            stop = len(text) if stop < 0 else stop
            held.append((k, place, at, text[at:stop]))
            size += stop - at
            place += text.count("\n", at, stop) + 1
            at = stop + 1
            if size >= most:
                yield held
                held, size = [], 0
    if held:
        yield held


def _occurrences(batches):
    for batch in batches:
        for run in _runs(batch.column("text").to_pylist()):
            row, place, at = (np.array(x) for x in list(zip(*run))[:3])
            found = split_lines([part for *_, part in run])
            n = len(found.begin)
            if not n:
                continue
            values = W.min_hashes(found.shingles, found.begin, BANDS * ROWS).reshape(n, BANDS, ROWS)
            keys = W.mix((values * W.seeds(ROWS, 17)).sum(axis=2, dtype=W.U64) + W.seeds(BANDS, 19))
            yield pa.RecordBatch.from_arrays([
                *batch.select(["doc_id", "source"]).take(pa.array(row[found.text])).columns,
                *(pa.array((own + before[found.text]).astype(np.int32))
                  for own, before in ((found.place, place), (found.start, at), (found.end, at))),
                pa.array(found.whole.view(np.int64)), pa.array(np.add.reduceat(found.shingles, found.begin).view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64)),
            ], names=["doc_id", "source", "place", "start", "end", "line", "check", "keys"])


def _texts_of_lines(batches):
    """The listed lines of each text."""
    for batch in batches:
        listed = batch.column("wanted").flatten()
        count = batch.column("wanted").value_lengths().to_numpy(zero_copy_only=False)
        start, end = (listed.field(k).to_pylist() for k in ("start", "end"))
        texts = batch.column("text").to_pylist()
        owner = np.repeat(np.arange(len(count)), count).tolist()
        lines = pa.array([texts[k][a:b] for k, a, b in zip(owner, start, end)], pa.string())
        yield pa.RecordBatch.from_arrays([listed.field("id"), listed.field("teams"), lines, pa.nulls(len(lines), pa.binary())],
                                         names=["id", "teams", "shingles", "sketch"])


def _shingle_sets(lines) -> list[np.ndarray]:
    """The set of shingles of every line."""
    sets = []
    for at in range(0, len(lines), 256):
        found = split_lines(list(lines[at:at + 256]))
        sets += [np.unique(s).view(np.int64) for s in np.split(found.shingles, found.begin[1:])]
    return sets


def repeated_lines(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(doc_id, place, component, kept) of every line of ``docs`` that has an equal or near-equal one.

    ``place`` counts a text's lines from 0. Lines are linked when 100 * intersection >=
    ``least`` * union of their sets of shingles, and ``component`` is the same for all
    that links connect. ``kept`` marks the first of them by doc_id and place. Blank
    lines, null texts and rows without a doc_id take no part.
    """
    # Rows may share a doc_id, so a hash of the text says which one a line came from.
    text = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("source"), "text")
            .where("text is not null and doc_id is not null"))
    lines = stage(text.mapInArrow(_occurrences, _OCCURRENCES), "lines")
    # Two hashes tell lines apart; numbers written with the distinct lines then name them.
    distinct = stage(lines.groupBy("line", "check").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "place", "source", "start", "end")).alias("at"),
        F.any_value("keys").alias("keys")).withColumn("id", F.monotonically_increasing_id()), "distinct-lines")
    family, shared = families(distinct.select("id", F.explode("keys").alias("key")))
    size = F.greatest(F.col("at.end") - F.col("at.start") - WINDOW + 1, F.lit(1))
    teams = comparison_teams(family.join(distinct.select("id", size.alias("n")), "id"), shared, BANDS)
    wanted = (distinct.select("id", "at").join(teams, "id").groupBy("at.doc_id", "at.source")
              .agg(F.collect_list(F.struct("id", "teams", "at.start", "at.end")).alias("wanted")))
    near = link_teams(text.join(wanted, ["doc_id", "source"]).select("text", "wanted").mapInArrow(_texts_of_lines, _TEXTS),
                      least, unpack=_shingle_sets)
    repeated = stage(distinct.join(near, "id", "left").where("n > 1 or component is not null")
                     .select("line", "check", "n", "at", F.coalesce("component", "id").alias("component")), "repeated-lines")
    firsts = repeated.groupBy("component").agg(F.min(F.struct("at.doc_id", "at.place")).alias("first"))
    repeated = repeated.drop("at").join(firsts, "component")
    # No more than FREQUENT lines can reach this count, so they fit every executor.
    often = F.col("n") >= max(2, lines.count() / FREQUENT)
    common = F.broadcast(repeated.where(often).drop("n"))
    placed, line = lines.select("doc_id", "place", "line", "check"), ["line", "check"]
    found = placed.join(common, line).unionByName(
        placed.join(F.broadcast(common.select(*line)), line, "left_anti").join(repeated.where(~often).drop("n"), line))
    return found.select("doc_id", "place", "component", (F.struct("doc_id", "place") == F.col("first")).alias("kept"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines for which an equal or near-equal one stands elsewhere.

    The first line of a group, by doc_id and position, stays. Blank lines stay too.
    A document left without any words goes, unless it had none before; null and empty
    texts pass unchanged. Rows that share a doc_id count as one document, and rows
    without one pass unchanged. ``n_chars``, where present, follows the new text.
    """
    gone = repeated_lines(docs).where(~F.col("kept")).groupBy("doc_id").agg(F.collect_set("place").alias("gone"))
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda line, k: ~F.array_contains("gone", k)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(kept)
    columns = {"text": F.col("new"), "n_chars": F.when(F.col("gone").isNull(), F.col("doc.n_chars")).otherwise(F.length("new"))
               if "n_chars" in docs.columns else None}
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct(*docs.columns).alias("doc"))
            .join(gone, "doc_id", "left").withColumn("new", text)
            .where(F.col("gone").isNull() | F.col("new").rlike(r"\S"))
            .select(*[columns[c].cast(docs.schema[c].dataType).alias(c) if c in columns else F.col(f"doc.`{c}`")
                      for c in docs.columns]))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents, each line kept once across all of them."""
    return drop_repeated_lines(read(spark, root, "documents"))
