"""Exact duplicate documents, with the most repeated texts handled apart.

A Misra-Gries sketch over text digests names the candidates for frequent texts. Their
exact counts and winners are few rows, so they are broadcast and matched where the
documents are; only the other digests, none of them frequent, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.llm.storage import read, stage

FREQUENT = 1_000
COUNTERS = 10_000


def exact_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when every character is; null counts as empty. The row with the
    largest doc_id of a group stays; a null doc_id stays only where its group has no
    other. Rows that repeat both doc_id and text stay or go together. Other columns
    are ignored; an empty table gives an empty result.

    The sketch keeps ``COUNTERS`` counters, so any digest above about a
    ``COUNTERS``-th of the rows is among the ``FREQUENT`` candidates or behind
    candidates more frequent than itself; the broadcast never exceeds ``FREQUENT`` rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = stage(docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256")), "digests")
    candidates = F.broadcast(digests.agg(
        F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {COUNTERS})").alias("top")
    ).select(F.explode("top.item").alias("text_sha256")))
    winners = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    frequent = F.broadcast(stage(
        digests.join(candidates, "text_sha256", "left_semi").groupBy("text_sha256").agg(*winners), "frequent"))
    rest = digests.join(frequent, "text_sha256", "left_anti")
    return (digests.join(frequent, "text_sha256")
            .unionByName(rest.join(rest.groupBy("text_sha256").agg(*winners), "text_sha256"))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact-duplicate class of every document."""
    return exact_duplicate_classes(read(spark, root, "documents"))
