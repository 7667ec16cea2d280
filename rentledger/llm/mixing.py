"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentledger.llm.storage import read, stage

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long")


def source_rates(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target, rate): how often each source's documents repeat.

    ``sizes`` has source and size. Sources in code-point order, null last, weigh
    ``weights`` in turn and divide ``share`` times all words. No target passes ``most``
    times its source's words; the excess goes to the others by weight, until none is
    above. A source without words has target and rate 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    cap = F.col("source_size") * F.lit(float(most))
    # Raising one common level per weight fills sources in order of cap per weight. The first
    # source that the level does not fill, all before it being full, sets the final level.
    every = Window.orderBy("full_at", "place")
    ranked = (totals.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
              .withColumn("weight", weight).withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("weight"))
              .withColumn("filled", F.coalesce(F.sum("cap").over(every.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(every.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("all", F.sum("source_size").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
              .withColumn("level", (F.col("all") * share - F.col("filled")) / F.col("open")))
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level")))
    level = first.over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))["level"]
    return (ranked.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target",
                    F.when(F.col("target") >= F.col("cap"), F.when(F.col("source_size") > 0, F.lit(float(most))).otherwise(0.0))
                    .otherwise(F.col("target") / F.col("source_size")).alias("rate")))


def with_copies(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """``docs`` as struct column ``doc`` with size, source_size, target and copies.

    ``copies`` is the whole part of the source's rate, plus one with probability equal
    to the fraction. The draw hashes (doc_id, seed), so reruns agree.
    """
    sized = docs.select(F.struct(*docs.columns).alias("doc"), F.col("source").alias("source"),
                        word_count().alias("size"))
    rates = stage(source_rates(sized, **targets), "source-rates").withColumnRenamed("source", "named")
    draw = F.xxhash64(F.col("doc.doc_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return (sized.join(rates, F.col("source").eqNullSafe(F.col("named")))
            .select("doc", "size", "source_size", "target",
                    (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")).alias("copies")))


def mix_sources(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The mixture: each row of ``docs`` as often as its source's rate says, numbered by ``copy``.

    Null and empty texts count no words and repeat at their source's rate; a null
    source is a source of its own. An empty table gives an empty mixture. A column
    named ``copy`` in ``docs`` is replaced.
    """
    mixed = with_copies(docs, seed, **targets).where("copies > 0")
    return mixed.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c != "copy"],
                        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


def mixture_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mixture takes from each document, with its source's size and target."""
    counted = with_copies(read(spark, root, "documents"))
    return counted.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
