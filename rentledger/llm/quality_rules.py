"""Quality rules whose thresholds follow the texts of each language and source.

Every document is measured: the share of symbols, of repeated lines and of repeated
phrases, and the mean length of its words. The measures of each language and source are
gathered in quantile sketches, and a document fails where a measure lies far outside the
middle half of its group. What is normal for code, poems or German thus does not count
against them, and no cutoff is set by hand.

A sketch counts values in buckets that widen by ``GROWTH``, so any quantile is right to
that factor. Sketches are merged by adding counts: a source with few documents is judged
by the merged sketch of its language, and a language with few by that of all documents.
Everything is SQL functions on columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentledger.llm.storage import read, stage

GROWTH = 1.02
LEAST_DOCUMENTS = 200
BROADCAST_GROUPS = 100_000
#: How many times the middle half's width a value may lie beyond it.
REACH = 3.0
#: Measures, the least width taken for their middle half, and whether small values fail too.
MEASURES = {"symbols_per_word": (0.05, False), "repeated_lines": (0.1, False), "repeated_phrases": (0.1, False),
            "word_length": (0.25, True)}
SYMBOL = r"[#*$%&|<>]"
_SPACES = r"[\x20\x09-\x0D]+"


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many of ``words`` stand in a run of three words that occurs at least twice."""
    def phrases(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
                           lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def covered(starts: Column) -> Column:
        # A run covers three words, or fewer where the next repeated run begins inside it.
        steps = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["phrase"] == x["phrase"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("phrase"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _bind(placed, lambda ordered: _bind(repeated(ordered), covered)))

    return _bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _bind(phrases(hashes), count))


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words) of ``docs``."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = _bind(F.array_remove(F.split("text", _SPACES), ""), lambda words: F.struct(
        F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words")))
    repeats = _bind(lines, lambda found: F.struct(
        F.size(found).alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines")))
    symbols = F.regexp_count("text", F.lit(SYMBOL))
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    return (docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", "lang", "source", counts.alias("c"), repeats.alias("r"), symbols.alias("n_symbols"))
            .select("doc_id", "lang", "source", "c.*", "r.*", "n_symbols")
            .select("doc_id", "lang", "source", *[F.col(c).cast("long").alias(c) for c in names]))


def _measures() -> Column:
    """The measures of a document with words, by name."""
    share = {"symbols_per_word": F.col("n_symbols") / F.col("n_words"), "repeated_lines": F.col("n_dup_lines") / F.col("n_lines"),
             "repeated_phrases": F.col("n_repeat_words") / F.col("n_words"), "word_length": F.col("word_chars") / F.col("n_words")}
    return F.array(*[F.struct(F.lit(name).alias("measure"), share[name].alias("value")) for name in MEASURES])


def sketches(counts: DataFrame) -> DataFrame:
    """(level, lang, source, measure, bucket, n): sketches per language and source (level 0), language (1) and in all (3)."""
    # Bucket k holds the values in (GROWTH^(k-1), GROWTH^k], and the null bucket the zeros.
    bucket = F.when(F.col("value") > 0, F.ceil(F.log(F.col("value")) / F.log(F.lit(GROWTH)))).cast("int")
    return (counts.where("n_words > 0").select("lang", "source", F.inline(_measures()))
            .select("lang", "source", "measure", bucket.alias("bucket"))
            .groupBy("lang", "source", "measure", "bucket").agg(F.count("*").alias("n"))
            .groupingSets([["lang", "source", "measure", "bucket"], ["lang", "measure", "bucket"], ["measure", "bucket"]],
                          "lang", "source", "measure", "bucket")
            .agg(F.shiftright(F.grouping_id(), 2).alias("level"), F.sum("n").alias("n")))


def limits(sketch: DataFrame) -> DataFrame:
    """(level, lang, source, documents, and low and high of each measure) from ``sketches``."""
    group = ["level", "lang", "source", "measure"]
    below = Window.partitionBy(*group).orderBy(F.col("bucket").asc_nulls_first())
    value = F.coalesce(F.pow(F.lit(GROWTH), F.col("bucket") - 0.5), F.lit(0.0))
    at = lambda share: F.min(F.when(F.col("reached") >= share * F.col("documents"), value))
    quartiles = (sketch.withColumn("reached", F.sum("n").over(below))
                 .withColumn("documents", F.sum("n").over(Window.partitionBy(*group)))
                 .groupBy(*group).agg(F.max("documents").alias("documents"), at(0.25).alias("q1"), at(0.75).alias("q3")))
    least = F.create_map(*[F.lit(v) for name, (width, _) in MEASURES.items() for v in (name, width)])
    reach = REACH * F.greatest(F.col("q3") - F.col("q1"), least[F.col("measure")])
    of = lambda name, bound: F.max(F.when(F.col("measure") == name, bound))
    return quartiles.groupBy("level", "lang", "source").agg(
        F.max("documents").alias("documents"), *[of(name, F.col("q3") + reach).alias(f"high_{name}") for name in MEASURES],
        *[of(name, F.col("q1") - reach).alias(f"low_{name}") for name, (_, both) in MEASURES.items() if both])


def group_limits(counts: DataFrame) -> DataFrame:
    """One row of limits for each (lang, source) of ``counts``, from the smallest group with enough documents."""
    every = stage(limits(sketches(counts)), "quality-limits")
    bounds = [c for c in every.columns if c.startswith(("high_", "low_"))]
    found = F.struct("documents", *bounds)
    own = every.where("level = 0").select("lang", "source", found.alias("own"))
    language = every.where("level = 1").select(F.col("lang").alias("of"), found.alias("language"))
    overall = every.where("level = 3").select(found.alias("overall"))
    enough = lambda c: F.when(F.col(c)["documents"] >= LEAST_DOCUMENTS, F.col(c))
    return (own.join(language, F.col("lang").eqNullSafe(F.col("of"))).join(F.broadcast(overall))
            .select("lang", "source", F.col("own.documents").alias("own_documents"),
                    F.coalesce(enough("own"), enough("language"), "overall").alias("limits"))
            .select("lang", "source", "own_documents", *[F.col("limits")[b].alias(b) for b in bounds]))


def _with_limits(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``counts`` with the limits of each row's group.

    Up to ``BROADCAST_GROUPS`` groups are matched where the documents are. Beyond that the
    largest ones still are, so that no group left to the shuffle is a hot one.
    """
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    groups = groups.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    if groups.count() <= BROADCAST_GROUPS:
        return counts.join(F.broadcast(groups), same, "left")
    large = F.broadcast(stage(groups.orderBy(F.desc("own_documents"), "of_lang", "of_source").limit(BROADCAST_GROUPS), "large-groups"))
    other = groups.join(large.select("of_lang", "of_source").withColumnsRenamed({"of_lang": "lang", "of_source": "source"}),
                        same, "left_anti")
    return (counts.join(large, same).unionByName(
        counts.join(large.select("of_lang", "of_source"), same, "left_anti").join(other, same, "left")))


def quality_verdicts(docs: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source) with its counts and the verdict.

    ``n_words`` and ``word_chars`` count words (runs of anything but white space) and their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines equal to an
    earlier one, ``n_repeat_words`` the words in three-word runs that occur twice or more.
    ``base_failed`` marks texts under ``least_words`` words or with over ``most_repeated`` percent
    repeated words. ``failed`` lists the measures outside the limits of the text's language and
    source; ``kept`` needs an empty list and no ``base_failed``.

    A null text counts as empty, and an empty one has no words, so it is not kept. A null lang
    or source is a value like any other. Ids may repeat or be null: each row is judged by
    itself. Other columns are ignored, and an empty table gives an empty result.
    """
    counts = stage(measured(docs), "quality-counts")
    judged = _with_limits(counts, stage(group_limits(counts), "group-limits"))
    outside = [F.when((F.col("m")[k]["value"] > F.col(f"high_{name}"))
                      | ((F.col("m")[k]["value"] < F.col(f"low_{name}")) if both else F.lit(False)), F.lit(name))
               for k, (name, (_, both)) in enumerate(MEASURES.items())]
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (judged.withColumn("m", F.when(F.col("n_words") > 0, _measures()))
            .withColumn("failed", F.array_compact(F.array(*outside))).withColumn("base_failed", base)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality_verdicts(read(spark, root, "documents"))
