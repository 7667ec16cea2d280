"""Consecutive ids without a single-partition window.

``number_rows`` numbers rows in a given order, ``number_any`` in an order of its own, which
is cheaper: it neither sorts all rows nor stores them.

A global ``row_number()`` pulls every row into one task. Here the rows are sorted
by a total key (a range-partitioned sort, balanced even when one leading value is
hot), the sorted result is checkpointed to the shared folder so that partitions
and their order are fixed even if executors are lost, and each row's id is
``start + rows in earlier partitions + its position in its partition``. The
per-partition counts are one row per partition, a size bounded by the partition
count, and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def max_id(df: DataFrame, col: str) -> Column:
    """Largest value of ``col`` (0 when the table is empty), as a scalar subquery."""
    return df.select(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).scalar()


def number_rows(df: DataFrame, order_by: list[str | Column], id_col: str,
                start: int | Column = 0, first: bool = True) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in the order of ``order_by``.

    The ids have no gap or repeat. With a total order they do not depend on the
    partitioning; rows that tie on the whole key are identical, so any order of
    them gives the same table. ``first`` puts the id column first.
    """
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = ordered.withColumn("__mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("__mid"), 33)
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = (tagged.join(F.broadcast(offsets), part == F.col("__part"))
                .withColumn(id_col, (start_col + F.col("__offset")
                                     + F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("bigint")))
    rest = [c for c in df.columns if c != id_col]
    return numbered.select(id_col, *rest) if first else numbered.select(*rest, id_col)


def number_any(df: DataFrame, id_col: str, start: int | Column = 0, buckets: int = 4_096) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... first, in no particular order of the rows.

    Rows are dealt into ``buckets`` by a hash of all their columns and numbered inside each,
    after all rows of the buckets before it. Only the number of rows per bucket, at most
    ``buckets`` rows, is brought together and broadcast. A row's number depends on the rows
    alone, so a rerun gives the same ids whatever the partitioning; identical rows may swap
    theirs. ``buckets`` must stay the same for that.
    """
    # NULLs add nothing to a hash, so where they stand is hashed too.
    parts = [v for c in df.columns for v in (F.col(c), F.col(c).isNull())]
    marked = df.select("*", F.xxhash64(*parts).alias("__h"), F.xxhash64(F.lit(1), *parts).alias("__g"))
    marked = marked.withColumn("__bucket", F.pmod("__h", F.lit(buckets)))
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (marked.groupBy("__bucket").agg(F.count("*").alias("__n"))
               .select("__bucket", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset")))
    place = F.row_number().over(Window.partitionBy("__bucket").orderBy("__h", "__g"))
    first = start if isinstance(start, Column) else F.lit(start)
    return (marked.withColumn("__place", place).join(F.broadcast(offsets), "__bucket")
            .select((first + F.col("__offset") + F.col("__place")).cast("bigint").alias(id_col),
                    *[c for c in df.columns if c != id_col]))
