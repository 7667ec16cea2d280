"""Layouts of large tables: sorted by two dates at once, or in folders by key range.

The first lets a filter on either date skip most files and row groups. The second lets
an update or delete rewrite only the folders that hold a changed key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentledger.sources.sinks import refuse_own_source

RANGE_FOLDER = "faixa"
#: False in the one row without values that keeps a rewritten folder from being empty.
PRESENT = "linha_presente"
_ORDER = "__order"


def interleaved_days(a: str, b: str) -> Column:
    """The day numbers of two dates with their bits taken in turn, so that near values have near dates on both sides.

    Dates before 1970 and null count as day 0, dates after 2149 as the last day.
    """
    def spread(date: str) -> Column:
        day = F.greatest(F.lit(0), F.least(F.lit(0xFFFF), F.coalesce(F.unix_date(date), F.lit(0)))).cast("long")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            day = day.bitwiseOR(F.shiftleft(day, shift)).bitwiseAND(F.lit(mask))
        return day

    return spread(a).bitwiseOR(F.shiftleft(spread(b), 1))


def write_by_two_dates(df: DataFrame, path: str, a: str, b: str, *then_by: str, files: int | None = None) -> None:
    """Store ``df`` so that each file and row group covers few values of ``a`` and few of ``b``.

    ``then_by`` splits pairs of dates that very many rows share. Spark sizes the files
    unless ``files`` sets their number.
    """
    refuse_own_source(df, path)
    order = [_ORDER, *then_by]
    placed = df.withColumn(_ORDER, interleaved_days(a, b))
    placed = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    placed.sortWithinPartitions(*order).drop(_ORDER).write.mode("overwrite").parquet(path)


def _range(key: str, width: int) -> Column:
    return F.floor(F.col(key) / width).cast("long")


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(PRESENT, T.BooleanType()), T.StructField(RANGE_FOLDER, T.LongType())])
    return spark.read.schema(full).parquet(path).where(PRESENT)


def write_key_ranges(df: DataFrame, path: str, key: str, width: int) -> None:
    """Store ``df`` in one folder for every ``width`` values of the whole-number ``key``; null keys have their own."""
    refuse_own_source(df, path)
    (df.withColumn(PRESENT, F.lit(True)).withColumn(RANGE_FOLDER, _range(key, width))
       .hint("rebalance", RANGE_FOLDER).sortWithinPartitions(RANGE_FOLDER, key)
       .write.mode("overwrite").partitionBy(RANGE_FOLDER).parquet(path))


def read_key_ranges(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a table that ``write_key_ranges`` stored."""
    return _stored(spark, path, schema).select(*schema.fieldNames())


def rewrite_key_ranges(spark: SparkSession, path: str, schema: T.StructType, key: str, width: int, keys: DataFrame,
                       change: Callable[[DataFrame], DataFrame]) -> list[int]:
    """Apply ``change`` to the folders that hold one of ``keys`` and leave all others as they are.

    ``change`` gets every row of those folders and returns the rows to keep, updated or
    not, with their keys unchanged. The new files replace the old ones when all are
    written. Tables read while they change belong to ``versions.publish_table``.
    Returns the rewritten folders' numbers; the list is never longer than the table has folders.
    """
    wanted = keys.select(_range(key, width).alias(RANGE_FOLDER))
    touched = sorted(r[0] for r in _stored(spark, path, schema).select(RANGE_FOLDER).distinct()
                     .join(wanted, RANGE_FOLDER, "left_semi").collect())
    if not touched:
        return []
    held = _stored(spark, path, schema).where(F.col(RANGE_FOLDER).isin(touched))
    rows = change(held.select(*schema.fieldNames())).select(*schema.fieldNames(), F.lit(True).alias(PRESENT),
                                                            _range(key, width).alias(RANGE_FOLDER))
    markers = (spark.range(1).select(F.explode(F.array(*map(F.lit, touched)).cast("array<long>")).alias(RANGE_FOLDER))
               .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields], F.lit(False).alias(PRESENT), RANGE_FOLDER))
    (rows.unionByName(markers).hint("rebalance", RANGE_FOLDER).sortWithinPartitions(RANGE_FOLDER, key)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RANGE_FOLDER).parquet(path))
    return touched
