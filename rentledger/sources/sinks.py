"""Sinks: named views, whole-table refreshes and partitioned layouts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentledger.functions.dates import month_start
from rentledger.session import path_exists


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session view; every read recomputes it from its sources."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def refuse_own_source(df: DataFrame, path: str) -> None:
    """Raise ``ValueError`` when writing ``df`` to ``path`` would replace files that ``df`` reads."""
    def plain(p: str) -> str:
        return re.sub(r"^[a-z0-9+.-]+:/*", "/", p).rstrip("/")

    target = plain(path)
    if any((plain(f) + "/").startswith(target + "/") for f in df.inputFiles()):
        raise ValueError(f"{path} is being read by the rows to be written there; choose another target")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` at ``path`` as Parquet, replacing whatever the target held.

    Overwrite makes a rerun idempotent: a run stopped midway and started again
    leaves the rows of one clean run, never two copies. Refuses a target that ``df``
    reads from, before anything is replaced; the input files are only looked up when the
    target exists. Tables that others read while they are replaced belong to
    ``versions.publish_table``. Returns the stored rows.
    """
    if path_exists(df.sparkSession, path):
        refuse_own_source(df, path)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


MONTH_FOLDER = "grupo_mes"
STATUS_FOLDER = "grupo_status"


def write_partitioned(df: DataFrame, path: str, date_col: str = "data_vencimento",
                      status_col: str = "status", *then_by: str) -> None:
    """Lay out rows by the month of ``date_col`` and status, sorted by date inside each file.

    Folders are named by a copy of the status, so the files keep its text as it is,
    empty text included. ``rebalance`` lets Spark split a crowded month and status over
    several tasks and join small ones, whatever the number of shuffle partitions.
    """
    refuse_own_source(df, path)
    (df.withColumn(MONTH_FOLDER, month_start(date_col)).withColumn(STATUS_FOLDER, F.col(status_col))
       .hint("rebalance", MONTH_FOLDER, STATUS_FOLDER)
       .sortWithinPartitions(MONTH_FOLDER, STATUS_FOLDER, date_col, *then_by)
       .write.mode("overwrite")
       .partitionBy(MONTH_FOLDER, STATUS_FOLDER)
       .parquet(path))


def read_partitioned(spark, path: str, schema: T.StructType, due_month=None, status: str | None = None) -> DataFrame:
    """Read a layout written by ``write_partitioned`` with the declared columns.

    A ``due_month`` (first day of a month) and a ``status`` become partition filters, so
    only their folders are listed and read.
    """
    full = T.StructType([*schema.fields, T.StructField(MONTH_FOLDER, T.DateType(), True),
                         T.StructField(STATUS_FOLDER, T.StringType(), True)])
    df = spark.read.schema(full).parquet(path)
    if status:
        df = df.where(F.col(STATUS_FOLDER) == status)
    if due_month is not None:
        df = df.where(F.col(MONTH_FOLDER) == F.lit(due_month))
    return df.select(*schema.fieldNames())
