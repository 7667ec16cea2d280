"""Jobs on leases stored for selective reads and selective rewrites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.functions.text import clean_enum
from rentledger.plans.sql import clean
from rentledger.schemas import TABLES
from rentledger.session import work_path
from rentledger.sources.layouts import read_key_ranges, rewrite_key_ranges, write_by_two_dates, write_key_ranges
from rentledger.sources.tables import source

LEASES = "contrato_locacao"
IN_FORCE_ON = dt.date(2025, 6, 30)
ENDED_FROM, ENDED_TO = dt.date(2025, 12, 1), dt.date(2025, 12, 31)
#: Folders of the lease book; each holds an equal share of the range of ids.
FOLDERS = 64


def leases_in_force(spark: SparkSession, root: str, day: dt.date = IN_FORCE_ON, out: str | None = None) -> DataFrame:
    """Leases whose term covers ``day``, whatever their status, read from a layout by start and end date.

    Files and row groups that start too late or end too early are skipped.
    """
    out = out or work_path(spark, "leases-by-date")
    write_by_two_dates(source(spark, root, LEASES), out, "data_inicio", "data_fim", "id_contrato")
    return spark.read.schema(TABLES[LEASES]).parquet(out).where(F.lit(day).between(F.col("data_inicio"), F.col("data_fim")))


def close_ended_leases(spark: SparkSession, root: str, first: dt.date = ENDED_FROM, last: dt.date = ENDED_TO,
                       out: str | None = None) -> DataFrame:
    """The lease book after active leases that ended from ``first`` to ``last`` are closed (``encerrado``).

    The book lies in folders by id range, and only folders with such a lease are rewritten.
    """
    out, schema = out or work_path(spark, "lease-book"), TABLES[LEASES]
    leases = source(spark, root, LEASES)
    width = max(1, (leases.agg(F.max("id_contrato")).first()[0] or 0) // FOLDERS)
    write_key_ranges(leases, out, "id_contrato", width)
    ended = (clean_enum("status") == "ativo") & F.col("data_fim").between(F.lit(first), F.lit(last))
    rewrite_key_ranges(spark, out, schema, "id_contrato", width, read_key_ranges(spark, out, schema).where(ended),
                       lambda rows: rows.withColumn("status", F.when(ended, "encerrado").otherwise(F.col("status"))))
    return read_key_ranges(spark, out, schema)


# --- The same results in plain SQL, over tables registered under their names. ---

def leases_in_force_sql(day: dt.date = IN_FORCE_ON) -> str:
    return f"SELECT * FROM contrato_locacao WHERE DATE '{day}' BETWEEN data_inicio AND data_fim"


def close_ended_leases_sql(first: dt.date = ENDED_FROM, last: dt.date = ENDED_TO) -> str:
    return f"""
SELECT * REPLACE (CASE WHEN {clean('status')} = 'ativo' AND data_fim BETWEEN DATE '{first}' AND DATE '{last}'
                       THEN 'encerrado' ELSE status END AS status)
FROM contrato_locacao
"""
