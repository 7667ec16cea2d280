"""The monthly income statement kept current as titles arrive.

Receivables and payables are two file streams, joined to the static chart of
accounts and stacked into ledger rows; a streaming aggregate keeps one state row
per month. There is no watermark, so a title for an old month, however late,
still updates that month; the state holds one row per posting month, a size
that grows with calendar time, not with the data. After every micro-batch the
whole statement (complete mode) is published as a new version, so readers see the
old statement or the new one, and a batch replayed after a restart publishes the
same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentledger.functions.dates import month_start
from rentledger.operators.ledger import ledger, statement_totals
from rentledger.schemas import TABLES
from rentledger.session import work_path
from rentledger.sources.tables import read_table
from rentledger.sources.versions import publish_table, read_published


def title_stream(spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of ``table`` arriving in ``landing``, with the declared schema.

    Takes ``<table>.parquet`` and ``<table>-<anything>.parquet``, each a file or a folder of part files.
    """
    r = spark.readStream.schema(TABLES[table])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(f"{landing}/{table}{{,-*}}.parquet")


def start_income_statement(spark: SparkSession, landing: str, accounts_root: str, out: str,
                           checkpoint: str, available_now: bool = True, processing_time: str = "1 minute",
                           files_per_batch: int | None = None):
    """Start the streaming statement; returns the ``StreamingQuery``.

    Read the statement with ``read_published(spark, out)``. ``files_per_batch`` caps the files each micro-batch takes from each stream, which
    bounds a batch's size when a backlog of files has built up.
    """
    ar = title_stream(spark, landing, "conta_receber", files_per_batch=files_per_batch)
    ap = title_stream(spark, landing, "conta_pagar", files_per_batch=files_per_batch)
    accounts = read_table(spark, accounts_root, "plano_contas")
    totals = statement_totals(ledger(ar, ap, accounts), month_start("data_lancamento"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, out)

    w = (totals.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def stream_income_statement(spark: SparkSession, root: str, out: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Run the stream over the titles that have arrived under ``root`` and read the published statement."""
    base = work_path(spark, "stream_income_statement")
    out = out or f"{base}/dre_mensal"
    q = start_income_statement(spark, root, root, out, checkpoint or f"{base}/_checkpoint")
    q.awaitTermination()
    return read_published(spark, out).orderBy("mes")
