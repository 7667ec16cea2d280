"""Receivables checked as they arrive: good rows to a clean table, bad rows to a quarantine.

Each arriving row is judged by row-local rules (amount, due date, enum text) and
by lookups in the static parent tables (accounts, people, properties). The few values
without a parent are worked out first, so the rows themselves are not shuffled. Every
micro-batch writes its good and bad rows into folders named after the batch id, replacing them if the
batch is replayed after a restart, so with the checkpoint no row is lost or
written twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentledger.functions.literals import literal_rows
from rentledger.operators.joins import StoredSet
from rentledger.operators.quality import unmatched_values
from rentledger.schemas import ORIGEM_TITULO, STATUS_TITULO, TABLES
from rentledger.session import work_path
from rentledger.sources.tables import read_table
from rentledger.streaming.income_statement import title_stream

# Rule names in the order they are tested; a row reports the first one it breaks.
RULES = ["valor", "vencimento", "origem", "status", "id_conta", "id_pessoa", "id_imovel"]

PARENTS = [("id_conta", "plano_contas", "id_conta"), ("id_pessoa", "pessoa", "id_pessoa"),
           ("id_imovel", "imovel", "id_imovel")]


def first_broken_rule(df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` plus ``regra``: the first rule the row breaks, NULL when it breaks none.

    ``parents`` maps a column to a one-column DataFrame of its parent keys. A NULL
    value passes every rule. Runs a job that stores the values without a parent, so ``df``
    is no stream.
    """
    flags: dict[str, Column] = {
        "valor": F.col("valor") <= 0,
        "vencimento": F.col("data_vencimento") < F.col("data_emissao"),
        "origem": ~F.col("origem").isin(ORIGEM_TITULO),
        "status": ~F.col("status").isin(STATUS_TITULO),
    }
    out, orphans = df, StoredSet(unmatched_values(df, parents))
    for col in parents:
        out = out.join(orphans.part(F.col("__col") == col, F.col("__v").alias(f"__no_{col}")), F.col(col) == F.col(f"__no_{col}"), "left")
        flags[col] = F.col(f"__no_{col}").isNotNull()
    rule = F.lit(None).cast("string")
    for name in reversed(RULES):
        rule = F.when(F.coalesce(flags[name], F.lit(False)), F.lit(name)).otherwise(rule)
    return out.select(*df.columns, rule.alias("regra"))


def start_receivable_checks(spark: SparkSession, landing: str, parents_root: str, clean_out: str,
                            quarantine_out: str, checkpoint: str, available_now: bool = True,
                            processing_time: str = "1 minute", files_per_batch: int | None = None):
    """Start the streaming check; returns the ``StreamingQuery``.

    ``files_per_batch`` caps the files each micro-batch takes, bounding batch size.
    """
    ar = title_stream(spark, landing, "conta_receber", files_per_batch=files_per_batch)
    parents = {col: read_table(spark, parents_root, table).select(F.col(pcol).alias(col))
               for col, table, pcol in PARENTS}
    cols = TABLES["conta_receber"].fieldNames()

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        judged = first_broken_rule(batch, parents)
        judged.where(F.col("regra").isNull()).select(*cols).write.mode("overwrite") \
            .parquet(f"{clean_out}/lote={batch_id}")
        judged.where(F.col("regra").isNotNull()).write.mode("overwrite") \
            .parquet(f"{quarantine_out}/lote={batch_id}")
        batch.unpersist()

    w = ar.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def stream_receivable_checks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the check over the receivables that have arrived under ``root``; return the quarantined rows' rules."""
    base = out or work_path(spark, "stream_receivable_checks")
    q = start_receivable_checks(spark, root, root, f"{base}/conta_receber", f"{base}/quarentena",
                                f"{base}/_checkpoint")
    q.awaitTermination()
    schema = T.StructType(TABLES["conta_receber"].fields + [T.StructField("regra", T.StringType()),
                                                            T.StructField("lote", T.LongType())])
    try:
        bad = spark.read.schema(schema).parquet(f"{base}/quarentena")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or q.lastProgress is not None:
            raise
        bad = literal_rows(spark, [], schema)
    return bad.select("id_titulo", "regra")


# The first broken rule of every receivable, in plain SQL over tables registered under their names.
RECEIVABLE_RULES_SQL = """
WITH j AS (
  SELECT ar.id_titulo,
    CASE WHEN ar.valor <= 0 THEN 'valor'
         WHEN ar.data_vencimento < ar.data_emissao THEN 'vencimento'
         WHEN ar.origem NOT IN ('aluguel','comissao_venda','despesa_fixa','despesa_variavel','imposto') THEN 'origem'
         WHEN ar.status NOT IN ('aberto','pago','cancelado','vencido') THEN 'status'
         WHEN ar.id_conta IS NOT NULL AND ar.id_conta NOT IN (SELECT id_conta FROM plano_contas) THEN 'id_conta'
         WHEN ar.id_pessoa IS NOT NULL AND ar.id_pessoa NOT IN (SELECT id_pessoa FROM pessoa WHERE id_pessoa IS NOT NULL)
           THEN 'id_pessoa'
         WHEN ar.id_imovel IS NOT NULL AND ar.id_imovel NOT IN (SELECT id_imovel FROM imovel WHERE id_imovel IS NOT NULL)
           THEN 'id_imovel'
    END AS regra
  FROM conta_receber ar)
SELECT id_titulo, regra FROM j WHERE regra IS NOT NULL
"""
