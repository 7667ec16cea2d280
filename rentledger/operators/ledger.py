"""The signed ledger, the monthly income statement and the datasets built on them.

The ledger stacks receivables (positive, ``AR``) and payables (negated, ``AP``)
with their account's attributes. The sign comes from the side, the column of the
statement from the account type, so a payable on a revenue account lowers
revenue. The ledger has no key: repeated identical rows are real and all count.

Plan shape of ``income_statement(ledger(...))``: two Parquet scans reading only
the columns the statement needs, one broadcast join each to the chart of
accounts, a partial aggregate per task, one shuffle of at most (months x tasks)
rows on ``mes``, the final aggregate, and a sort of the few result rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.functions.dates import month_start
from rentledger.functions.money import total
from rentledger.operators.joins import small_side
from rentledger.schemas import LEDGER, TABLES

ACCOUNT_COLS = ["tipo", "categoria", "codigo", "descricao"]


def staging(df: DataFrame, table: str) -> DataFrame:
    """A staging model: the table's declared columns, same names and types, rows unchanged."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[table].fields])


def ledger(ar: DataFrame, ap: DataFrame, accounts: DataFrame) -> DataFrame:
    """``fato_financeiro``: one row per title on a known account, receivables positive, payables negated."""
    acc = small_side(accounts.select("id_conta", *ACCOUNT_COLS))
    null_long = F.lit(None).cast("bigint")
    receivables = ar.join(acc, "id_conta").select(
        F.col("data_emissao").alias("data_lancamento"),
        F.col("data_pagamento").alias("data_baixa"),
        F.col("valor"),
        *ACCOUNT_COLS,
        F.lit("AR").alias("origem_sistema"),
        F.col("origem").alias("origem_negocio"),
        F.col("id_pessoa"),
        F.col("id_imovel"),
    )
    payables = ap.join(acc, "id_conta").select(
        F.col("data_emissao").alias("data_lancamento"),
        F.col("data_pagamento").alias("data_baixa"),
        (-F.col("valor")).alias("valor"),
        *ACCOUNT_COLS,
        F.lit("AP").alias("origem_sistema"),
        F.col("origem").alias("origem_negocio"),
        null_long.alias("id_pessoa"),
        null_long.alias("id_imovel"),
    )
    out = receivables.unionByName(payables)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER.fields])


def statement_totals(df: DataFrame, month: Column) -> DataFrame:
    """Revenue, expenses and net result per month of ``month``, unsorted."""
    v, tipo = F.col("valor"), F.col("tipo")
    return (df.groupBy(month.alias("mes"))
              .agg(total(F.when(tipo == "receita", v)).alias("receita"),
                   total(F.when(tipo == "despesa", -v)).alias("despesa"),
                   total(v).alias("resultado_liquido")))


def _statement(df: DataFrame, month: Column) -> DataFrame:
    return statement_totals(df, month).orderBy(F.asc_nulls_last("mes"))


def income_statement(fato: DataFrame) -> DataFrame:
    """``dre_mensal``: revenue, expenses and net result per posting month, sorted by month.

    Months without postings are absent. Issue dates decide the month; status and
    payment are ignored. ``resultado_liquido`` equals ``receita - despesa``.
    """
    return _statement(fato, month_start("data_lancamento"))


def cash_statement(fato: DataFrame) -> DataFrame:
    """The statement on a cash basis: by the month titles were settled; unsettled titles left out."""
    return _statement(fato.where(F.col("data_baixa").isNotNull()), month_start("data_baixa"))


def statement_by_account(fato: DataFrame) -> DataFrame:
    """Signed total and row count per posting month and account code."""
    return (fato.groupBy(month_start("data_lancamento").alias("mes"), "codigo", "tipo", "categoria")
                .agg(total(F.col("valor")).alias("valor"), F.count(F.lit(1)).alias("titulos"))
                .orderBy("mes", "codigo"))


def mart(statement: DataFrame) -> DataFrame:
    """The dashboards' dataset: the income statement, unchanged."""
    return statement.select("mes", "receita", "despesa", "resultado_liquido")


def monthly_revenue(m: DataFrame) -> DataFrame:
    return m.select("mes", "receita")


def monthly_expenses(m: DataFrame) -> DataFrame:
    return m.select("mes", "despesa")


def net_profit(m: DataFrame) -> DataFrame:
    return m.select("mes", "resultado_liquido")


def evolution(m: DataFrame) -> DataFrame:
    """The three measures in long form: (mes, indicador, valor)."""
    return m.unpivot("mes", ["receita", "despesa", "resultado_liquido"], "indicador", "valor")
