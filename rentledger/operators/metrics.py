"""Operational metrics for dashboards and collection work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentledger.functions.dates import Horizon, month_spine, month_start
from rentledger.functions.money import total
from rentledger.functions.text import clean_enum
from rentledger.operators.joins import small_side
from rentledger.operators.periods import active_months
from rentledger.schemas import TIPO_IMOVEL


def _accounts_where(accounts: DataFrame, cond) -> DataFrame:
    return small_side(accounts.where(cond).select("id_conta"))


def revenue_by_property_month(ar: DataFrame, accounts: DataFrame) -> DataFrame:
    """Revenue receivables per issue month and property (properties missing from the register included)."""
    rows = (ar.where(F.col("id_imovel").isNotNull())
              .join(_accounts_where(accounts, F.col("tipo") == "receita"), "id_conta", "left_semi"))
    return (rows.groupBy(month_start("data_emissao").alias("mes"), "id_imovel")
                .agg(total(F.col("valor")).alias("receita"), F.count(F.lit(1)).alias("titulos")))


def commission_by_agent_month(ar: DataFrame, accounts: DataFrame, code: str = "3.1.02") -> DataFrame:
    """Commission receivables per issue month and agent (``id_pessoa`` on these titles)."""
    rows = (ar.where(F.col("id_pessoa").isNotNull())
              .join(_accounts_where(accounts, F.col("codigo") == code), "id_conta", "left_semi"))
    return (rows.groupBy(month_start("data_emissao").alias("mes"), "id_pessoa")
                .agg(total(F.col("valor")).alias("comissao"), F.count(F.lit(1)).alias("titulos")))


def active_leases_by_month(leases: DataFrame, horizon: Horizon | None = None) -> DataFrame:
    """Per horizon month, billable leases touching it and their distinct properties and tenants.

    Every horizon month appears, with zeros when nothing touches it. The distinct
    counts are planned as an expand and a two-level aggregate, so the few month
    keys are combined per task before any shuffle.
    """
    h = Horizon.of(horizon)
    billable = leases.where(clean_enum("status").isin("ativo", "cancelado"))
    counts = (active_months(billable, "data_inicio", "data_fim", h)
              .groupBy("mes")
              .agg(F.count(F.lit(1)).alias("contratos"), F.countDistinct("id_imovel").alias("imoveis"),
                   F.countDistinct("id_cliente").alias("inquilinos")))
    spine = month_spine(leases.sparkSession, h)
    return (F.broadcast(spine).join(counts, "mes", "left")
            .select("mes", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                             for c in ("contratos", "imoveis", "inquilinos")])
            .orderBy("mes"))


def overdue_receivables(ar: DataFrame, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Receivables overdue on ``as_of``: due before it, unpaid by it, not cancelled; with days late."""
    d = F.lit(as_of)
    rows = ar.where((F.col("data_vencimento") < d)
                    & (F.col("data_pagamento").isNull() | (F.col("data_pagamento") > d))
                    & (clean_enum("status") != "cancelado"))
    return rows.select("id_titulo", "id_pessoa", "id_imovel", "data_vencimento", "valor",
                       F.datediff(d, F.col("data_vencimento")).cast("int").alias("dias_atraso"))


def approx_active_tenants_by_month(ar: DataFrame, accounts: DataFrame, code: str = "3.1.01",
                                   rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tenants billed rent per issue month (HyperLogLog++, relative error ``rsd``).

    The sketch is built per task and merged, so cost and memory do not grow with
    the number of distinct tenants.
    """
    rows = (ar.where(F.col("id_pessoa").isNotNull())
              .join(_accounts_where(accounts, F.col("codigo") == code), "id_conta", "left_semi"))
    return (rows.groupBy(month_start("data_emissao").alias("mes"))
                .agg(F.approx_count_distinct("id_pessoa", rsd).cast("double").alias("inquilinos")))


def rent_quantiles_by_type(properties: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of positive asking rent per cleaned property type."""
    tipo = clean_enum("tipo")
    rows = properties.where(tipo.isin(TIPO_IMOVEL) & (F.col("valor_aluguel") > 0))
    q = F.percentile_approx(F.col("valor_aluguel").cast("double"), F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (rows.groupBy(tipo.alias("tipo")).agg(q.alias("__q"))
                .select("tipo", F.col("__q")[0].alias("mediana"), F.col("__q")[1].alias("p90")))


AGING_BUCKETS = [(1, 30, "1-30"), (31, 60, "31-60"), (61, 90, "61-90"), (91, None, "90+")]


def receivables_aging(ar: DataFrame, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Overdue receivables on ``as_of`` per tenant and days-late bucket: titles and amount.

    Overdue as in ``overdue_receivables``; rows without a person are grouped under NULL.
    """
    late = overdue_receivables(ar, as_of)
    d = F.col("dias_atraso")
    bucket = F.lit(None).cast("string")
    for lo, hi, name in reversed(AGING_BUCKETS):
        cond = (d >= lo) if hi is None else d.between(lo, hi)
        bucket = F.when(cond, F.lit(name)).otherwise(bucket)
    return (late.groupBy("id_pessoa", bucket.alias("faixa"))
                .agg(F.count(F.lit(1)).alias("titulos"), total(F.col("valor")).alias("valor")))


def agent_performance(leases: DataFrame, sales: DataFrame, ar: DataFrame, accounts: DataFrame,
                      code: str = "3.1.02") -> DataFrame:
    """Per agent and month: leases started, sales made and commission receivables issued.

    The three sources are stacked into one relation of (agent, month, measures) and
    reduced by a single partial-then-final aggregate, so each source is scanned once
    and no join between them is needed.
    """
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("decimal(14,2)")
    started = leases.select(F.col("id_consultor"), month_start("data_inicio").alias("mes"),
                            F.lit(1).cast("bigint").alias("contratos"), zero.alias("vendas"), none.alias("comissao"))
    sold = sales.select(F.col("id_consultor"), month_start("data_venda").alias("mes"), zero.alias("contratos"),
                        F.lit(1).cast("bigint").alias("vendas"), none.alias("comissao"))
    commission = (ar.join(_accounts_where(accounts, F.col("codigo") == code), "id_conta", "left_semi")
                    .select(F.col("id_pessoa").alias("id_consultor"), month_start("data_emissao").alias("mes"),
                            zero.alias("contratos"), zero.alias("vendas"), F.col("valor").alias("comissao")))
    rows = started.unionByName(sold).unionByName(commission).where(F.col("id_consultor").isNotNull())
    return (rows.groupBy("id_consultor", "mes")
                .agg(F.sum("contratos").alias("contratos"), F.sum("vendas").alias("vendas"),
                     total(F.col("comissao")).alias("comissao")))


def lease_expiry_outlook(leases: DataFrame, properties: DataFrame, horizon: Horizon | None = None) -> DataFrame:
    """Active leases ending in each horizon month, per agent and property type: count and monthly rent.

    Property types are reduced to one cleaned value per property before the join, so
    repeated property rows neither multiply leases nor skew the join.
    """
    h = Horizon.of(horizon)
    types = properties.groupBy("id_imovel").agg(F.max(clean_enum("tipo")).alias("tipo"))
    ending = leases.where((clean_enum("status") == "ativo") & h.contains("data_fim"))
    return (ending.join(types, "id_imovel", "left")
                  .groupBy(month_start("data_fim").alias("mes"), "id_consultor", "tipo")
                  .agg(F.count(F.lit(1)).alias("contratos"), total(F.col("valor_aluguel")).alias("aluguel")))
