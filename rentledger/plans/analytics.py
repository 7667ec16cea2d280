"""Dashboard and collection metrics over the receivables and the lease book."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rentledger.functions.dates import Horizon
from rentledger.operators import metrics as M
from rentledger.plans.sql import clean, months_cte
from rentledger.sources.tables import ErpTables


def revenue_by_property_month(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    return M.revenue_by_property_month(t.conta_receber, t.plano_contas)


def commission_by_agent_month(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    return M.commission_by_agent_month(t.conta_receber, t.plano_contas)


def active_leases_by_month(spark: SparkSession, root: str, horizon: Horizon | None = None) -> DataFrame:
    return M.active_leases_by_month(ErpTables(spark, root).contrato_locacao, horizon)


def overdue_receivables(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    return M.overdue_receivables(ErpTables(spark, root).conta_receber, as_of)


def approx_active_tenants_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    return M.approx_active_tenants_by_month(t.conta_receber, t.plano_contas)


def rent_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return M.rent_quantiles_by_type(ErpTables(spark, root).imovel)


# --- Plain-SQL statements (exact figures; the approximate metrics are tested against them with a tolerance). ---

REVENUE_BY_PROPERTY_MONTH_SQL = """
SELECT CAST(date_trunc('month', ar.data_emissao) AS DATE) AS mes, ar.id_imovel,
       CAST(SUM(ar.valor) AS DECIMAL(24,2)) AS receita, COUNT(*) AS titulos
FROM conta_receber ar
WHERE ar.id_imovel IS NOT NULL AND ar.id_conta IN (SELECT id_conta FROM plano_contas WHERE tipo = 'receita')
GROUP BY 1, 2
"""

COMMISSION_BY_AGENT_MONTH_SQL = """
SELECT CAST(date_trunc('month', ar.data_emissao) AS DATE) AS mes, ar.id_pessoa,
       CAST(SUM(ar.valor) AS DECIMAL(24,2)) AS comissao, COUNT(*) AS titulos
FROM conta_receber ar
WHERE ar.id_pessoa IS NOT NULL AND ar.id_conta IN (SELECT id_conta FROM plano_contas WHERE codigo = '3.1.02')
GROUP BY 1, 2
"""

OVERDUE_RECEIVABLES_SQL = f"""
SELECT id_titulo, id_pessoa, id_imovel, data_vencimento, valor,
       CAST(DATE '2026-06-30' - data_vencimento AS INTEGER) AS dias_atraso
FROM conta_receber
WHERE data_vencimento < DATE '2026-06-30'
  AND (data_pagamento IS NULL OR data_pagamento > DATE '2026-06-30')
  AND {clean('status')} <> 'cancelado'
"""

EXACT_ACTIVE_TENANTS_SQL = """
SELECT CAST(date_trunc('month', data_emissao) AS DATE) AS mes, CAST(COUNT(DISTINCT id_pessoa) AS DOUBLE) AS inquilinos
FROM conta_receber
WHERE id_pessoa IS NOT NULL AND id_conta IN (SELECT id_conta FROM plano_contas WHERE codigo = '3.1.01')
GROUP BY 1
"""

EXACT_RENT_QUANTILES_SQL = f"""
WITH v AS (SELECT {clean('tipo')} AS tipo, CAST(valor_aluguel AS DOUBLE) AS x FROM imovel
           WHERE {clean('tipo')} IN ('apartamento', 'casa', 'comercial') AND valor_aluguel > 0)
SELECT tipo, quantile_disc(x, 0.5) AS mediana, quantile_disc(x, 0.9) AS p90 FROM v GROUP BY tipo
"""


def active_leases_by_month_sql(horizon: Horizon | None = None) -> str:
    return f"""
WITH {months_cte(horizon, 'm')},
c AS (SELECT * FROM contrato_locacao WHERE {clean('status')} IN ('ativo', 'cancelado'))
SELECT m.mes, COUNT(c.id_contrato) AS contratos, COUNT(DISTINCT c.id_imovel) AS imoveis,
       COUNT(DISTINCT c.id_cliente) AS inquilinos
FROM m LEFT JOIN c ON c.data_inicio <= last_day(m.mes) AND c.data_fim >= m.mes
GROUP BY m.mes ORDER BY m.mes
"""


def receivables_aging(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Overdue receivables per tenant in 1-30, 31-60, 61-90 and 90+ day buckets."""
    return M.receivables_aging(ErpTables(spark, root).conta_receber, as_of)


def agent_performance(spark: SparkSession, root: str) -> DataFrame:
    """Leases started, sales made and commission issued per agent and month."""
    t = ErpTables(spark, root)
    return M.agent_performance(t.contrato_locacao, t.venda_imovel, t.conta_receber, t.plano_contas)


RECEIVABLES_AGING_SQL = f"""
WITH o AS ({OVERDUE_RECEIVABLES_SQL})
SELECT id_pessoa,
       CASE WHEN dias_atraso BETWEEN 1 AND 30 THEN '1-30' WHEN dias_atraso BETWEEN 31 AND 60 THEN '31-60'
            WHEN dias_atraso BETWEEN 61 AND 90 THEN '61-90' WHEN dias_atraso >= 91 THEN '90+' END AS faixa,
       COUNT(*) AS titulos, CAST(SUM(valor) AS DECIMAL(24,2)) AS valor
FROM o GROUP BY 1, 2
"""

AGENT_PERFORMANCE_SQL = """
WITH r AS (
  SELECT id_consultor, CAST(date_trunc('month', data_inicio) AS DATE) AS mes, 1 AS contratos, 0 AS vendas,
         CAST(NULL AS DECIMAL(14,2)) AS comissao FROM contrato_locacao
  UNION ALL
  SELECT id_consultor, CAST(date_trunc('month', data_venda) AS DATE), 0, 1, NULL FROM venda_imovel
  UNION ALL
  SELECT id_pessoa, CAST(date_trunc('month', data_emissao) AS DATE), 0, 0, valor FROM conta_receber
  WHERE id_conta IN (SELECT id_conta FROM plano_contas WHERE codigo = '3.1.02'))
SELECT id_consultor, mes, SUM(contratos) AS contratos, SUM(vendas) AS vendas,
       CAST(COALESCE(SUM(comissao), 0) AS DECIMAL(24,2)) AS comissao
FROM r WHERE id_consultor IS NOT NULL GROUP BY 1, 2
"""


def lease_expiry_outlook(spark: SparkSession, root: str, horizon: Horizon | None = None) -> DataFrame:
    """Active leases ending per horizon month, agent and property type, for renewal planning."""
    t = ErpTables(spark, root)
    return M.lease_expiry_outlook(t.contrato_locacao, t.imovel, horizon)


def lease_expiry_outlook_sql(horizon: Horizon | None = None) -> str:
    h = Horizon.of(horizon)
    return f"""
WITH p AS (SELECT id_imovel, MAX({clean('tipo')}) AS tipo FROM imovel GROUP BY id_imovel)
SELECT CAST(date_trunc('month', c.data_fim) AS DATE) AS mes, c.id_consultor, p.tipo, COUNT(*) AS contratos,
       CAST(COALESCE(SUM(c.valor_aluguel), 0) AS DECIMAL(24,2)) AS aluguel
FROM contrato_locacao c LEFT JOIN p ON p.id_imovel = c.id_imovel
WHERE {clean('c.status')} = 'ativo' AND c.data_fim BETWEEN DATE '{h.start}' AND DATE '{h.end}'
GROUP BY 1, 2, 3
"""
