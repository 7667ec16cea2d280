"""Title, renewal and vacancy jobs over the ERP tables as exported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.functions.dates import Horizon, month_start
from rentledger.functions.money import total
from rentledger.operators import leases as R
from rentledger.operators import titles as O
from rentledger.plans.books import bill_rent_fees_sql, recurring_expenses_sql
from rentledger.plans.sql import clean, months_cte
from rentledger.schemas import TABLES
from rentledger.session import run_concurrently, work_path
from rentledger.sources.sinks import read_partitioned, write_partitioned, write_table
from rentledger.sources.tables import ErpTables


def _titles(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    return (O.as_titles(O.current_titles(t.conta_receber), "AR")
            .unionByName(O.as_titles(O.current_titles(t.conta_pagar), "AP")))


def consolidate_titles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one current row per receivable and payable, and read both sides back stacked."""
    t, out = ErpTables(spark, root), out or work_path(spark, "titles")
    ar, ap = run_concurrently(
        lambda: write_table(O.current_titles(t.conta_receber), f"{out}/conta_receber"),
        lambda: write_table(O.current_titles(t.conta_pagar), f"{out}/conta_pagar"))
    return O.as_titles(ar, "AR").unionByName(O.as_titles(ap, "AP"))


def spend_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Current payables per supplier and issue month, whatever way the name was typed."""
    return O.spend_by_supplier(O.current_titles(ErpTables(spark, root).conta_pagar))


def title_balances(spark: SparkSession, root: str) -> DataFrame:
    """Open receivables and payables rolled forward month by month."""
    return O.title_balances(_titles(spark, root))


def tenant_statements(spark: SparkSession, root: str) -> DataFrame:
    """Account statement of every tenant: fees and payments by date, with the balance after each."""
    return O.tenant_statements(O.current_titles(ErpTables(spark, root).conta_receber))


#: The year after the last one on the books.
FORECAST = Horizon(dt.date(2026, 7, 1), dt.date(2027, 6, 30))


def cash_forecast(spark: SparkSession, root: str, horizon: Horizon = FORECAST) -> DataFrame:
    """Money coming in and going out in each month of the horizon, and the running balance."""
    t = ErpTables(spark, root)
    return O.cash_forecast(O.current_titles(t.conta_receber), O.current_titles(t.conta_pagar), t.contrato_locacao,
                           t.plano_contas, horizon)


def audit_billing(spark: SparkSession, root: str, horizon: Horizon | None = None) -> DataFrame:
    """Missing, undue and wrong receivables of leases and sales in the horizon."""
    t = ErpTables(spark, root)
    return O.audit_billing(t.contrato_locacao, t.venda_imovel, t.conta_receber, t.plano_contas, horizon)


def agent_renewals(spark: SparkSession, root: str) -> DataFrame:
    """Renewals and added months of term per closing agent and month."""
    t = ErpTables(spark, root)
    return R.agent_renewals(t.renovacao_contrato, t.fechamento_renovacao, t.contrato_locacao)


def vacancy_periods(spark: SparkSession, root: str, horizon: Horizon | None = None) -> DataFrame:
    """When each unsold property stood without a tenant, with its asking rent."""
    t = ErpTables(spark, root)
    return R.vacancy_periods(t.imovel, t.contrato_locacao, horizon)


def access_layouts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lay out leases by start month and status and payables by due month and status.

    Files are sorted by date, so a filter on any of their dates also skips row groups.
    Returns rows and amount per table, month and status, from the layouts as read back.
    """
    t, out = ErpTables(spark, root), out or work_path(spark, "layouts")

    def lay_out(table: str, dates: list[str], amount: str) -> DataFrame:
        write_partitioned(t[table], f"{out}/{table}", *dates)
        return (read_partitioned(spark, f"{out}/{table}", TABLES[table])
                .groupBy(F.lit(table).alias("tabela"), month_start(dates[0]).alias("mes"), "status")
                .agg(F.count("*").alias("linhas"), total(F.col(amount)).alias("valor")))

    leases, payables = run_concurrently(
        lambda: lay_out("contrato_locacao", ["data_inicio", "status", "data_fim"], "valor_aluguel"),
        lambda: lay_out("conta_pagar", ["data_vencimento"], "valor"))
    return leases.unionByName(payables)


# --- The same results in plain SQL, over tables registered under their names. ---

def _current_sql(table: str) -> str:
    return f"""(SELECT *, COUNT(*) OVER (PARTITION BY id_titulo) AS versoes FROM {table}
 QUALIFY row_number() OVER (PARTITION BY id_titulo ORDER BY data_pagamento DESC NULLS LAST,
   COALESCE(list_position(['pago', 'cancelado', 'vencido', 'aberto'], {clean('status')}), 9), status) = 1)"""


CONSOLIDATED_TITLES_SQL = f"""
SELECT 'AR' AS lado, id_titulo, id_conta, origem, id_referencia, NULL AS fornecedor, data_emissao, data_vencimento,
       data_pagamento, valor, status, NULL AS recorrente, id_pessoa, id_imovel, versoes
FROM {_current_sql('conta_receber')}
UNION ALL
SELECT 'AP', id_titulo, id_conta, origem, NULL, fornecedor, data_emissao, data_vencimento,
       data_pagamento, valor, status, recorrente, NULL, NULL, versoes
FROM {_current_sql('conta_pagar')}
"""

SPEND_BY_SUPPLIER_SQL = f"""
SELECT trim(regexp_replace(lower(nfc_normalize(fornecedor)), '[\\s\\p{{Z}}]+', ' ', 'g')) AS fornecedor,
       CAST(date_trunc('month', data_emissao) AS DATE) AS mes, CAST(SUM(valor) AS DECIMAL(24,2)) AS valor,
       COUNT(*) AS titulos
FROM {_current_sql('conta_pagar')} GROUP BY 1, 2
"""

TITLE_BALANCES_SQL = f"""
WITH t AS (SELECT * FROM ({CONSOLIDATED_TITLES_SQL}) WHERE {clean('status')} <> 'cancelado'),
d AS (SELECT data_emissao AS d FROM t UNION ALL SELECT data_pagamento FROM t),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', MIN(d)), date_trunc('month', MAX(d)), INTERVAL 1 MONTH))
             AS DATE) AS mes FROM d),
g AS (SELECT lado, mes,
        COALESCE((SELECT SUM(valor) FROM t WHERE t.lado = s.lado AND date_trunc('month', data_emissao) = mes), 0) AS emitido,
        COALESCE((SELECT SUM(valor) FROM t WHERE t.lado = s.lado AND date_trunc('month', data_pagamento) = mes), 0) AS baixado
      FROM m, (VALUES ('AR'), ('AP')) s(lado)),
f AS (SELECT *, SUM(emitido - baixado) OVER (PARTITION BY lado ORDER BY mes) AS saldo_final FROM g)
SELECT lado, mes, saldo_final - emitido + baixado AS saldo_inicial, emitido, baixado, saldo_final FROM f
"""

AGENT_RENEWALS_SQL = """
WITH r AS (SELECT r.*, c.data_fim, f.id_consultor,
             (SELECT MAX(e.nova_data_fim) FROM renovacao_contrato e WHERE e.id_contrato = r.id_contrato
                AND (e.data_renovacao, e.id_renovacao) < (r.data_renovacao, r.id_renovacao)) AS antes
           FROM renovacao_contrato r JOIN contrato_locacao c USING (id_contrato)
           JOIN fechamento_renovacao f USING (id_renovacao) WHERE f.id_consultor IS NOT NULL)
SELECT id_consultor, CAST(date_trunc('month', data_renovacao) AS DATE) AS mes, COUNT(*) AS renovacoes,
       SUM(greatest(0, CASE WHEN nova_data_fim > greatest(data_fim, antes)
                       THEN date_diff('month', greatest(data_fim, antes), nova_data_fim) ELSE 0 END)) AS meses
FROM r GROUP BY 1, 2
"""

VACANCY_PERIODS_SQL = f"""
WITH d AS (SELECT i.id_imovel, i.valor_aluguel, CAST(g.d AS DATE) AS dia
           FROM imovel i, generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d)
           WHERE {clean('i.status')} <> 'vendido'),
livre AS (SELECT d.* FROM d LEFT JOIN (
            SELECT DISTINCT id_imovel, CAST(unnest(generate_series(greatest(data_inicio, DATE '2025-01-01'),
                     least(data_fim, DATE '2025-12-31'), INTERVAL 1 DAY)) AS DATE) AS dia
            FROM contrato_locacao WHERE data_fim >= data_inicio) c USING (id_imovel, dia) WHERE c.dia IS NULL),
n AS (SELECT *, dia - CAST(row_number() OVER (PARTITION BY id_imovel ORDER BY dia) AS INTEGER) AS corrida FROM livre)
SELECT id_imovel, MIN(dia) AS inicio, MAX(dia) AS fim, COUNT(*) AS dias, ANY_VALUE(valor_aluguel) AS valor_aluguel
FROM n GROUP BY id_imovel, corrida
"""

ACCESS_LAYOUTS_SQL = """
SELECT 'contrato_locacao' AS tabela, CAST(date_trunc('month', data_inicio) AS DATE) AS mes, status,
       COUNT(*) AS linhas, CAST(SUM(valor_aluguel) AS DECIMAL(24,2)) AS valor FROM contrato_locacao GROUP BY 2, 3
UNION ALL
SELECT 'conta_pagar', CAST(date_trunc('month', data_vencimento) AS DATE), status,
       COUNT(*), CAST(SUM(valor) AS DECIMAL(24,2)) FROM conta_pagar GROUP BY 2, 3
"""


TENANT_STATEMENTS_SQL = f"""
WITH t AS (SELECT * FROM {_current_sql('conta_receber')} WHERE {clean('origem')} = 'aluguel' AND id_pessoa IS NOT NULL
             AND {clean('status')} IS DISTINCT FROM 'cancelado'),
m AS (SELECT id_pessoa, id_titulo, 'emissao' AS movimento, data_emissao AS data, valor FROM t WHERE data_emissao IS NOT NULL
      UNION ALL SELECT id_pessoa, id_titulo, 'pagamento', data_pagamento, -valor FROM t WHERE data_pagamento IS NOT NULL)
SELECT *, SUM(valor) OVER (PARTITION BY id_pessoa ORDER BY data, movimento, id_titulo) AS saldo FROM m
"""


def cash_forecast_sql(horizon: Horizon = FORECAST) -> str:
    first, last = horizon.months()[0], horizon.months()[-1]

    def still_open(table: str) -> str:
        return f"""COALESCE((SELECT SUM(valor) FROM {_current_sql(table)} t
          WHERE (data_pagamento IS NULL OR data_pagamento >= DATE '{horizon.start}') AND {clean('status')} IS DISTINCT FROM 'cancelado'
            AND greatest(date_trunc('month', data_vencimento), DATE '{first}') = mes AND data_vencimento <= last_day(DATE '{last}')), 0)"""

    return f"""
WITH {months_cte(horizon, 'meses')},
f AS (SELECT mes, {still_open('conta_receber')} AS aberto_receber,
        COALESCE((SELECT SUM(valor) FROM ({bill_rent_fees_sql(horizon)}) WHERE data_emissao = mes), 0) AS previsto_receber,
        {still_open('conta_pagar')} AS aberto_pagar,
        COALESCE((SELECT SUM(valor) FROM ({recurring_expenses_sql(horizon)}) WHERE data_emissao = mes), 0) AS fixo
      FROM meses),
p AS (SELECT mes, aberto_receber, previsto_receber, aberto_pagar,
             fixo + greatest(0, round(previsto_receber * 0.08, 2)) AS previsto_pagar FROM f)
SELECT *, SUM(aberto_receber + previsto_receber - aberto_pagar - previsto_pagar) OVER (ORDER BY mes) AS saldo FROM p
"""
