"""Ledger, income statement, mart and dashboard datasets over the ERP tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.functions.money import to_money
from rentledger.operators import ledger as L
from rentledger.operators import star as S
from rentledger.plans.sql import clean
from rentledger.schemas import MONEY, TABLES, TOTAL
from rentledger.session import run_concurrently, work_path
from rentledger.sources.sinks import publish_view
from rentledger.sources.tables import ErpTables, table_path
from rentledger.sources.versions import Publication, publish_table


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    t = ErpTables(spark, root)
    return L.ledger(t.conta_receber, t.conta_pagar, t.plano_contas)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The signed ledger (``fato_financeiro``) over the receivables and payables as stored."""
    return _ledger(spark, root)


def monthly_income_statement(spark: SparkSession, root: str) -> DataFrame:
    """``dre_mensal``: revenue, expenses and net result per issue month, sorted by month."""
    return L.income_statement(_ledger(spark, root))


def income_statement_from_orders(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statement over stand-in titles: orders as revenue, line items as expenses.

    Each order is a receivable of ``o_totalprice`` rounded to cents, posted in the
    month of its order date; each line item a payable of ``l_extendedprice`` rounded
    to cents, posted in the month of its ship date and entering the ledger negated.
    """
    orders = spark.read.parquet(f"{root.rstrip('/')}/orders.parquet")
    items = spark.read.parquet(f"{root.rstrip('/')}/lineitem.parquet")
    revenue = orders.select(
        F.to_date("o_orderdate").alias("data_lancamento"),
        to_money(F.col("o_totalprice")).alias("valor"),
        F.lit("receita").alias("tipo"))
    expense = items.select(
        F.to_date("l_shipdate").alias("data_lancamento"),
        (-to_money(F.col("l_extendedprice"))).alias("valor"),
        F.lit("despesa").alias("tipo"))
    return L.income_statement(revenue.unionByName(expense))


def statement_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Signed ledger total and title count per posting month and account code."""
    return L.statement_by_account(_ledger(spark, root))


def cash_statement_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, expenses and net result by settlement month; unsettled titles left out."""
    return L.cash_statement(_ledger(spark, root))


def staged_mart(spark: SparkSession, root: str) -> DataFrame:
    """The mart computed from the staging models (which pass rows through unchanged)."""
    t = ErpTables(spark, root)
    stg_ar = L.staging(t.conta_receber, "conta_receber")
    stg_ap = L.staging(t.conta_pagar, "conta_pagar")
    return L.mart(L.income_statement(L.ledger(stg_ar, stg_ap, t.plano_contas)))


def stg_contrato_locacao(spark: SparkSession, root: str) -> DataFrame:
    """Staging model of leases: the ten columns, unchanged."""
    return L.staging(ErpTables(spark, root).contrato_locacao, "contrato_locacao")


def stg_conta_receber(spark: SparkSession, root: str) -> DataFrame:
    """Staging model of receivables: the eleven columns, unchanged."""
    return L.staging(ErpTables(spark, root).conta_receber, "conta_receber")


def stg_conta_pagar(spark: SparkSession, root: str) -> DataFrame:
    """Staging model of payables: the ten columns, unchanged."""
    return L.staging(ErpTables(spark, root).conta_pagar, "conta_pagar")


def _published_models(root: str, name: Callable[[str], str]) -> dict[str, str]:
    """Spark SQL of each published model, in the order in which they build on one another.

    ``name`` gives the name under which a model is published. Sources are read by path, so
    files that arrive later are found by the next read.
    """
    def stored(table: str) -> str:
        columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in TABLES[table].fields)
        return f"SELECT {columns} FROM parquet.`{table_path(root, table)}`"

    models = {f"stg_{t}": stored(t) for t in ("contrato_locacao", "conta_receber", "conta_pagar")}
    shared = "id_conta, data_emissao, data_pagamento, origem"
    models["fato_financeiro"] = f"""
        SELECT data_emissao AS data_lancamento, data_pagamento AS data_baixa, assinado AS valor,
               {", ".join(L.ACCOUNT_COLS)}, lado AS origem_sistema, origem AS origem_negocio, id_pessoa, id_imovel
        FROM (SELECT 'AR' AS lado, {shared}, valor AS assinado, id_pessoa, id_imovel FROM {name("stg_conta_receber")}
              UNION ALL
              SELECT 'AP', {shared}, CAST(-valor AS {MONEY.simpleString()}), NULL, NULL FROM {name("stg_conta_pagar")})
        JOIN ({stored("plano_contas")}) USING (id_conta)"""
    amount = f"CAST(coalesce(sum({{}}), 0) AS {TOTAL.simpleString()})"
    models["dre_mensal"] = f"""
        SELECT trunc(data_lancamento, 'month') AS mes, {amount.format("if(tipo = 'receita', valor, 0)")} AS receita,
               {amount.format("if(tipo = 'despesa', -valor, 0)")} AS despesa, {amount.format("valor")} AS resultado_liquido
        FROM {name("fato_financeiro")} GROUP BY 1"""
    models["mart_dre_mensal"] = f"SELECT mes, receita, despesa, resultado_liquido FROM {name('dre_mensal')}"
    return models


def publish_analytics(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Publish the analytics layer by name in this session and read the mart back.

    Views: ``stg_contrato_locacao``, ``stg_conta_receber``, ``stg_conta_pagar``,
    ``fato_financeiro`` (built from the two staging title models), ``dre_mensal``
    over it and ``mart_dre_mensal``, the dashboards' only dataset. Each view
    recomputes from its sources when read, files added since included.
    """
    for model, text in _published_models(root, lambda m: prefix + m).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {prefix}{model} AS {text}")
    return spark.table(prefix + "mart_dre_mensal").orderBy("mes")


#: The schema of each published model, and the column that its total adds up.
PUBLISHED = {
    "stg_contrato_locacao": ("analytics", "valor_aluguel"), "stg_conta_receber": ("analytics", "valor"),
    "stg_conta_pagar": ("analytics", "valor"), "fato_financeiro": ("erp", "valor"),
    "dre_mensal": ("erp", "resultado_liquido"), "mart_dre_mensal": ("analytics", "resultado_liquido"),
}


def publish_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Publish the analytics layer in the catalog, for dashboards and other sessions.

    The ledger and statement go to schema ``erp``, the staging models and mart to
    ``analytics``; other objects there stay. Returns rows and total of each model, read by
    name in a session of its own.
    """
    for schema in sorted({s for s, _ in PUBLISHED.values()}):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for model, text in _published_models(root, lambda m: f"{PUBLISHED[m][0]}.{m}").items():
        spark.sql(f"CREATE OR REPLACE VIEW {PUBLISHED[model][0]}.{model} AS {text}")
    return spark.newSession().sql(" UNION ALL ".join(
        f"SELECT '{schema}' AS esquema, '{model}' AS modelo, count(*) AS linhas, "
        f"CAST(coalesce(sum({amount}), 0) AS {TOTAL.simpleString()}) AS total FROM {schema}.{model}"
        for model, (schema, amount) in PUBLISHED.items()))


def mart_dre_mensal(spark: SparkSession, root: str) -> DataFrame:
    """The income statement published unchanged as ``mart_dre_mensal``, fed from staging."""
    return publish_view(staged_mart(spark, root), "mart_dre_mensal")


def kpi_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return L.monthly_revenue(staged_mart(spark, root))


def kpi_monthly_expenses(spark: SparkSession, root: str) -> DataFrame:
    return L.monthly_expenses(staged_mart(spark, root))


def kpi_net_profit(spark: SparkSession, root: str) -> DataFrame:
    return L.net_profit(staged_mart(spark, root))


def kpi_financial_evolution(spark: SparkSession, root: str) -> DataFrame:
    return L.evolution(staged_mart(spark, root))


def refresh_dashboards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the mart and the four chart datasets at ``out`` and read the long-form one back.

    All five change together (``sources.versions``), so no dashboard mixes old and new
    figures. The mart is small, one row per month; the datasets are projections of the
    stored mart, so the ledger is aggregated only once.
    """
    new = Publication(spark, out or work_path(spark, "dashboards"))
    m = new.write(staged_mart(spark, root), "mart_dre_mensal")
    datasets = {"kpi_monthly_revenue": L.monthly_revenue(m), "kpi_monthly_expenses": L.monthly_expenses(m),
                "kpi_net_profit": L.net_profit(m), "kpi_financial_evolution": L.evolution(m)}
    written = run_concurrently(*[(lambda n=n, df=df: new.write(df, n)) for n, df in datasets.items()])
    new.switch()
    return written[-1]


def full_refresh_statement(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the monthly income statement at ``target``, replacing the earlier table whole."""
    return publish_table(L.income_statement(_ledger(spark, root)), target or work_path(spark, "dre_mensal")).orderBy("mes")


def publish_star_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the ledger as ``fato`` with the dimensions ``dim_mes``, ``dim_conta``, ``dim_pessoa`` and ``dim_imovel``.

    All five change together. Returns the published ledger per month, account code and type of
    person and property.
    """
    t = ErpTables(spark, root)
    new = Publication(spark, out or work_path(spark, "star_schema"))
    people, properties, _ = run_concurrently(
        lambda: new.write(S.person_dimension(t.pessoa), "dim_pessoa"),
        lambda: new.write(S.property_dimension(t.imovel), "dim_imovel"),
        lambda: new.write(S.account_dimension(t.plano_contas), "dim_conta"))
    fact = new.write(S.fact_table(_ledger(spark, root), people, properties), "fato")
    new.write(S.month_dimension(fact), "dim_mes")
    new.switch()
    return S.breakdown(fact, people, properties)


def publish_ledger_view(spark: SparkSession, root: str, name: str = "fato_financeiro") -> DataFrame:
    """Create or replace the ledger view ``name`` and read it back; later reads see files added since."""
    staged = lambda m: f"{name}_{m}"
    models = _published_models(root, staged)
    for source in ("stg_conta_receber", "stg_conta_pagar"):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {staged(source)} AS {models[source]}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {models['fato_financeiro']}")
    return spark.table(name)


def reconcile_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row checking that the ledger and statement agree with their source titles.

    ``ok`` holds when ledger rows = receivables + payables on known accounts and
    total net result = total revenue - total expenses. The counts and totals are
    scalar aggregates, each a partial-then-final aggregate; nothing is collected.
    """
    t = ErpTables(spark, root)
    acc = t.plano_contas.select("id_conta")
    ar_n = t.conta_receber.join(acc, "id_conta", "left_semi").select(F.count(F.lit(1))).scalar()
    ap_n = t.conta_pagar.join(acc, "id_conta", "left_semi").select(F.count(F.lit(1))).scalar()
    fato = L.ledger(t.conta_receber, t.conta_pagar, t.plano_contas)
    rows = fato.select(F.count(F.lit(1))).scalar()
    dre = L.income_statement(fato)
    sums = dre.agg(F.coalesce(F.sum("receita"), F.lit(0)).cast(TOTAL).alias("receita"),
                   F.coalesce(F.sum("despesa"), F.lit(0)).cast(TOTAL).alias("despesa"),
                   F.coalesce(F.sum("resultado_liquido"), F.lit(0)).cast(TOTAL).alias("resultado"))
    return sums.select(
        ar_n.alias("titulos_ar"), ap_n.alias("titulos_ap"), rows.alias("linhas_razao"),
        "receita", "despesa", "resultado",
        ((rows == ar_n + ap_n) & (F.col("resultado") == F.col("receita") - F.col("despesa"))).alias("ok"))


class ReconciliationError(RuntimeError):
    """Raised when the ledger does not reconcile with its source titles."""


def assert_reconciled(result: DataFrame) -> DataFrame:
    """Fail the run when the reconciliation row says ``ok`` is false."""
    row = result.first()
    if row is None or not row["ok"]:
        raise ReconciliationError(f"ledger does not reconcile: {row}")
    return result


# --- The same result in plain SQL, over tables registered under their names. ---

INCOME_STATEMENT_FROM_ORDERS_SQL = """
WITH fato AS (
  SELECT CAST(o_orderdate AS DATE) AS d, CAST(o_totalprice AS DECIMAL(14,2)) AS valor, 'receita' AS tipo FROM orders
  UNION ALL
  SELECT CAST(l_shipdate AS DATE), -CAST(l_extendedprice AS DECIMAL(14,2)), 'despesa' FROM lineitem
)
SELECT CAST(date_trunc('month', d) AS DATE) AS mes,
       CAST(COALESCE(SUM(CASE WHEN tipo = 'receita' THEN valor END), 0) AS DECIMAL(24,2)) AS receita,
       CAST(COALESCE(SUM(CASE WHEN tipo = 'despesa' THEN -valor END), 0) AS DECIMAL(24,2)) AS despesa,
       CAST(SUM(valor) AS DECIMAL(24,2)) AS resultado_liquido
FROM fato GROUP BY 1 ORDER BY 1
"""

STAR_SCHEMA_SQL = f"""
WITH f AS (SELECT data_emissao, valor, id_conta, id_pessoa, id_imovel FROM conta_receber
           UNION ALL SELECT data_emissao, -valor, id_conta, NULL, NULL FROM conta_pagar),
p AS (SELECT id_pessoa, {clean('tipo')} AS tipo FROM pessoa), i AS (SELECT id_imovel, {clean('tipo')} AS tipo FROM imovel)
SELECT CAST(date_trunc('month', data_emissao) AS DATE) AS mes, codigo,
       CASE WHEN f.id_pessoa IS NULL THEN 'nenhum' WHEN p.tipo IN ('cliente', 'consultor', 'gerente', 'socio') THEN p.tipo
            ELSE 'desconhecido' END AS tipo_pessoa,
       CASE WHEN f.id_imovel IS NULL THEN 'nenhum' WHEN i.tipo IN ('apartamento', 'casa', 'comercial') THEN i.tipo
            ELSE 'desconhecido' END AS tipo_imovel,
       COUNT(*) AS linhas, CAST(SUM(valor) AS DECIMAL(24,2)) AS valor
FROM f JOIN plano_contas USING (id_conta) LEFT JOIN p ON p.id_pessoa = f.id_pessoa LEFT JOIN i ON i.id_imovel = f.id_imovel
GROUP BY 1, 2, 3, 4
"""
