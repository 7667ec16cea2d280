"""Jobs that exercise the relational building blocks on the ERP tables: scans and
sinks, filters, joins, updates, aggregates, ordering, unions and sampling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentledger.functions.dates import Horizon, month_start
from rentledger.functions.literals import literal_rows
from rentledger.functions.money import total
from rentledger.functions.text import clean_enum
from rentledger.operators import postings as P
from rentledger.operators.append import append
from rentledger.operators.ids import max_id, number_rows
from rentledger.operators.joins import semi_join, with_account_columns
from rentledger.operators.periods import active_months, candidate_months, top_n_per_month
from rentledger.operators.sampling import assign_member, sample_n, sample_per_group
from rentledger.plans.books import DEFAULT_SEED
from rentledger.plans.sql import clean, months_cte
from rentledger.schemas import TABLES
from rentledger.session import work_path
from rentledger.sources.sinks import read_partitioned, write_partitioned
from rentledger.sources.tables import ErpTables, source

LOOKUP_CODES = ["3.1.01", "3.1.02", "4.3.01", "4.9.01", "9.9.99"]


def source_scan(spark: SparkSession, root: str, name: str = "conta_receber") -> DataFrame:
    """Every row of a declared source, with its declared columns and types."""
    return source(spark, root, name)


def append_marketing_payables(spark: SparkSession, root: str) -> DataFrame:
    """Payables followed by one new row per marketing spend row with an amount.

    New rows supply account 9, origin, supplier, dates and amount; the rest takes
    the table's defaults (``aberto``, not recurring, unpaid). Ids continue after the
    largest ``id_titulo`` in order of ``id_gasto``.
    """
    t = ErpTables(spark, root)
    ap = t.conta_pagar
    spend = t.gasto_marketing.where(F.col("valor").isNotNull())
    rows = number_rows(spend, ["id_gasto"], "id_titulo", start=max_id(ap, "id_titulo")).select(
        "id_titulo", F.lit(9).alias("id_conta"), F.lit("despesa_variavel").alias("origem"),
        F.lit(P.MARKETING_SUPPLIER).alias("fornecedor"), F.col("mes").alias("data_emissao"),
        F.date_add("mes", 15).alias("data_vencimento"), "valor")
    return append(ap, rows, "conta_pagar")


def write_partitioned_receivables(spark: SparkSession, root: str, out: str | None = None,
                                  due_month: dt.date | None = None) -> DataFrame:
    """Lay out receivables by due month and status and read them back (optionally one due month)."""
    out = out or work_path(spark, "conta_receber_por_vencimento")
    write_partitioned(ErpTables(spark, root).conta_receber, out)
    return read_partitioned(spark, out, TABLES["conta_receber"], due_month)


def filter_equals_in(spark: SparkSession, root: str, tipo: str = "comercial",
                     statuses: tuple[str, ...] = ("disponivel", "alugado")) -> DataFrame:
    """Properties of one type whose status is in a list, comparing cleaned text."""
    p = ErpTables(spark, root).imovel
    return p.where((clean_enum("tipo") == tipo) & clean_enum("status").isin(*statuses))


def filter_date_range(spark: SparkSession, root: str, month: dt.date = dt.date(2025, 3, 1),
                      due_from: dt.date = dt.date(2025, 3, 1), due_to: dt.date = dt.date(2025, 3, 10)) -> DataFrame:
    """Receivables issued in one month (half-open range) and due within an inclusive range."""
    ar = ErpTables(spark, root).conta_receber
    nxt = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return ar.where((F.col("data_emissao") >= F.lit(month)) & (F.col("data_emissao") < F.lit(nxt))
                    & F.col("data_vencimento").between(F.lit(due_from), F.lit(due_to)))


def join_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Payables with their account's code, description, type and category; unknown accounts drop out."""
    t = ErpTables(spark, root)
    return with_account_columns(t.conta_pagar, t.plano_contas)


def _agents(spark: SparkSession, root: str) -> DataFrame:
    return ErpTables(spark, root).pessoa.where(clean_enum("tipo") == "consultor").select("id_pessoa")


def join_cross(spark: SparkSession, root: str, horizon: Horizon | None = None) -> DataFrame:
    """Every (horizon month, agent) pair: each agent row explodes the parameter-sized month list."""
    months = Horizon.of(horizon).months()
    return _agents(spark, root).select(F.explode(F.array(*[F.lit(m) for m in months])).alias("mes"), "id_pessoa")


def join_interval_overlap(spark: SparkSession, root: str, horizon: Horizon | None = None) -> DataFrame:
    """Each lease with every horizon month its closed validity period touches."""
    leases = ErpTables(spark, root).contrato_locacao.select("id_contrato", "data_inicio", "data_fim")
    return active_months(leases, "data_inicio", "data_fim", horizon).select("id_contrato", "mes")


def join_lateral_top_n(spark: SparkSession, root: str, horizon: Horizon | None = None, n: int = 4,
                       days: int = 60) -> DataFrame:
    """Per horizon month, the first ``n`` active leases by end date among those ending within ``days``."""
    leases = (ErpTables(spark, root).contrato_locacao.where(clean_enum("status") == "ativo")
              .select("id_contrato", "data_fim"))
    cand = candidate_months(leases, "data_fim", days, horizon)
    top = top_n_per_month(cand, n, [F.col("data_fim"), F.col("id_contrato")])
    return top.select("mes", F.col("ordem").cast("int").alias("ordem"), "id_contrato", "data_fim")


def _cancelled_lease_properties(spark: SparkSession, root: str) -> DataFrame:
    return ErpTables(spark, root).contrato_locacao.where(clean_enum("status") == "cancelado").select("id_imovel")


def join_semi(spark: SparkSession, root: str) -> DataFrame:
    """Properties with at least one cancelled lease, each once."""
    return semi_join(ErpTables(spark, root).imovel, _cancelled_lease_properties(spark, root), "id_imovel")


def update_where_in(spark: SparkSession, root: str) -> DataFrame:
    """Properties with a cancelled lease marked ``disponivel``; every other row unchanged."""
    from rentledger.operators.joins import update_where_in as _update

    return _update(ErpTables(spark, root).imovel, _cancelled_lease_properties(spark, root), "id_imovel",
                   {"status": F.lit("disponivel")})


def lookup_scalar(spark: SparkSession, root: str, codes: list[str] | None = None) -> DataFrame:
    """Account id per requested code: NULL when unknown; the query fails when a code is held twice."""
    codes_df = literal_rows(spark, [(c,) for c in (codes or LOOKUP_CODES)],
                            T.StructType([T.StructField("codigo", T.StringType(), False)]))
    held = (ErpTables(spark, root).plano_contas.groupBy("codigo")
            .agg(F.count(F.lit(1)).alias("__n"), F.min("id_conta").alias("__id")))
    joined = codes_df.join(held, "codigo", "left")
    return joined.select("codigo", F.when(F.col("__n") > 1, F.raise_error(
        F.concat(F.lit("account code held by several accounts: "), F.col("codigo"))))
        .otherwise(F.col("__id")).cast("bigint").alias("id_conta"))


def agg_conditional_sum(spark: SparkSession, root: str) -> DataFrame:
    """Receivables per issue month: total, total of paid titles and count, in one grouped pass."""
    ar = ErpTables(spark, root).conta_receber
    return (ar.groupBy(month_start("data_emissao").alias("mes"))
              .agg(total(F.col("valor")).alias("total"),
                   total(F.when(clean_enum("status") == "pago", F.col("valor"))).alias("total_pago"),
                   F.count(F.lit(1)).alias("titulos")))


def agg_global(spark: SparkSession, root: str, month: dt.date = dt.date(2025, 3, 1)) -> DataFrame:
    """Count and total of receivables issued in one month: always exactly one row."""
    ar = ErpTables(spark, root).conta_receber
    nxt = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    rows = ar.where((F.col("data_emissao") >= F.lit(month)) & (F.col("data_emissao") < F.lit(nxt)))
    return rows.agg(F.count(F.lit(1)).alias("titulos"), total(F.col("valor")).alias("total"))


def sort_ascending(spark: SparkSession, root: str) -> DataFrame:
    """Payables numbered by position in ascending (due date, id, status), NULLs last."""
    ap = ErpTables(spark, root).conta_pagar
    order = [F.col(c).asc_nulls_last() for c in ("data_vencimento", "id_titulo", "status")]
    return number_rows(ap, order, "posicao", start=0)


def first_n_by_key(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The ``n`` clients with the smallest ids (a distributed top-k, not a full sort)."""
    p = ErpTables(spark, root).pessoa
    return p.where(clean_enum("tipo") == "cliente").orderBy("id_pessoa").limit(n)


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Receivables (``AR``) and payables (``AP``) stacked by column name, duplicates kept."""
    t = ErpTables(spark, root)
    return P.as_postings(t.conta_receber, "AR").unionByName(P.as_postings(t.conta_pagar, "AP"))


def sample_active_leases(spark: SparkSession, root: str, n: int = 2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``min(n, active leases)`` random active leases, reproducible for the seed."""
    leases = ErpTables(spark, root).contrato_locacao
    active = leases.where(clean_enum("status") == "ativo")
    return sample_n(active, n, "id_contrato", seed, "cancellation_batch")


def sample_sale_quota(spark: SparkSession, root: str, horizon: Horizon | None = None, n: int = 2,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """For each (horizon month, agent), ``n`` random properties open for sale, drawn independently."""
    groups = join_cross(spark, root, horizon).withColumnRenamed("id_pessoa", "id_consultor")
    props = ErpTables(spark, root).imovel.where(clean_enum("status").isin("disponivel", "alugado"))
    return sample_per_group(groups, ["mes", "id_consultor"], props, "id_imovel", n, seed, "sale_quota")


def assign_random_agent(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A random agent for each lease request, drawn per request from all agents."""
    t = ErpTables(spark, root)
    return assign_member(t.pedido_locacao.select("id_pedido"), "id_pedido", _agents(spark, root),
                         "id_pessoa", seed, out="id_consultor", salt="request_agent")


# --- Plain-SQL statements. ---

FILTER_EQUALS_IN_SQL = f"""
SELECT * FROM imovel WHERE {clean('tipo')} = 'comercial' AND {clean('status')} IN ('disponivel', 'alugado')
"""

FILTER_DATE_RANGE_SQL = """
SELECT * FROM conta_receber
WHERE data_emissao >= DATE '2025-03-01' AND data_emissao < DATE '2025-04-01'
  AND data_vencimento BETWEEN DATE '2025-03-01' AND DATE '2025-03-10'
"""

JOIN_DIMENSION_SQL = """
SELECT ap.*, pc.codigo, pc.descricao, pc.tipo, pc.categoria
FROM conta_pagar ap JOIN plano_contas pc ON pc.id_conta = ap.id_conta
"""

JOIN_SEMI_SQL = f"""
SELECT * FROM imovel WHERE id_imovel IN (
  SELECT id_imovel FROM contrato_locacao WHERE {clean('status')} = 'cancelado')
"""

UPDATE_WHERE_IN_SQL = f"""
SELECT id_imovel, tipo, valor_venda, valor_aluguel,
       CASE WHEN id_imovel IN (SELECT id_imovel FROM contrato_locacao WHERE {clean('status')} = 'cancelado'
                               AND id_imovel IS NOT NULL)
            THEN 'disponivel' ELSE status END AS status, criado_em
FROM imovel
"""

LOOKUP_SCALAR_SQL = """
SELECT c.codigo, (SELECT MIN(id_conta) FROM plano_contas p WHERE p.codigo = c.codigo) AS id_conta
FROM (VALUES ('3.1.01'), ('3.1.02'), ('4.3.01'), ('4.9.01'), ('9.9.99')) c(codigo)
"""

AGG_CONDITIONAL_SUM_SQL = f"""
SELECT CAST(date_trunc('month', data_emissao) AS DATE) AS mes,
       CAST(SUM(valor) AS DECIMAL(24,2)) AS total,
       CAST(COALESCE(SUM(CASE WHEN {clean('status')} = 'pago' THEN valor END), 0) AS DECIMAL(24,2)) AS total_pago,
       COUNT(*) AS titulos
FROM conta_receber GROUP BY 1
"""

AGG_GLOBAL_SQL = """
SELECT COUNT(*) AS titulos, CAST(COALESCE(SUM(valor), 0) AS DECIMAL(24,2)) AS total
FROM conta_receber WHERE data_emissao >= DATE '2025-03-01' AND data_emissao < DATE '2025-04-01'
"""

SORT_ASCENDING_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY data_vencimento NULLS LAST, id_titulo NULLS LAST, status NULLS LAST) AS posicao, *
FROM conta_pagar
"""

FIRST_N_BY_KEY_SQL = f"""
SELECT * FROM pessoa WHERE {clean('tipo')} = 'cliente' ORDER BY id_pessoa LIMIT 50
"""

UNION_ALL_SQL = """
SELECT 'AR' AS lado, id_titulo, id_conta, origem, id_referencia, CAST(NULL AS VARCHAR) AS fornecedor,
       data_emissao, data_vencimento, data_pagamento, valor, status, CAST(NULL AS BOOLEAN) AS recorrente,
       id_pessoa, id_imovel FROM conta_receber
UNION ALL
SELECT 'AP', id_titulo, id_conta, origem, CAST(NULL AS BIGINT), fornecedor, data_emissao, data_vencimento,
       data_pagamento, valor, status, recorrente, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM conta_pagar
"""

APPEND_WITH_DEFAULTS_SQL = """
SELECT * FROM conta_pagar
UNION ALL
SELECT (SELECT COALESCE(MAX(id_titulo), 0) FROM conta_pagar) + ROW_NUMBER() OVER (ORDER BY id_gasto),
       9, 'despesa_variavel', 'Marketing / Tráfego', mes, mes + 15, CAST(NULL AS DATE), valor, 'aberto', false
FROM gasto_marketing WHERE valor IS NOT NULL
"""


def join_cross_sql(horizon: Horizon | None = None) -> str:
    return f"""
WITH {months_cte(horizon, 'm')}
SELECT m.mes, p.id_pessoa FROM m, pessoa p WHERE {clean('p.tipo')} = 'consultor'
"""


def join_interval_overlap_sql(horizon: Horizon | None = None) -> str:
    return f"""
WITH {months_cte(horizon, 'm')}
SELECT c.id_contrato, m.mes FROM m JOIN contrato_locacao c
  ON c.data_inicio <= last_day(m.mes) AND c.data_fim >= m.mes
"""


def join_lateral_top_n_sql(horizon: Horizon | None = None) -> str:
    return f"""
WITH {months_cte(horizon, 'm')},
c AS (SELECT m.mes, l.id_contrato, l.data_fim FROM m JOIN contrato_locacao l
      ON {clean('l.status')} = 'ativo' AND l.data_fim BETWEEN m.mes AND m.mes + 60),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY mes ORDER BY data_fim, id_contrato) AS ordem FROM c)
SELECT mes, CAST(ordem AS INTEGER) AS ordem, id_contrato, data_fim FROM r WHERE ordem <= 4
"""


def issue_month_spine(spark: SparkSession, root: str) -> DataFrame:
    """One row per month from the earliest to the latest receivable issue month.

    The bounds are one global aggregate (partial per task); the months are exploded
    from that single row, so the spine never touches the receivables again.
    """
    ar = ErpTables(spark, root).conta_receber
    bounds = ar.agg(F.min(month_start("data_emissao")).alias("lo"), F.max(month_start("data_emissao")).alias("hi"))
    return bounds.select(F.explode(F.when(F.col("lo") <= F.col("hi"),
                                          F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))).alias("mes"))


def chart_of_accounts_check(spark: SparkSession, root: str) -> DataFrame:
    """The seed chart of accounts against the stored one, per code.

    One row per code in either chart: the stored id and description, the seed's and
    the stored type and category, and ``confere`` when the stored row agrees with the
    seed (id, type and category).
    """
    from rentledger.sources.tables import chart_of_accounts

    seed = chart_of_accounts(spark).select(
        "codigo", F.col("id_conta").alias("id_semente"),
        F.col("tipo").alias("tipo_semente"), F.col("categoria").alias("categoria_semente"))
    stored = ErpTables(spark, root).plano_contas
    joined = seed.join(stored, "codigo", "full")
    agree = (F.col("id_semente") == F.col("id_conta")) & (F.col("tipo_semente") == F.col("tipo")) \
        & (F.col("categoria_semente") == F.col("categoria"))
    return joined.select("codigo", "id_conta", "descricao", "tipo", "categoria",
                         "tipo_semente", "categoria_semente", F.coalesce(agree, F.lit(False)).alias("confere"))


ISSUE_MONTH_SPINE_SQL = """
SELECT CAST(d AS DATE) AS mes FROM (
  SELECT CAST(date_trunc('month', MIN(data_emissao)) AS DATE) AS lo, CAST(date_trunc('month', MAX(data_emissao)) AS DATE) AS hi
  FROM conta_receber) b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) t(d)
"""


def sample_active_leases_sql(n: int = 2, seed: int = DEFAULT_SEED) -> str:
    from rentledger.plans.sql import uniform_sql

    u = uniform_sql(seed, "cancellation_batch", "id_contrato")
    cols = ", ".join(TABLES["contrato_locacao"].fieldNames())
    return f"""
WITH r AS (SELECT *, DENSE_RANK() OVER (ORDER BY {u}, id_contrato) AS k FROM contrato_locacao
           WHERE {clean('status')} = 'ativo')
SELECT DISTINCT ON (id_contrato) {cols} FROM r WHERE k <= {n}
"""


def assign_random_agent_sql(seed: int = DEFAULT_SEED) -> str:
    from rentledger.plans.sql import uniform_sql

    u = uniform_sql(seed, "request_agent", "r.id_pedido")
    return f"""
WITH pool AS (SELECT DISTINCT id_pessoa FROM pessoa WHERE {clean('tipo')} = 'consultor'),
num AS (SELECT id_pessoa, ROW_NUMBER() OVER (ORDER BY id_pessoa) - 1 AS slot FROM pool),
n AS (SELECT COUNT(*) AS c FROM pool)
SELECT r.id_pedido, num.id_pessoa AS id_consultor
FROM pedido_locacao r CROSS JOIN n
LEFT JOIN num ON num.slot = CASE WHEN n.c > 0 THEN CAST(floor({u} * n.c) AS BIGINT) END
"""


def sample_sale_quota_sql(horizon: Horizon | None = None, seed: int = DEFAULT_SEED) -> str:
    """Two draws per (month, agent) without replacement, as ``sample_sale_quota`` makes them (n = 2)."""
    from rentledger.plans.sql import uniform_sql

    u0 = uniform_sql(seed, "sale_quota", "g.mes", "g.id_consultor", "0")
    u1 = uniform_sql(seed, "sale_quota", "g.mes", "g.id_consultor", "1")
    return f"""
WITH {months_cte(horizon, 'm')},
ag AS (SELECT DISTINCT id_pessoa AS id_consultor FROM pessoa WHERE {clean('tipo')} = 'consultor'),
g AS (SELECT m.mes, ag.id_consultor FROM m, ag),
cand AS (SELECT DISTINCT id_imovel FROM imovel WHERE {clean('status')} IN ('disponivel', 'alugado')),
num AS (SELECT id_imovel, ROW_NUMBER() OVER (ORDER BY id_imovel) - 1 AS slot FROM cand),
n AS (SELECT COUNT(*) AS c FROM cand),
d AS (SELECT g.mes, g.id_consultor, n.c, CAST(floor({u0} * n.c) AS BIGINT) AS r0,
             CAST(floor({u1} * (n.c - 1)) AS BIGINT) AS r1 FROM g, n),
s AS (SELECT mes, id_consultor, r0 AS slot FROM d WHERE c >= 1
      UNION ALL
      SELECT mes, id_consultor, CASE WHEN r1 >= r0 THEN r1 + 1 ELSE r1 END FROM d WHERE c >= 2)
SELECT s.mes, s.id_consultor, num.id_imovel FROM s JOIN num ON num.slot = s.slot
"""


def chart_of_accounts_check_sql() -> str:
    from rentledger.schemas import CHART_OF_ACCOUNTS

    seed = ", ".join(f"('{c}', {i + 1}, '{t}', '{k}')" for i, (c, t, k) in enumerate(CHART_OF_ACCOUNTS))
    return f"""
WITH s(codigo, id_semente, tipo_semente, categoria_semente) AS (VALUES {seed})
SELECT COALESCE(s.codigo, p.codigo) AS codigo, p.id_conta, p.descricao, p.tipo, p.categoria,
       s.tipo_semente, s.categoria_semente,
       COALESCE(s.id_semente = p.id_conta AND s.tipo_semente = p.tipo AND s.categoria_semente = p.categoria, false)
         AS confere
FROM s FULL JOIN plano_contas p ON p.codigo = s.codigo
"""
