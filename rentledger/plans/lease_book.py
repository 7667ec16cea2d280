"""Lease-book jobs: opening, renewing and cancelling leases, sales, property status,
the yearly close and a month-by-month replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.functions.dates import Horizon
from rentledger.functions.text import clean_enum
from rentledger.operators import leases as LS
from rentledger.operators import ledger as L
from rentledger.operators import postings as P
from rentledger.operators.ids import max_id, number_rows
from rentledger.operators.joins import delete_cascade as _delete_cascade
from rentledger.plans.books import DEFAULT_SEED, post_books
from rentledger.plans.sql import clean
from rentledger.session import run_concurrently, work_path
from rentledger.sources.sinks import publish_view, write_table
from rentledger.sources.tables import ErpTables
from rentledger.sources.versions import publish_table


def open_leases(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Leases opened from the lease requests on available properties."""
    t = ErpTables(spark, root)
    return LS.open_leases(t.pedido_locacao, t.imovel, as_of)


def select_renewals(spark: SparkSession, root: str, horizon: Horizon | None = None,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Up to four random renewals a month among active leases ending within sixty days."""
    return LS.select_renewals(ErpTables(spark, root).contrato_locacao, horizon, seed)


def apply_renewals(spark: SparkSession, root: str) -> DataFrame:
    """The lease book with each renewed lease extended to its latest new end date."""
    t = ErpTables(spark, root)
    return LS.apply_renewals(t.contrato_locacao, t.renovacao_contrato)


def cancel_leases(spark: SparkSession, root: str) -> DataFrame:
    """The lease book with listed active leases cancelled at their earliest effective date."""
    t = ErpTables(spark, root)
    return LS.cancel_leases(t.contrato_locacao, t.cancelamento_contrato)


def record_sales(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Sales recorded from the sale requests on available or rented properties."""
    t = ErpTables(spark, root)
    return LS.record_sales(t.pedido_venda, t.imovel, as_of)


def property_status(spark: SparkSession, root: str, horizon: Horizon | None = None,
                    out: str | None = None) -> DataFrame:
    """Every property with its status refreshed from sales and leases, written to a new location."""
    t = ErpTables(spark, root)
    updated = LS.property_status(t.imovel, t.contrato_locacao, t.venda_imovel, horizon)
    return write_table(updated, out or work_path(spark, "imovel"))


def delete_cascade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove ended leases and their renewals; write both tables and return the remaining renewals."""
    t = ErpTables(spark, root)
    leases = t.contrato_locacao
    kept_leases, kept_renewals = _delete_cascade(leases, t.renovacao_contrato, LS.ended_leases(leases),
                                                 "id_contrato")
    out = out or work_path(spark, "delete_cascade")
    return run_concurrently(lambda: write_table(kept_leases, f"{out}/contrato_locacao"),
                            lambda: write_table(kept_renewals, f"{out}/renovacao_contrato"))[1]


def assign_lease_ids(spark: SparkSession, root: str) -> DataFrame:
    """Number the lease requests as the next lease ids, in order of (data_inicio, id_pedido)."""
    t = ErpTables(spark, root)
    return number_rows(t.pedido_locacao.select("id_pedido", "data_inicio"), ["data_inicio", "id_pedido"],
                       "id_contrato", start=max_id(t.contrato_locacao, "id_contrato"), first=False) \
        .select("id_pedido", "id_contrato")


def new_lease_book(leases: DataFrame, requests: DataFrame, properties: DataFrame, renewals: DataFrame,
                   cancellations: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Open leases from requests (ids after the book's largest), then renew, then cancel."""
    opened = LS.number_new_leases(LS.open_leases(requests, properties, as_of), leases)
    book = leases.select(*LS.LEASE_COLUMNS).unionByName(opened)
    return LS.cancel_leases(LS.apply_renewals(book, renewals), cancellations)


def maintain_lease_book(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                        out: str | None = None) -> DataFrame:
    """Write the updated lease book to a new location (never over the book being read)."""
    t = ErpTables(spark, root)
    book = new_lease_book(t.contrato_locacao, t.pedido_locacao, t.imovel, t.renovacao_contrato,
                          t.cancelamento_contrato, as_of)
    return write_table(book, out or work_path(spark, "contrato_locacao"))


def annual_close(spark: SparkSession, root: str, horizon: Horizon | None = None,
                 as_of: dt.datetime | None = None, seed: int = DEFAULT_SEED,
                 out: str | None = None, strict: bool = False) -> DataFrame:
    """The yearly run, writing every table it changes under ``out``.

    1. The new lease book (opened, renewed, cancelled) is written.
    2. Sales requests on the properties as given become sales with ids after the
       largest existing one; all sales are written.
    3. Property status is refreshed from the new book and all sales, and written.
    4. The books are posted from the new book, all sales and the spend.
    5. The data-quality checks run over the written tables; their counts are
       written, and with ``strict`` any violation stops the run before publishing.
    6. The ledger and the monthly income statement over the posted titles are
       published as ``fato_financeiro`` and ``dre_mensal`` and the statement is returned.
    """
    from rentledger.operators import quality as Q

    h = Horizon.of(horizon)
    t = ErpTables(spark, root)
    out = out or work_path(spark, "annual_close")
    book = write_table(new_lease_book(t.contrato_locacao, t.pedido_locacao, t.imovel, t.renovacao_contrato,
                                      t.cancelamento_contrato, as_of), f"{out}/contrato_locacao")
    new_sales = LS.number_new_sales(LS.record_sales(t.pedido_venda, t.imovel, as_of), t.venda_imovel)
    sales = write_table(t.venda_imovel.unionByName(new_sales), f"{out}/venda_imovel")
    properties, _ = run_concurrently(
        lambda: write_table(LS.property_status(t.imovel, book, sales, h), f"{out}/imovel"),
        lambda: post_books(book, sales, t.gasto_marketing, t.plano_contas, f"{out}/titulos", h, seed))
    ar = spark.read.parquet(f"{out}/titulos/conta_receber")
    ap = spark.read.parquet(f"{out}/titulos/conta_pagar")
    tables = {"plano_contas": t.plano_contas, "pessoa": t.pessoa, "imovel": properties,
              "contrato_locacao": book, "renovacao_contrato": t.renovacao_contrato,
              "venda_imovel": sales, "conta_receber": ar, "conta_pagar": ap}
    report = write_table(Q.suite_counts(tables), f"{out}/qualidade")
    if strict:
        Q.raise_on_violations(report)
    fato = publish_view(L.ledger(ar, ap, t.plano_contas), "fato_financeiro")
    return publish_view(L.income_statement(fato), "dre_mensal")


def lease_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish every state each lease has had, with the days on which it held, and read the history back."""
    t = ErpTables(spark, root)
    book = t.contrato_locacao.select("id_contrato", "data_fim", clean_enum("status").alias("status"))
    history = LS.lease_states(book, t.renovacao_contrato, t.cancelamento_contrato)
    return publish_table(history.select("id_contrato", "versao", "valido_de", "valido_ate", "data_fim", "status"),
                         out or work_path(spark, "lease_history"))


def lease_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """For each lease, the number of other leases of its property that overlap it."""
    return LS.lease_overlaps(ErpTables(spark, root).contrato_locacao)


def monthly_lease_replay(spark: SparkSession, root: str, horizon: Horizon | None = None,
                         seed: int = DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """Replay the horizon one month at a time.

    For each month m, the renewals dated in m (latest new end per lease) and then
    the cancellations effective in m (earliest per active lease) are applied to the
    book as month m-1 left it, and month m is billed from the result. A lease's months
    depend on no other lease, so each lease is replayed by itself in one pass, and every
    state it had is billed for the months in which it held. Writes the book as the last
    month left it and returns the rent receivables of all months, both under ``out``.
    """
    h = Horizon.of(horizon)
    t = ErpTables(spark, root)
    out = out or work_path(spark, "monthly_lease_replay")
    # Whole months, also where the horizon begins or ends inside one.
    whole = Horizon(h.start.replace(day=1), (h.end.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1))
    states = LS.lease_states(t.contrato_locacao.select(*LS.LEASE_COLUMNS),
                             t.renovacao_contrato.where(whole.contains("data_renovacao")),
                             t.cancelamento_contrato.where(whole.contains("data_efetiva")), monthly=True, renew_any=True)
    held = states.withColumns({"data_inicio": F.greatest("data_inicio", "valido_de"),
                               "data_fim": F.when(F.col("data_fim").isNotNull(), F.least("data_fim", "valido_ate"))})
    return run_concurrently(
        lambda: write_table(states.where("valido_ate IS NULL").select(*LS.LEASE_COLUMNS), f"{out}/contrato_locacao"),
        lambda: write_table(P.bill_rent_fees(held, t.plano_contas, h, seed), f"{out}/conta_receber"))[1]


# --- Plain-SQL statements of some of these jobs. ---

def apply_renewals_sql() -> str:
    return """
WITH r AS (SELECT id_contrato, MAX(nova_data_fim) AS nova FROM renovacao_contrato GROUP BY id_contrato)
SELECT c.id_contrato, c.id_cliente, c.id_imovel, c.id_consultor, c.data_inicio,
       CASE WHEN r.id_contrato IS NOT NULL THEN COALESCE(r.nova, c.data_fim) ELSE c.data_fim END AS data_fim,
       c.valor_aluguel, c.taxa_administracao, c.status, c.criado_em
FROM contrato_locacao c LEFT JOIN r ON r.id_contrato = c.id_contrato
"""


def cancel_leases_sql() -> str:
    return f"""
WITH x AS (SELECT id_contrato, MIN(data_efetiva) AS ef FROM cancelamento_contrato GROUP BY id_contrato),
j AS (SELECT c.*, x.ef, ({clean('c.status')} = 'ativo' AND x.ef IS NOT NULL) AS hit
      FROM contrato_locacao c LEFT JOIN x ON x.id_contrato = c.id_contrato)
SELECT id_contrato, id_cliente, id_imovel, id_consultor, data_inicio,
       CASE WHEN hit THEN least(data_fim, ef) ELSE data_fim END AS data_fim,
       valor_aluguel, taxa_administracao,
       CASE WHEN hit THEN 'cancelado' ELSE status END AS status, criado_em
FROM j
"""


def open_leases_sql(as_of: dt.datetime = LS.DEFAULT_AS_OF) -> str:
    return f"""
WITH p AS (SELECT id_imovel, MAX(valor_aluguel) AS valor_aluguel FROM imovel
           WHERE {clean('status')} = 'disponivel' GROUP BY id_imovel)
SELECT r.id_pedido, r.id_cliente, r.id_imovel, r.id_consultor, r.data_inicio,
       CAST(CAST(date_trunc('month', r.data_inicio) + INTERVAL 12 MONTH AS DATE) - 1 AS DATE) AS data_fim,
       p.valor_aluguel, r.taxa_administracao, 'ativo' AS status, TIMESTAMP '{as_of.isoformat(sep=' ')}' AS criado_em
FROM pedido_locacao r JOIN p ON p.id_imovel = r.id_imovel
"""


def record_sales_sql(as_of: dt.datetime = LS.DEFAULT_AS_OF) -> str:
    return f"""
WITH p AS (SELECT id_imovel, MAX(valor_venda) AS valor_venda FROM imovel
           WHERE {clean('status')} IN ('disponivel', 'alugado') GROUP BY id_imovel)
SELECT r.id_pedido, r.id_imovel, r.id_cliente, r.id_consultor, r.data_venda, p.valor_venda,
       r.percentual_comissao, TIMESTAMP '{as_of.isoformat(sep=' ')}' AS criado_em
FROM pedido_venda r JOIN p ON p.id_imovel = r.id_imovel
"""


def property_status_sql(horizon: Horizon | None = None) -> str:
    h = Horizon.of(horizon)
    return f"""
WITH lf AS (SELECT id_imovel,
                   bool_or({clean('status')} = 'cancelado') AS cancelled,
                   bool_or({clean('status')} = 'ativo' OR data_inicio BETWEEN DATE '{h.start}' AND DATE '{h.end}')
                     AS rented
            FROM contrato_locacao GROUP BY id_imovel),
sf AS (SELECT DISTINCT id_imovel FROM venda_imovel)
SELECT i.id_imovel, i.tipo, i.valor_venda, i.valor_aluguel,
       CASE WHEN sf.id_imovel IS NOT NULL THEN 'vendido'
            WHEN lf.cancelled THEN 'disponivel'
            WHEN lf.rented THEN 'alugado'
            ELSE i.status END AS status,
       i.criado_em
FROM imovel i LEFT JOIN lf ON lf.id_imovel = i.id_imovel LEFT JOIN sf ON sf.id_imovel = i.id_imovel
"""


def delete_cascade_sql() -> str:
    return f"""
SELECT * FROM renovacao_contrato r
WHERE r.id_contrato IS NULL OR r.id_contrato NOT IN (
  SELECT id_contrato FROM contrato_locacao WHERE {clean('status')} = 'encerrado' AND id_contrato IS NOT NULL)
"""


def assign_lease_ids_sql() -> str:
    return """
SELECT id_pedido,
       (SELECT COALESCE(MAX(id_contrato), 0) FROM contrato_locacao)
         + ROW_NUMBER() OVER (ORDER BY data_inicio, id_pedido) AS id_contrato
FROM pedido_locacao
"""


def _opened_sql(as_of: dt.datetime) -> str:
    return f"""
SELECT (SELECT COALESCE(MAX(id_contrato), 0) FROM contrato_locacao)
         + ROW_NUMBER() OVER (ORDER BY r.data_inicio, r.id_pedido) AS id_contrato,
       r.id_cliente, r.id_imovel, r.id_consultor, r.data_inicio,
       CAST(CAST(date_trunc('month', r.data_inicio) + INTERVAL 12 MONTH AS DATE) - 1 AS DATE) AS data_fim,
       p.valor_aluguel, r.taxa_administracao, 'ativo' AS status, TIMESTAMP '{as_of.isoformat(sep=' ')}' AS criado_em
FROM pedido_locacao r JOIN (SELECT id_imovel, MAX(valor_aluguel) AS valor_aluguel FROM imovel
                            WHERE {clean('status')} = 'disponivel' GROUP BY id_imovel) p ON p.id_imovel = r.id_imovel
"""


def maintain_lease_book_sql(as_of: dt.datetime = LS.DEFAULT_AS_OF) -> str:
    return f"""
WITH b0 AS (SELECT * FROM contrato_locacao UNION ALL {_opened_sql(as_of)}),
r AS (SELECT id_contrato, MAX(nova_data_fim) AS nova FROM renovacao_contrato GROUP BY id_contrato),
b1 AS (SELECT b0.id_contrato, id_cliente, id_imovel, id_consultor, data_inicio,
              CASE WHEN r.id_contrato IS NOT NULL THEN COALESCE(r.nova, b0.data_fim) ELSE b0.data_fim END AS data_fim,
              valor_aluguel, taxa_administracao, status, criado_em
       FROM b0 LEFT JOIN r ON r.id_contrato = b0.id_contrato),
x AS (SELECT id_contrato, MIN(data_efetiva) AS ef FROM cancelamento_contrato GROUP BY id_contrato),
j AS (SELECT b1.*, x.ef, ({clean('b1.status')} = 'ativo' AND x.ef IS NOT NULL) AS hit
      FROM b1 LEFT JOIN x ON x.id_contrato = b1.id_contrato)
SELECT id_contrato, id_cliente, id_imovel, id_consultor, data_inicio,
       CASE WHEN hit THEN least(data_fim, ef) ELSE data_fim END AS data_fim, valor_aluguel, taxa_administracao,
       CASE WHEN hit THEN 'cancelado' ELSE status END AS status, criado_em
FROM j
"""


def annual_receivables_sql(horizon: Horizon | None = None, as_of: dt.datetime = LS.DEFAULT_AS_OF,
                     seed: int = DEFAULT_SEED) -> str:
    """The receivables of the yearly close in SQL: fees of the new book and commissions of all sales."""
    from rentledger.plans import books as B

    new_sales = f"""
SELECT (SELECT COALESCE(MAX(id_venda), 0) FROM venda_imovel)
         + ROW_NUMBER() OVER (ORDER BY r.data_venda, r.id_pedido) AS id_venda,
       r.id_imovel, r.id_cliente, r.id_consultor, r.data_venda, p.valor_venda, r.percentual_comissao,
       TIMESTAMP '{as_of.isoformat(sep=' ')}' AS criado_em
FROM pedido_venda r JOIN (SELECT id_imovel, MAX(valor_venda) AS valor_venda FROM imovel
                          WHERE {clean('status')} IN ('disponivel', 'alugado') GROUP BY id_imovel) p
  ON p.id_imovel = r.id_imovel
"""
    return f"""
WITH livro AS ({maintain_lease_book_sql(as_of)}),
vendas AS (SELECT * FROM venda_imovel UNION ALL {new_sales})
SELECT * FROM ({B.bill_rent_fees_sql(horizon, seed, 'livro')})
UNION ALL SELECT * FROM ({B.commission_installments_sql(horizon, 'vendas')})
"""


def select_renewals_sql(horizon: Horizon | None = None, seed: int = DEFAULT_SEED, n: int = 4,
                        days: int = 60) -> str:
    from rentledger.plans.sql import months_cte, uniform_sql

    pick = uniform_sql(seed, "renewal_pick", "mes", "id_contrato")
    day = uniform_sql(seed, "renewal_day", "mes", "id_contrato")
    return f"""
WITH {months_cte(horizon, 'm')},
c AS (SELECT m.mes, l.id_contrato, l.data_fim FROM m JOIN contrato_locacao l
      ON {clean('l.status')} = 'ativo' AND l.data_fim BETWEEN m.mes AND m.mes + {days}),
r AS (SELECT *, DENSE_RANK() OVER (PARTITION BY mes ORDER BY {pick}, id_contrato) AS k FROM c),
t AS (SELECT mes, id_contrato, MAX(data_fim) AS data_fim FROM r WHERE k <= {n} GROUP BY mes, id_contrato)
SELECT mes, id_contrato, mes + CAST(floor({day} * 8) AS INTEGER) AS data_renovacao,
       CAST(data_fim + INTERVAL 12 MONTH AS DATE) AS nova_data_fim
FROM t
"""


LEASE_OVERLAPS_SQL = """
SELECT l.id_contrato, l.id_imovel, COUNT(o.id_contrato) AS sobrepostos
FROM contrato_locacao l LEFT JOIN contrato_locacao o
  ON o.id_imovel = l.id_imovel AND o.id_contrato <> l.id_contrato AND o.data_fim >= o.data_inicio
 AND l.data_fim >= l.data_inicio AND o.data_inicio <= l.data_fim AND o.data_fim >= l.data_inicio
GROUP BY 1, 2
"""
