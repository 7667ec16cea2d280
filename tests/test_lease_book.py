"""Lease-book jobs: new ids, the yearly close and the month-by-month replay."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F
from rentledger.functions.text import clean_enum
from rentledger.plans import lease_book as LB
from rentledger.schemas import TABLES
from support import assert_same, duck, ledger_by_hand, normal, rows_of, statement_by_hand


def test_maintained_book_keeps_every_lease_and_numbers_new_ones(spark, odd, scratch):
    book = LB.maintain_lease_book(spark, odd, out=f"{scratch}/book")
    con = duck(odd)
    old = con.execute("SELECT COUNT(*), MAX(id_contrato) FROM contrato_locacao").fetchone()
    opened = con.execute(f"SELECT COUNT(*) FROM ({LB.open_leases_sql()})").fetchone()[0]
    assert book.count() == old[0] + opened
    new_ids = sorted(r.id_contrato for r in book.where(F.col("id_contrato") > old[1]).collect())
    assert new_ids == list(range(old[1] + 1, old[1] + 1 + opened))
    assert book.columns == TABLES["contrato_locacao"].fieldNames()


def test_renewals_apply_before_cancellations(spark, sf001, scratch):
    book = LB.maintain_lease_book(spark, sf001, out=f"{scratch}/book")
    con = duck(sf001)
    # A cancelled active lease ends no later than its earliest effective date, even if renewed.
    rows = con.execute("""
        SELECT c.id_contrato, MIN(x.data_efetiva) FROM contrato_locacao c
        JOIN cancelamento_contrato x ON x.id_contrato = c.id_contrato
        WHERE lower(trim(c.status)) = 'ativo' GROUP BY 1""").fetchall()
    assert rows
    ends = {r.id_contrato: (r.data_fim, r.status) for r in book.collect()}
    for k, ef in rows:
        if k in ends and ends[k][1] == "cancelado":
            assert ends[k][0] <= ef


def test_annual_close_statement_matches_its_posted_titles(spark, sf0001, scratch):
    out = f"{scratch}/close"
    dre = rows_of(LB.annual_close(spark, sf0001, out=out))
    ar = spark.read.parquet(f"{out}/titulos/conta_receber")
    ap = spark.read.parquet(f"{out}/titulos/conta_pagar")
    assert ar.count() > 0 and ap.count() > 0
    for side in (ar, ap):
        ids = sorted(r.id_titulo for r in side.select("id_titulo").collect())
        assert ids == list(range(1, len(ids) + 1))
    assert spark.read.parquet(f"{out}/qualidade").count() > 0
    # The statement equals one added up by hand from the written titles.
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW conta_receber AS SELECT * FROM read_parquet('{out}/titulos/conta_receber/*.parquet')")
    con.execute(f"CREATE VIEW conta_pagar AS SELECT * FROM read_parquet('{out}/titulos/conta_pagar/*.parquet')")
    con.execute(f"CREATE VIEW plano_contas AS SELECT * FROM read_parquet('{sf0001}/plano_contas.parquet')")
    assert_same(dre, normal(statement_by_hand(ledger_by_hand(con))), ordered=True)
    sales = spark.read.parquet(f"{out}/venda_imovel")
    assert sales.select("id_venda").distinct().count() == sales.count()


def test_annual_close_does_not_depend_on_the_seed(spark, sf0001, scratch):
    a = rows_of(LB.annual_close(spark, sf0001, seed=1, out=f"{scratch}/a"))
    b = rows_of(LB.annual_close(spark, sf0001, seed=2, out=f"{scratch}/b"))
    assert a == b


def test_monthly_replay_bills_from_the_previous_months_book(spark, sf0001, scratch):
    bills = LB.monthly_lease_replay(spark, sf0001, out=f"{scratch}/replay")
    months = {r.data_emissao for r in bills.select("data_emissao").distinct().collect()}
    assert months <= {dt.date(2025, m, 1) for m in range(1, 13)}
    # Lease ids are unique in these tables, so each lease is billed at most once a month.
    assert bills.groupBy("id_referencia", "data_emissao").count().where("count > 1").count() == 0
    book = spark.read.parquet(f"{scratch}/replay/contrato_locacao")
    # A lease cancelled during the year is not billed after the month its cancellation took effect.
    cancelled = book.where(clean_enum("status") == "cancelado").select("id_contrato", "data_fim")
    late = bills.join(cancelled, bills.id_referencia == cancelled.id_contrato) \
        .where(F.col("data_emissao") > F.col("data_fim"))
    assert late.count() == 0


def test_monthly_replay_matches_a_brute_force_replay(spark, sf0001, scratch):
    from decimal import ROUND_HALF_UP

    import pandas as pd

    def clean(s):
        return s.strip().lower() if isinstance(s, str) else s

    leases = pd.read_parquet(f"{sf0001}/contrato_locacao.parquet")
    renewals = pd.read_parquet(f"{sf0001}/renovacao_contrato.parquet")
    cancels = pd.read_parquet(f"{sf0001}/cancelamento_contrato.parquet")
    book = {r.id_contrato: dict(r._asdict()) for r in leases.itertuples(index=False)}
    want = set()
    for month in range(1, 13):
        m = dt.date(2025, month, 1)
        nxt = dt.date(2025 + month // 12, month % 12 + 1, 1)
        last = nxt - dt.timedelta(days=1)
        ren = renewals[(renewals.data_renovacao >= m) & (renewals.data_renovacao < nxt)]
        for k, grp in ren.groupby("id_contrato"):
            if k in book and grp.nova_data_fim.notna().any():
                book[k]["data_fim"] = grp.nova_data_fim.max()
        can = cancels[(cancels.data_efetiva >= m) & (cancels.data_efetiva < nxt)]
        for k, grp in can.groupby("id_contrato"):
            lease = book.get(k)
            if lease and clean(lease["status"]) == "ativo":
                lease["status"] = "cancelado"
                lease["data_fim"] = min(lease["data_fim"], grp.data_efetiva.min())
        for k, lease in book.items():
            if clean(lease["status"]) in ("ativo", "cancelado") and lease["data_inicio"] <= last \
                    and lease["data_fim"] >= m and lease["valor_aluguel"] is not None:
                fee = (lease["valor_aluguel"] * lease["taxa_administracao"]).quantize(D("0.01"), ROUND_HALF_UP)
                want.add((k, m, fee))
    got = {(r.id_referencia, r.data_emissao, r.valor)
           for r in LB.monthly_lease_replay(spark, sf0001, out=f"{scratch}/replay").collect()}
    assert got == want
