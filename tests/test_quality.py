"""Checks find planted violations, pass clean rows, and the load splits rows without losing any.

The rows below are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from rentledger.operators import quality as Q
from rentledger.plans import quality as PQ
from rentledger.schemas import ERP_TABLES, TABLES
from rentledger.sources.tables import chart_of_accounts
from support import plan_text

TS = dt.datetime(2025, 1, 1)
d = dt.date.fromisoformat


@pytest.fixture()
def planted(spark):
    def f(t, rows):
        return spark.createDataFrame(rows, TABLES[t])

    return {
        "plano_contas": chart_of_accounts(spark),
        "pessoa": f("pessoa", [(1, "Ana", "cliente", TS), (2, None, "Consultor", TS), (2, "Bia", "socio", TS),
                               (3, "Caio", "fornecedor", TS)]),
        "imovel": f("imovel", [(10, "casa", D("1.00"), D("0.00"), "disponível", TS),
                               (11, "terreno", None, D("900.00"), "alugado", TS)]),
        "contrato_locacao": f("contrato_locacao", [
            (100, 1, 10, 2, d("2025-01-01"), d("2025-01-01"), D("900.00"), D("1.5000"), "ativo ", TS),
            (101, 1, 99, 77, d("2025-01-01"), d("2025-12-31"), D("900.00"), D("0.1000"), "ativo", TS)]),
        "renovacao_contrato": f("renovacao_contrato", [(1, 555, d("2025-05-01"), d("2025-04-01"), TS)]),
        "venda_imovel": f("venda_imovel", [(1, 10, 1, 2, d("2025-02-01"), D("5.00"), D("0.0500"), TS)]),
        "conta_receber": f("conta_receber", [
            (1, 1, "aluguel", 100, d("2025-01-01"), d("2024-12-31"), None, D("-1.00"), "pago", 1, 10),
            (1, 1, "aluguel", 100, d("2025-01-01"), d("2024-12-31"), None, D("-1.00"), "pago", 1, 10),
            (2, 99, "Aluguel", None, d("2025-01-01"), d("2025-01-06"), None, D("5.00"), "quitado", 404, None)]),
        "conta_pagar": f("conta_pagar", [
            (1, 3, "despesa_fixa", "x", d("2025-01-01"), d("2025-01-05"), None, D("1.00"), "aberto", None)]),
    }


def test_each_check_finds_its_planted_rows(spark, planted):
    nn = {(r.tabela, r.coluna, r.id) for r in Q.check_not_null(planted).collect()}
    assert nn == {("pessoa", "nome", 2), ("imovel", "valor_venda", 11), ("conta_pagar", "recorrente", 1)}
    uq = {(r.tabela, r.coluna, r.valor, r.ocorrencias) for r in Q.check_unique(planted).collect()}
    assert uq == {("pessoa", "id_pessoa", "2", 2), ("conta_receber", "id_titulo", "1", 2)}
    av = {(r.tabela, r.coluna, r.valor, r.linhas) for r in Q.check_accepted_values(planted).collect()}
    assert av == {("pessoa", "tipo", "Consultor", 1), ("pessoa", "tipo", "fornecedor", 1),
                  ("imovel", "tipo", "terreno", 1), ("imovel", "status", "disponível", 1),
                  ("contrato_locacao", "status", "ativo ", 1), ("conta_receber", "origem", "Aluguel", 1),
                  ("conta_receber", "status", "quitado", 1)}
    rg = {(r.tabela, r.coluna, r.id) for r in Q.check_range(planted).collect()}
    assert rg == {("imovel", "valor_aluguel", 10), ("contrato_locacao", "taxa_administracao", 100)} | {
        ("conta_receber", "valor", 1)}
    assert Q.check_range(planted).where("tabela = 'conta_receber'").count() == 2
    do = {(r.tabela, r.id) for r in Q.check_date_order(planted).collect()}
    assert do == {("contrato_locacao", 100), ("renovacao_contrato", 1), ("conta_receber", 1)}
    fk = sorted((r.tabela, r.coluna, r.id, r.valor) for r in Q.check_foreign_keys(planted).collect())
    assert fk == sorted([("contrato_locacao", "id_imovel", 101, 99), ("contrato_locacao", "id_consultor", 101, 77),
                         ("renovacao_contrato", "id_contrato", 1, 555), ("conta_receber", "id_conta", 2, 99),
                         ("conta_receber", "id_pessoa", 2, 404)])


def test_clean_tables_pass_every_check(spark, planted):
    clean = {t: df.limit(0) for t, df in planted.items()}
    clean["plano_contas"] = planted["plano_contas"]
    counts = Q.suite_counts(clean)
    assert counts.where("violacoes > 0").count() == 0
    assert counts.count() == len(Q.rules())


def test_suite_reports_and_can_fail(spark, planted, scratch):
    counts = Q.suite_counts(planted)
    got = {(r.verificacao, r.tabela, r.coluna): r.violacoes for r in counts.collect()}
    assert got[("check_date_order", "conta_receber", "data_emissao,data_vencimento")] == 2
    assert got[("check_unique", "pessoa", "id_pessoa")] == 1
    assert got[("check_accepted_values", "pessoa", "tipo")] == 2
    with pytest.raises(Q.DataQualityError):
        Q.raise_on_violations(counts)


def test_suite_scans_a_table_once_for_row_rules_and_keeps_the_rows(spark, odd, scratch):
    """The largest table is read once for its row rules and once for its unique key."""
    tables = PQ.erp_tables(spark, odd)
    scans = [plan_text(df, "simple").count("conta_receber.parquet") for df in (Q.observed_findings(tables)[0], Q.check_unique(tables))]
    assert scans == [1, 1]
    counts = {(r.verificacao, r.tabela, r.coluna): r.violacoes for r in PQ.data_quality_suite(spark, odd, scratch).collect()}
    stored = spark.read.parquet(f"{scratch}/linhas").groupBy("verificacao", "tabela", "coluna").count().collect()
    assert {tuple(r)[:3]: r["count"] for r in stored} == {k: n for k, n in counts.items() if n and k[0] in Q.ROW_CHECKS}
    assert spark.read.parquet(f"{scratch}/check_foreign_keys").count() == sum(n for k, n in counts.items() if k[0] == "check_foreign_keys")


def test_load_splits_rows_without_loss(spark, odd, scratch):
    counts = {r.tabela: r for r in PQ.load_erp_tables(spark, odd, scratch).collect()}
    assert set(counts) == set(ERP_TABLES)
    for t, r in counts.items():
        stored = spark.read.parquet(f"{odd}/{t}.parquet").count()
        assert r.lidas == stored == r.gravadas + r.quarentena
    good = {t: spark.read.schema(TABLES[t]).parquet(f"{scratch}/{t}") for t in ERP_TABLES}
    assert Q.check_not_null(good).count() == 0
    assert Q.check_range(good).count() == 0
    assert Q.check_date_order(good).count() == 0
    assert Q.check_accepted_values(good).count() == 0
    assert good["contrato_locacao"].where(F.col("status") != F.lower(F.trim("status"))).count() == 0


def test_load_rerun_replaces_outputs(spark, sf0001, scratch):
    first = sorted(PQ.load_erp_tables(spark, sf0001, scratch).collect())
    second = sorted(PQ.load_erp_tables(spark, sf0001, scratch).collect())
    assert first == second
    assert spark.read.parquet(f"{scratch}/conta_receber").count() == first[1].gravadas
