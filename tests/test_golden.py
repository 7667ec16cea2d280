"""A quarter worked by hand: 2025-01-01 to 2025-03-31, default schedule and tax rate, no late payments.

All rows below are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from rentledger.functions.dates import Horizon
from rentledger.operators import leases as LS
from rentledger.operators import ledger as L
from rentledger.schemas import TABLES
from rentledger.sources.tables import chart_of_accounts

Q1 = Horizon(dt.date(2025, 1, 1), dt.date(2025, 3, 31))
TS = dt.datetime(2024, 12, 1, 9, 0, 0)
d = dt.date.fromisoformat

LEASES = [
    (1, 101, 1, 201, d("2024-11-15"), d("2025-02-01"), D("2000.00"), D("0.1000"), "ativo", TS),
    (2, 102, 2, 201, d("2025-01-31"), d("2026-01-30"), D("1234.50"), D("0.0900"), "ativo", TS),
    (3, 103, 1, 202, d("2024-10-01"), d("2025-01-05"), D("3000.00"), D("0.0800"), "cancelado", TS),
    (4, 104, 3, 202, d("2024-06-01"), d("2025-05-31"), D("1500.00"), D("0.1200"), "encerrado", TS),
    (5, 105, 4, 201, d("2025-04-01"), d("2026-03-31"), D("1800.00"), D("0.1000"), "ativo", TS),
]
SALES = [
    (1, 2, 106, 201, d("2025-01-31"), D("300000.20"), D("0.0500"), TS),
    (2, 5, 107, 202, d("2025-03-10"), D("500000.00"), D("0.0400"), TS),
    (3, 6, 108, 201, d("2024-12-20"), D("400000.00"), D("0.0600"), TS),
]
SPEND = [
    (1, d("2025-01-01"), "busca", D("2000.00"), TS),
    (2, d("2025-02-01"), "busca", D("3000.00"), TS),
    (3, d("2025-03-01"), "busca", D("1500.00"), TS),
]
PROPERTIES = [(i, "casa", D("100000.00"), D("1000.00"), "disponivel", TS) for i in range(1, 7)]

STATEMENT = [
    (d("2025-01-01"), D("8051.12"), D("42844.09"), D("-34792.97")),
    (d("2025-02-01"), D("7811.12"), D("43824.89"), D("-36013.77")),
    (d("2025-03-01"), D("10111.11"), D("42508.89"), D("-32397.78")),
    (d("2025-04-01"), D("10000.00"), D("0.00"), D("10000.00")),
]


def frame(spark, table, rows):
    return spark.createDataFrame(rows, TABLES[table])


@pytest.fixture()
def golden(spark):
    return {
        "leases": frame(spark, "contrato_locacao", LEASES),
        "sales": frame(spark, "venda_imovel", SALES),
        "spend": frame(spark, "gasto_marketing", SPEND),
        "properties": frame(spark, "imovel", PROPERTIES),
        "accounts": chart_of_accounts(spark),
    }


def statement_of(spark, scratch, accounts, extra_ap=None):
    ar = spark.read.parquet(f"{scratch}/conta_receber")
    ap = spark.read.parquet(f"{scratch}/conta_pagar")
    if extra_ap is not None:
        ap = ap.unionByName(extra_ap)
    return [tuple(r) for r in L.income_statement(L.ledger(ar, ap, accounts)).collect()]


def test_renewal_extends_lease_once(spark, golden):
    picked = LS.select_renewals(golden["leases"], Q1, seed=7)
    got = sorted((r.mes, r.id_contrato, r.nova_data_fim) for r in picked.collect())
    assert got == [(d("2025-01-01"), 1, d("2026-02-01")), (d("2025-02-01"), 1, d("2026-02-01"))]
    assert all(r.mes <= r.data_renovacao <= r.mes + dt.timedelta(days=7) for r in picked.collect())
    renewed = LS.apply_renewals(golden["leases"], picked.select("id_contrato", "nova_data_fim"))
    assert renewed.count() == 5
    assert renewed.where("id_contrato = 1").first().data_fim == d("2026-02-01")


def test_property_status(spark, golden):
    st = LS.property_status(golden["properties"], golden["leases"], golden["sales"], Q1)
    got = {r.id_imovel: r.status for r in st.collect()}
    assert got == {1: "disponivel", 2: "vendido", 3: "disponivel", 4: "alugado", 5: "vendido", 6: "vendido"}
