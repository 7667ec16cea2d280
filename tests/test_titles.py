"""Title, renewal and vacancy jobs against plain SQL, and the laws their results keep."""

import datetime as dt
from decimal import Decimal

import pytest

from rentledger.functions.dates import Horizon
from rentledger.operators import leases as L
from rentledger.operators import titles as T
from rentledger.plans import titles as P
from rentledger.schemas import TABLES
from support import assert_same, duck, duck_rows, rows_of

JOBS = [
    (P.consolidate_titles, P.CONSOLIDATED_TITLES_SQL),
    (P.spend_by_supplier, P.SPEND_BY_SUPPLIER_SQL),
    (P.title_balances, P.TITLE_BALANCES_SQL),
    (P.agent_renewals, P.AGENT_RENEWALS_SQL),
    (P.vacancy_periods, P.VACANCY_PERIODS_SQL),
    (P.access_layouts, P.ACCESS_LAYOUTS_SQL),
    (P.tenant_statements, P.TENANT_STATEMENTS_SQL),
    (P.cash_forecast, P.cash_forecast_sql()),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_equals_sql(spark, odd, job, sql):
    assert_same(rows_of(job(spark, odd)), duck_rows(duck(odd), sql))


def test_audit_names_missing_undue_and_wrong_amounts(spark):
    day, d = dt.date(2025, 3, 1), Decimal
    accounts = spark.createDataFrame([(1, "3.1.01", "", "receita", ""), (2, "3.1.02", "", "receita", "")],
                                     TABLES["plano_contas"])
    lease = lambda k: (k, 5, 6, 7, day, dt.date(2025, 3, 31), d("1000.00"), d("0.1000"), "ativo", None)
    title = lambda k, ref, v, origin="aluguel": (k, 1, origin, ref, day, day, None, d(v), "pago", 5, 6)
    leases = spark.createDataFrame([lease(k) for k in (1, 2, 3)], TABLES["contrato_locacao"])
    # The sale is of the month before the horizon; only its second half falls inside.
    sales = spark.createDataFrame([(1, 6, 5, 7, dt.date(2025, 2, 28), d("1000.00"), d("0.0500"), None)], TABLES["venda_imovel"])
    posted = spark.createDataFrame([title(1, 1, "100.00", " Aluguel "), title(1, 1, "100.00", " Aluguel "),
                                    title(2, 2, "90.00"), title(3, None, "5.00")], TABLES["conta_receber"])
    from rentledger.operators.titles import audit_billing
    found = {(r.origem, r.id_referencia): (r.esperado, r.lancado, r.titulos, r.situacao)
             for r in audit_billing(leases, sales, posted, accounts, (day, dt.date(2025, 3, 31))).collect()}
    assert found == {
        ("aluguel", 2): (d("100.00"), d("90.00"), 1, "divergente"),
        ("aluguel", 3): (d("100.00"), d("0.00"), 0, "faltante"),
        ("aluguel", None): (d("0.00"), d("5.00"), 1, "indevido"),
        ("comissao_venda", 1): (d("25.00"), d("0.00"), 0, "faltante"),
    }


def test_vacancies_join_touching_and_nested_leases(spark):
    day = lambda m, n: dt.date(2025, m, n)
    lease = lambda a, b: (1, 5, 1, 7, a, b, None, None, "ativo", None)
    leases = spark.createDataFrame([lease(day(1, 5), day(1, 20)), lease(day(1, 8), day(1, 9)), lease(day(1, 21), day(1, 25)),
                                    lease(day(1, 30), day(1, 28))], TABLES["contrato_locacao"])
    homes = spark.createDataFrame([(1, "casa", None, None, "alugado", None), (2, "casa", None, None, "disponivel", None),
                                   (3, "casa", None, None, " Vendido", None)], TABLES["imovel"])
    rows = L.vacancy_periods(homes, leases, (day(1, 1), day(1, 31))).orderBy("id_imovel", "inicio").collect()
    assert [(r.id_imovel, r.inicio.day, r.fim.day, r.dias) for r in rows] == [(1, 1, 4, 4), (1, 26, 31, 6), (2, 1, 31, 31)]


def _receivable(k, value, issued, due, paid=None, status="aberto", person=5, origin="aluguel"):
    return (k, 1, origin, 9, issued, due, paid, Decimal(value), status, person, 6)


def test_statement_of_a_tenant_by_hand(spark):
    """Made-up titles: two on one day, one paid before it was issued, one cancelled, one without a tenant."""
    day = lambda m, n: dt.date(2025, m, n)
    rows = [_receivable(2, "10.00", day(1, 1), day(1, 6), day(1, 9)), _receivable(1, "5.00", day(1, 1), day(1, 6)),
            _receivable(3, "-2.00", day(2, 1), day(2, 6), day(1, 1)), _receivable(4, "7.00", day(2, 1), day(2, 6), status=" Cancelado"),
            _receivable(5, "8.00", day(2, 1), day(2, 6), person=None), _receivable(6, "1.00", day(3, 1), day(3, 6), person=8)]
    found = T.tenant_statements(spark.createDataFrame(rows, TABLES["conta_receber"])).orderBy("id_pessoa", "data", "movimento", "id_titulo").collect()
    assert [(r.id_pessoa, r.id_titulo, r.movimento, r.data, str(r.valor), str(r.saldo)) for r in found] == [
        (5, 1, "emissao", day(1, 1), "5.00", "5.00"), (5, 2, "emissao", day(1, 1), "10.00", "15.00"),
        (5, 3, "pagamento", day(1, 1), "2.00", "17.00"), (5, 2, "pagamento", day(1, 9), "-10.00", "7.00"),
        (5, 3, "emissao", day(2, 1), "-2.00", "5.00"), (8, 6, "emissao", day(3, 1), "1.00", "1.00")]


def test_forecast_of_two_months_by_hand(spark):
    """One lease of 100.00 a month, fixed costs of 40,200.00, and open titles before, in and after the horizon."""
    day, d = lambda m, n: dt.date(2026, m, n), Decimal
    from rentledger.sources.tables import chart_of_accounts
    lease = (9, 5, 6, 7, day(1, 1), day(7, 20), d("1000.00"), d("0.1000"), "ativo", None)
    ar = [_receivable(1, "30.00", day(1, 1), day(1, 6)), _receivable(2, "4.00", day(7, 1), day(8, 6)),
          _receivable(3, "500.00", day(7, 1), day(9, 6)), _receivable(4, "600.00", day(1, 1), day(7, 6), day(6, 30), "pago"),
          _receivable(5, "1.00", day(1, 1), day(7, 6), day(7, 1), "pago")]
    ap = [(1, 3, "despesa_fixa", "x", day(1, 1), day(7, 5), None, d("2.50"), "aberto", None)]
    found = T.cash_forecast(spark.createDataFrame(ar, TABLES["conta_receber"]), spark.createDataFrame(ap, TABLES["conta_pagar"]),
                            spark.createDataFrame([lease], TABLES["contrato_locacao"]), chart_of_accounts(spark),
                            Horizon(day(7, 1), day(8, 31))).orderBy("mes").collect()
    assert [tuple(map(str, r)) for r in found] == [
        ("2026-07-01", "31.00", "100.00", "2.50", "40208.00", "-40079.50"),
        ("2026-08-01", "4.00", "0.00", "0.00", "40200.00", "-80275.50")]
