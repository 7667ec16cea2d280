"""Ledger, statements and charts against totals added up by hand, title by title."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from rentledger.plans import reports as R
from support import (assert_same, duck, ledger_by_hand, normal, rows_of, statement_by_hand,
                     )


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_ledger_and_statements(spark, root):
    titles = ledger_by_hand(duck(root))
    statement = statement_by_hand(titles)
    assert_same(rows_of(R.ledger(spark, root)), normal(titles))
    assert_same(rows_of(R.monthly_income_statement(spark, root)), normal(statement), ordered=True)
    assert_same(rows_of(R.cash_statement_by_month(spark, root)), normal(statement_by_hand(titles, settled=True)), ordered=True)
    assert_same(rows_of(R.kpi_monthly_revenue(spark, root)), normal((m, r) for m, r, _, _ in statement))
    assert_same(rows_of(R.kpi_monthly_expenses(spark, root)), normal((m, e) for m, _, e, _ in statement))
    assert_same(rows_of(R.kpi_net_profit(spark, root)), normal((m, n) for m, _, _, n in statement))
    measures = ("receita", "despesa", "resultado_liquido")
    assert_same(rows_of(R.kpi_financial_evolution(spark, root)),
                normal((m, name, v) for m, *values in statement for name, v in zip(measures, values)))


def test_statement_by_account(spark, root):
    amount, titles = Counter(), Counter()
    for issued, _, value, kind, category, code, *_ in ledger_by_hand(duck(root)):
        key = issued and issued.replace(day=1), code, kind, category
        amount[key] += value or 0
        titles[key] += 1
    assert_same(rows_of(R.statement_by_account(spark, root)), normal((*k, amount[k], titles[k]) for k in titles))


def test_reconciliation_counts_every_title(spark, root):
    titles = ledger_by_hand(duck(root))
    sides, totals = Counter(t[7] for t in titles), [sum(c) for c in list(zip(*statement_by_hand(titles)))[1:]]
    assert_same(rows_of(R.reconcile_ledger(spark, root)), normal([(sides["AR"], sides["AP"], len(titles), *totals, True)]))


def test_a_false_reconciliation_is_an_error(spark):
    with pytest.raises(R.ReconciliationError):
        R.assert_reconciled(spark.sql("SELECT 3L AS linhas_razao, false AS ok"))


def test_ledger_of_four_titles(spark, scratch):
    """Sides, signs, months and unknown accounts, worked out by hand on made-up titles."""
    from rentledger.schemas import TABLES
    d = dt.date
    tables = {
        "plano_contas": [(1, "3.1.01", "a", "receita", "operacional"), (2, "4.1.01", "b", "despesa", "fixa")],
        "conta_receber": [(1, 1, "aluguel", 9, d(2025, 1, 31), d(2025, 2, 5), d(2025, 2, 7), Decimal("100.10"), "pago", 5, 6),
                          (2, 7, "aluguel", 9, d(2025, 1, 31), d(2025, 2, 5), None, Decimal("50.00"), "aberto", 5, 6)],
        "conta_pagar": [(1, 2, "despesa_fixa", "x", d(2025, 1, 1), d(2025, 1, 5), None, Decimal("30.05"), "aberto", True),
                        (2, 1, "despesa_fixa", "x", d(2025, 2, 1), d(2025, 2, 5), d(2025, 2, 5), Decimal("0.10"), "pago", True)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    D = Decimal
    assert [tuple(r) for r in R.monthly_income_statement(spark, scratch).collect()] == [
        (d(2025, 1, 1), D("100.10"), D("30.05"), D("70.05")), (d(2025, 2, 1), D("-0.10"), D("0.00"), D("-0.10"))]
    assert [tuple(r) for r in R.cash_statement_by_month(spark, scratch).collect()] == [
        (d(2025, 2, 1), D("100.00"), D("0.00"), D("100.00"))]
