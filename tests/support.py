"""Shared helpers for the tests: data folders, DuckDB statements and result comparison."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb

TABLE_NAMES = [
    "plano_contas", "pessoa", "imovel", "contrato_locacao", "renovacao_contrato", "fechamento_renovacao", "venda_imovel",
    "conta_receber", "conta_pagar", "pedido_locacao", "pedido_venda", "cancelamento_contrato",
    "gasto_marketing", "orders", "lineitem", "customer", "supplier", "part",
]


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``root`` registered as a view under its name."""
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, Decimal):
        return (2, f"{v:.6f}")
    if isinstance(v, float):
        return (2, f"{Decimal(v):.6f}") if abs(v) < 1e15 else (2, repr(v))
    if isinstance(v, int):
        return (2, f"{Decimal(v):.6f}")
    if isinstance(v, dt.datetime):
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def normal(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _records(con, table: str) -> list[dict]:
    found = con.execute(f"SELECT * FROM {table}")
    names = [c[0] for c in found.description]
    return [dict(zip(names, r)) for r in found.fetchall()]


def ledger_by_hand(con, receivables: str = "conta_receber", payables: str = "conta_pagar") -> list[tuple]:
    """The signed ledger, one title at a time."""
    accounts = defaultdict(list)
    for a in _records(con, "plano_contas"):
        accounts[a["id_conta"]].append((a["tipo"], a["categoria"], a["codigo"], a["descricao"]))
    accounts.pop(None, None)
    return [(t["data_emissao"], t.get("data_pagamento"), None if t["valor"] is None else sign * t["valor"] + 0, *account, side,
             t["origem"], t.get("id_pessoa"), t.get("id_imovel"))
            for side, sign, table in (("AR", 1, receivables), ("AP", -1, payables))
            for t in _records(con, table) for account in accounts.get(t["id_conta"], [])]


def statement_by_hand(ledger: list[tuple], settled: bool = False) -> list[tuple]:
    """(month, revenue, expenses, net result) by issue month, or by month of settlement."""
    months = defaultdict(lambda: [Decimal(0)] * 3)
    for issued, paid, amount, kind, *_ in ledger:
        day = paid if settled else issued
        if settled and day is None:
            continue
        sums, amount = months[day and day.replace(day=1)], amount or 0
        months[day and day.replace(day=1)] = [sums[0] + amount * (kind == "receita"), sums[1] - amount * (kind == "despesa"),
                                              sums[2] + amount]
    return [(m, *months[m]) for m in sorted(months, key=lambda m: (m is None, m))]


def revenue_by_hand(ledger: list[tuple], months: list[dt.date]) -> list[tuple]:
    """(month, total of the receivables on revenue accounts issued in it)."""
    return [(m, sum((r[2] or 0 for r in ledger if r[7] == "AR" and r[3] == "receita" and r[0] and r[0].replace(day=1) == m),
                    Decimal(0))) for m in months]


def tax_by_hand(con, ledger: list[tuple], months: list[dt.date]) -> list[tuple]:
    """The tax payables on each month's revenue: 8%, due after 20 days."""
    account = con.execute("SELECT id_conta FROM plano_contas WHERE codigo = '4.9.01'").fetchone()[0]
    taxes = [(m, (total * Decimal("0.08")).quantize(Decimal("0.01"), ROUND_HALF_UP)) for m, total in revenue_by_hand(ledger, months)]
    return [(account, "imposto", "Impostos", m, m + dt.timedelta(20), m + dt.timedelta(20), tax, "pago", False)
            for m, tax in taxes if tax > 0]


def assert_same(spark_rows: list[tuple], oracle_rows: list[tuple], ordered: bool = False):
    a = spark_rows if ordered else sorted(spark_rows)
    b = oracle_rows if ordered else sorted(oracle_rows)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs:\n  spark : {x}\n  oracle: {y}"


def plan_text(df, mode: str = "formatted") -> str:
    """The text ``df.explain(mode)`` prints."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
