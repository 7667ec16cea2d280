"""Scalar-function jobs against SQL and hand-checked values."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from rentledger.plans import scalar as S
from rentledger.schemas import TABLES
from support import assert_same, duck, duck_rows, rows_of


def test_date_conditional_and_random_match_sql(spark, odd):
    con = duck(odd)
    assert_same(rows_of(S.date_functions(spark, odd)), duck_rows(con, S.DATE_FUNCTIONS_SQL))
    assert_same(rows_of(S.conditional_functions(spark, odd)), duck_rows(con, S.CONDITIONAL_FUNCTIONS_SQL))
    got = {r.id_contrato: (r.sorteio, r.atrasado) for r in S.random_functions(spark, odd).collect()}
    want = {k: (u, late) for k, u, _, late in con.execute(S.random_functions_sql()).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(got[k][0] - want[k][0]) < 1e-12 and got[k][1] == want[k][1] for k in got)


def test_math_and_text_match_sql(spark, odd):
    con = duck(odd)
    assert_same(rows_of(S.math_functions(spark, odd)), duck_rows(con, S.math_functions_sql()))
    assert_same(rows_of(S.string_array_cast_functions(spark, odd)), duck_rows(con, S.STRING_ARRAY_CAST_SQL))


def test_calendar_edge_cases(spark):
    # Made-up lease dates at month ends.
    rows = [(1, dt.date(2025, 1, 31)), (2, dt.date(2024, 2, 29)), (3, dt.date(2025, 2, 28))]
    df = spark.createDataFrame(rows, "k long, d date")
    got = {r.k: (r.m1, r.y1) for r in df.select("k", F.add_months("d", 1).alias("m1"),
                                                  F.add_months("d", 12).alias("y1")).collect()}
    assert got == {1: (dt.date(2025, 2, 28), dt.date(2026, 1, 31)), 2: (dt.date(2024, 3, 29), dt.date(2025, 2, 28)),
                   3: (dt.date(2025, 3, 28), dt.date(2026, 2, 28))}


def test_money_rounds_half_away_from_zero(spark, scratch):
    # A made-up lease whose fee is exactly 111.105.
    row = (1, 1, 1, 1, dt.date(2025, 1, 1), dt.date(2025, 12, 31), D("1234.50"), D("0.0900"), "ativo",
           dt.datetime(2025, 1, 1))
    spark.createDataFrame([row], TABLES["contrato_locacao"]).write.parquet(f"{scratch}/contrato_locacao.parquet")
    r = S.math_functions(spark, scratch).first()
    assert r.taxa == D("111.11") and r.aluguel_negativo == D("-1234.50") and 0 <= r.dias <= 7


def test_labels_and_positions(spark, odd):
    rows = S.string_array_cast_functions(spark, odd).collect()
    assert all(r.rotulo == f"Imovel {r.id_imovel}" for r in rows)
    assert all(r.tipo_por_posicao == S.PROPERTY_TYPES[r.id_imovel % 3] for r in rows)
