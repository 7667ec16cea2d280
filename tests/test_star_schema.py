"""The published star schema, the staging models and the mart, with rows worked out by hand (made up for the test)."""

import datetime as dt
import os
from decimal import Decimal as D

from rentledger.plans import reports as R
from rentledger.schemas import TABLES
from rentledger.sources.tables import chart_of_accounts
from rentledger.sources.versions import read_published
from support import assert_same, duck, duck_rows, rows_of

JAN, FEB = dt.date(2025, 1, 10), dt.date(2025, 2, 3)


def write_books(spark, root):
    """Four receivables and one payable; one row occurs twice and one person is unknown."""
    ar = lambda k, value, day, person, place: (k, 1, "aluguel", 1, day, day, None, D(value), "aberto ", person, place)
    tables = {
        "plano_contas": chart_of_accounts(spark).collect(),
        "pessoa": [(5, "Ana", " Cliente", None), (6, "Rui", "sócio", None)],
        "imovel": [(7, "casa", None, None, "alugado", None)],
        "contrato_locacao": [(1, 5, 7, 6, JAN, FEB, D("9.00"), D("0.1000"), "ativo ", None)],
        "conta_receber": [ar(1, "10.00", JAN, 5, 7), ar(1, "10.00", JAN, 5, 7), ar(2, "3.00", FEB, 6, None), ar(3, "1.00", FEB, 99, 98)],
        "conta_pagar": [(1, 3, "despesa_fixa", "x", FEB, FEB, None, D("4.00"), "pago", True)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return tables


def test_star_schema_staging_and_mart_by_hand(spark, scratch):
    tables = write_books(spark, f"{scratch}/erp")
    root, out = f"{scratch}/erp", f"{scratch}/star"
    found = R.publish_star_schema(spark, root, out).collect()
    jan, feb = JAN.replace(day=1), FEB.replace(day=1)
    assert sorted(map(tuple, found)) == [
        (jan, "3.1.01", "cliente", "casa", 2, D("20.00")), (feb, "3.1.01", "desconhecido", "desconhecido", 1, D("1.00")),
        (feb, "3.1.01", "desconhecido", "nenhum", 1, D("3.00")), (feb, "4.1.01", "nenhum", "nenhum", 1, D("-4.00"))]
    fact = read_published(spark, out, "fato")
    for dimension, key in (("dim_mes", "mes"), ("dim_conta", "codigo"), ("dim_pessoa", "id_pessoa"), ("dim_imovel", "id_imovel")):
        assert fact.join(read_published(spark, out, dimension), key).count() == fact.count() == 5
    assert [tuple(r) for r in R.mart_dre_mensal(spark, root).orderBy("mes").collect()] == [
        (jan, D("20.00"), D("0.00"), D("20.00")), (feb, D("4.00"), D("4.00"), D("0.00"))]
    for job, name in ((R.stg_contrato_locacao, "contrato_locacao"), (R.stg_conta_receber, "conta_receber"), (R.stg_conta_pagar, "conta_pagar")):
        staged = job(spark, root)
        assert sorted(map(tuple, staged.collect()), key=str) == sorted(tables[name], key=str) and staged.schema == TABLES[name]


def test_star_schema_equals_sql(spark, odd):
    assert_same(rows_of(R.publish_star_schema(spark, odd)), duck_rows(duck(odd), R.STAR_SCHEMA_SQL))
