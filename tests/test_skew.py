"""Hot keys: one tenant, one property and one agent each hold a third of their table's rows.

The skewed tables are derived from the sf0.01 tables for the test; results must match
plain SQL, and the large child tables must reach their checks without a shuffle by key.
"""

import os

import pytest
from pyspark.sql import functions as F

from rentledger.operators.joins import BROADCAST_MAX_ROWS
from rentledger.operators.star import NONE, UNKNOWN, fact_table
from rentledger.plans import analytics as A
from rentledger.plans import lease_book as LB
from rentledger.plans import quality as Q
from rentledger.streaming.receivable_checks import first_broken_rule
from support import TABLE_NAMES, assert_same, duck, duck_rows, plan_text, rows_of


@pytest.fixture(scope="module")
def skewed(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("skewed"))
    hot = F.col("id_titulo") % 3 == 0
    for t in TABLE_NAMES:
        src = os.path.join(sf001, f"{t}.parquet")
        if not os.path.exists(src):
            continue
        df = spark.read.parquet(src)
        if t == "conta_receber":
            df = df.withColumn("id_pessoa", F.when(hot, F.lit(16)).otherwise(F.col("id_pessoa"))) \
                   .withColumn("id_imovel", F.when(hot, F.lit(999999)).otherwise(F.col("id_imovel")))
        elif t == "pedido_locacao":
            df = df.withColumn("id_imovel", F.when(F.col("id_pedido") % 3 == 0, F.lit(1))
                               .otherwise(F.col("id_imovel")))
        elif t == "contrato_locacao":
            df = df.withColumn("id_consultor", F.when(F.col("id_contrato") % 3 == 0, F.lit(1))
                               .otherwise(F.col("id_consultor")))
        df.write.parquet(os.path.join(out, f"{t}.parquet"))
    return out


def test_foreign_keys_with_a_hot_orphan(spark, skewed):
    got = Q.check_foreign_keys(spark, skewed)
    assert_same(rows_of(got), duck_rows(duck(skewed), Q.check_foreign_keys_sql()))
    plan = plan_text(got, "simple")
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_revenue_by_hot_property(spark, skewed):
    assert_same(rows_of(A.revenue_by_property_month(spark, skewed)),
                duck_rows(duck(skewed), A.REVENUE_BY_PROPERTY_MONTH_SQL))
    assert "partial_sum" in plan_text(A.revenue_by_property_month(spark, skewed), "simple")


def test_hot_property_requests(spark, skewed):
    assert_same(rows_of(LB.open_leases(spark, skewed)), duck_rows(duck(skewed), LB.open_leases_sql()))


def test_suite_counts_with_hot_keys(spark, skewed, tmp_path):
    got = Q.data_quality_suite(spark, skewed, out=str(tmp_path / "dq"))
    assert_same(rows_of(got), duck_rows(duck(skewed), Q.data_quality_suite_sql()))


@pytest.fixture
def many_people(spark):
    """More people than a broadcast takes, and no broadcast that Spark picks by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark.range(BROADCAST_MAX_ROWS + 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_receivables_are_not_shuffled_to_find_their_parents(spark, many_people):
    """Person 7 holds most rows, which would fill one task (rows made up for the test)."""
    rows = spark.range(1000).selectExpr(
        "id AS id_titulo", "CAST(1 AS DECIMAL(14,2)) AS valor", "DATE'2024-01-01' AS data_vencimento",
        "DATE'2024-01-01' AS data_emissao", "'aluguel' AS origem", "'pago' AS status", "1L AS id_conta",
        "IF(id < 3, -id - 5, IF(id = 3, NULL, 7)) AS id_pessoa", "2L AS id_imovel")
    judged = first_broken_rule(rows, {c: many_people.select(F.col("id").alias(c)) for c in ("id_conta", "id_pessoa", "id_imovel")})
    assert "hashpartitioning" not in plan_text(judged)
    assert [(r.id_titulo, r.regra) for r in judged.where("regra IS NOT NULL").orderBy("id_titulo").collect()] == [
        (k, "id_pessoa") for k in range(3)]


def test_ledger_rows_are_not_shuffled_to_find_their_dimensions(spark, many_people):
    """Unknown and missing people get their own rows of the dimension (rows made up for the test)."""
    ledger = spark.range(100).selectExpr(
        "DATE'2024-01-05' AS data_lancamento", "DATE'2024-01-05' AS data_baixa", "'1' AS codigo", "'AR' AS origem_sistema",
        "'aluguel' AS origem_negocio", "1.00 AS valor", "CASE id WHEN 0 THEN -9 WHEN 1 THEN NULL ELSE 7 END AS id_pessoa", "2L AS id_imovel")
    people, places = (many_people.select(F.col("id").alias(c)) for c in ("id_pessoa", "id_imovel"))
    fact = fact_table(ledger, people, places)
    assert "hashpartitioning" not in plan_text(fact)
    assert {tuple(r) for r in fact.groupBy("id_pessoa").count().collect()} == {(UNKNOWN, 1), (NONE, 1), (7, 98)}
