"""The scalar functions the posting rules rely on, applied to the ERP tables.

Each job shows one family on real rows, with the semantics the rules need: month
starts as dates (not timestamps), day and calendar-month offsets that clamp to
the month's end, rounding half away from zero on decimals, ``least`` skipping
NULLs, 1-based array access and keyed random draws.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.functions.dates import month_end, month_start
from rentledger.functions.draws import uniform
from rentledger.functions.money import dec, round_money
from rentledger.plans.sql import uniform_sql
from rentledger.sources.tables import ErpTables

# Property types by position, 1-based, as the type of a generated property is picked.
PROPERTY_TYPES = ["apartamento", "casa", "comercial"]


def date_functions(spark: SparkSession, root: str) -> DataFrame:
    """Per lease: month start, start + 5 days, + 1 calendar month, month start + 60 days, month end,
    12-month term end, and the creation month number."""
    leases = ErpTables(spark, root).contrato_locacao
    s = F.col("data_inicio")
    return leases.select(
        "id_contrato",
        month_start(s).alias("mes_inicio"),
        F.date_add(s, 5).alias("inicio_mais_5"),
        F.add_months(s, 1).alias("inicio_mais_1_mes"),
        F.date_add(month_start(s), 60).alias("mes_mais_60"),
        month_end(s).alias("fim_do_mes"),
        F.date_sub(F.add_months(month_start(s), 12), 1).alias("fim_do_prazo"),
        F.month("criado_em").alias("mes_criacao"),
    )


def math_functions(spark: SparkSession, root: str) -> DataFrame:
    """Per lease: fee rounded to cents, negated rent, rent plus and minus the fee, the rate rounded to
    4 places, and the floor of a keyed draw scaled to 0..7."""
    leases = ErpTables(spark, root).contrato_locacao
    fee = round_money(F.col("valor_aluguel") * F.col("taxa_administracao"))
    return leases.select(
        "id_contrato",
        fee.alias("taxa"),
        (-F.col("valor_aluguel")).alias("aluguel_negativo"),
        (F.col("valor_aluguel") + fee).alias("aluguel_mais_taxa"),
        (F.col("valor_aluguel") - fee).alias("aluguel_menos_taxa"),
        F.round(F.col("taxa_administracao") * dec("1.0"), 4).cast("decimal(6,4)").alias("taxa_arredondada"),
        F.floor(uniform(42, "day", "id_contrato") * 8).cast("int").alias("dias"),
    )


def conditional_functions(spark: SparkSession, root: str) -> DataFrame:
    """Per receivable: a CASE on the amount, the payment date or else the due date, and the earlier
    of the two (NULL skipped)."""
    ar = ErpTables(spark, root).conta_receber
    return ar.select(
        "id_titulo",
        F.when(F.col("valor") > Decimal("1000"), F.lit("alto"))
         .when(F.col("valor") > 0, F.lit("normal")).otherwise(F.lit("invalido")).alias("faixa"),
        F.coalesce("data_pagamento", "data_vencimento").alias("data_referencia"),
        F.least("data_pagamento", "data_vencimento").alias("data_mais_cedo"),
    )


def string_array_cast_functions(spark: SparkSession, root: str) -> DataFrame:
    """Per property: a label from text and an integer (NULL propagates), a type picked by 1-based
    position, and casts between text, integer, decimal and date."""
    p = ErpTables(spark, root).imovel
    pos = (F.col("id_imovel") % 3 + 1).cast("int")
    return p.select(
        "id_imovel",
        F.concat(F.lit("Imovel "), F.col("id_imovel").cast("string")).alias("rotulo"),
        F.concat(F.col("tipo"), F.lit("-"), F.col("id_imovel").cast("string")).alias("rotulo_tipo"),
        F.try_element_at(F.array(*[F.lit(t) for t in PROPERTY_TYPES]), pos).alias("tipo_por_posicao"),
        F.floor(F.col("valor_aluguel")).cast("int").alias("aluguel_inteiro"),
        F.col("id_imovel").cast("string").alias("id_texto"),
        F.to_date("criado_em").alias("data_criacao"),
    )


def random_functions(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Per lease: a keyed uniform draw, the draw scaled to a rate range, and a 20% coin."""
    leases = ErpTables(spark, root).contrato_locacao
    u = uniform(seed, "demo", "id_contrato")
    return leases.select(
        "id_contrato",
        u.alias("sorteio"),
        (F.lit(0.08) + u * F.lit(0.04)).alias("taxa_sorteada"),
        (u < F.lit(0.2)).alias("atrasado"),
    )


DATE_FUNCTIONS_SQL = """
SELECT id_contrato, CAST(date_trunc('month', data_inicio) AS DATE) AS mes_inicio, data_inicio + 5 AS inicio_mais_5,
       CAST(data_inicio + INTERVAL 1 MONTH AS DATE) AS inicio_mais_1_mes,
       CAST(date_trunc('month', data_inicio) AS DATE) + 60 AS mes_mais_60, last_day(data_inicio) AS fim_do_mes,
       CAST(CAST(date_trunc('month', data_inicio) + INTERVAL 12 MONTH AS DATE) - 1 AS DATE) AS fim_do_prazo,
       CAST(month(criado_em) AS INTEGER) AS mes_criacao
FROM contrato_locacao
"""

CONDITIONAL_FUNCTIONS_SQL = """
SELECT id_titulo,
       CASE WHEN valor > 1000 THEN 'alto' WHEN valor > 0 THEN 'normal' ELSE 'invalido' END AS faixa,
       COALESCE(data_pagamento, data_vencimento) AS data_referencia,
       least(data_pagamento, data_vencimento) AS data_mais_cedo
FROM conta_receber
"""


def random_functions_sql(seed: int = 42) -> str:
    u = uniform_sql(seed, "demo", "id_contrato")
    return f"""
SELECT id_contrato, {u} AS sorteio, 0.08 + {u} * 0.04 AS taxa_sorteada, {u} < 0.2 AS atrasado
FROM contrato_locacao
"""


def math_functions_sql(seed: int = 42) -> str:
    u = uniform_sql(seed, "day", "id_contrato")
    return f"""
SELECT id_contrato, CAST(round(valor_aluguel * taxa_administracao, 2) AS DECIMAL(14,2)) AS taxa,
       -valor_aluguel AS aluguel_negativo,
       valor_aluguel + CAST(round(valor_aluguel * taxa_administracao, 2) AS DECIMAL(14,2)) AS aluguel_mais_taxa,
       valor_aluguel - CAST(round(valor_aluguel * taxa_administracao, 2) AS DECIMAL(14,2)) AS aluguel_menos_taxa,
       CAST(round(taxa_administracao * 1.0, 4) AS DECIMAL(6,4)) AS taxa_arredondada,
       CAST(floor({u} * 8) AS INTEGER) AS dias
FROM contrato_locacao
"""


STRING_ARRAY_CAST_SQL = """
SELECT id_imovel, 'Imovel ' || CAST(id_imovel AS VARCHAR) AS rotulo,
       tipo || '-' || CAST(id_imovel AS VARCHAR) AS rotulo_tipo,
       ['apartamento', 'casa', 'comercial'][CAST(id_imovel % 3 + 1 AS INTEGER)] AS tipo_por_posicao,
       CAST(floor(valor_aluguel) AS INTEGER) AS aluguel_inteiro, CAST(id_imovel AS VARCHAR) AS id_texto,
       CAST(criado_em AS DATE) AS data_criacao
FROM imovel
"""
