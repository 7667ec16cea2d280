"""The ledger as a star schema: a fact table and the dimensions dashboards break it down by.

People and properties are found by their id. Two rows of each dimension stand for the rest:
``UNKNOWN`` for ids that name nobody, ``NONE`` for ledger rows without an id, such as all
payables. So every fact row has exactly one row in each dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentledger.functions.dates import month_start
from rentledger.functions.money import total
from rentledger.functions.text import clean_enum
from rentledger.operators.joins import StoredSet
from rentledger.operators.quality import unmatched_values
from rentledger.schemas import TIPO_IMOVEL, TIPO_PESSOA

NONE, UNKNOWN = -1, -2


def kind_dimension(rows: DataFrame, key: str, kinds: list[str]) -> DataFrame:
    """(``key``, tipo): the cleaned type of each row, ``desconhecido`` outside ``kinds``, and the two rows for the rest.

    Rows without an id or with a negative one count as unknown.
    """
    kind = F.when(clean_enum("tipo").isin(kinds), clean_enum("tipo")).otherwise("desconhecido")
    rest = rows.sparkSession.range(1).selectExpr(f"stack(2, {NONE}L, 'nenhum', {UNKNOWN}L, 'desconhecido') AS ({key}, tipo)")
    return rows.where(F.col(key) >= 0).groupBy(key).agg(F.min(kind).alias("tipo")).unionByName(rest)


def person_dimension(people: DataFrame) -> DataFrame:
    return kind_dimension(people, "id_pessoa", TIPO_PESSOA)


def property_dimension(properties: DataFrame) -> DataFrame:
    return kind_dimension(properties, "id_imovel", TIPO_IMOVEL)


def account_dimension(accounts: DataFrame) -> DataFrame:
    """One row per account code."""
    return accounts.groupBy("codigo").agg(*[F.min(c).alias(c) for c in ("tipo", "categoria", "descricao")])


def month_dimension(fact: DataFrame) -> DataFrame:
    """One row per month of the fact table, with its year and quarter."""
    return fact.select("mes").distinct().select("mes", F.year("mes").alias("ano"), F.quarter("mes").alias("trimestre"))


def fact_table(ledger: DataFrame, people: DataFrame, properties: DataFrame) -> DataFrame:
    """The ledger's rows with the keys of the dimensions ``people`` and ``properties``.

    Only the ids that name nobody are looked up in the rows, so the ledger is not shuffled.
    """
    dimensions = {"id_pessoa": people, "id_imovel": properties}
    unknown = StoredSet(unmatched_values(ledger, {key: d.where(F.col(key) >= 0) for key, d in dimensions.items()}))
    out = ledger.withColumn("mes", month_start("data_lancamento"))
    for key in dimensions:
        out = (out.join(unknown.part(F.col("__col") == key, F.col("__v").alias("__unknown")), F.col(key) == F.col("__unknown"), "left")
               .withColumn(key, F.when(F.col(key).isNull(), NONE).when(F.col("__unknown").isNotNull(), UNKNOWN)
                           .otherwise(F.col(key)).cast("bigint"))
               .drop("__unknown"))
    return out.select("mes", "data_lancamento", "data_baixa", "codigo", "id_pessoa", "id_imovel", "origem_sistema",
                      "origem_negocio", "valor")


def breakdown(fact: DataFrame, people: DataFrame, properties: DataFrame) -> DataFrame:
    """Rows and amount of the fact table per month, account code and type of person and property."""
    keyed = fact.groupBy("mes", "codigo", "id_pessoa", "id_imovel").agg(F.count("*").alias("linhas"), F.sum("valor").alias("valor"))
    return (keyed.join(people.withColumnRenamed("tipo", "tipo_pessoa"), "id_pessoa")
            .join(properties.withColumnRenamed("tipo", "tipo_imovel"), "id_imovel")
            .groupBy("mes", "codigo", "tipo_pessoa", "tipo_imovel")
            .agg(F.sum("linhas").alias("linhas"), total(F.col("valor")).alias("valor")))
