"""Reading the ERP tables with their declared schemas.

A table ``name`` lives at ``<root>/<name>.parquet``. Reading with the declared
schema (never inference) fixes names and types, lets Catalyst prune columns and
push filters into the Parquet scan, and fails fast on a file of the wrong type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentledger.schemas import CHART_OF_ACCOUNTS, TABLES

VIEWS = ("fato_financeiro", "dre_mensal")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row of a declared table, with exactly the declared columns and types."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; declared tables: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Resolve a declared source name: one of the twelve tables or the two published views.

    An unknown name raises ``KeyError``; it never yields an empty relation.
    """
    if name in TABLES:
        return read_table(spark, root, name)
    if name in VIEWS:
        from rentledger.operators.ledger import income_statement, ledger

        t = ErpTables(spark, root)
        fato = ledger(t.conta_receber, t.conta_pagar, t.plano_contas)
        return fato if name == "fato_financeiro" else income_statement(fato)
    raise KeyError(f"unknown source {name!r}; declared: {sorted(TABLES) + list(VIEWS)}")


class ErpTables:
    """Lazy accessor: ``ErpTables(spark, root).conta_receber`` reads that table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def chart_of_accounts(spark: SparkSession) -> DataFrame:
    """The chart of accounts the ERP is seeded with: two revenue and eight expense accounts, ids 1-10."""
    from rentledger.functions.literals import literal_rows

    rows = [(i + 1, code, f"Conta {code}", *rest) for i, (code, *rest) in enumerate(CHART_OF_ACCOUNTS)]
    return literal_rows(spark, rows, TABLES["plano_contas"])
