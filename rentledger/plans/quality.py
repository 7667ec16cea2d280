"""Data-quality jobs over the ERP tables: the six checks, the suite and the typed load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentledger.functions.literals import literal_rows
from rentledger.operators import quality as Q
from rentledger.schemas import (
    DATE_ORDERS, DOMAINS, ERP_TABLES, FOREIGN_KEYS, RANGES, UNIQUE_KEYS, key_of, required_columns,
)
from rentledger.session import run_concurrently, work_path
from rentledger.sources.sinks import write_table
from rentledger.sources.tables import read_table

LOAD_COUNTS = T.StructType([T.StructField("tabela", T.StringType(), False),
                            *[T.StructField(n, T.LongType(), False) for n in ("lidas", "gravadas", "quarentena")]])


def erp_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in ERP_TABLES}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_null(erp_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique(erp_tables(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_accepted_values(erp_tables(spark, root))


def check_range(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_range(erp_tables(spark, root))


def check_date_order(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_date_order(erp_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_foreign_keys(erp_tables(spark, root))


def data_quality_suite(spark: SparkSession, root: str, out: str | None = None,
                       fail_on_violation: bool = False) -> DataFrame:
    """Run every check, write the violating rows under ``out``, and count per rule.

    All rules on single rows are judged in one scan of each table and written to
    ``<out>/linhas``, repeated keys to ``<out>/check_unique``, orphan references to
    ``<out>/check_foreign_keys`` and the counts to ``<out>/contagem``. The counts are taken
    while the rows are written. With ``fail_on_violation`` the run raises
    ``DataQualityError`` when any count is above 0.
    """
    out = out or work_path(spark, "data_quality")
    counts = write_table(Q.suite_counts(erp_tables(spark, root), lambda df, name: write_table(df, f"{out}/{name}")),
                         f"{out}/contagem")
    if fail_on_violation:
        Q.raise_on_violations(counts)
    return counts


def load_erp_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate every row of the eight ERP tables; write good rows (enum text cleaned) and a quarantine.

    Writes ``<out>/<table>`` with the declared types and ``<out>/quarentena/<table>``
    with bad rows unchanged; a rerun replaces both. Returns one row per table, empty ones
    too: rows read, written and quarantined, counted while they are written.
    """
    out = out or work_path(spark, "erp")
    tables = erp_tables(spark, root)
    problems = Q.key_problems(tables)

    def load(t: str) -> tuple[str, int, int, int]:
        # Each output is its own scan with the same broadcast flags: nothing of the table is
        # cached, so the job holds no table-sized state and a lost executor just rescans.
        good, bad = (Observation(f"{side}-{t}-{uuid.uuid4().hex[:8]}") for side in ("good", "bad"))
        rows = F.count("*").alias("rows")
        flagged = Q.flag_bad_rows(tables, t, problems)
        write_table(Q.cleaned(flagged.observe(good, rows, F.count_if(~F.col("__bad")).alias("kept")).where(~F.col("__bad")), t),
                    f"{out}/{t}")
        write_table(flagged.where(F.col("__bad")).drop("__bad").observe(bad, rows), f"{out}/quarentena/{t}")
        return t, good.get["rows"], good.get["kept"], bad.get["rows"]

    counts = run_concurrently(*[(lambda t=t: load(t)) for t in ERP_TABLES])
    return literal_rows(spark, counts, LOAD_COUNTS)


# --- The checks restated in plain SQL. ---

def check_not_null_sql() -> str:
    parts = []
    for t in ERP_TABLES:
        k = key_of(t)
        for c in required_columns(t):
            parts.append(f"SELECT '{t}' AS tabela, '{c}' AS coluna, CAST({k} AS BIGINT) AS id FROM {t} WHERE {c} IS NULL")
    return "\nUNION ALL\n".join(parts)


def check_unique_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS tabela, '{c}' AS coluna, CAST({c} AS VARCHAR) AS valor, COUNT(*) AS ocorrencias "
        f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1" for t, c in UNIQUE_KEYS)


def check_accepted_values_sql() -> str:
    parts = []
    for (t, c), dom in DOMAINS.items():
        vals = ", ".join(f"'{v}'" for v in dom)
        parts.append(f"SELECT '{t}' AS tabela, '{c}' AS coluna, {c} AS valor, COUNT(*) AS linhas FROM {t} "
                     f"WHERE {c} IS NOT NULL AND {c} NOT IN ({vals}) GROUP BY {c}")
    return "\nUNION ALL\n".join(parts)


def check_range_sql() -> str:
    parts = []
    for t, c, lo, hi, strict in RANGES:
        ok = f"{c} {'>' if strict else '>='} {lo}" + (f" AND {c} <= {hi}" if hi is not None else "")
        parts.append(f"SELECT '{t}' AS tabela, '{c}' AS coluna, CAST({key_of(t)} AS BIGINT) AS id, "
                     f"CAST({c} AS DECIMAL(16,4)) AS valor FROM {t} WHERE {c} IS NOT NULL AND NOT ({ok})")
    return "\nUNION ALL\n".join(parts)


def check_date_order_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS tabela, '{a}' AS anterior, '{b}' AS posterior, CAST({key_of(t)} AS BIGINT) AS id, "
        f"{a} AS data_anterior, {b} AS data_posterior FROM {t} WHERE {b} {'<=' if s else '<'} {a}"
        for t, a, b, s in DATE_ORDERS)


def check_foreign_keys_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS tabela, '{col}' AS coluna, CAST({key_of(c)} AS BIGINT) AS id, CAST({col} AS BIGINT) AS valor "
        f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)"
        for c, col, p, pcol in FOREIGN_KEYS)


def data_quality_suite_sql() -> str:
    rule_rows = ", ".join(f"('{v}', '{t}', '{c}')" for v, t, c in Q.rules())
    return f"""
WITH r(verificacao, tabela, coluna) AS (VALUES {rule_rows}),
f AS (
  SELECT 'check_not_null' AS verificacao, tabela, coluna, COUNT(*) AS n FROM ({check_not_null_sql()}) x GROUP BY 2, 3
  UNION ALL SELECT 'check_unique', tabela, coluna, COUNT(*) FROM ({check_unique_sql()}) x GROUP BY 2, 3
  UNION ALL SELECT 'check_accepted_values', tabela, coluna, SUM(linhas) FROM ({check_accepted_values_sql()}) x GROUP BY 2, 3
  UNION ALL SELECT 'check_range', tabela, coluna, COUNT(*) FROM ({check_range_sql()}) x GROUP BY 2, 3
  UNION ALL SELECT 'check_date_order', tabela, anterior || ',' || posterior, COUNT(*) FROM ({check_date_order_sql()}) x GROUP BY 2, 3
  UNION ALL SELECT 'check_foreign_keys', tabela, coluna, COUNT(*) FROM ({check_foreign_keys_sql()}) x GROUP BY 2, 3
)
SELECT r.verificacao, r.tabela, r.coluna, CAST(COALESCE(f.n, 0) AS BIGINT) AS violacoes
FROM r LEFT JOIN f USING (verificacao, tabela, coluna)
"""



def _bad_row_sql(table: str) -> str:
    """A SQL condition true when any rule of the typed load reports a row of ``table``."""
    from rentledger.plans.sql import clean

    conds = [f"{c} IS NULL" for c in required_columns(table)]
    for t, c, lo, hi, strict in RANGES:
        if t == table:
            ok = f"{c} {'>' if strict else '>='} {lo}" + (f" AND {c} <= {hi}" if hi is not None else "")
            conds.append(f"({c} IS NOT NULL AND NOT ({ok}))")
    for t, a, b, strict in DATE_ORDERS:
        if t == table:
            conds.append(f"COALESCE({b} {'<=' if strict else '<'} {a}, false)")
    for (t, c), dom in DOMAINS.items():
        if t == table:
            vals = ", ".join(f"'{v}'" for v in dom)
            conds.append(f"({c} IS NOT NULL AND {clean(c)} NOT IN ({vals}))")
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child == table:
            conds.append(f"({col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL))")
    for t, c in UNIQUE_KEYS:
        if t == table:
            conds.append(f"({c} IN (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1))")
    return " OR ".join(conds)


def load_erp_tables_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS tabela, COUNT(*) AS lidas, COUNT(*) FILTER (WHERE NOT bad) AS gravadas, "
        f"COUNT(*) FILTER (WHERE bad) AS quarentena FROM (SELECT ({_bad_row_sql(t)}) AS bad FROM {t}) x"
        for t in ERP_TABLES)
