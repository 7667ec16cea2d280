"""Data-quality checks: each returns the violations, so no rows means a pass.

Parquet tables enforce none of the ERP's constraints, so they run as jobs. Rules on
single rows (required columns, ranges, date order, enum domains) are judged together in
one scan of a table: each row lists the rules it breaks, and only those rows go further.
Each check is a projection of these findings; ``row_findings`` serves them all at once.
Key-based checks pre-aggregate before any shuffle: repeated keys are counted
with a partial aggregate, and foreign keys first reduce the child's distinct
values, find the orphans among them, then pick out the child rows holding an
orphan value with a broadcast semi-join when the orphan set is small. A key held
by a third of all rows therefore never lands whole in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentledger.functions.text import clean_enum
from rentledger.functions.literals import literal_rows
from rentledger.operators.joins import StoredSet
from rentledger.schemas import (
    DATE_ORDERS, DOMAINS, ERP_TABLES, FOREIGN_KEYS, RANGES, TABLES, UNIQUE_KEYS, key_of, required_columns,
)
from rentledger.session import run_concurrently

RANGE_VALUE = T.DecimalType(16, 4)
ROW_CHECKS = ["check_not_null", "check_accepted_values", "check_range", "check_date_order"]


def _range_ok(col: Column, lo, hi, strict_low: bool) -> Column:
    ok = (col > F.lit(lo)) if strict_low else (col >= F.lit(lo))
    if hi is not None:
        ok = ok & (col <= F.lit(hi))
    return ok


def _row_rules(table: str, checks: list[str]) -> list[dict[str, str]]:
    """The rules of ``checks`` on single rows of ``table``: SQL of what breaks each, and of the values to report."""
    out = []
    if "check_not_null" in checks:
        out += [dict(check="check_not_null", column=c, bad=f"{c} IS NULL") for c in required_columns(table)]
    if "check_accepted_values" in checks:
        out += [dict(check="check_accepted_values", column=c, bad=f"{c} NOT IN ({', '.join(map(repr, domain))})", texto=c)
                for (t, c), domain in DOMAINS.items() if t == table]
    if "check_range" in checks:
        out += [dict(check="check_range", column=c, valor=c,
                     bad=f"{c} {'<=' if strict else '<'} {lo}" + ("" if hi is None else f" OR {c} > {hi}"))
                for t, c, lo, hi, strict in RANGES if t == table]
    if "check_date_order" in checks:
        out += [dict(check="check_date_order", column=f"{a},{b}", bad=f"{b} {'<=' if strict else '<'} {a}",
                     data_anterior=a, data_posterior=b) for t, a, b, strict in DATE_ORDERS if t == table]
    return out


def row_findings(df: DataFrame, table: str, checks: list[str] = ROW_CHECKS, counts: Observation | None = None) -> DataFrame | None:
    """One row per (row of ``df``, broken rule): ``tabela, id, verificacao, coluna`` and the values at fault.

    The scan only lists the numbers of the rules that each row breaks; the rest is worked
    out for the few rows that break any. ``counts`` takes the findings per rule as they pass.
    None when ``checks`` have no rule for the table.
    """
    rules = _row_rules(table, checks)
    if not rules:
        return None
    broken = ", ".join(f"IF({r['bad']}, {k}, NULL)" for k, r in enumerate(rules))
    found = df.selectExpr("*", f"explode(array_compact(array({broken}))) AS __rule")
    if counts is not None:
        found = found.observe(counts, *[F.expr(f"count_if(__rule = {k}) AS `{r['check']}:{r['column']}`") for k, r in enumerate(rules)])

    def name(field: str) -> str:
        return f"element_at(array({', '.join(repr(r[field]) for r in rules)}), __rule + 1)"

    def value(field: str, kind: str) -> str:
        cases = " ".join(f"WHEN {k} THEN {r[field]}" for k, r in enumerate(rules) if field in r)
        return f"CAST({f'CASE __rule {cases} END' if cases else 'NULL'} AS {kind}) AS {field}"

    return found.selectExpr(f"'{table}' AS tabela", f"CAST({key_of(table)} AS BIGINT) AS id", f"{name('check')} AS verificacao",
                            f"{name('column')} AS coluna", value("texto", "STRING"), value("valor", RANGE_VALUE.simpleString()),
                            value("data_anterior", "DATE"), value("data_posterior", "DATE"))


def as_check(found: DataFrame, check: str) -> DataFrame:
    """The rows of ``found`` that belong to ``check``, in that check's columns.

    Values outside their domain are reported once each, with the number of rows holding them.
    """
    own = found.where(F.col("verificacao") == check)
    if check == "check_not_null":
        return own.select("tabela", "coluna", "id")
    if check == "check_accepted_values":
        return own.groupBy("tabela", "coluna", F.col("texto").alias("valor")).agg(F.count("*").alias("linhas"))
    if check == "check_range":
        return own.select("tabela", "coluna", "id", "valor")
    return own.select("tabela", F.split_part("coluna", F.lit(","), F.lit(1)).alias("anterior"),
                      F.split_part("coluna", F.lit(","), F.lit(2)).alias("posterior"), "id", "data_anterior", "data_posterior")


def unique(df: DataFrame, table: str, col: str) -> DataFrame:
    """One row per non-null value of ``col`` held by two or more rows, with its count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
              .select(F.lit(table).alias("tabela"), F.lit(col).alias("coluna"),
                      F.col(col).cast("string").alias("valor"), F.col("count").alias("ocorrencias")))


def orphan_values(child: DataFrame, col: str, parent: DataFrame, pcol: str) -> DataFrame:
    """Distinct non-null values of ``child.col`` that match no ``parent.pcol``."""
    values = child.select(F.col(col).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    keys = parent.select(F.col(pcol).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    return values.join(keys, "__v", "left_anti")


def unmatched_values(rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``(__col, __v)``: distinct non-null values of the columns of ``rows`` that their parent keys lack.

    ``parents`` maps a column to a DataFrame that holds its parent keys under the same name.
    The rows are read once for all columns, and only distinct values are shuffled, so a
    value held by a tenth of the rows is no more work than any other.
    """
    def keyed(col: str) -> list[Column]:
        return [F.lit(col).alias("__col"), F.col(col).cast("bigint").alias("__v")]

    values = rows.select(F.inline(F.array(*[F.struct(*keyed(c)) for c in parents])))
    keys = _union([df.select(*keyed(c)) for c, df in parents.items()])
    return values.where(F.col("__v").isNotNull()).distinct().join(keys, ["__col", "__v"], "left_anti")


def orphan_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan values of every foreign key at once: ``(__fk, __v)``, ``__fk`` indexing ``FOREIGN_KEYS``.

    Each child table is scanned once for all its foreign-key columns and each
    parent once; the distinct child values are anti-joined to the distinct parent
    keys. Both sides are reduced before their shuffle, so a value held by a third
    of the rows is one row here.
    """
    by_child: dict[str, list[Column]] = {}
    for i, (child, col, parent, _) in enumerate(FOREIGN_KEYS):
        by_child.setdefault(child, []).append(
            F.struct(F.lit(i).alias("__fk"), F.lit(parent).alias("__p"), F.col(col).cast("bigint").alias("__v")))
    child_vals = _union([tables[c].select(F.inline(F.array(*s))) for c, s in by_child.items()])
    parents = sorted({(p, pcol) for _, _, p, pcol in FOREIGN_KEYS})
    parent_vals = _union([tables[p].select(F.lit(p).alias("__p"), F.col(pcol).cast("bigint").alias("__v"))
                          for p, pcol in parents])
    return (child_vals.where(F.col("__v").isNotNull()).distinct()
            .join(parent_vals.where(F.col("__v").isNotNull()).distinct(), ["__p", "__v"], "left_anti")
            .select("__fk", "__v"))


def repeated_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every non-null value held by two or more rows, for all unique keys at once: ``(__uk, __v, count)``.

    The keys of all tables are stacked as (key index, value as text) and counted in one
    partial-then-final aggregate, so all of them share one shuffle and a value held by a
    third of the rows arrives as one partial count per task.
    """
    stacked = _union([tables[t].where(F.col(c).isNotNull())
                      .select(F.lit(i).alias("__uk"), F.col(c).cast("string").alias("__v"))
                      for i, (t, c) in enumerate(UNIQUE_KEYS)])
    return stacked.groupBy("__uk", "__v").count().where(F.col("count") > 1)


def repeated_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated non-null values of every unique key: ``(__uk, __v)`` with ``__v`` as text."""
    return repeated_counts(tables).select("__uk", "__v")


def orphans(child: DataFrame, table: str, col: str, bad: DataFrame) -> DataFrame:
    """Child rows whose ``col`` is among the orphan values ``bad`` (``__v``): ``tabela, coluna, id, valor``."""
    return (child.join(bad, F.col(col) == F.col("__v"), "left_semi")
                 .select(F.lit(table).alias("tabela"), F.lit(col).alias("coluna"),
                         F.col(key_of(table)).cast("bigint").alias("id"),
                         F.col(col).cast("bigint").alias("valor")))


# --- Each check over all the ERP tables it covers. ---

def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_row_findings(tables: Mapping[str, DataFrame], checks: list[str] = ROW_CHECKS) -> DataFrame:
    """``row_findings`` of every ERP table."""
    return _union([found for t in ERP_TABLES if (found := row_findings(tables[t], t, checks)) is not None])


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    return as_check(all_row_findings(tables, ["check_not_null"]), "check_not_null")


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated key values of all unique keys, counted in one shared aggregate."""
    names = F.element_at(F.array(*[F.struct(F.lit(t).alias("t"), F.lit(c).alias("c")) for t, c in UNIQUE_KEYS]),
                         F.col("__uk") + 1)
    return repeated_counts(tables).select(names["t"].alias("tabela"), names["c"].alias("coluna"),
                                          F.col("__v").alias("valor"), F.col("count").alias("ocorrencias"))


def check_accepted_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    return as_check(all_row_findings(tables, ["check_accepted_values"]), "check_accepted_values")


def check_range(tables: Mapping[str, DataFrame]) -> DataFrame:
    return as_check(all_row_findings(tables, ["check_range"]), "check_range")


def check_date_order(tables: Mapping[str, DataFrame]) -> DataFrame:
    return as_check(all_row_findings(tables, ["check_date_order"]), "check_date_order")


def check_foreign_keys(tables: Mapping[str, DataFrame], orphan_set: StoredSet | None = None) -> DataFrame:
    """Orphans of the eleven foreign keys.

    The orphan values of all keys are computed once and stored; each child table
    is then filtered by a broadcast semi-join against its key's orphan values, so
    the large child tables are scanned without being shuffled.
    """
    bad = orphan_set or StoredSet(orphan_table(tables))
    return _union([orphans(tables[c], c, col, bad.part(F.col("__fk") == i, "__v"))
                   for i, (c, col, _, _) in enumerate(FOREIGN_KEYS)])


def rules() -> list[tuple[str, str, str]]:
    """Every rule of the six checks as (check, table, column); several columns joined by commas."""
    out = [("check_not_null", t, c) for t in ERP_TABLES for c in required_columns(t)]
    out += [("check_unique", t, c) for t, c in UNIQUE_KEYS]
    out += [("check_accepted_values", t, c) for (t, c) in DOMAINS]
    out += [("check_range", t, c) for t, c, *_ in RANGES]
    out += [("check_date_order", t, f"{a},{b}") for t, a, b, _ in DATE_ORDERS]
    out += [("check_foreign_keys", c, col) for c, col, *_ in FOREIGN_KEYS]
    return out


RULE_COUNTS = T.StructType([*[T.StructField(n, T.StringType(), False) for n in ("verificacao", "tabela", "coluna")],
                            T.StructField("violacoes", T.LongType(), False)])


def observed_findings(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, dict[str, Observation]]:
    """``all_row_findings`` with an ``Observation`` per table that counts each rule's findings while they are written."""
    counts = {t: Observation(f"rules-{t}-{uuid.uuid4().hex[:8]}") for t in ERP_TABLES}
    return _union([row_findings(tables[t], t, counts=counts[t]) for t in ERP_TABLES]), counts


def counts_of(observed: Mapping[str, Observation], repeated: DataFrame, orphaned: DataFrame) -> DataFrame:
    """Violations per rule, zero included: row rules as observed, key rules counted from their rows.

    Every number is one per rule, a size fixed by the rule list.
    """
    found = {(*name.split(":"), t): n for t, o in observed.items() for name, n in o.get.items()}
    keys = (repeated.select(F.lit("check_unique").alias("v"), "tabela", "coluna")
            .unionByName(orphaned.select(F.lit("check_foreign_keys").alias("v"), "tabela", "coluna"))
            .groupBy("v", "tabela", "coluna").count().collect())
    found.update({(r.v, r.coluna, r.tabela): r["count"] for r in keys})
    return literal_rows(repeated.sparkSession, [(v, t, c, found.get((v, c, t), 0)) for v, t, c in rules()], RULE_COUNTS)


def suite_counts(tables: Mapping[str, DataFrame], write=None) -> DataFrame:
    """Violations per rule of all six checks over ``tables``.

    ``write(df, name)`` stores a set of violating rows and returns the stored rows: the
    findings of all row rules as ``linhas``, repeated keys as ``check_unique`` and orphans as
    ``check_foreign_keys``. Without it the rows are counted and dropped.
    """
    findings, observed = observed_findings(tables)

    def judge_rows() -> None:
        write(findings, "linhas") if write else findings.write.format("noop").mode("overwrite").save()

    keep = write or (lambda df, name: df)
    _, repeated, orphaned = run_concurrently(judge_rows, lambda: keep(check_unique(tables), "check_unique"),
                                             lambda: keep(check_foreign_keys(tables), "check_foreign_keys"))
    return counts_of(observed, repeated, orphaned)


class DataQualityError(RuntimeError):
    """Raised when a data-quality rule has violations."""


def raise_on_violations(counts: DataFrame) -> None:
    """Fail the run when any rule has a violation; the message names the rules."""
    failed = counts.where(F.col("violacoes") > 0).orderBy("verificacao", "tabela", "coluna").collect()
    if failed:
        names = ", ".join(f"{r.verificacao}:{r.tabela}.{r.coluna}={r.violacoes}" for r in failed)
        raise DataQualityError(f"data-quality violations: {names}")


# --- Row-level validation for loading. ---

def key_problems(tables: Mapping[str, DataFrame]) -> tuple[StoredSet, StoredSet]:
    """Orphan values of every foreign key and repeated values of every unique key, each stored once."""
    return StoredSet(orphan_table(tables)), StoredSet(repeated_table(tables))


def flag_bad_rows(tables: Mapping[str, DataFrame], table: str,
                  problems: tuple[StoredSet, StoredSet] | None = None) -> DataFrame:
    """The table with a boolean ``__bad``: true when any rule reports the row.

    Enum text is judged after trimming and lower-casing; every row holding a
    repeated key value is bad; foreign keys are checked against the parents as read.
    Key problems come from ``key_problems`` (computed here when not given); they
    are joined by broadcast when small, so the table itself is not shuffled.
    """
    orphan_set, repeated_set = problems or key_problems(tables)
    df = tables[table]
    bad = F.lit(False)
    for c in required_columns(table):
        bad = bad | F.col(c).isNull()
    for t, c, lo, hi, strict in RANGES:
        if t == table:
            bad = bad | (F.col(c).isNotNull() & ~_range_ok(F.col(c), lo, hi, strict))
    for t, a, b, strict in DATE_ORDERS:
        if t == table:
            bad = bad | F.coalesce((F.col(b) <= F.col(a)) if strict else (F.col(b) < F.col(a)), F.lit(False))
    for (t, c), dom in DOMAINS.items():
        if t == table:
            bad = bad | (F.col(c).isNotNull() & ~clean_enum(c).isin(dom))
    flags = []
    for i, (child, col, _, _) in enumerate(FOREIGN_KEYS):
        if child == table:
            name = f"__fk{i}"
            vals = orphan_set.part(F.col("__fk") == i, F.col("__v").alias(name))
            df = df.join(vals, F.col(col) == F.col(name), "left")
            flags.append(name)
    for i, (t, c) in enumerate(UNIQUE_KEYS):
        if t == table:
            name = f"__uk{i}"
            vals = repeated_set.part(F.col("__uk") == i, F.col("__v").alias(name))
            df = df.join(vals, F.col(c).cast("string") == F.col(name), "left")
            flags.append(name)
    for name in flags:
        bad = bad | F.col(name).isNotNull()
    return df.select(*TABLES[table].fieldNames(), bad.alias("__bad"))


def cleaned(df: DataFrame, table: str) -> DataFrame:
    """Enum columns trimmed and lower-cased; every other value unchanged."""
    enum_cols = {c for (t, c) in DOMAINS if t == table}
    return df.select(*[clean_enum(c).alias(c) if c in enum_cols else F.col(c) for c in TABLES[table].fieldNames()])
