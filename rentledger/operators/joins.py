"""Joins and join-driven updates.

Parquet tables cannot be updated in place, so an update returns a new DataFrame:
the target is left-joined to the *reduced* source (one row per key, computed with
a partial aggregate before any shuffle) and ``when`` picks the new or old value.
Every target row comes out exactly once, however many source rows match it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on rows for a side that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to a shuffle join.

    The rows are counted where they lie; on a stored table that reads no column.
    Beyond the bound the join falls back to a sort-merge join, which AQE may still
    turn into a broadcast if the runtime size turns out small.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def account_id(accounts: DataFrame, code: str) -> Column:
    """The ``id_conta`` of the account holding exactly ``code``, as a scalar subquery.

    NULL when no account holds the code; the query fails when two accounts hold it.
    """
    return accounts.where(F.col("codigo") == F.lit(code)).select("id_conta").scalar()


def _on(on: str | list[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def update_where_in(df: DataFrame, keys: DataFrame, on: str | list[str],
                    assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE df SET ... WHERE on IN (SELECT on FROM keys)``.

    ``keys`` is reduced to distinct non-null values before the join, so a key
    matched by many rows changes its target once and adds no rows.
    """
    cols = _on(on)
    flag = "__matched"
    distinct = (keys.select(*cols).where(F.coalesce(*[F.col(c).isNotNull() for c in cols]))
                .dropDuplicates().withColumn(flag, F.lit(True)))
    joined = df.join(distinct, cols, "left")
    out = [
        F.when(F.col(flag).isNotNull(), assignments[c]).otherwise(F.col(c)).alias(c)
        if c in assignments else F.col(c)
        for c in df.columns
    ]
    return joined.select(*out)


def update_from(df: DataFrame, source: DataFrame, on: str | list[str],
                assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE df SET col = source.expr FROM source WHERE keys match``.

    ``source`` must already hold one row per key (reduce it with ``groupBy`` first,
    for example taking the latest value); its columns are read under ``src_<name>``.
    """
    cols = _on(on)
    flag = "__matched"
    src = source.select(*cols, *[F.col(c).alias(f"src_{c}") for c in source.columns if c not in cols])
    src = src.withColumn(flag, F.lit(True))
    joined = df.join(src, cols, "left")
    out = [
        F.when(F.col(flag).isNotNull(), assignments[c]).otherwise(F.col(c)).alias(c)
        if c in assignments else F.col(c)
        for c in df.columns
    ]
    return joined.select(*out)


def semi_join(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys``; repeats in ``keys`` add nothing."""
    cols = _on(on)
    return df.join(keys.select(*cols).dropDuplicates(), cols, "left_semi")


def delete_cascade(parent: DataFrame, child: DataFrame, remove: DataFrame,
                   on: str) -> tuple[DataFrame, DataFrame]:
    """Remove the parent rows whose key is in ``remove`` and every child row pointing to them.

    Child rows whose key names no parent at all are kept.
    """
    gone = remove.select(on).where(F.col(on).isNotNull()).dropDuplicates()
    return (parent.join(gone, on, "left_anti").select(*parent.columns),
            child.join(gone, on, "left_anti").select(*child.columns))


def with_account_columns(titles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Titles with their account's ``codigo, descricao, tipo, categoria``; unknown accounts drop out."""
    acc = small_side(accounts.select("id_conta", "codigo", "descricao", "tipo", "categoria"))
    return titles.join(acc, "id_conta", "inner").select(*titles.columns, "codigo", "descricao", "tipo", "categoria")


class StoredSet:
    """A derived key set computed once into the shared checkpoint folder, with its size checked.

    For sets whose size is unknown until computed (orphan values, repeated keys):
    the checkpoint runs the computation once, the size check counts the stored
    rows, and later joins read the stored result instead of recomputing it.
    ``part`` returns a filtered slice, marked for broadcast when the whole set
    is within ``max_rows``; beyond that, joins shuffle instead.
    """

    def __init__(self, df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS):
        self.df = df.checkpoint(eager=True)
        self.small = self.df.count() <= max_rows

    def part(self, cond: Column | None = None, *cols: str | Column) -> DataFrame:
        out = self.df if cond is None else self.df.where(cond)
        if cols:
            out = out.select(*cols)
        return F.broadcast(out) if self.small else out
