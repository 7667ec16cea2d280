"""``INSERT ... SELECT`` with a column list, as a union."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.schemas import DEFAULTS, TABLES


def with_defaults(rows: DataFrame, table: str, supplied: Mapping[str, Column] | None = None) -> DataFrame:
    """Shape ``rows`` as ``table``: supplied columns cast to the declared types, the rest
    from the table's declared defaults, NULL where there is none."""
    supplied = dict(supplied or {c: F.col(c) for c in rows.columns})
    defaults = DEFAULTS.get(table, {})
    cols = []
    for f in TABLES[table].fields:
        if f.name in supplied:
            cols.append(supplied[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def append(target: DataFrame, rows: DataFrame, table: str) -> DataFrame:
    """The target's rows, unchanged, followed by ``rows`` shaped as ``table``."""
    return target.unionByName(with_defaults(rows, table))
