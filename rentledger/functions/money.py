"""Exact money arithmetic.

A Python float literal turns a decimal expression into a double, so rates and
factors enter as ``Decimal`` literals, a result is rounded once where the
business rule rounds (half away from zero, Spark's ``round``), then cast to
the declared ``decimal(14,2)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentledger.schemas import MONEY, TOTAL


def dec(value: str | int | Decimal) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(str(value)))


def round_money(expr: Column) -> Column:
    """Round to cents, ties away from zero, as ``decimal(14,2)``."""
    return F.round(expr, 2).cast(MONEY)


def to_money(expr: Column) -> Column:
    """Cast to ``decimal(14,2)``; doubles round to the nearest cent, ties away from zero."""
    return expr.cast(MONEY)


def total(expr: Column) -> Column:
    """Sum as ``decimal(24,2)``, 0.00 over no rows."""
    return F.coalesce(F.sum(expr), F.lit(Decimal("0.00"))).cast(TOTAL)
