"""Calendar arithmetic on ``date`` columns and the month horizon."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col: Column | str) -> Column:
    """First day of the date's month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(_c(col), "month")


def month_end(col: Column | str) -> Column:
    """Last day of the date's month."""
    return F.last_day(_c(col))


def next_month_start(col: Column | str) -> Column:
    return F.add_months(month_start(col), 1)


def _to_date(v: object) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def _first_of_month(d: dt.date) -> dt.date:
    return d.replace(day=1)


@dataclass(frozen=True)
class Horizon:
    """A closed range of business dates; the months it touches are the posting months."""

    start: dt.date = dt.date(2025, 1, 1)
    end: dt.date = dt.date(2025, 12, 31)

    @classmethod
    def of(cls, value: "Horizon | tuple | None") -> "Horizon":
        if value is None:
            return cls()
        if isinstance(value, Horizon):
            return value
        start, end = value
        return cls(_to_date(start), _to_date(end))

    def months(self) -> list[dt.date]:
        """First day of each month from the start's month to the end's month."""
        out: list[dt.date] = []
        m = _first_of_month(self.start)
        while m <= self.end:
            out.append(m)
            m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return out

    def contains(self, col: Column | str) -> Column:
        """Inclusive ``BETWEEN start AND end``."""
        return _c(col).between(F.lit(self.start), F.lit(self.end))


def month_spine(spark: SparkSession, horizon: Horizon | None = None, name: str = "mes") -> DataFrame:
    """One row per month of the horizon, holding the month's first day.

    The horizon is a parameter, so the spine has a known, small size (twelve rows
    for a year) and is safe to broadcast. An empty horizon gives no rows.
    """
    from rentledger.functions.literals import literal_rows

    h = Horizon.of(horizon)
    schema = T.StructType([T.StructField(name, T.DateType(), False)])
    return literal_rows(spark, [(m,) for m in h.months()], schema)
