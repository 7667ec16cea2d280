"""Range and lateral joins over months, written as explodes and grouped aggregates.

A theta join of rows to the months they touch would plan as a nested-loop join
that tests every row against every month. Each row instead computes its own
months from its dates and explodes them: no join, no shuffle, and the work grows
with the rows, not rows x months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentledger.functions.dates import Horizon, month_spine, month_start
from rentledger.schemas import TOTAL



def explode_months(first: Column, last: Column, name: str = "mes", valid: Column | None = None) -> Column:
    """One value per month from ``first`` to ``last`` (both first days); none when first > last.

    ``valid`` guards rows whose source dates are NULL: ``greatest`` and ``least``
    skip NULLs, so clamping alone would invent months for them.
    """
    ok = first <= last if valid is None else valid & (first <= last)
    seq = F.when(ok, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    return F.explode(seq).alias(name)


def active_months(df: DataFrame, start_col: str, end_col: str, horizon: Horizon | None = None,
                  name: str = "mes") -> DataFrame:
    """Pair each row with every horizon month its closed period [start, end] touches.

    Month m is touched when ``start <= last day of m`` and ``end >= first day of m``,
    that is when m lies between the start's month and the end's month. Rows with a
    NULL date touch nothing. Periods outside the horizon are filtered out at the scan.
    """
    h = Horizon.of(horizon)
    months = h.months()
    if not months:
        return df.select("*", F.lit(None).cast("date").alias(name)).limit(0)
    lo = F.greatest(month_start(start_col), F.lit(months[0]))
    hi = F.least(month_start(end_col), F.lit(months[-1]))
    valid = F.col(start_col).isNotNull() & F.col(end_col).isNotNull()
    inside = (F.col(end_col) >= F.lit(months[0])) & (F.col(start_col) < F.add_months(F.lit(months[-1]), 1))
    return df.where(inside).select("*", explode_months(lo, hi, name, valid))


def candidate_months(df: DataFrame, date_col: str, days: int, horizon: Horizon | None = None,
                     name: str = "mes") -> DataFrame:
    """Pair each row with every horizon month m such that m's first day <= date <= that day + ``days``.

    A window of ``days`` days spans at most ``days // 28 + 1`` month starts, so each
    row yields a handful of rows at most. Dates outside the horizon's windows are filtered out at the scan.
    """
    h = Horizon.of(horizon)
    months = h.months()
    if not months:
        return df.select("*", F.lit(None).cast("date").alias(name)).limit(0)
    d = F.col(date_col)
    earliest = F.date_sub(d, days)
    first_after = F.when(F.dayofmonth(earliest) == 1, earliest).otherwise(
        F.add_months(month_start(earliest), 1))
    lo = F.greatest(first_after, F.lit(months[0]))
    hi = F.least(month_start(d), F.lit(months[-1]))
    inside = (d >= F.lit(months[0])) & (d <= F.date_add(F.lit(months[-1]), days))
    return df.where(inside).select("*", explode_months(lo, hi, name, d.isNotNull()))


def top_n_per_month(df: DataFrame, n: int, order: list[Column], month: str = "mes",
                    rank: str = "ordem", dense: bool = False) -> DataFrame:
    """The first ``n`` rows of each month in ``order``.

    ``row_number() <= n`` over a month window plans as a partial ``WindowGroupLimit``
    before the shuffle, so a crowded month sends at most ``n`` rows per task. With
    ``dense``, rows that tie on the whole order (repeated rows) share a rank, so the
    first ``n`` distinct keys are kept with their repeats.
    """
    w = Window.partitionBy(month).orderBy(*order)
    fn = F.dense_rank() if dense else F.row_number()
    return df.withColumn(rank, fn.over(w)).where(F.col(rank) <= n)


def monthly_total(df: DataFrame, date_col: str, value: Column, horizon: Horizon | None = None,
                  name: str = "mes", out: str = "total") -> DataFrame:
    """For each horizon month, the sum of ``value`` over rows dated in that month; 0.00 when none.

    The half-open month range becomes a date filter that reaches the Parquet scan;
    the grouped sum is partially aggregated before its shuffle, so the shuffle
    carries at most one row per month per task.
    """
    h = Horizon.of(horizon)
    spark = df.sparkSession
    months = h.months()
    spine = month_spine(spark, h, name)
    if not months:
        return spine.withColumn(out, F.lit(None).cast(TOTAL))
    d = F.col(date_col)
    lo, hi = F.lit(months[0]), F.add_months(F.lit(months[-1]), 1)
    sums = (df.where((d >= lo) & (d < hi))
              .groupBy(month_start(d).alias(name))
              .agg(F.sum(value).alias(out)))
    return (F.broadcast(spine).join(sums, name, "left")
            .select(name, F.coalesce(F.col(out), F.lit(0)).cast(TOTAL).alias(out)))
