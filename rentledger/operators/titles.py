"""Current titles from repeated exports, and the reports that count each title once."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentledger.functions.dates import Horizon, month_spine, month_start
from rentledger.functions.money import total
from rentledger.functions.text import clean_enum
from rentledger.operators.postings import (
    accrue_revenue_tax, bill_rent_fees, commission_installments, recurring_expenses,
)
from rentledger.schemas import MONEY, TOTAL

SIDES = ("AR", "AP")
STATUS_ORDER = ["pago", "cancelado", "vencido", "aberto"]
TITLE_COLUMNS = {
    "id_titulo": "bigint", "id_conta": "bigint", "origem": "string", "id_referencia": "bigint",
    "fornecedor": "string", "data_emissao": "date", "data_vencimento": "date", "data_pagamento": "date",
    "valor": MONEY.simpleString(), "status": "string", "recorrente": "boolean", "id_pessoa": "bigint",
    "id_imovel": "bigint",
}


def current_titles(titles: DataFrame) -> DataFrame:
    """One row per ``id_titulo``, as last exported, and ``versoes``, how many rows it had.

    The latest payment date wins, then the status furthest along, then the smallest status
    text; the remaining columns settle what is still equal. The choice is a minimum, so
    each task reduces its own rows before the shuffle.
    """
    status = clean_enum("status")
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, STATUS_ORDER)), status), F.lit(0))
    order = F.struct(F.col("data_pagamento").isNull(), -F.unix_date("data_pagamento"),
                     F.when(rank == 0, len(STATUS_ORDER) + 1).otherwise(rank),
                     F.col("status").isNull(), "status", F.struct(*titles.columns).alias("row"))
    return (titles.groupBy("id_titulo").agg(F.min(order).alias("best"), F.count("*").alias("versoes"))
            .select("best.row.*", "versoes"))


def as_titles(current: DataFrame, side: str) -> DataFrame:
    """Current titles of one side in the columns both sides share; those a side lacks are null."""
    return current.select(
        F.lit(side).alias("lado"),
        *[(F.col(c) if c in current.columns else F.lit(None)).cast(t).alias(c) for c, t in TITLE_COLUMNS.items()],
        "versoes")


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC), for which Spark has no function."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def supplier_name(col: str) -> Column:
    """A supplier's name without differences of case, spacing and accent encoding."""
    single = F.regexp_replace(F.lower(composed(col)), r"[\s\p{Z}]+", " ")
    return F.trim(single)


def spend_by_supplier(payables: DataFrame) -> DataFrame:
    """Amount and number of current payables per supplier and issue month.

    Totals by the name as typed come first, so only distinct spellings are brought together.
    """
    typed = (payables.groupBy("fornecedor", month_start("data_emissao").alias("mes"))
             .agg(total(F.col("valor")).alias("valor"), F.count("*").alias("titulos")))
    return (typed.withColumn("fornecedor", supplier_name("fornecedor")).groupBy("fornecedor", "mes")
            .agg(total(F.col("valor")).alias("valor"), F.sum("titulos").alias("titulos")))


def title_balances(titles: DataFrame) -> DataFrame:
    """Opening balance, issued, settled and closing balance per side and month.

    ``titles`` has the columns of ``as_titles``. Cancelled titles are left out. Both sides
    have every month from the first to the last issue or payment of either. Titles are
    reduced to one row per month before anything is ordered.
    """
    moves = (titles.where(F.coalesce(clean_enum("status") != "cancelado", F.lit(True)))
             .select("lado", "valor", F.explode(F.array(
                 F.struct(month_start("data_emissao").alias("mes"), F.lit("emitido").alias("tipo")),
                 F.struct(month_start("data_pagamento").alias("mes"), F.lit("baixado").alias("tipo")))).alias("m"))
             .where("m.mes is not null"))
    sums = [total(F.when((F.col("lado") == side) & (F.col("m.tipo") == kind), F.col("valor"))).alias(f"{kind}_{side}")
            for side in SIDES for kind in ("emitido", "baixado")]
    months = moves.groupBy("m.mes").agg(*sums)
    # A month without movement comes from the one before it.
    filled = (months.withColumn("until", F.coalesce(F.add_months(F.lead("mes").over(Window.orderBy("mes")), -1), "mes"))
              .withColumn("em", F.explode(F.sequence("mes", "until", F.expr("interval 1 month")))))
    moved = F.col("em") == F.col("mes")
    sides = F.array(*[F.struct(F.lit(side).alias("lado"), *[
        F.when(moved, F.col(f"{kind}_{side}")).otherwise(0).cast(TOTAL).alias(kind) for kind in ("emitido", "baixado")])
        for side in SIDES])
    rows = filled.select(F.col("em").alias("mes"), F.inline(sides))
    closing = F.sum(F.col("emitido") - F.col("baixado")).over(Window.partitionBy("lado").orderBy("mes"))
    return (rows.withColumn("saldo_final", closing.cast(TOTAL))
            .select("lado", "mes", (F.col("saldo_final") - F.col("emitido") + F.col("baixado")).cast(TOTAL)
                    .alias("saldo_inicial"), "emitido", "baixado", "saldo_final"))


def audit_billing(leases: DataFrame, sales: DataFrame, receivables: DataFrame, accounts: DataFrame,
                  horizon: Horizon | None = None) -> DataFrame:
    """Leases and sales whose posted receivables differ from what they should have been billed.

    One row per origin, lease or sale, and issue month: ``faltante`` when nothing was posted,
    ``indevido`` when nothing was due, else ``divergente``. Posted titles without a reference
    form one group per origin and month. Expected and posted amounts are stacked and summed
    in one aggregate, so no join is needed.
    """
    h = Horizon.of(horizon)
    # A sale's second half is issued a month after it, so sales of the month before count too.
    sold = commission_installments(sales, accounts, Horizon(h.start - dt.timedelta(days=31), h.end))
    due = bill_rent_fees(leases, accounts, h).unionByName(sold).where(h.contains("data_emissao"))
    posted = (current_titles(receivables.where(h.contains("data_emissao")))
              .withColumn("origem", clean_enum("origem")).where(F.col("origem").isin("aluguel", "comissao_venda")))

    def side(df: DataFrame, is_posted: bool) -> DataFrame:
        return df.select("origem", "id_referencia", month_start("data_emissao").alias("mes"), "valor",
                         F.lit(is_posted).alias("posted"))

    p = F.col("posted")
    return (side(due, False).unionByName(side(posted, True)).groupBy("origem", "id_referencia", "mes")
            .agg(total(F.when(~p, F.col("valor"))).alias("esperado"), total(F.when(p, F.col("valor"))).alias("lancado"),
                 F.count_if(p).alias("titulos"), F.count_if(~p).alias("due"))
            .where("esperado <> lancado")
            .select("origem", "id_referencia", "mes", "esperado", "lancado", "titulos",
                    F.when(F.col("titulos") == 0, "faltante").when(F.col("due") == 0, "indevido")
                    .otherwise("divergente").alias("situacao")))


def tenant_statements(receivables: DataFrame) -> DataFrame:
    """Every rent fee charged to a tenant and every payment, in order of date, with the balance after it.

    ``receivables`` are current titles. A day's movements are added up first, so balances run
    over one row per tenant and day, and a tenant with very many titles is spread over the days.
    """
    titles = receivables.where((clean_enum("origem") == "aluguel") & F.col("id_pessoa").isNotNull()
                               & F.coalesce(clean_enum("status") != "cancelado", F.lit(True)))
    moves = titles.selectExpr("id_pessoa", "id_titulo", "stack(2, 'emissao', data_emissao, valor, 'pagamento', data_pagamento, "
                              f"CAST(-valor AS {MONEY.simpleString()})) AS (movimento, data, valor)").where("data IS NOT NULL")
    day = Window.partitionBy("id_pessoa", "data").orderBy("movimento", "id_titulo")
    before = Window.partitionBy("id_pessoa").orderBy("data").rowsBetween(Window.unboundedPreceding, -1)
    opening = (moves.groupBy("id_pessoa", "data").agg(total(F.col("valor")).alias("moved"))
               .select("id_pessoa", "data", F.coalesce(F.sum("moved").over(before), F.lit(0)).alias("opening")))
    balance = F.col("opening") + F.coalesce(F.sum("valor").over(day), F.lit(0))
    return (moves.join(opening, ["id_pessoa", "data"])
            .select("id_pessoa", "id_titulo", "movimento", "data", "valor", balance.cast(TOTAL).alias("saldo")))


def cash_forecast(receivables: DataFrame, payables: DataFrame, leases: DataFrame, accounts: DataFrame, horizon: Horizon) -> DataFrame:
    """What each month of ``horizon`` should bring in and cost, and the balance up to it.

    Open titles (``receivables`` and ``payables`` are current ones) count in the month they are
    due, overdue ones in the first month. Expected income is the fees of the lease book;
    expected costs are the fixed ones and the tax on those fees.
    """
    months = month_spine(leases.sparkSession, horizon)
    first, last = horizon.months()[0], horizon.months()[-1]

    def still_open(titles: DataFrame, name: str) -> DataFrame:
        due = F.greatest(month_start("data_vencimento"), F.when(F.col("data_vencimento").isNotNull(), F.lit(first)))
        return (titles.where((F.col("data_pagamento").isNull() | (F.col("data_pagamento") >= F.lit(horizon.start)))
                             & F.coalesce(clean_enum("status") != "cancelado", F.lit(True)))
                .groupBy(due.alias("mes")).agg(F.sum("valor").alias(name)).where(F.col("mes") <= F.lit(last)))

    fees = (bill_rent_fees(leases, accounts, horizon).groupBy("id_conta", "data_emissao").agg(total(F.col("valor")).alias("valor")))
    costs = (recurring_expenses(accounts, horizon).select("data_emissao", "valor")
             .unionByName(accrue_revenue_tax(fees, accounts, horizon).select("data_emissao", "valor")))
    parts = [still_open(receivables, "aberto_receber"), still_open(payables, "aberto_pagar"),
             fees.groupBy(F.col("data_emissao").alias("mes")).agg(F.sum("valor").alias("previsto_receber")),
             costs.groupBy(F.col("data_emissao").alias("mes")).agg(F.sum("valor").alias("previsto_pagar"))]
    for part in parts:  # each holds one row per month at most
        months = months.join(part, "mes", "left")
    names = ["aberto_receber", "previsto_receber", "aberto_pagar", "previsto_pagar"]
    filled = months.select("mes", *[F.coalesce(c, F.lit(0)).cast(TOTAL).alias(c) for c in names])
    saved = F.expr("aberto_receber + previsto_receber - aberto_pagar - previsto_pagar")
    return filled.withColumn("saldo", F.sum(saved).over(Window.orderBy("mes")).cast(TOTAL))
