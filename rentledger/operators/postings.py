"""Posting rules: the receivables and payables one horizon generates.

Every rule is a narrow projection of its input (leases, sales, spend rows or a
parameter schedule); none joins rows to months. Account ids are looked up by code
with scalar subqueries, evaluated once per query. Amounts are rounded once, where
the rule rounds, with ties away from zero, and stored as ``decimal(14,2)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentledger.functions.dates import Horizon
from rentledger.functions.draws import uniform
from rentledger.functions.literals import literal_rows
from rentledger.functions.money import dec, round_money
from rentledger.functions.text import clean_enum
from rentledger.operators.ids import number_any
from rentledger.operators.joins import account_id, small_side
from rentledger.operators.periods import active_months, monthly_total
from rentledger.schemas import (
    COMMISSION_ACCOUNT, MARKETING_ACCOUNT, MONEY, POSTING, RENT_FEE_ACCOUNT, TAX_ACCOUNT,
)

AR_COLUMNS = ["id_conta", "origem", "id_referencia", "data_emissao", "data_vencimento",
              "data_pagamento", "valor", "status", "id_pessoa", "id_imovel"]
AP_COLUMNS = ["id_conta", "origem", "fornecedor", "data_emissao", "data_vencimento",
              "data_pagamento", "valor", "status", "recorrente"]

BILLABLE_LEASES = ["ativo", "cancelado"]
LATE_PAYMENT_SHARE = 0.2
TAX_RATE = Decimal("0.08")
MARKETING_SUPPLIER = "Marketing / Tráfego"
TAX_SUPPLIER = "Impostos"

# Fixed monthly costs: (account code, supplier, monthly amount, days from the month's first day to due date).
DEFAULT_SCHEDULE = [
    ("4.1.01", "Folha - Consultores", Decimal("10500.00"), 5),
    ("4.1.02", "Folha - Gerente", Decimal("6500.00"), 5),
    ("4.1.03", "Pró-labore Sócios", Decimal("16000.00"), 5),
    ("4.2.01", "Locador Escritório", Decimal("4500.00"), 3),
    ("4.2.02", "SaaS / Sistemas", Decimal("1200.00"), 10),
    ("4.2.03", "Escritório Contábil", Decimal("1500.00"), 12),
]

SCHEDULE_SCHEMA = T.StructType([
    T.StructField("codigo", T.StringType(), False),
    T.StructField("fornecedor", T.StringType(), False),
    T.StructField("valor", MONEY, False),
    T.StructField("prazo_dias", T.IntegerType(), False),
])


def _ar(**cols: Column) -> list[Column]:
    return [cols[c].cast(POSTING[c].dataType).alias(c) for c in AR_COLUMNS]


def _ap(**cols: Column) -> list[Column]:
    return [cols[c].cast(POSTING[c].dataType).alias(c) for c in AP_COLUMNS]


def bill_rent_fees(leases: DataFrame, accounts: DataFrame, horizon: Horizon | None = None,
                   seed: int = 42, late: str | Column | None = None) -> DataFrame:
    """One management-fee receivable per billable lease per horizon month it touches.

    Billable leases are ``ativo`` or ``cancelado`` (after trimming and lower-casing);
    ended leases are never billed. One day of overlap bills the whole month. The fee
    is rent x rate rounded to cents. Issued on the 1st, due on the 6th, paid on the
    11th, or on the next month's 11th when ``late``: a column, or by default a keyed
    draw per (seed, lease, month) that is true for a share of 0.2.
    """
    h = Horizon.of(horizon)
    billable = leases.where(clean_enum("status").isin(BILLABLE_LEASES))
    rows = active_months(billable, "data_inicio", "data_fim", h)
    mes = F.col("mes")
    if late is None:
        is_late = uniform(seed, "late_payment", "id_contrato", "mes") < F.lit(LATE_PAYMENT_SHARE)
    else:
        is_late = F.col(late) if isinstance(late, str) else late
    return rows.select(*_ar(
        id_conta=account_id(accounts, RENT_FEE_ACCOUNT),
        origem=F.lit("aluguel"),
        id_referencia=F.col("id_contrato"),
        data_emissao=mes,
        data_vencimento=F.date_add(mes, 5),
        data_pagamento=F.when(is_late, F.date_add(F.add_months(mes, 1), 10)).otherwise(F.date_add(mes, 10)),
        valor=round_money(F.col("valor_aluguel") * F.col("taxa_administracao")),
        status=F.lit("pago"),
        id_pessoa=F.col("id_cliente"),
        id_imovel=F.col("id_imovel"),
    ))


def commission_installments(sales: DataFrame, accounts: DataFrame,
                            horizon: Horizon | None = None) -> DataFrame:
    """Two commission receivables per sale dated in the horizon, a calendar month apart.

    Each half is price x rate x 0.5 rounded alone, so the pair may differ from the
    whole by a cent. The second half may fall after the horizon.
    """
    h = Horizon.of(horizon)
    k = F.explode(F.array(F.lit(0), F.lit(1))).alias("__k")
    rows = sales.where(h.contains("data_venda")).select("*", k)
    issued = F.add_months(F.col("data_venda"), F.col("__k"))
    return rows.select(*_ar(
        id_conta=account_id(accounts, COMMISSION_ACCOUNT),
        origem=F.lit("comissao_venda"),
        id_referencia=F.col("id_venda"),
        data_emissao=issued,
        data_vencimento=F.date_add(issued, 7),
        data_pagamento=F.date_add(issued, 12),
        valor=round_money(F.col("valor_venda") * F.col("percentual_comissao") * dec("0.5")),
        status=F.lit("pago"),
        id_pessoa=F.col("id_consultor"),
        id_imovel=F.col("id_imovel"),
    ))


def schedule_frame(spark, schedule=None) -> DataFrame:
    """The recurring-cost schedule as a DataFrame (``codigo, fornecedor, valor, prazo_dias``)."""
    return literal_rows(spark, schedule or DEFAULT_SCHEDULE, SCHEDULE_SCHEMA)


def recurring_expenses(accounts: DataFrame, horizon: Horizon | None = None,
                       schedule: DataFrame | None = None) -> DataFrame:
    """One recurring payable per schedule line per horizon month.

    The schedule and the months are parameter-sized; each line explodes to its
    months (no cross join) and finds its account by code.
    """
    spark = accounts.sparkSession
    h = Horizon.of(horizon)
    sched = schedule if schedule is not None else schedule_frame(spark)
    months = F.array(*[F.lit(m) for m in h.months()]) if h.months() else F.array().cast("array<date>")
    lines = sched.select("*", F.explode(months).alias("mes"))
    acc = small_side(accounts.select("codigo", "id_conta"))
    lines = lines.join(acc, "codigo", "left")
    mes, due = F.col("mes"), F.date_add(F.col("mes"), F.col("prazo_dias"))
    return lines.select(*_ap(
        id_conta=F.col("id_conta"), origem=F.lit("despesa_fixa"), fornecedor=F.col("fornecedor"),
        data_emissao=mes, data_vencimento=due, data_pagamento=due, valor=F.col("valor"),
        status=F.lit("pago"), recorrente=F.lit(True),
    ))


def variable_expenses(spend: DataFrame, accounts: DataFrame, horizon: Horizon | None = None) -> DataFrame:
    """One marketing payable per spend row dated in the horizon with a non-null amount.

    Refunds (negative amounts) and identical rows are kept as they are.
    """
    h = Horizon.of(horizon)
    rows = spend.where(h.contains("mes") & F.col("valor").isNotNull())
    due = F.date_add(F.col("mes"), 15)
    return rows.select(*_ap(
        id_conta=account_id(accounts, MARKETING_ACCOUNT), origem=F.lit("despesa_variavel"),
        fornecedor=F.lit(MARKETING_SUPPLIER), data_emissao=F.col("mes"), data_vencimento=due,
        data_pagamento=due, valor=F.col("valor"), status=F.lit("pago"), recorrente=F.lit(False),
    ))


def monthly_revenue(ar: DataFrame, accounts: DataFrame, horizon: Horizon | None = None,
                    out: str = "receita_mes") -> DataFrame:
    """Per horizon month, the sum of receivables on revenue accounts issued that month (0.00 if none)."""
    revenue_accounts = small_side(accounts.where(F.col("tipo") == "receita").select("id_conta"))
    on_revenue = ar.join(revenue_accounts, "id_conta", "left_semi")
    return monthly_total(on_revenue, "data_emissao", F.col("valor"), horizon, out=out)


def accrue_revenue_tax(ar: DataFrame, accounts: DataFrame, horizon: Horizon | None = None,
                       rate: Decimal = TAX_RATE) -> DataFrame:
    """One tax payable per horizon month whose tax, round(revenue x rate, 2), is above 0."""
    rev = monthly_revenue(ar, accounts, horizon)
    tax = round_money(F.col("receita_mes") * F.lit(rate))
    due = F.date_add(F.col("mes"), 20)
    return (rev.select("mes", tax.alias("__tax")).where(F.col("__tax") > 0)
               .select(*_ap(
                   id_conta=account_id(accounts, TAX_ACCOUNT), origem=F.lit("imposto"),
                   fornecedor=F.lit(TAX_SUPPLIER), data_emissao=F.col("mes"), data_vencimento=due,
                   data_pagamento=due, valor=F.col("__tax"), status=F.lit("pago"),
                   recorrente=F.lit(False))))


def number_titles(rows: DataFrame) -> DataFrame:
    """Number one side's titles 1, 2, ...; a rerun numbers the same table alike.

    Each task's rows come out by issue date, so that readers of a few months skip row groups.
    """
    return number_any(rows, "id_titulo").sortWithinPartitions("data_emissao")


def as_postings(df: DataFrame, side: str) -> DataFrame:
    """Stack one side's titles into the two-sided posting shape, NULL where the side lacks a column."""
    cols = []
    for f in POSTING.fields:
        if f.name == "lado":
            cols.append(F.lit(side).alias("lado"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
