"""Lease-book and sales rules.

Each rule returns a new DataFrame; nothing is updated in place. Status text is
compared after trimming and lower-casing (``clean_enum``) and is otherwise kept
as stored. Sources that may hold several rows per key (renewals, cancellations,
duplicate property rows) are reduced to one row per key with a partial
aggregate before they are joined, so a hot key is combined on the map side and
every target row changes at most once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentledger.functions.dates import Horizon, month_start
from rentledger.functions.draws import uniform
from rentledger.functions.text import clean_enum
from rentledger.operators.ids import max_id, number_rows
from rentledger.operators.joins import update_from
from rentledger.operators.periods import candidate_months, top_n_per_month
from rentledger.schemas import TABLES

LEASE_COLUMNS = TABLES["contrato_locacao"].fieldNames()
SALE_COLUMNS = TABLES["venda_imovel"].fieldNames()
PROPERTY_COLUMNS = TABLES["imovel"].fieldNames()

DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


def _ts(as_of: dt.datetime | None) -> Column:
    return F.lit(as_of or DEFAULT_AS_OF).cast("timestamp_ntz")


def _properties_with_status(properties: DataFrame, statuses: list[str], value: str) -> DataFrame:
    """One row per property id whose cleaned status is in ``statuses``, with ``value`` (max over repeats)."""
    return (properties.where(clean_enum("status").isin(statuses))
                      .groupBy("id_imovel").agg(F.max(value).alias(f"__{value}")))


def open_leases(requests: DataFrame, properties: DataFrame, as_of: dt.datetime | None = None,
                term_months: int = 12) -> DataFrame:
    """Turn lease requests into ``ativo`` leases on ``disponivel`` properties.

    Rent comes from the property. The lease ends on the start month's first day +
    ``term_months`` months - 1 day. Several requests for one property each give a
    lease; requests for missing or unavailable properties give nothing.
    """
    avail = _properties_with_status(properties, ["disponivel"], "valor_aluguel")
    start = F.col("data_inicio")
    return requests.join(avail, "id_imovel", "inner").select(
        "id_pedido", "id_cliente", "id_imovel", "id_consultor", "data_inicio",
        F.date_sub(F.add_months(month_start(start), term_months), 1).alias("data_fim"),
        F.col("__valor_aluguel").alias("valor_aluguel"),
        "taxa_administracao",
        F.lit("ativo").alias("status"),
        _ts(as_of).alias("criado_em"),
    )


def number_new_leases(new: DataFrame, book: DataFrame) -> DataFrame:
    """Give opened leases ids after the book's largest, in order of (data_inicio, id_pedido)."""
    numbered = number_rows(new, ["data_inicio", "id_pedido"], "id_contrato", start=max_id(book, "id_contrato"))
    return numbered.select(*LEASE_COLUMNS)


def select_renewals(leases: DataFrame, horizon: Horizon | None = None, seed: int = 42,
                    per_month: int = 4, lookahead_days: int = 60) -> DataFrame:
    """Each month, up to ``per_month`` random ``ativo`` leases ending within ``lookahead_days``.

    Candidates for month m end from m's first day to that day + ``lookahead_days``;
    each lease is a candidate in at most a few months, so candidates are exploded
    per lease rather than joined to months. The pick and the renewal day (m + 0..7)
    are keyed draws per (seed, month, lease). The new end is the old end + 12 months.
    """
    active = leases.where(clean_enum("status") == "ativo").select("id_contrato", "data_fim")
    cand = candidate_months(active, "data_fim", lookahead_days, horizon)
    u = uniform(seed, "renewal_pick", "mes", "id_contrato")
    # Repeated rows of one lease tie on (draw, id) and share a rank; the dedupe after the
    # limit sees at most a few rows per month.
    top = (top_n_per_month(cand, per_month, [u, F.col("id_contrato")], dense=True)
           .groupBy("mes", "id_contrato").agg(F.max("data_fim").alias("data_fim")))
    day = F.floor(uniform(seed, "renewal_day", "mes", "id_contrato") * 8).cast("int")
    return top.select(
        "mes", "id_contrato",
        F.date_add(F.col("mes"), day).alias("data_renovacao"),
        F.add_months(F.col("data_fim"), 12).alias("nova_data_fim"),
    )


def apply_renewals(leases: DataFrame, renewals: DataFrame) -> DataFrame:
    """Each lease with renewals takes its latest ``nova_data_fim``; other leases pass through."""
    latest = (renewals.where(F.col("id_contrato").isNotNull())
                      .groupBy("id_contrato").agg(F.max("nova_data_fim").alias("nova_data_fim")))
    return update_from(leases, latest, "id_contrato",
                       {"data_fim": F.coalesce(F.col("src_nova_data_fim"), F.col("data_fim"))})


def cancel_leases(leases: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Cancel ``ativo`` leases that have cancellations, cutting ``data_fim`` to the earliest effective date."""
    earliest = (cancellations.where(F.col("id_contrato").isNotNull())
                             .groupBy("id_contrato").agg(F.min("data_efetiva").alias("data_efetiva")))
    joined = leases.join(earliest, "id_contrato", "left")
    hit = (clean_enum("status") == "ativo") & F.col("data_efetiva").isNotNull()
    new = {
        "status": F.when(hit, F.lit("cancelado")).otherwise(F.col("status")),
        "data_fim": F.when(hit, F.least("data_fim", "data_efetiva")).otherwise(F.col("data_fim")),
    }
    return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in leases.columns])


def record_sales(requests: DataFrame, properties: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Turn sale requests into sales at the property's list price, for ``disponivel`` or ``alugado`` properties."""
    open_for_sale = _properties_with_status(properties, ["disponivel", "alugado"], "valor_venda")
    return requests.join(open_for_sale, "id_imovel", "inner").select(
        "id_pedido", "id_imovel", "id_cliente", "id_consultor", "data_venda",
        F.col("__valor_venda").alias("valor_venda"), "percentual_comissao",
        _ts(as_of).alias("criado_em"),
    )


def number_new_sales(new: DataFrame, sales: DataFrame) -> DataFrame:
    """Give recorded sales ids after the largest existing ``id_venda``, in order of (data_venda, id_pedido)."""
    numbered = number_rows(new, ["data_venda", "id_pedido"], "id_venda", start=max_id(sales, "id_venda"))
    return numbered.select(*SALE_COLUMNS)


def property_status(properties: DataFrame, leases: DataFrame, sales: DataFrame,
                    horizon: Horizon | None = None) -> DataFrame:
    """Each property's status from its sales and leases, by the first rule that holds.

    ``vendido`` if any sale names it; ``disponivel`` if any of its leases is
    cancelled, even when another is active; ``alugado`` if any lease is active or
    starts in the horizon; otherwise the stored text, unchanged. The flags of both
    sources are stacked and reduced in one partial aggregate per property, then
    joined once.
    """
    h = Horizon.of(horizon)
    st = clean_enum("status")
    lease_flags = leases.select(
        "id_imovel", F.lit(False).alias("sold"), (st == "cancelado").alias("cancelled"),
        ((st == "ativo") | h.contains("data_inicio")).alias("rented"))
    sale_flags = sales.select("id_imovel", F.lit(True).alias("sold"), F.lit(False).alias("cancelled"),
                              F.lit(False).alias("rented"))
    flags = (lease_flags.unionByName(sale_flags).where(F.col("id_imovel").isNotNull())
             .groupBy("id_imovel")
             .agg(F.bool_or("sold").alias("sold"), F.bool_or(F.coalesce("cancelled", F.lit(False))).alias("cancelled"),
                  F.bool_or(F.coalesce("rented", F.lit(False))).alias("rented")))
    joined = properties.join(flags, "id_imovel", "left")
    status = (F.when(F.col("sold"), F.lit("vendido"))
               .when(F.col("cancelled"), F.lit("disponivel"))
               .when(F.col("rented"), F.lit("alugado"))
               .otherwise(F.col("status")))
    return joined.select(*[status.alias(c) if c == "status" else F.col(c) for c in properties.columns])


def ended_leases(leases: DataFrame) -> DataFrame:
    """Leases whose cleaned status is ``encerrado``: the default set to delete."""
    return leases.where(clean_enum("status") == "encerrado")


def agent_renewals(renewals: DataFrame, closings: DataFrame, leases: DataFrame) -> DataFrame:
    """Renewals closed per agent and month, and the calendar months of term they added.

    A renewal extends the latest end in force before it: the lease's own or that of any
    earlier renewal, whoever closed it. One that ends no later adds nothing.
    """
    earlier = (Window.partitionBy("id_contrato").orderBy("data_renovacao", "id_renovacao")
               .rowsBetween(Window.unboundedPreceding, -1))
    end = F.greatest("data_fim", "before")
    new = F.col("nova_data_fim")
    months = (F.year(new) - F.year(end)) * 12 + F.month(new) - F.month(end)
    return (renewals.where(F.col("id_contrato").isNotNull())
            .withColumn("before", F.max("nova_data_fim").over(earlier))
            .join(leases.select("id_contrato", "data_fim"), "id_contrato")
            .join(closings.where(F.col("id_consultor").isNotNull()), "id_renovacao")
            .groupBy("id_consultor", month_start("data_renovacao").alias("mes"))
            .agg(F.count("*").alias("renovacoes"),
                 F.sum(F.when(new > end, months).otherwise(0)).cast("bigint").alias("meses")))


def vacancy_periods(properties: DataFrame, leases: DataFrame, horizon: Horizon | None = None) -> DataFrame:
    """Each unbroken run of horizon days on which a property that is not sold has no lease.

    Leases are cut to the horizon and reduced to the longest per start day first, so a
    property holds at most one row per day however many leases it has. A row after the
    horizon's end stands for the property itself and closes its last run.
    """
    h = Horizon.of(horizon)
    start, end = F.lit(h.start), F.lit(h.end)
    after = F.date_add(end, 1)
    let = (leases.where((F.col("data_inicio") <= F.col("data_fim")) & (F.col("data_inicio") <= end)
                        & (F.col("data_fim") >= start) & F.col("id_imovel").isNotNull())
           .groupBy("id_imovel", F.greatest("data_inicio", start).alias("first")).agg(F.max("data_fim").alias("last"))
           .withColumn("asking", F.lit(None).cast("struct<valor_aluguel:decimal(14,2)>")))
    own = (properties.where(F.coalesce(clean_enum("status") != "vendido", F.lit(True)))
           .select("id_imovel", after.alias("first"), after.alias("last"), F.struct("valor_aluguel").alias("asking")))
    days = Window.partitionBy("id_imovel").orderBy("first")
    free = F.coalesce(F.date_add(F.max("last").over(days.rowsBetween(Window.unboundedPreceding, -1)), 1), start)
    rent = F.max("asking").over(Window.partitionBy("id_imovel"))
    return (let.unionByName(own).select("id_imovel", free.alias("inicio"), F.date_sub("first", 1).alias("fim"), rent.alias("rent"))
            .where("rent is not null and inicio <= fim")
            .select("id_imovel", "inicio", "fim", (F.datediff("fim", "inicio") + 1).alias("dias"), "rent.valor_aluguel"))


def lease_states(leases: DataFrame, renewals: DataFrame, cancellations: DataFrame, monthly: bool = False,
                 renew_any: bool = False) -> DataFrame:
    """Every state (``data_fim``, ``status``) each lease has had: its row once per state.

    Adds ``versao`` 1, 2, ..., ``valido_de``, the first day of the state (null for the first),
    and ``valido_ate``, its last (null for the last). On a day, or in a month when ``monthly``,
    renewals come first and set the latest new end; then a cancellation ends the lease on the
    earliest effective date, or before if it ends earlier. Both change only ``ativo`` leases;
    with ``renew_any`` renewals extend the others too.

    Events are reduced to one per lease and day before they are gathered, so a lease's list is
    no longer than the calendar. It is folded in one pass, whatever the number of days.
    """
    period = month_start if monthly else F.col
    no_date = F.lit(None).cast("date")
    events = (renewals.select("id_contrato", period("data_renovacao").alias("em"), F.col("nova_data_fim").alias("nova"), no_date.alias("efetiva"))
              .unionByName(cancellations.select("id_contrato", period("data_efetiva").alias("em"), no_date.alias("nova"),
                                                F.col("data_efetiva").alias("efetiva")))
              .where("em IS NOT NULL AND id_contrato IS NOT NULL")
              .groupBy("id_contrato", "em").agg(F.max("nova").alias("nova"), F.min("efetiva").alias("efetiva"))
              .groupBy("id_contrato").agg(F.sort_array(F.collect_list(F.struct("em", "nova", "efetiva"))).alias("eventos")))

    def follow(states: Column, event: Column) -> Column:
        last = F.element_at(states, -1)
        active = F.coalesce(clean_enum(last["status"]) == "ativo", F.lit(False))
        end = F.coalesce(event["nova"] if renew_any else F.when(active, event["nova"]), last["data_fim"])
        cancelled = active & event["efetiva"].isNotNull()
        new_end = F.when(cancelled, F.least(end, event["efetiva"])).otherwise(end)
        changed = cancelled | ~new_end.eqNullSafe(last["data_fim"])
        state = F.struct(event["em"].alias("valido_de"), new_end.alias("data_fim"),
                         F.when(cancelled, "cancelado").otherwise(last["status"]).alias("status"))
        return F.when(changed, F.concat(states, F.array(state))).otherwise(states)

    first = F.array(F.struct(no_date.alias("valido_de"), "data_fim", "status"))
    states = F.aggregate(F.coalesce("eventos", F.array().cast("array<struct<em:date,nova:date,efetiva:date>>")), first, follow)
    kept = [c for c in leases.columns if c not in ("data_fim", "status")]
    following = F.get("states", F.col("pos") + 1)["valido_de"]
    return (leases.join(events, "id_contrato", "left").select(*kept, states.alias("states"))
            .select("*", F.posexplode("states").alias("pos", "state"))
            .select(*[F.col(f"state.{c}") if c in ("data_fim", "status") else F.col(c) for c in leases.columns],
                    (F.col("pos") + 1).alias("versao"), "state.valido_de", F.date_sub(following, 1).alias("valido_ate")))


def lease_overlaps(leases: DataFrame) -> DataFrame:
    """For each lease, how many other leases of its property share a day with it (``sobrepostos``).

    A lease overlaps all that start by its last day, less those that end before its first. Both
    numbers are running totals over a property's days, so no pairs of leases are formed and a
    property with very many leases costs one row per day. A lease that ends before it starts,
    or has no property or dates, overlaps none.
    """
    valid = "data_fim >= data_inicio AND id_imovel IS NOT NULL"
    days = (leases.where(valid).selectExpr("id_imovel", "stack(2, data_inicio, 1, 0, data_fim, 0, 1) AS (dia, inicia, termina)")
            .groupBy("id_imovel", "dia").agg(F.sum("inicia").alias("inicia"), F.sum("termina").alias("termina")))
    by_day = Window.partitionBy("id_imovel").orderBy("dia")
    totals = days.select("id_imovel", "dia", F.sum("inicia").over(by_day).alias("started"),
                         (F.sum("termina").over(by_day) - F.col("termina")).alias("ended"))
    at = lambda date, value: totals.select("id_imovel", F.col("dia").alias(date), value)
    others = F.when(F.expr(valid), F.col("started") - F.col("ended") - 1).otherwise(0)
    return (leases.select("id_contrato", "id_imovel", "data_inicio", "data_fim")
            .join(at("data_fim", "started"), ["id_imovel", "data_fim"], "left")
            .join(at("data_inicio", "ended"), ["id_imovel", "data_inicio"], "left")
            .select("id_contrato", "id_imovel", others.cast("bigint").alias("sobrepostos")))
