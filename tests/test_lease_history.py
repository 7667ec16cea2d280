"""Lease states and overlaps against plain Python, day by day. Rows are made up for the test."""

import datetime as dt
import random

from rentledger.operators import leases as LS
from rentledger.plans import lease_book as LB
from rentledger.sources.versions import read_published
from support import assert_same, duck, duck_rows, rows_of

BASE = dt.date(2025, 1, 1)


def day(k):
    return BASE + dt.timedelta(k)


def states_by_hand(end, status, renewals, cancels):
    out = [(None, end, status)]
    for d in sorted({d for d, _ in renewals} | set(cancels)):
        _, end, status = out[-1]
        if status != "ativo":
            break
        new = max((n for r, n in renewals if r == d), default=end)
        new, status = (min(new, d), "cancelado") if d in cancels else (new, status)
        if (new, status) != out[-1][1:]:
            out.append((d, new, status))
    ends = [s[0] - dt.timedelta(1) for s in out[1:]] + [None]
    return [(k + 1, first, last, end, status) for k, ((first, end, status), last) in enumerate(zip(out, ends))]


def test_states_equal_a_day_by_day_replay(spark):
    rng = random.Random(1)
    leases = [(k, day(rng.randint(0, 60)), rng.choice(["ativo", "ativo", "ativo", "encerrado"])) for k in range(300)]
    # Few days, so that renewals and cancellations of a lease often meet on one.
    renewals = [(rng.randint(0, 320), day(rng.randint(0, 9)), day(rng.randint(0, 90))) for _ in range(700)]
    cancels = [(rng.randint(0, 320), day(rng.randint(0, 9))) for _ in range(200)]
    found = {}
    states = LS.lease_states(spark.createDataFrame(leases, "id_contrato long, data_fim date, status string"),
                             spark.createDataFrame(renewals, "id_contrato long, data_renovacao date, nova_data_fim date"),
                             spark.createDataFrame(cancels, "id_contrato long, data_efetiva date"))
    for r in states.orderBy("id_contrato", "versao").collect():
        found.setdefault(r.id_contrato, []).append((r.versao, r.valido_de, r.valido_ate, r.data_fim, r.status))
    assert found == {k: states_by_hand(end, status, [(d, n) for i, d, n in renewals if i == k], [d for i, d in cancels if i == k])
                     for k, end, status in leases}


def test_history_has_one_state_per_lease_and_day(spark, odd, scratch):
    LB.lease_history(spark, odd, scratch)
    history = read_published(spark, scratch)
    leases = spark.read.parquet(f"{odd}/contrato_locacao.parquet")
    for d in ("2024-12-31", "2025-06-15", "2026-06-30"):
        on_day = history.where(f"(valido_de IS NULL OR valido_de <= '{d}') AND (valido_ate IS NULL OR valido_ate >= '{d}')")
        assert on_day.count() == on_day.select("id_contrato").distinct().count() == leases.count()


def test_overlaps_equal_comparing_all_pairs(spark, odd):
    """A thousand leases of one property, among them equal ones and some that end before they start."""
    rng = random.Random(2)
    rows = [(k, 7 if k < 1000 else k % 20, day(s := rng.randint(0, 400)), day(s + rng.randint(-2, 60))) for k in range(1400)]
    rows += [(5000, None, day(0), day(9)), (5001, None, day(0), day(9)), (5002, 7, None, day(9))]
    want = {i: sum(1 for j, q, c, d in rows if j != i and p == q and p is not None and None not in (a, b, c, d)
                   and a <= b and c <= d and c <= b and d >= a) for i, p, a, b in rows}
    found = LS.lease_overlaps(spark.createDataFrame(rows, "id_contrato long, id_imovel long, data_inicio date, data_fim date")).collect()
    assert {r.id_contrato: r.sobrepostos for r in found} == want and len(found) == len(rows)
    assert_same(rows_of(LB.lease_overlaps(spark, odd)), duck_rows(duck(odd), LB.LEASE_OVERLAPS_SQL))
