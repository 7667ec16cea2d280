"""Approximate metrics against exact figures, and the occupancy law."""

from rentledger.plans import analytics as A
from support import duck


def test_approx_tenants_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(A.EXACT_ACTIVE_TENANTS_SQL).fetchall())
    got = {r.mes: r.inquilinos for r in A.approx_active_tenants_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_rent_quantiles_within_five_percent(spark, sf001, odd):
    for root in (sf001, odd):
        exact = {t: (m, p) for t, m, p in duck(root).execute(A.EXACT_RENT_QUANTILES_SQL).fetchall()}
        got = {r.tipo: (r.mediana, r.p90) for r in A.rent_quantiles_by_type(spark, root).collect()}
        assert set(got) == set(exact)
        for t, (m, p) in exact.items():
            assert abs(got[t][0] - m) <= 0.05 * m and abs(got[t][1] - p) <= 0.05 * p


def test_every_horizon_month_appears(spark, odd):
    rows = A.active_leases_by_month(spark, odd).collect()
    assert len(rows) == 12
    assert all(r.imoveis <= r.contratos and r.inquilinos <= r.contratos for r in rows)
