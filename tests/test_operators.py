"""Generic operators against brute-force versions on small, made-up rows (odd rows included)."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from rentledger.functions.dates import Horizon
from rentledger.functions.draws import uniform
from rentledger.functions.text import clean_enum
from rentledger.operators.ids import number_any, number_rows
from rentledger.operators.periods import active_months, candidate_months
from rentledger.operators.sampling import assign_member, sample_n, sample_per_group
from support import plan_text

d = dt.date.fromisoformat
H = Horizon(d("2025-01-01"), d("2025-12-31"))


def py_uniform(seed, salt, *keys):
    text = "|".join([str(seed), salt] + [k.isoformat() if isinstance(k, dt.date) else str(k) for k in keys])
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2 ** 32


def test_uniform_matches_its_definition(spark):
    df = spark.createDataFrame([(1, d("2025-03-01")), (123456789012, d("2024-12-31"))], "k long, m date")
    got = [r.u for r in df.select(uniform(42, "salt", "k", "m").alias("u")).collect()]
    assert got == [py_uniform(42, "salt", 1, d("2025-03-01")), py_uniform(42, "salt", 123456789012, d("2024-12-31"))]


def test_clean_enum_trims_every_space_and_lowers(spark):
    df = spark.createDataFrame([(" Ativo ",), (" ATIVO ",), ("ativo",), ("disponível",), (None,)], "s string")
    got = [r.c for r in df.select(clean_enum("s").alias("c")).collect()]
    assert got == ["ativo", "ativo", "ativo", "disponível", None]


PERIODS = [
    (1, d("2024-11-15"), d("2025-02-01")),   # ends on a month's first day: touches February
    (2, d("2025-01-31"), d("2026-01-30")),
    (3, d("2025-03-20"), d("2025-03-10")),   # reversed inside one month: touches March
    (4, d("2025-05-20"), d("2025-02-10")),   # reversed across months: touches nothing
    (5, None, d("2025-05-01")),
    (6, d("2023-01-01"), d("2024-12-31")),   # before the horizon
    (7, d("2025-12-31"), d("2025-12-31")),
]


def brute_active(rows, months):
    out = set()
    for k, s, e in rows:
        for m in months:
            last = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
            if s is not None and e is not None and s <= last and e >= m:
                out.add((k, m))
    return out


def test_active_months_matches_brute_force(spark):
    df = spark.createDataFrame(PERIODS, "k long, s date, e date")
    got = {(r.k, r.mes) for r in active_months(df, "s", "e", H).collect()}
    assert got == brute_active(PERIODS, H.months())


def test_candidate_months_matches_brute_force(spark):
    dates = [d("2025-01-01"), d("2025-03-01"), d("2025-03-02"), d("2025-02-28"), d("2026-01-15"),
             d("2024-12-31"), None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(dates)], "k long, x date")
    got = {(r.k, r.mes) for r in candidate_months(df, "x", 60, H).collect()}
    want = {(i, m) for i, x in enumerate(dates) for m in H.months()
            if x is not None and m <= x <= m + dt.timedelta(days=60)}
    assert got == want


@pytest.mark.parametrize("parts", [1, 7])
def test_number_rows_is_consecutive_and_ordered(spark, parts):
    rows = [(i % 5, 1000 - i) for i in range(200)] + [(None, 5)]
    df = spark.createDataFrame(rows, "a int, b long").repartition(parts)
    got = number_rows(df, [F.col("a").asc_nulls_last(), "b"], "id", start=10).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(11, 11 + len(rows)))
    ordered = [(r.a, r.b) for r in sorted(got, key=lambda r: r.id)]
    assert ordered == sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_sample_n_is_the_n_smallest_draws_and_partition_free(spark):
    df = spark.createDataFrame([(i, f"x{i}") for i in range(50)], "id long, v string")
    want = sorted(range(50), key=lambda i: (py_uniform(3, "s", i), i))[:4]
    for parts in (1, 5):
        got = [r.id for r in sample_n(df.repartition(parts), 4, "id", 3, "s").collect()]
        assert sorted(got) == sorted(want)
    assert sample_n(df, 80, "id", 3, "s").count() == 50
    repeated = df.unionByName(df)
    assert sorted(r.id for r in sample_n(repeated, 4, "id", 3, "s").collect()) == sorted(want)


def test_sample_per_group_draws_distinct_members(spark):
    groups = spark.createDataFrame([(g, m) for g in range(30) for m in (1, 2)], "g long, m int")
    cands = spark.createDataFrame([(i,) for i in (10, 20, 30)] + [(20,)], "c long")
    got = sample_per_group(groups, ["g", "m"], cands, "c", 2, 5).collect()
    by_group = {}
    for r in got:
        by_group.setdefault((r.g, r.m), []).append(r.c)
    assert len(by_group) == 60
    assert all(len(v) == 2 and len(set(v)) == 2 and set(v) <= {10, 20, 30} for v in by_group.values())
    again = sample_per_group(groups.repartition(3), ["g", "m"], cands.repartition(2), "c", 2, 5).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
    few = sample_per_group(groups, ["g", "m"], cands, "c", 5, 5)
    assert few.count() == 60 * 3


def test_sample_per_group_is_roughly_uniform(spark):
    groups = spark.createDataFrame([(g,) for g in range(3000)], "g long")
    cands = spark.createDataFrame([(i,) for i in range(6)], "c long")
    counts = {r.c: r["count"] for r in sample_per_group(groups, ["g"], cands, "c", 2, 11).groupBy("c").count().collect()}
    assert all(abs(n - 1000) < 120 for n in counts.values())


def test_assign_member_draws_from_pool_per_row(spark):
    rows = spark.createDataFrame([(i,) for i in range(400)], "k long")
    pool = spark.createDataFrame([(7,), (8,), (9,), (9,)], "p long")
    got = assign_member(rows, "k", pool, "p", 1, out="who").collect()
    assert len(got) == 400 and {r.who for r in got} == {7, 8, 9}
    empty = pool.limit(0)
    assert {r.who for r in assign_member(rows, "k", empty, "p", 1, out="who").collect()} == {None}


def test_numbers_in_any_order_follow_the_rows(spark):
    """Made-up rows with repeats and NULLs that stand in different columns."""
    rows = [(k % 50, None if k % 7 else k, "x" if k % 3 else None) for k in range(3000)] + [(1, None, None), (None, 1, None)]
    df = spark.createDataFrame(rows, "a long, b long, c string")
    found = number_any(df.repartition(7), "id", start=10)
    assert found.columns == ["id", "a", "b", "c"]
    numbered = {r.id: tuple(r)[1:] for r in found.collect()}
    assert sorted(numbered) == list(range(11, 11 + len(rows)))
    assert sorted(map(str, numbered.values())) == sorted(map(str, rows))
    again = {r.id: tuple(r)[1:] for r in number_any(df.coalesce(1).orderBy("b"), "id", start=10).collect()}
    assert again == numbered
    plan = plan_text(found, "simple")
    assert "rangepartitioning" not in plan and "SinglePartition" in plan  # only the buckets' counts meet in one task
    assert number_any(df.where("false"), "id").count() == 0
