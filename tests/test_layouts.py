"""Layouts by two dates and by key range, on rows made up for the test."""

import datetime as dt
import glob
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentledger.plans import layouts as P
from rentledger.sources import layouts as L
from support import assert_same, duck, duck_rows, rows_of

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("nome", T.StringType())])


def test_either_date_skips_most_files(spark, scratch):
    rng = random.Random(3)
    start = lambda: dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(2000))
    rows = [(k, s, s + dt.timedelta(rng.randrange(1500))) for k, s in enumerate(start() for _ in range(6000))]
    rows += [(9000, None, start()), (9001, start(), None), (9002, dt.date(1950, 1, 1), dt.date(9999, 12, 31))]
    df = spark.createDataFrame(rows, "id long, inicio date, fim date")
    L.write_by_two_dates(df, f"{scratch}/t", "inicio", "fim", "id", files=64)
    assert sorted(map(str, spark.read.parquet(f"{scratch}/t").collect())) == sorted(map(str, df.collect()))
    groups = [m.row_group(k) for m in map(pq.read_metadata, glob.glob(f"{scratch}/t/*.parquet")) for k in range(m.num_row_groups)]
    day = dt.date(2023, 3, 10)
    for column in (1, 2):
        stats = [g.column(column).statistics for g in groups]
        assert len(groups) >= 50 and sum(s.min <= day <= s.max for s in stats if s.has_min_max) < len(groups) / 3


def test_only_folders_with_a_changed_key_are_rewritten(spark, scratch):
    path = f"{scratch}/t"
    L.write_key_ranges(spark.createDataFrame([(k, f"n{k}") for k in range(100)] + [(None, "x"), (7, "again")], SCHEMA), path, "id", 10)
    files = lambda: {f for f in glob.glob(f"{path}/*/*.parquet")}
    before = files()
    keys = spark.createDataFrame([(5,), (95,), (None,), (5000,)], "id long")
    change = lambda rows: rows.where("id < 90").withColumn("nome", F.when(F.col("id") == 5, "new").otherwise(F.col("nome")))
    assert L.rewrite_key_ranges(spark, path, SCHEMA, "id", 10, keys, change) == [0, 9]
    kept = {f for f in before if "faixa=0/" not in f and "faixa=9/" not in f}
    assert len(kept) == 9 and before & files() == kept
    expected = [(k, "new" if k == 5 else f"n{k}") for k in range(90)] + [(None, "x"), (7, "again")]
    assert sorted(map(str, map(tuple, L.read_key_ranges(spark, path, SCHEMA).collect()))) == sorted(map(str, expected))
    assert L.rewrite_key_ranges(spark, path, SCHEMA, "id", 10, keys.where("id > 100"), change) == []


def test_layout_queries_equal_their_sql(spark, sf001, odd):
    for root in (sf001, odd):
        con = duck(root)
        assert_same(rows_of(P.leases_in_force(spark, root)), duck_rows(con, P.leases_in_force_sql()))
        assert_same(rows_of(P.close_ended_leases(spark, root)), duck_rows(con, P.close_ended_leases_sql()))
