"""Published tables stay whole for their readers while they are replaced. Rows are made up for the test."""

import threading

import pytest
from pyspark.sql import functions as F

from rentledger.plans import reports as R
from rentledger.sources.versions import Publication, publish_table, read_published, superseded_versions


def numbers(df):
    return sorted(r[0] for r in df.collect())


def test_readers_keep_the_version_they_started_with(spark, scratch):
    path = f"{scratch}/t"
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish_table(spark.range(3), path)
    started = read_published(spark, path)
    publish_table(spark.range(5, 9), path)
    assert numbers(started) == [0, 1, 2]
    assert numbers(read_published(spark, path)) == [5, 6, 7, 8]
    assert numbers(read_published(spark, path, number=1)) == [0, 1, 2]
    publish_table(read_published(spark, path).where("id > 6"), path)  # a table may be built from itself
    assert numbers(read_published(spark, path)) == [7, 8]
    old = superseded_versions(spark, path).collect()
    assert [r.number for r in old] == [1] and numbers(spark.read.parquet(f"{old[0].folder}/table")) == [0, 1, 2]


def test_a_refresh_that_stops_changes_nothing(spark, scratch):
    path = f"{scratch}/t"
    publish_table(spark.range(4), path)
    with pytest.raises(Exception, match="stopped on purpose"):
        publish_table(spark.range(100, 200).select(
            F.when(F.col("id") == 150, F.raise_error(F.lit("stopped on purpose"))).otherwise(F.col("id")).cast("long").alias("id")), path)
    half = Publication(spark, path)
    half.write(spark.range(7))  # written, never switched to
    assert numbers(read_published(spark, path)) == [0, 1, 2, 3]


def test_readers_during_refreshes_see_whole_versions(spark, scratch):
    path, seen, done = f"{scratch}/t", [], threading.Event()
    publish_table(spark.range(100).select(F.lit(0).alias("v")), path)

    def read():
        while not done.is_set():
            seen.append([(r.v, r["count"]) for r in read_published(spark, path).groupBy("v").count().collect()])

    reader = threading.Thread(target=read)
    reader.start()
    for k in range(1, 6):
        publish_table(spark.range(100).select(F.lit(k).alias("v")), path)
    done.set()
    reader.join()
    assert seen and all(len(s) == 1 and s[0][1] == 100 for s in seen)


def test_dashboards_change_together(spark, sf0001, odd, scratch):
    first = R.refresh_dashboards(spark, sf0001, scratch).collect()
    R.refresh_dashboards(spark, odd, scratch)
    for number, root in ((1, sf0001), (2, odd)):
        get = lambda name: sorted(map(tuple, read_published(spark, scratch, name, number).collect()), key=str)
        mart = sorted(map(tuple, R.staged_mart(spark, root).collect()), key=str)
        assert get("mart_dre_mensal") == mart
        assert get("kpi_monthly_revenue") == [(m, r) for m, r, _, _ in mart]
        assert get("kpi_monthly_expenses") == [(m, e) for m, _, e, _ in mart]
        assert get("kpi_net_profit") == [(m, n) for m, _, _, n in mart]
    assert sorted(first) == sorted(read_published(spark, scratch, "kpi_financial_evolution", 1).collect())
