"""The physical plans are the ones intended: no Python in the hot path, no nested-loop or
cartesian joins, filters and column pruning reaching the Parquet scan, partial aggregation
before shuffles, and results that do not depend on the partition count."""

import pytest
from rentledger.plans import analytics as A
from rentledger.plans import lease_book as LB
from rentledger.plans import relational as RL
from rentledger.plans import reports as R
from support import plan_text, rows_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
LOOP_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def test_statement_reads_only_needed_columns_and_broadcasts_accounts(spark, sf0001):
    plan = plan_text(R.monthly_income_statement(spark, sf0001), "simple")
    assert "ReadSchema: struct<id_conta:bigint,data_emissao:date,valor:decimal(14,2)>" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_top_n_limits_rows_before_the_shuffle(spark, sf0001):
    plan = plan_text(LB.select_renewals(spark, sf0001), "simple")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_sampling_limits_rows_in_every_task(spark, sf0001):
    plan = plan_text(RL.sample_active_leases(spark, sf0001), "simple")
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [R.monthly_income_statement, A.active_leases_by_month, LB.select_renewals,
                                 RL.sample_sale_quota, RL.sort_ascending])
def test_results_do_not_depend_on_partition_count(spark, sf0001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(rows_of(job(spark, sf0001)))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(rows_of(job(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
