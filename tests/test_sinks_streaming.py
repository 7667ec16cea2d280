"""Sinks, published views and the streaming jobs."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from rentledger.plans import relational as RL
from rentledger.plans import reports as R
from rentledger.schemas import TABLES
from rentledger.session import build_session
from rentledger.sources.sinks import MONTH_FOLDER, read_partitioned, write_partitioned, write_table
from rentledger.sources.versions import read_published
from rentledger.streaming.income_statement import start_income_statement
from rentledger.streaming.receivable_checks import RECEIVABLE_RULES_SQL, RULES, stream_receivable_checks
from support import assert_same, duck, duck_rows, ledger_by_hand, normal, plan_text, rows_of, statement_by_hand


def test_full_refresh_is_idempotent(spark, sf0001, scratch):
    target = f"{scratch}/dre"
    first = rows_of(R.full_refresh_statement(spark, sf0001, target))
    second = rows_of(R.full_refresh_statement(spark, sf0001, target))
    assert first == second
    assert_same(second, normal(statement_by_hand(ledger_by_hand(duck(sf0001)))), ordered=True)


def test_partitioned_layout_round_trips_and_prunes(spark, odd, scratch):
    out = f"{scratch}/ar"
    back = RL.write_partitioned_receivables(spark, odd, out)
    assert back.columns == TABLES["conta_receber"].fieldNames()
    assert_same(rows_of(back), duck_rows(duck(odd), "SELECT * FROM conta_receber"))
    march = read_partitioned(spark, out, TABLES["conta_receber"], dt.date(2025, 3, 1))
    plan = plan_text(march, "simple")
    assert "PartitionFilters: [isnotnull(" + MONTH_FOLDER in plan
    want = duck(odd).execute("SELECT COUNT(*) FROM conta_receber WHERE data_vencimento >= DATE '2025-03-01' "
                             "AND data_vencimento < DATE '2025-04-01'").fetchone()[0]
    assert march.count() == want
    dirs = {n for n in os.listdir(out) if n.startswith(MONTH_FOLDER)}
    assert f"{MONTH_FOLDER}=2025-03-01" in dirs


def test_published_view_is_replaced_and_recomputed(spark, sf0001, odd):
    R.publish_ledger_view(spark, sf0001, "razao_teste")
    small = spark.table("razao_teste").count()
    R.publish_ledger_view(spark, odd, "razao_teste")
    assert spark.table("razao_teste").count() != small
    assert_same(rows_of(spark.table("razao_teste")), normal(ledger_by_hand(duck(odd))))


def test_publish_analytics_names_every_layer(spark, sf0001):
    mart = R.publish_analytics(spark, sf0001, prefix="t_")
    for name in ("stg_contrato_locacao", "stg_conta_receber", "stg_conta_pagar", "fato_financeiro",
                 "dre_mensal", "mart_dre_mensal"):
        assert spark.catalog.tableExists("t_" + name)
    assert_same(rows_of(mart), normal(statement_by_hand(ledger_by_hand(duck(sf0001)))), ordered=True)


def _land(src_root, landing, table, parts):
    """Split a table into ``parts`` files in the landing folder, one arrival per call."""
    import pyarrow.parquet as pq
    t = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(parts):
        yield lambda i=i: pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]),
                                         os.path.join(landing, f"{table}-{i:03d}.parquet"))


def test_streaming_statement_survives_a_restart(spark, sf0001, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/dre", f"{scratch}/ck"
    os.makedirs(landing)
    shutil.copy(os.path.join(sf0001, "plano_contas.parquet"), os.path.join(scratch, "plano_contas.parquet"))
    ar = list(_land(sf0001, landing, "conta_receber", 3))
    ap = list(_land(sf0001, landing, "conta_pagar", 2))
    ar[0]()
    ap[0]()
    start_income_statement(spark, landing, scratch, out, ck).awaitTermination()
    partial = read_published(spark, out).count()
    assert partial > 0
    # The stream stops; more files arrive, including rows for old months; it restarts from its checkpoint.
    ar[1]()
    ar[2]()
    ap[1]()
    start_income_statement(spark, landing, scratch, out, ck, files_per_batch=1).awaitTermination()
    got = rows_of(read_published(spark, out).orderBy("mes"))
    assert_same(got, normal(statement_by_hand(ledger_by_hand(duck(sf0001)))), ordered=True)


def test_streaming_receivable_checks_route_every_row(spark, odd, scratch):
    bad = stream_receivable_checks(spark, odd, f"{scratch}/checks")
    assert set(r.regra for r in bad.select("regra").distinct().collect()) <= set(RULES)
    assert_same(rows_of(bad), duck_rows(duck(odd), RECEIVABLE_RULES_SQL))
    good = spark.read.parquet(f"{scratch}/checks/conta_receber").count()
    total = spark.read.parquet(f"{odd}/conta_receber.parquet").count()
    assert good + bad.count() == total


def test_streaming_checks_do_not_repeat_rows_on_rerun(spark, sf0001, scratch):
    first = stream_receivable_checks(spark, sf0001, f"{scratch}/c").count()
    second = stream_receivable_checks(spark, sf0001, f"{scratch}/c").count()
    assert first == second
    assert spark.read.parquet(f"{scratch}/c/conta_receber").where(F.col("valor") <= 0).count() == 0


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch):
    landing = f"{scratch}/folders"
    for name in ("conta_receber", "conta_pagar", "plano_contas", "pessoa", "imovel"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{landing}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/conta_receber.parquet").write.parquet(f"{landing}/conta_receber_old.parquet")
    con = duck(sf0001)
    assert_same(rows_of(stream_receivable_checks(spark, landing, f"{scratch}/c")), duck_rows(con, RECEIVABLE_RULES_SQL))
    start_income_statement(spark, landing, landing, f"{scratch}/dre", f"{scratch}/ck").awaitTermination()
    assert_same(rows_of(read_published(spark, f"{scratch}/dre").orderBy("mes")), normal(statement_by_hand(ledger_by_hand(con))), ordered=True)


def test_a_table_is_never_written_over_itself(spark, scratch):
    path = f"{scratch}/own"
    spark.range(5).write.parquet(path)
    for target in (path, f"file://{path}/", scratch):
        with pytest.raises(ValueError):
            write_table(spark.read.parquet(path).where("id > 1"), target)
    assert spark.read.parquet(path).count() == 5


def test_partitioned_layout_keeps_empty_status(spark, scratch):
    rows = [(1, dt.date(2025, 1, 5), ""), (2, dt.date(2025, 1, 6), None), (3, None, "pago ")]
    df = spark.createDataFrame(rows, "id long, data_vencimento date, status string")
    write_partitioned(df, f"{scratch}/layout")
    assert sorted(map(tuple, read_partitioned(spark, f"{scratch}/layout", df.schema).collect())) == rows


def test_submitted_shuffle_partitions_survive(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        assert build_session(None).conf.get("spark.sql.shuffle.partitions") == "37"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
