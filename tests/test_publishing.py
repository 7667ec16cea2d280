"""Published models follow their sources and can be read by other sessions."""

import os
from decimal import Decimal

from rentledger.plans import reports as R
from rentledger.sources.tables import ErpTables


def _as_folders(spark, root, out):
    t = ErpTables(spark, root)
    for name in ("contrato_locacao", "conta_receber", "conta_pagar", "plano_contas"):
        t[name].write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_published_models_follow_appended_files(spark, sf0001, scratch):
    root = _as_folders(spark, sf0001, scratch)
    view = R.publish_ledger_view(spark, root, "ledger_now")
    R.publish_analytics(spark, root, "now_")
    R.publish_schemas(spark, root)
    before, total = view.count(), spark.table("now_mart_dre_mensal").agg({"receita": "sum"}).first()[0]
    extra = ErpTables(spark, sf0001).conta_receber.where("id_conta = 1").limit(3)
    added = [r.valor for r in extra.collect()]
    spark.createDataFrame(extra.collect(), extra.schema).write.mode("append").parquet(os.path.join(root, "conta_receber.parquet"))
    assert spark.table("ledger_now").count() == before + 3
    assert spark.newSession().table("erp.fato_financeiro").count() == before + 3
    assert spark.table("now_mart_dre_mensal").agg({"receita": "sum"}).first()[0] == total + sum(added)


def test_schemas_hold_six_models_and_keep_the_rest(spark, odd):
    spark.sql("CREATE SCHEMA IF NOT EXISTS erp")
    spark.sql("CREATE OR REPLACE VIEW erp.other AS SELECT 1 AS x")
    R.publish_schemas(spark, odd)
    found = {(r.esquema, r.modelo): (r.linhas, r.total) for r in R.publish_schemas(spark, odd).collect()}
    assert len(found) == 6 and spark.table("erp.other").count() == 1
    ledger, statement, mart = found["erp", "fato_financeiro"], found["erp", "dre_mensal"], found["analytics", "mart_dre_mensal"]
    assert ledger[1] == statement[1] == mart[1] != Decimal(0) and statement[0] == mart[0]
    assert found["analytics", "stg_conta_pagar"][0] == ErpTables(spark, odd).conta_pagar.count()
